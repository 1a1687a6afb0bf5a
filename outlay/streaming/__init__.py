"""Structured Streaming jobs. Each returns its running query and writes to an output folder.

Payments arrive months late and must still be counted, so no job can set a watermark or expire
state. Jobs therefore keep their state in their output tables instead of Spark's state store. This
also keeps adaptive query execution (AQE) enabled, which stateful queries disable. Without AQE,
skew would send all lines of the highest-volume supplier, or all duplicates of a line, to one task.
"""
