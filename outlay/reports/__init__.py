"""Functions that build report and dashboard DataFrames from a star schema.

Sums include duplicates and credits and ignore null amounts. Suppliers, types and areas are grouped
by name unless a report specifies grouping by key. Name matching ignores case and trailing spaces.
"""
