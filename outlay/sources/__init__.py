"""Readers and writers for Parquet tables, CSV deliveries, XML lists, exports and output folders."""
