"""I/O for Parquet tables, uploaded workbooks, CSV files and incrementally updated tables."""
