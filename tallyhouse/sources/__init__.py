"""Readers for exported data: Parquet tables, Excel workbooks and CSV files."""
