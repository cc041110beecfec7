"""Readers for tables, directories, URLs, ZIP archives, dBASE files and CSV files."""
