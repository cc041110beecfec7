"""Writers for Parquet tables, CSV files and SQL databases. Readers never see a partial write."""
