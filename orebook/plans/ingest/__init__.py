"""Ingestion of downloaded archives and dBASE files into the raw store."""
