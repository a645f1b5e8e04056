"""Data I/O: declared schemas, Parquet tables and shared scratch directories."""
