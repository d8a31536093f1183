"""Data I/O: declared schemas, CSV and Parquet, shared scratch space and persisted tables."""
