"""Data I/O: table schemas, CSV feeds, Parquet datasets and shared folders."""
