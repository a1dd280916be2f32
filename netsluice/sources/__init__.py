"""Data sources and sinks: Parquet datasets, message brokers and the file system."""
