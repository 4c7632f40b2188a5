"""Sources and sinks: feed schemas, storage paths, Parquet tables, CSV files and remote hosts."""
