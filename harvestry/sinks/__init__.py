"""File sinks: CSV with byte-order mark, gzip JSON Lines, parquet logs."""
