"""Storage layer: atomic Parquet writes and the shared working directory."""
