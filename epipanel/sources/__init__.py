"""Source table schemas, and readers for Parquet, streams and CSV dumps."""
