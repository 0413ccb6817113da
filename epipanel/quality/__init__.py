"""Source data quality checks: keys, readings, referential integrity, gaps and spellings."""
