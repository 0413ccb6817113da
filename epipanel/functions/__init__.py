"""Column expressions: exact arithmetic, calendar features, text parsing and aggregates."""
