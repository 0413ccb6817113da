"""Single-step queries for exploring the source tables before building a panel."""
