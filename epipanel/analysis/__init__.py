"""Descriptive analyses: case time series, cross-country comparisons, weather and development."""
