"""Statistical models of case series, case rates and development."""
