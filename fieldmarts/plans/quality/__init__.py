"""Data quality checks and constraint enforcement for the input tables."""
