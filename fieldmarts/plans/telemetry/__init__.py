"""Well gauge telemetry: ingestion, cleaning, profiling and time series."""
