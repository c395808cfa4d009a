"""Spark jobs for well production, equipment telemetry and tanker deliveries."""

__version__ = "0.1.0"
