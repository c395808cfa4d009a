"""Pump readings, alarms and failures."""
