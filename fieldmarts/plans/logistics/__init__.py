"""Tanker delivery jobs: delay metrics, cost metrics and ingestion."""
