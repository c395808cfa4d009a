"""Data sources and sinks: folders, the data lake, the warehouse and databases."""
