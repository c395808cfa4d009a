"""Well performance metrics and spatial clustering."""
