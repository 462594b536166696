"""streaming of fillgauge."""
