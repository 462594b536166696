"""sources of fillgauge."""
