"""operators of fillgauge."""
