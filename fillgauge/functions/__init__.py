"""functions of fillgauge."""
