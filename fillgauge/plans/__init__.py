"""plans of fillgauge."""
