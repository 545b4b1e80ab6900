"""Column expressions: unit conversions, exact arithmetic, durations and text normalization."""
