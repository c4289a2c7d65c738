"""Column expressions for text parsing, dates and times, geometry and HTML."""
