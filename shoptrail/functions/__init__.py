"""Column expressions for event classification, UTC time arithmetic and report formatting."""
