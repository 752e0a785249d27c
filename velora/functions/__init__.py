"""Column expressions: time arithmetic, risk rules and text parsing."""
