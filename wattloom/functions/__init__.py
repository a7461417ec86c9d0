"""Column expressions for text parsing and formatting, UTC date arithmetic and meter values."""
