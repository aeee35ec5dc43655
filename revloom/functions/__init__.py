"""Column expressions for parsing source strings, UTC dates and exact monetary arithmetic."""
