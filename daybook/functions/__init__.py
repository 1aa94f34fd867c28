"""Column expressions for monetary amounts, dates and audit payloads."""
