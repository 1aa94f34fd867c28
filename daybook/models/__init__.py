"""Models trained on historical ledger data."""
