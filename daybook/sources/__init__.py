"""Ledger readers and storage for job output tables."""
