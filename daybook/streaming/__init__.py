"""Structured Streaming versions of the ledger jobs.

Every job returns a ``DataStreamWriter`` with its checkpoint location in the job's warehouse. The
caller sets the trigger and starts the query.
"""
