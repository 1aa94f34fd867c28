"""Posting, consolidation, reporting and auditing of an account ledger on Apache Spark."""

from daybook.session import prepare
from daybook.sources.ledger import Ledger
from daybook.sources.warehouse import Warehouse

__all__ = ["Ledger", "Warehouse", "prepare"]
