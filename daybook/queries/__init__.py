"""Predefined queries: each job with fixed arguments, exposed as a function of ``(spark, folder)``.

``folder`` contains the input tables. A query that writes data uses its own temporary warehouse
and returns the stored result.

Queries with exact results have a reference implementation in plain DuckDB SQL, not optimized for
scale, in a constant named after the query with the suffix ``_SQL``. The tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import (
    activity,
    audit_log,
    balances,
    consolidation,
    controls,
    estimates,
    posting,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    posting,
    consolidation,
    reports,
    audit_log,
    balances,
    controls,
    activity,
    streams,
    estimates,
)


def catalogue() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
