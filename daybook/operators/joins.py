"""Skew-aware joins from a large DataFrame to a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from daybook.operators.slices import SLICE, Slices

# Maximum row count for broadcasting a narrow table, such as the accounts.
BROADCAST_ROWS_SETTING = "spark.daybook.broadcastRows"
BROADCAST_ROWS = 1_000_000


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast row limit configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS)))


def is_broadcastable(table: DataFrame, n_rows: int | None = None) -> bool:
    """Return whether a narrow table is small enough to broadcast.

    Triggers a count unless ``n_rows`` is given.
    """
    return (table.count() if n_rows is None else n_rows) <= get_broadcast_limit(table)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys to spread them across tasks.

    ``df`` should be cheap to scan. ``sizes`` is passed to ``Slices.sample``.
    """
    return Slices.sample(df, keys, sizes=sizes).join(df, lookup_df, how).drop(SLICE)


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to the keys of ``wanted`` if it is broadcastable, else return ``df`` as is.

    This reduces the shuffle for a downstream step that ignores the other keys anyway.
    """
    if not is_broadcastable(wanted):
        return df
    return df.join(broadcast(wanted.select(*keys)), list(keys), "left_semi")


class Lookup:
    """A stored lookup table, joined by broadcast if it is small and with salting otherwise.

    ``source`` is sampled for hot keys; the DataFrames passed to ``join`` are derived from it.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], source: DataFrame):
        self._table = table
        self._keys = list(keys)
        self._slices = None if is_broadcastable(table) else Slices.sample(source, keys)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table."""
        if self._slices is None:
            return df.join(broadcast(self._table), self._keys, how)
        return self._slices.join(df, self._table, how).drop(SLICE)
