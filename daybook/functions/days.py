"""Helpers for UTC dates, time range filters and daily partition names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    date_format,
    explode,
    lit,
    sequence,
    to_date,
    trunc,
    unix_micros,
)

DAY_COL = "dt_date"
MONTH_COL = "month_start"
ONE_DAY = timedelta(days=1)
ONE_MICROSECOND = timedelta(microseconds=1)

# Delay after the end of a day before it is closed and can be consolidated.
CLOSING_DELAY = timedelta(hours=3)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class DaySpan(NamedTuple):
    """Minimum timestamp, maximum timestamp and row count for one day of data."""

    day: date
    first: datetime
    last: datetime
    n_rows: int


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates in the inclusive range, or an empty list if the bounds are reversed."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def day_of(moment: Column | str = "dt") -> Column:
    """Return the date of a timestamp, aliased as ``dt_date``."""
    return to_date(moment).alias(DAY_COL)


def month_of(moment: Column | str = "dt") -> Column:
    """Truncate a timestamp or date to the first day of its month, aliased as ``month_start``."""
    return trunc(to_date(moment), "month").alias(MONTH_COL)


def start_of_next_day(day: Column | str = DAY_COL) -> Column:
    """Return the timestamp of midnight at the start of the next day."""
    return date_add(day, 1).cast("timestamp")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def partition_name(day: Column | str = DAY_COL) -> Column:
    """Format a date as a partition name, such as ``p20240131``."""
    return date_format(day, "'p'yyyyMMdd").alias("partition_name")


def parse_partition_date(name: str) -> date:
    """Parse the date from a partition name of the form ``pYYYYMMDD``."""
    day = datetime.strptime(name, "p%Y%m%d").date()
    if name != f"p{day:%Y%m%d}":
        raise ValueError(f"{name!r} is not a partition name of the form pYYYYMMDD")
    return day


def get_date_sequence(df: DataFrame, moment: str = "dt") -> DataFrame:
    """Return one row with a ``days`` array from the min to the max date (null for empty input)."""
    date_sequence = sequence(to_date(F.min(moment)), to_date(F.max(moment)))
    return df.agg(date_sequence.alias("days"))


def calendar(df: DataFrame, moment: str = "dt") -> DataFrame:
    """Return one row per day from the min to the max date in ``df``, including days with no data."""
    return get_date_sequence(df, moment).select(explode("days").alias(DAY_COL))


def filter_time_range(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows with ``dt`` between ``start`` and ``end`` inclusive; ``None`` is unbounded.

    Spark cannot prune date partitions from a filter on ``dt``, so the bounds are also applied to
    ``dt_date`` when that column is present.
    """
    has_day_col = DAY_COL in df.columns
    if start is not None:
        df = df.filter(col("dt") >= utc(start))
        if has_day_col:
            df = df.filter(col(DAY_COL) >= utc(start).date())
    if end is not None:
        df = df.filter(col("dt") <= utc(end))
        if has_day_col:
            df = df.filter(col(DAY_COL) <= utc(end).date())
    return df


def filter_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Filter to rows with ``dt`` strictly before ``cutoff``."""
    return filter_time_range(df, None, cutoff - ONE_MICROSECOND)


def filter_date_range(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter to rows between ``start_date`` and ``end_date`` inclusive; ``None`` is unbounded."""
    start = start_date and start_of_day(start_date)
    end = end_date and start_of_day(end_date + ONE_DAY) - ONE_MICROSECOND
    return filter_time_range(df, start, end)


def collect_day_spans(df: DataFrame, moment: str = "dt") -> list[DaySpan]:
    """Collect a ``DaySpan`` for each date present in ``df``."""
    micros = unix_micros(moment)
    daily_stats_df = df.groupBy(day_of(moment)).agg(
        F.min(micros), F.max(micros), count("*")
    )
    return [
        DaySpan(
            day,
            _EPOCH + min_us * ONE_MICROSECOND,
            _EPOCH + max_us * ONE_MICROSECOND,
            n_rows,
        )
        for day, min_us, max_us, n_rows in daily_stats_df.collect()
    ]


def filter_by_spans(
    df: DataFrame, spans: Sequence[DaySpan], moment: str = "dt"
) -> DataFrame:
    """Filter a date-partitioned table to ``spans``, pushing down date and timestamp predicates."""
    time_predicate = " OR ".join(
        f"{moment} >= TIMESTAMP '{span.first}' AND {moment} <= TIMESTAMP '{span.last}'"
        for span in spans
    )
    date_literals = ", ".join(f"DATE '{span.day}'" for span in spans)
    return df.filter(
        f"{DAY_COL} IN ({date_literals}) AND ({time_predicate})" if spans else "false"
    )


def exclude_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter out the given days, using range predicates so that the scan can skip them."""
    days = set(days)
    range_starts = sorted(day for day in days if day - ONE_DAY not in days)
    range_ends = sorted(day for day in days if day + ONE_DAY not in days)
    has_day_col = DAY_COL in df.columns
    for start_date, end_date in zip(range_starts, range_ends):
        if has_day_col:
            df = df.filter((col(DAY_COL) < start_date) | (col(DAY_COL) > end_date))
        else:
            start = start_of_day(start_date)
            end = start_of_day(end_date + ONE_DAY)
            df = df.filter((col("dt") < start) | (col("dt") >= end))
    return df
