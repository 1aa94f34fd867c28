"""Result tables partitioned by day or month, where writes touch only the affected periods."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from daybook.functions.days import DAY_COL
from daybook.session import cached, get_shuffle_partitions
from daybook.sources.batches import BATCH, Batches, TableLayout
from daybook.sources.warehouse import Warehouse


def repartition_by_period(totals_df: DataFrame, period: str) -> DataFrame:
    """Repartition totals so that each period is written as a single file.

    A period has at most one row per country, type and currency, regardless of journal size.
    The explicit partition count stops Spark from coalescing all those small writes into one task.
    """
    return totals_df.repartition(get_shuffle_partitions(totals_df.sparkSession), period)


class PeriodTable:
    """An aggregate table whose periods are recomputed in full, making writes idempotent."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema_ddl: str, period: str = DAY_COL
    ):
        self._table = warehouse.table(name, schema_ddl, [period])
        self._columns = StructType.fromDDL(schema_ddl).names
        self._period = period

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self._table.read().select(self._columns)

    def periods(self) -> list[date]:
        """List the periods that have rows, according to the catalog."""
        return sorted(
            date.fromisoformat(part[self._period]) for part in self._table.partitions()
        )

    def replace(self, rows: DataFrame, recomputed: Sequence[date] = ()) -> None:
        """Overwrite the periods in ``rows`` and drop any ``recomputed`` periods with no rows."""
        stale_periods = set(recomputed) & set(self.periods()) if recomputed else set()
        if not stale_periods:
            self._table.overwrite(repartition_by_period(rows, self._period))
            return
        with _cache_with_periods(rows, self._period) as written:
            self._table.overwrite(repartition_by_period(rows, self._period))
        to_drop = [
            {self._period: str(period)}
            for period in sorted(stale_periods - set(written))
        ]
        for partition in to_drop:
            self._table.overwrite_with_nothing(partition)
        self._table.drop_partitions(to_drop)


class MergedTable:
    """A table into which each set of changes is merged exactly once.

    ``merge_fn`` takes the existing rows of the affected periods and the changes, and returns the
    new rows of those periods, partitioned for writing. Old versions are dropped only after the
    new batch is committed, so a failure at any point causes neither data loss nor duplicates.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema_ddl: str,
        period: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self._name = name
        self._batches = Batches(
            warehouse, name, {name: TableLayout(schema_ddl, period)}, period
        )
        self._table = self._batches.table(name)
        self._period = period
        self._combine = merge_fn

    def versions(self) -> dict[date, int]:
        """Map each stored period to the latest committed batch that contains it."""
        stored_versions = sorted(
            (int(part[BATCH]), date.fromisoformat(part[self._period]))
            for part in self._table.partitions()
        )
        committed = self._batches.finished_among(
            {batch_num for batch_num, _ in stored_versions}
        )
        return {
            period: batch_num
            for batch_num, period in stored_versions
            if batch_num in committed
        }

    def last_touched(self) -> list[date]:
        """List the periods changed by the latest merge."""
        last_batch = self._batches.last_number()
        return [
            period
            for period, batch_num in self.versions().items()
            if batch_num == last_batch
        ]

    def read(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Return the current rows of the given periods, or of all periods by default."""
        versions = self.versions()
        selected = (
            versions.keys() if periods is None else versions.keys() & set(periods)
        )
        version_keys = ", ".join(
            f"'{versions[period]}/{period}'" for period in sorted(selected)
        )
        is_current = (
            f"concat_ws('/', {BATCH}, {self._period}) IN ({version_keys or 'NULL'})"
        )
        return self._table.read().filter(is_current).drop(BATCH)

    def reached(self, source: str) -> int | None:
        """Return the last merged offset of ``source``, or None before the first merge."""
        metadata = self._batches.notes()
        if metadata and source not in metadata:
            raise ValueError("This table already follows another source.")
        return metadata.get(source)

    def merge(self, source: str, offset: int, changes_df: DataFrame) -> None:
        """Merge the changes up to ``offset`` into the stored rows, unless already merged."""
        last_offset = self.reached(source)
        if last_offset is None or last_offset < offset:
            with _cache_with_periods(
                changes_df, self._period
            ) as periods, self._batches.begin() as batch:
                batch.notes[source] = offset
                if periods:
                    batch.write_as_arranged(
                        self._name, self._combine(self.read(periods), changes_df)
                    )
        versions = self.versions()
        self._table.drop_partitions(
            part
            for part in self._table.partitions()
            if int(part[BATCH])
            < versions.get(date.fromisoformat(part[self._period]), 0)
        )


@contextmanager
def _cache_with_periods(rows: DataFrame, period: str) -> Iterator[list[date]]:
    """Cache ``rows`` within the context to avoid recomputation, and yield its distinct periods."""
    with cached(rows):
        yield [row[0] for row in rows.select(period).distinct().collect()]
