"""Lifecycle of the audit log's daily partitions: key-based migration, cutover and retention."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from daybook.functions.days import (
    DAY_COL,
    collect_day_spans,
    date_range,
    filter_date_range,
    exclude_days,
    parse_partition_date,
    filter_by_spans,
)
from daybook.operators import audit_log
from daybook.operators.audit_log import DAYS_AHEAD, RETENTION_DAYS
from daybook.sources import schemas
from daybook.sources.batches import BATCH, NO_BATCH
from daybook.sources.store import AUDIT_LOG, LedgerStore
from daybook.sources.warehouse import Warehouse


class IncompleteCopyError(RuntimeError):
    """The migrated log is missing source keys. ``comparison`` shows the affected days."""

    def __init__(self, n_missing_keys: int, comparison: DataFrame):
        super().__init__(
            f"The copy lacks {n_missing_keys} keys of its source and is not published."
        )
        self.comparison = comparison


class RetentionError(RuntimeError):
    """Expired partitions are hidden from readers, but their data files remain in ``folders``."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"Expired data in {len(folders)} folders, such as {folders[0]}, was not removed, "
            "because the catalog does not manage the table. Use a lasting metastore, or remove "
            "the folders of the expired days and rotate again."
        )
        self.folders = folders


class PartitionedAuditLog:
    """The stored ledger's audit log, partitioned by day. Partition expiry is permanent."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._store = LedgerStore(warehouse)
        self._batches = self._store.batches
        self._table = self._batches.table(AUDIT_LOG)

    def read(self) -> DataFrame:
        """Return the stored rows, including ``dt_date``."""
        return self._store.audit_log()

    def read_partition(self, name: str) -> DataFrame:
        """Read one partition by name, such as ``p20240131``, without scanning other days."""
        return (
            self.read().filter(col(DAY_COL) == parse_partition_date(name)).drop(DAY_COL)
        )

    def days(self) -> list[date]:
        """List the partition dates, including empty partitions, without scanning any rows."""
        partitions = {
            (int(part[BATCH]), date.fromisoformat(part[DAY_COL]))
            for part in self._table.partitions()
        }
        committed = self._batches.finished_among(
            {batch_no for batch_no, _ in partitions}
        ) | {NO_BATCH}
        cutoff = self._store.first_kept_day() or date.min
        return sorted(
            {
                day
                for batch_no, day in partitions
                if batch_no in committed and day >= cutoff
            }
        )

    def calendar(self) -> DataFrame:
        """Return the partition dates as a DataFrame."""
        days = explode(lit(self.days()).cast("array<date>"))
        return self.warehouse.spark.range(1, numPartitions=1).select(
            days.alias(DAY_COL)
        )

    def partitions(self) -> DataFrame:
        """Return the name, exact row count and upper bound of each partition."""
        return audit_log.count_rows_per_partition(self.calendar(), self.read())

    def append(self, df: DataFrame, delivery_id: str) -> None:
        """Append all rows, including duplicates, unless ``delivery_id`` was already ingested."""
        ingested_ids = self._batches.notes().get("deliveries", [])
        if delivery_id not in ingested_ids:
            with self._store.change(
                seal=True, deliveries=[*ingested_ids, delivery_id]
            ) as batch:
                batch.write(**{AUDIT_LOG: self._unexpired(df)})

    def add_missing_keys(self, df: DataFrame, in_bulk: bool = True) -> None:
        """Insert one row for each key not yet in the log. Existing rows are never updated.

        The key lookup is limited to each day's time range in ``df``. If ``in_bulk`` is false, the
        rows are later compacted with other small batches.
        """
        df = self._unexpired(df)
        if spans := collect_day_spans(df):
            new_entries = audit_log.get_new_log_entries(
                df, filter_by_spans(self.read(), spans), spans
            )
            with self._store.change(seal=in_bulk) as batch:
                batch.write_as_arranged(AUDIT_LOG, new_entries)

    def migrate(self, source: DataFrame) -> DataFrame:
        """Copy missing keys from ``source``, ``publish``, and add partitions for its empty days."""
        self.add_missing_keys(source)
        comparison = self.publish(source)
        if days := [row[DAY_COL] for row in comparison.collect()]:
            self._add_partitions(date_range(min(days), max(days)))
        return comparison

    def cut_over(self, source: DataFrame) -> DataFrame:
        """Publish an earlier copy, backfilling missing keys and retrying if it is incomplete.

        Returns the initial per-day comparison, with ``refused`` set if the first attempt failed.
        """
        try:
            return self.publish(source).withColumn("refused", lit(False))
        except IncompleteCopyError as exc:
            comparison = exc.comparison
        complete_days = [
            row[DAY_COL] for row in comparison.filter("missing_keys = 0").collect()
        ]
        self.add_missing_keys(exclude_days(source, complete_days))
        self.publish(source)
        return comparison.withColumn("refused", lit(True))

    def publish(self, source: DataFrame) -> DataFrame:
        """Switch readers to this log if it contains every unexpired key in ``source``.

        The log is exposed as the ``log_users`` view. Returns the per-day comparison, or raises
        ``IncompleteCopyError`` with it. Writes to the source must be paused during this step.
        """
        daily_counts = audit_log.compare_copy(
            self._unexpired(source), self.read()
        ).toArrow()
        comparison = self.warehouse.spark.createDataFrame(daily_counts)
        if n_missing_keys := sum(daily_counts["missing_keys"].to_pylist()):
            raise IncompleteCopyError(n_missing_keys, comparison)
        self._batches.mark(published=True)
        self._store.refresh_log_view()
        return comparison

    def is_published(self) -> bool:
        """Return whether readers have been switched to this log."""
        return self._batches.notes().get("published", False)

    def published(self) -> DataFrame:
        """Read the log through its published view."""
        if not self.is_published():
            raise LookupError("The migrated log has not been published.")
        self._store.refresh_log_view()
        return self.warehouse.spark.table(
            self.warehouse.qualified(schemas.USER_LOG.name)
        )

    def rotate(self, as_of: date, retention_days: int = RETENTION_DAYS) -> list[date]:
        """Drop expired partitions, create upcoming ones and return the dropped dates.

        No rows are scanned or rewritten. The cutoff is saved first, so an interruption cannot
        undo the expiry. Raises ``RetentionError`` if the catalog leaves expired data behind.
        """
        cutoff = max(
            audit_log.first_kept_day(as_of, retention_days),
            self._store.first_kept_day() or date.min,
        )
        self._store.rotations.update({"first_kept_day": str(cutoff)})
        self._store.refresh_log_view()
        self._add_partitions(date_range(as_of, as_of + timedelta(days=DAYS_AHEAD)))
        expired = [
            part
            for part in self._table.partitions()
            if date.fromisoformat(part[DAY_COL]) < cutoff
        ]
        self._table.drop_partitions(expired)
        if folders := self._table.folders_with_data(expired):
            self._table.recover_partitions()
            raise RetentionError(folders)
        return sorted({date.fromisoformat(part[DAY_COL]) for part in expired})

    def _unexpired(self, df: DataFrame) -> DataFrame:
        return filter_date_range(df, self._store.first_kept_day(), None)

    def _add_partitions(self, days: Iterable[date]) -> None:
        cutoff = self._store.first_kept_day() or date.min
        missing = sorted(day for day in set(days) - set(self.days()) if day >= cutoff)
        self._table.add_partitions(
            {BATCH: str(NO_BATCH), DAY_COL: str(day)} for day in missing
        )
