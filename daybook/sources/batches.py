"""Numbered batches that make multi-table writes atomic and safe to retry.

A job writes each table's rows to a ``batch_no`` partition and then commits the batch together with
its checkpoint metadata (``notes``). Readers see only committed batches. The number of an
uncommitted batch is never reused, so its partial output cannot become visible later. None of this
requires listing earlier batches, so the overhead does not grow with the age of a stream.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.functions.days import DAY_COL, day_of
from daybook.session import run_concurrently
from daybook.sources.warehouse import Table, Warehouse

BATCH = "batch_no"

# Placeholder batch number for empty partitions that are created before their data arrives.
NO_BATCH = 0

# Number of small batches that triggers compaction, which bounds a stream's file count.
MERGE_AFTER_SETTING = "spark.daybook.mergeAfterBatches"
MERGE_AFTER = 500

# A batch is committed if it is in ``sealed``, or in the range (``floor``, ``last``] and not in
# ``aborted``. Only batches in that range are eligible for compaction.
_INITIAL_BATCH_STATE = {
    "begun": 0,
    "last": 0,
    "floor": 0,
    "sealed": [],
    "aborted": [],
    "notes": {},
}


def repartition_by_day(df: DataFrame, *sort_by: str, moment: str = "dt") -> DataFrame:
    """Add ``dt_date``, then rebalance and sort the rows for a date-partitioned write.

    Rebalancing produces one file for a low-volume day and splits a high-volume day across tasks.
    Sorting within the files lets later scans skip row groups.
    """
    dated_df = df.withColumn(DAY_COL, day_of(moment))
    return dated_df.hint("rebalance", DAY_COL).sortWithinPartitions(DAY_COL, *sort_by)


@dataclass(frozen=True)
class TableLayout:
    """Schema and sort order of a batched table, partitioned by date if ``dated_by`` is set."""

    columns: str
    dated_by: str | None = None
    order: Sequence[str] = ()


@dataclass(frozen=True)
class Batch:
    """An in-progress batch. Its checkpoint metadata (``notes``) is saved on commit."""

    batches: Batches
    number: int
    notes: dict[str, Any]

    def write(self, **table_dfs: DataFrame) -> None:
        """Write this batch to the named tables concurrently, repartitioning dated ones by day."""

        def write_table(name: str, df: DataFrame) -> None:
            layout = self.batches.layouts[name]
            if layout.dated_by:
                df = repartition_by_day(df, *layout.order, moment=layout.dated_by)
            self.write_as_arranged(name, df)

        writes = (partial(write_table, *item) for item in table_dfs.items())
        run_concurrently(self.batches.warehouse.spark, *writes)

    def write_as_arranged(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame that is already partitioned and sorted for output."""
        self.batches.table(name).overwrite(df.withColumn(BATCH, lit(self.number)))

    def read(self, name: str) -> DataFrame:
        """Read this batch's rows from a table."""
        return (
            self.batches.table(name)
            .read()
            .filter(f"{BATCH} = {self.number}")
            .drop(BATCH)
        )


class Batches:
    """Manages one job's batches and output tables. Supports only one writer at a time."""

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        layouts: Mapping[str, TableLayout],
        period: str = DAY_COL,
    ):
        self.warehouse = warehouse
        self.layouts = layouts
        self._period = period
        self._progress = warehouse.progress(job)
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return the named table, opening it on first use."""
        if name not in self._tables:
            layout = self.layouts[name]
            partition_by = [BATCH, self._period] if layout.dated_by else [BATCH]
            schema = f"{layout.columns}, {BATCH} int"
            self._tables[name] = self.warehouse.table(name, schema, partition_by)
        return self._tables[name]

    def notes(self) -> dict[str, Any]:
        """Return the latest committed value of each checkpoint metadata key."""
        return self._state()["notes"]

    def last_number(self) -> int:
        """Return the last committed batch number, or 0 if there is none."""
        return self._state()["last"]

    def finished_among(self, numbers: set[int]) -> set[int]:
        """Return the given batch numbers that are committed and visible to readers."""
        state = self._state()
        recent = {
            number for number in numbers if state["floor"] < number <= state["last"]
        }
        return recent.difference(state["aborted"]) | numbers.intersection(
            state["sealed"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows."""
        return self.read_numbered(name).drop(BATCH)

    def read_numbered(self, name: str) -> DataFrame:
        """Read a table's committed rows, including the ``batch_no`` column."""
        return self.table(name).read().filter(self._is_finished())

    def define_view(self, view: str, name: str, condition: str) -> None:
        """Create or replace a SQL view of the rows committed so far that match ``condition``."""
        query = f"SELECT * EXCEPT ({BATCH}) FROM {self.table(name).name}"
        self.warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {query} WHERE ({self._is_finished()}) AND {condition}"
        )

    def mark(self, **notes: Any) -> None:
        """Commit checkpoint metadata without writing a batch."""
        self._commit({"notes": self.notes() | notes})

    @contextmanager
    def begin(
        self, seal: bool = False, replace_after: int | None = None, **notes: Any
    ) -> Iterator[Batch]:
        """Begin the next batch and commit it if the block exits without an exception.

        ``seal`` permanently excludes this batch and all earlier ones from compaction. With
        ``replace_after``, the batch also replaces those after that number, which are dropped.
        """
        batch = Batch(self, self._state()["begun"] + 1, notes)
        self._progress.update({"begun": batch.number})
        yield batch
        state = self._state()
        if state["begun"] != batch.number:
            raise RuntimeError("Another job has written to the same tables meanwhile.")
        aborted = list(range(state["last"] + 1, batch.number))
        changes = {"aborted": state["aborted"] + aborted}
        replaced = set()
        if seal or replace_after is not None:
            committed = self.finished_among(
                {*state["sealed"], *range(state["floor"], batch.number)}
            )
            if replace_after is not None:
                replaced = {number for number in committed if number > replace_after}
            sealed = [*sorted(committed - replaced), batch.number]
            changes = {"floor": batch.number, "sealed": sealed, "aborted": []}
        self._commit(
            changes | {"last": batch.number, "notes": state["notes"] | batch.notes}
        )
        if aborted or replaced:
            self._drop_unseen()

    def n_small(self) -> int:
        """Return the number of batches that are neither compacted nor sealed."""
        state = self._state()
        return state["last"] - state["floor"]

    def merge_is_due(self) -> bool:
        """Return whether the number of small batches has reached the compaction threshold."""
        threshold = self.warehouse.spark.conf.get(MERGE_AFTER_SETTING, str(MERGE_AFTER))
        return self.n_small() >= int(threshold)

    @contextmanager
    def merging(self, *table_names: str) -> Iterator[Batch]:
        """Compact the small batches into one, copying their rows for the named tables.

        Rows to retain in any other table must be written to the yielded batch.
        """
        floor = self._state()["floor"]
        with self.begin(replace_after=floor) as batch:
            for name in table_names:
                layout = self.layouts[name]
                day_cols = [DAY_COL] if layout.dated_by else []
                df = (
                    self.read_numbered(name)
                    .filter(col(BATCH) > floor)
                    .hint("rebalance", *day_cols)
                )
                batch.write_as_arranged(
                    name, df.sortWithinPartitions(*day_cols, *layout.order)
                )
            yield batch

    def merge_if_due(self) -> None:
        """Compact the small batches of all tables if the threshold has been reached."""
        if self.merge_is_due():
            with self.merging(*self.layouts):
                pass

    def _state(self) -> dict[str, Any]:
        return _INITIAL_BATCH_STATE | self._progress.read()

    def _commit(self, changes: dict[str, Any]) -> None:
        self._progress.update(changes)

    def _drop_unseen(self) -> None:
        for table in map(self.table, self.layouts):
            partitions = table.partitions()
            retained = self.finished_among(
                {int(part[BATCH]) for part in partitions}
            ) | {NO_BATCH}
            table.drop_partitions(
                part for part in partitions if int(part[BATCH]) not in retained
            )

    def _is_finished(self) -> str:
        state = self._state()
        sealed, aborted = (
            ", ".join(map(str, [-1, *state[key]])) for key in ("sealed", "aborted")
        )
        recent_predicate = f"{BATCH} > {state['floor']} AND {BATCH} <= {state['last']}"
        return f"{BATCH} IN ({sealed}) OR {recent_predicate} AND {BATCH} NOT IN ({aborted})"
