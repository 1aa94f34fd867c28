"""Daily summary tables, either recomputed per day or updated incrementally from the journal."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybook.functions.days import DAY_COL, ONE_DAY, date_range, filter_date_range
from daybook.functions.money import TOTAL
from daybook.operators import sketches, summaries
from daybook.plans.books import BatchPoster
from daybook.sources.periods import MergedTable, PeriodTable, repartition_by_period
from daybook.sources.warehouse import Warehouse

_SUMMARY_DDL = (
    f"id_country bigint, {DAY_COL} date, id_type_oper bigint, amount_aggregate {TOTAL}"
)
_CURRENCY_SUMMARY_DDL = (
    f"id_country bigint, {DAY_COL} date, id_type_oper bigint, id_currency bigint, "
    f"amount_aggregate {TOTAL}"
)


class DailySummary:
    """The daily summary table, optionally grouped by currency.

    Consolidating a day overwrites all of its rows, so reruns are idempotent.
    """

    def __init__(self, warehouse: Warehouse, by_currency: bool = False):
        self._by_currency = by_currency
        name = "currency_summary" if by_currency else "summary"
        self._progress = warehouse.progress(name)
        schema = _CURRENCY_SUMMARY_DDL if by_currency else _SUMMARY_DDL
        self.table = PeriodTable(warehouse, name, schema)

    def is_opened(self) -> bool:
        """Return whether an existing summary has been imported."""
        return "opened" in self._progress.read()

    def open_with(self, summary: DataFrame) -> None:
        """Import an existing summary, including duplicate groups. No-op if already imported.

        Days already consolidated in this table are preserved.
        """
        if not self.is_opened():
            self.table.replace(summary.filter(~col(DAY_COL).isin(self.table.periods())))
            self._progress.update({"opened": True})

    def consolidate(
        self, operations: DataFrame, users: DataFrame, start: date | None, end: date
    ) -> None:
        """Recompute the days from ``start`` (unbounded if None) through ``end`` in one job."""
        days = date_range(start or min(self.table.periods(), default=end), end)
        in_range = filter_date_range(operations, start, end)
        self.table.replace(
            summaries.build_daily_summary(in_range, users, self._by_currency), days
        )

    def consolidate_day(
        self, operations: DataFrame, users: DataFrame, day: date
    ) -> None:
        """Recompute one day; it is cleared if it has no operations any more."""
        self.consolidate(operations, users, day, day)

    def consolidate_closed_days(
        self,
        operations: DataFrame,
        users: DataFrame,
        as_of: date,
        since: date | None = None,
    ) -> None:
        """Run the nightly job: recompute yesterday, or backfill ``since`` through yesterday."""
        yesterday = as_of - ONE_DAY
        self.consolidate(operations, users, since or yesterday, yesterday)


class IncrementalSummary:
    """Daily totals by currency, updated incrementally from new and late-arriving journal rows."""

    def __init__(self, warehouse: Warehouse, name: str = "running_summary"):
        measures = "n_operations bigint, first_operation bigint, last_operation bigint"
        schema = f"{_CURRENCY_SUMMARY_DDL}, {measures}, latest_dt timestamp"
        self.table = get_incremental_totals_table(
            warehouse, name, schema, DAY_COL, summaries.CURRENCY_SUMMARY_GROUP
        )

    def merge_new(self, operations: DataFrame, users: DataFrame) -> None:
        """Merge operations with ids above the high-water mark, regardless of their date."""
        last_merged_id = self.table.reached("operation")
        if last_merged_id is not None:
            operations = operations.filter(col("id_operation") > last_merged_id)
        max_id = operations.agg(F.max("id_operation")).first()[0]
        if max_id is not None:
            new_rows = operations.filter(col("id_operation") <= max_id)
            self.table.merge(
                "operation", max_id, summaries.compute_daily_totals(new_rows, users)
            )

    def follow(self, books: BatchPoster) -> None:
        """Merge journal batches committed since the last merge. Ids need not be increasing."""
        last_batch, new_rows = books.journal_since(
            self.table.reached("ledger_batch") or 0
        )
        self.table.merge(
            "ledger_batch",
            last_batch,
            summaries.compute_daily_totals(new_rows, books.balances()),
        )


def repair_summary(warehouse: Warehouse, summary: DataFrame) -> DataFrame:
    """Remove duplicates caused by reruns from ``summary``, write it and return the stored rows."""
    schema = (
        f"{_SUMMARY_DDL}, id_aggr_oper bigint, n_dropped bigint, amount_dropped {TOTAL}"
    )
    table = PeriodTable(warehouse, "repaired_summary", schema)
    table.replace(summaries.deduplicate_summary(summary), table.periods())
    return table.read()


def store_user_sketches(
    warehouse: Warehouse, operations: DataFrame, users: DataFrame
) -> DataFrame:
    """Write user sketches for each day in ``operations`` and return all stored sketches."""
    schema = (
        f"{DAY_COL} date, id_country bigint, n_operations bigint, users_sketch binary"
    )
    table = PeriodTable(warehouse, "user_sketches", schema)
    table.replace(sketches.build_daily_user_sketches(operations, users))
    return table.read()


def get_incremental_totals_table(
    warehouse: Warehouse, name: str, schema: str, period_col: str, group: Sequence[str]
) -> MergedTable:
    """Return a table that accumulates measures per ``group`` with each merge."""

    def merge_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return summaries.regrouped(
            repartition_by_period(stored.unionByName(changes), period_col), group
        )

    return MergedTable(warehouse, name, schema, period_col, merge_totals)
