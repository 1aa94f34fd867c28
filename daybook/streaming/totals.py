"""Summaries and reports updated incrementally from the journal stream.

Both jobs merge each micro-batch into stored running totals instead of using a watermark, so late
rows are never dropped. Their output is derived from those totals alone, which makes publishing
idempotent across restarts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from daybook.functions.days import CLOSING_DELAY, MONTH_COL
from daybook.functions.money import TOTAL, VALUE_TYPE
from daybook.operators.reports import CONVERSION_GROUP, build_totals_report
from daybook.operators.summaries import compute_daily_totals, aggregate_by_group
from daybook.plans.consolidation import (
    DailySummary,
    IncrementalSummary,
    get_incremental_totals_table,
)
from daybook.sources.ledger import Ledger
from daybook.sources.periods import PeriodTable
from daybook.sources.warehouse import Warehouse

_MONTHLY_GROUP_KEYS = (MONTH_COL, *CONVERSION_GROUP)


class ContinuousConsolidation:
    """Publishes each day's summary once the day is closed, and republishes it on late data.

    A day closes with the first operation timestamped at least three hours after its end.
    """

    def __init__(self, warehouse: Warehouse, users: DataFrame):
        self._checkpoint = warehouse.checkpoint("consolidation")
        self._users = users
        self._totals = IncrementalSummary(warehouse, "streamed_totals").table
        self._summary = DailySummary(warehouse, by_currency=True).table

    def writer(self, operations_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of journal rows."""
        writer = operations_df.writeStream.foreachBatch(self.add_batch)
        return writer.option("checkpointLocation", self._checkpoint)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch and publish the closed days that are new or changed."""
        self._totals.merge(
            "stream_batch", batch_id, compute_daily_totals(batch_df, self._users)
        )
        unchanged_days = set(self._summary.periods()) - set(self._totals.last_touched())
        if days_to_publish := self._closed_days() - unchanged_days:
            self._summary.replace(self._totals.read(days_to_publish))

    def summary(self) -> DataFrame:
        """Return the summary rows of all published days."""
        return self._summary.read()

    def _closed_days(self) -> set[date]:
        days = set(self._totals.versions())
        if not days:
            return days
        first_open_expr = to_date(F.max("latest_dt") - lit(CLOSING_DELAY))
        first_open_day = self._totals.read([max(days)]).agg(first_open_expr).first()[0]
        return {day for day in days if day < first_open_day}


class LiveMonthlyReport:
    """Incrementally maintains turnover and commission per month, country and operation type.

    Running totals are stored in their original currencies and reconverted on every update, so
    rounding errors do not accumulate across batches.
    """

    def __init__(self, warehouse: Warehouse, ledger: Ledger):
        self._checkpoint = warehouse.checkpoint("monthly_report")
        self._ledger = ledger
        keys_ddl = f"{MONTH_COL} date, id_country bigint, id_type_oper bigint"
        totals_ddl = f"{keys_ddl}, id_currency bigint, n_operations bigint, amount_aggregate {TOTAL}"
        report_ddl = (
            f"{keys_ddl}, n_operations bigint, "
            f"amount_rub {VALUE_TYPE}, amount_comiss_rub {VALUE_TYPE}, amount_no_comiss_rub {VALUE_TYPE}"
        )
        self._totals = get_incremental_totals_table(
            warehouse, "monthly_totals", totals_ddl, MONTH_COL, _MONTHLY_GROUP_KEYS
        )
        self._report = PeriodTable(warehouse, "monthly_report", report_ddl, MONTH_COL)

    def writer(self, operations_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of journal rows."""
        writer = operations_df.writeStream.foreachBatch(self.add_batch)
        return writer.option("checkpointLocation", self._checkpoint)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch and overwrite the report's affected months."""
        totals_df = aggregate_by_group(
            batch_df, self._ledger.users, _MONTHLY_GROUP_KEYS
        )
        changes_df = totals_df.select(
            *_MONTHLY_GROUP_KEYS, "n_operations", "amount_aggregate"
        )
        self._totals.merge("stream_batch", batch_id, changes_df)
        updated_df = self._totals.read(self._totals.last_touched())
        self._report.replace(build_totals_report(updated_df, self._ledger, MONTH_COL))

    def report(self) -> DataFrame:
        """Return the stored report."""
        return self._report.read()
