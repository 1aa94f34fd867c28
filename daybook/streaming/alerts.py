"""Streaming alerts on the audit log and the journal.

Both jobs are append-only. A micro-batch reads only the stored time ranges that it affects, so
arbitrarily late rows are handled and a backlog adds no cost until it is ready to be checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit, window
from pyspark.sql.streaming import DataStreamWriter

from daybook.functions.days import (
    DAY_COL,
    DaySpan,
    filter_before,
    collect_day_spans,
    filter_time_range,
    utc,
    filter_by_spans,
)
from daybook.functions.money import AMOUNT_TYPE, TOTAL, total
from daybook.functions.payloads import DENIED, parse_entries_in_state
from daybook.operators.joins import salted_join
from daybook.operators.reconciliation import POSTING_KEY, logged_postings
from daybook.session import cached
from daybook.sources.batches import Batch, Batches, TableLayout
from daybook.sources.warehouse import Warehouse

_WINDOW_KEYS = ["iduser", "window_start"]
_WINDOW_DDL = f"iduser bigint, window_start timestamp, {DAY_COL} date"
_POSTING_DDL = (
    f"dt timestamp, id_user bigint, id_type_oper bigint, amount_oper {AMOUNT_TYPE}"
)


class DenialAlerts:
    """Alerts on users with at least ``min_denials`` denials in a sliding ten-minute window.

    Each micro-batch stores its partial counts per window. An alert is written once, by the batch
    in which its window first reaches the threshold.
    """

    WINDOW = "10 minutes"
    SLIDE = "5 minutes"

    def __init__(self, warehouse: Warehouse, min_denials: int = 3):
        self._checkpoint = warehouse.checkpoint("denial_alerts")
        self._min_denials = min_denials
        counts_ddl = f"{_WINDOW_DDL}, n_denials bigint, amount_denied {TOTAL}"
        layouts = {
            name: TableLayout(schema_ddl, "window_start", ["window_start"])
            for name, schema_ddl in (
                ("denial_counts", counts_ddl),
                ("denial_alerts", _WINDOW_DDL),
            )
        }
        self._batches = Batches(warehouse, "denial_alerts", layouts)

    def writer(self, log: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of audit log rows."""
        writer = log.writeStream.foreachBatch(self.add_batch)
        return writer.option("checkpointLocation", self._checkpoint)

    def add_batch(self, log: DataFrame, batch_id: int) -> None:
        """Idempotently count a micro-batch's denials and write any newly triggered alerts."""
        if self._batches.notes().get("stream_batch", -1) >= batch_id:
            return
        counts_df = (
            parse_entries_in_state(log, DENIED, "amount_oper")
            .withColumn("window_start", window("dt", self.WINDOW, self.SLIDE)["start"])
            .groupBy(_WINDOW_KEYS)
            .agg(
                count("*").alias("n_denials"),
                total("amount_oper").alias("amount_denied"),
            )
        )
        with cached(counts_df), self._batches.begin(stream_batch=batch_id) as batch:
            spans = collect_day_spans(counts_df, "window_start")
            prior_df = filter_by_spans(
                self._batches.read("denial_counts"), spans, "window_start"
            )
            combined_df = counts_df.selectExpr(
                *_WINDOW_KEYS, "n_denials", "0L AS n_earlier"
            ).union(prior_df.select(*_WINDOW_KEYS, "n_denials", "n_denials"))
            threshold = self._min_denials
            is_new_alert = (F.sum("n_denials") >= threshold) & (
                F.sum("n_earlier") < threshold
            )
            alerts_df = (
                combined_df.groupBy(_WINDOW_KEYS)
                .agg(is_new_alert.alias("reached"))
                .filter("reached")
            )
            batch.write(denial_counts=counts_df, denial_alerts=alerts_df)
        self._batches.merge_if_due()

    def alerts(self) -> DataFrame:
        """Return one row per alert, with its window's current denial count and amount."""
        counts_df, alerts_df = map(
            self._batches.read, ("denial_counts", "denial_alerts")
        )
        return (
            counts_df.join(alerts_df, [DAY_COL, *_WINDOW_KEYS], "left_semi")
            .groupBy(_WINDOW_KEYS)
            .agg(
                F.sum("n_denials").alias("n_denials"),
                total("amount_denied").alias("amount_denied"),
            )
        )


class UnloggedOperations:
    """Reconciles the journal with the audit log and alerts on operations with no audit entry.

    An operation is checked once it falls behind the watermark: the latest time of any log row,
    minus ``grace``. Until then it is buffered in a table. Operations may arrive in any order, but
    the log may be out of order by at most ``grace``. Unlike Spark's watermarked stream-stream
    join, this can flush the remaining rows with ``finish``.
    """

    def __init__(self, warehouse: Warehouse, grace: timedelta = timedelta(0)):
        self._checkpoint = warehouse.checkpoint("unlogged_operations")
        self._grace = grace
        operation_ddl = f"id_operation bigint, {_POSTING_DDL}"
        layouts = {
            "logged_postings": TableLayout(
                f"{_POSTING_DDL}, {DAY_COL} date", "dt", ["dt"]
            ),
            "waiting_operations": TableLayout(
                f"{operation_ddl}, {DAY_COL} date", "dt", ["dt"]
            ),
            "unlogged_operations": TableLayout(operation_ddl, order=["dt"]),
        }
        self._batches = Batches(warehouse, "unlogged", layouts)

    def writer(self, operations_df: DataFrame, log: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of journal rows and a stream of audit log rows."""
        # Audit rows have a null operation id. All carry a timestamp; executed ones also a posting.
        events_df = operations_df.select("id_operation", *POSTING_KEY).unionByName(
            logged_postings(log, keep_others=True), allowMissingColumns=True
        )
        writer = events_df.writeStream.foreachBatch(self.add_batch)
        return writer.option("checkpointLocation", self._checkpoint)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently store a micro-batch and reconcile the operations behind the watermark."""
        metadata = self._batches.notes()
        if metadata.get("stream_batch", -1) >= batch_id:
            return
        log_df = batch_df.filter(isnull("id_operation"))
        operations_df = batch_df.filter(isnotnull("id_operation"))
        with cached(batch_df), self._batches.begin(stream_batch=batch_id) as batch:
            candidates = [span.last - self._grace for span in collect_day_spans(log_df)]
            candidates += (
                [utc(metadata["judged_before"])] if "judged_before" in metadata else []
            )
            watermark = max(candidates, default=None)
            batch.write(
                logged_postings=log_df.filter(
                    isnotnull("id_user") & isnotnull("amount_oper")
                ),
                waiting_operations=filter_time_range(operations_df, watermark, None),
            )
            if watermark:
                buffered_df = filter_before(self._waiting(), watermark).drop(DAY_COL)
                ready_df = buffered_df.unionByName(
                    filter_before(operations_df, watermark)
                )
                self._judge(batch, ready_df, collect_day_spans(ready_df))
                batch.notes["judged_before"] = watermark.isoformat()
        self._batches.merge_if_due()

    def finish(self) -> None:
        """Reconcile all remaining buffered operations. Call this after both streams have ended."""
        buffered_df = self._waiting().drop(DAY_COL)
        if spans := collect_day_spans(buffered_df):
            watermark = max(span.last for span in spans) + timedelta.resolution
            with self._batches.begin(judged_before=watermark.isoformat()) as batch:
                self._judge(batch, buffered_df, spans)

    def alerts(self) -> DataFrame:
        """Return the unlogged operations detected so far."""
        return self._batches.read("unlogged_operations")

    def _waiting(self) -> DataFrame:
        watermark = self._batches.notes().get("judged_before")
        return filter_time_range(
            self._batches.read("waiting_operations"), watermark, None
        )

    def _judge(
        self, batch: Batch, ready_df: DataFrame, spans: Sequence[DaySpan]
    ) -> None:
        logged_df = self._batches.read("logged_postings").union(
            batch.read("logged_postings")
        )
        logged_df = filter_by_spans(logged_df, spans).select(POSTING_KEY).distinct()
        # Avoid an anti join: Spark would repeat it, and the log scan, for each branch of a union.
        flagged_df = logged_df.withColumn("is_logged", lit(True))
        joined_df = salted_join(
            ready_df, flagged_df, POSTING_KEY, "left", [span.n_rows for span in spans]
        )
        batch.write(unlogged_operations=joined_df.filter(isnull("is_logged")))
