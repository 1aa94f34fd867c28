"""Replay stored tables through a streaming job, for backfills and test runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from daybook.session import run_concurrently, get_shuffle_partitions
from daybook.sources.ledger import read_stream
from daybook.sources.schemas import TableSpec
from daybook.sources.scratch import move_if_exists, create_scratch_dir

DELIVERIES = 3
MIN_FILE_ROWS = 20_000


class Feed:
    """Streams a table's rows, unchanged, in deliveries range-partitioned on column ``order``."""

    def __init__(
        self, spec: TableSpec, df: DataFrame, order: str, deliveries: int = DELIVERIES
    ):
        self.spark = df.sparkSession
        self.deliveries = deliveries
        self._rows = df.select(*spec.columns)
        self._position = col(order).cast("long")
        self._folder = create_scratch_dir(self.spark, "replay")
        self.stream = read_stream(self.spark, spec, f"{self._folder}/delivered-*")

    def divide(self) -> None:
        """Split the rows into roughly equal deliveries, staged outside the stream's input path."""
        fractions = [i / self.deliveries for i in range(self.deliveries)]
        quantiles = percentile_approx(self._position, fractions, 100)
        bounds, n_rows = self._rows.agg(quantiles, count("*")).first()
        if not n_rows:
            return
        delivery = sum(
            ((self._position >= bound).cast("int") for bound in bounds[1:]), lit(0)
        )
        # Few tasks write each range of a sorted table, so cap file size to keep reads parallel.
        n_files = self.deliveries * get_shuffle_partitions(self.spark)
        writer = self._rows.withColumn("delivery", delivery).write.partitionBy(
            "delivery"
        )
        writer = writer.option(
            "maxRecordsPerFile", max(n_rows // n_files, MIN_FILE_ROWS)
        )
        writer.parquet(f"{self._folder}/pending")

    def deliver(self, index: int) -> None:
        """Move the staged delivery ``index`` (zero-based) into the stream's input path."""
        pending_dir = f"{self._folder}/pending/delivery={index}"
        move_if_exists(self.spark, pending_dir, f"{self._folder}/delivered-{index}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(job: Callable[..., DataStreamWriter], *feeds: Feed) -> None:
    """Run ``job`` on the feeds' streams, resuming it from its checkpoint after each delivery.

    The query is stopped while files are moved, so it never reads a partial delivery, and
    deliveries are processed in order regardless of their file counts.
    """
    run_concurrently(feeds[0].spark, *(feed.divide for feed in feeds))
    writer = job(*(feed.stream for feed in feeds))
    for index in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(index)
        run_available_now(writer)
