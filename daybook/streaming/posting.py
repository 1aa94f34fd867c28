"""Posting requests and storing audit rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from daybook.plans.books import BatchPoster
from daybook.plans.log_lifecycle import PartitionedAuditLog
from daybook.session import cached


def post_continuously(requests: DataFrame, books: BatchPoster) -> DataStreamWriter:
    """Post each micro-batch to the books. A decision, once written, is never revised.

    The balances live in the books rather than in a state store. That keeps them in step with the
    journal and the log, and lets a busy account be posted in parallel slices. A batch that is
    delivered again after a stop is recognised by its request ids.
    """
    writer = requests.writeStream.foreachBatch(lambda batch, _: books.post(batch))
    return writer.option("checkpointLocation", books.warehouse.checkpoint("posting"))


def ingest_log(entries: DataFrame, log: PartitionedAuditLog) -> DataStreamWriter:
    """Add the entries whose key the stored log does not hold yet.

    Keys are looked up in the stored times that a batch touches. Unlike streaming deduplication,
    that needs neither ever-growing state nor a limit on how late a repeat may come.
    """

    def add_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            log.add_missing_keys(batch, in_bulk=False)

    writer = entries.writeStream.foreachBatch(add_batch)
    return writer.option("checkpointLocation", log.warehouse.checkpoint("log_ingest"))
