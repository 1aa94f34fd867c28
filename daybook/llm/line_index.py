"""An incremental index of line hashes, stored as levels of sorted runs like an LSM tree.

Each run is a Parquet table bucketed and sorted by hash, and all runs share the same bucketing. A
new batch is checked against the runs with sort-merge anti joins, which never shuffle the runs, and
its unseen hashes become a level-0 run. When a level reaches ``fan_out`` runs, they are compacted
into one run at the next level, so both the run count and write amplification grow logarithmically
with the number of batches.

Each hash is stored in exactly one run. Its occurrences in later batches are counted in a much
smaller ``repeats`` table stored alongside the run for those batches.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, greatest, lit

from daybook.session import get_shuffle_partitions
from daybook.sources.scratch import briefly_staged, materialize
from daybook.sources.storage import ProgressCheckpoint, get_fs_and_path

FAN_OUT = 3

LINE_COUNTS_SCHEMA = "line_hash binary, n_docs long, last_doc long"


class Run(NamedTuple):
    """A sorted run's compaction level and the name used for both its table and its directory."""

    level: int
    name: str


class LineIndex:
    """Per-line document counts, persisted in ``folder`` for reuse across sessions.

    A batch or compaction takes effect only once it is checkpointed, so an interrupted job can be
    retried. Use the index as a context manager to drop its run tables from the catalog on exit.
    Runs written by this instance are deleted after compaction; those from earlier sessions are left
    in storage but no longer referenced.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = FAN_OUT):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2.")
        fs, path = get_fs_and_path(spark, folder)
        self._spark = spark
        self._folder = fs.makeQualified(path).toString()
        self._fan_out = fan_out
        self._progress = ProgressCheckpoint(spark, f"{self._folder}/progress")
        self._buckets = self._progress.read().get(
            "buckets", get_shuffle_partitions(spark)
        )
        self._written: set[Run] = set()

    def __enter__(self) -> LineIndex:
        return self

    def __exit__(self, *_: object) -> None:
        for run in self.runs:
            self._spark.sql(f"DROP TABLE IF EXISTS {run.name}")

    @property
    def runs(self) -> list[Run]:
        """The active runs, oldest first."""
        return [Run(*run) for run in self._progress.read().get("runs", [])]

    def hashes(self, run: Run) -> DataFrame:
        """Return a run's ``LINE_COUNTS_SCHEMA`` rows, with counts from each line's first batch."""
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {run.name} ({LINE_COUNTS_SCHEMA}) USING parquet"
            f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS"
            " LOCATION {location}",
            location=self._location(run, "hashes"),
        )
        return self._spark.table(run.name)

    def add(self, lines: DataFrame, batch_name: str) -> None:
        """Add a batch of ``line_hash`` and ``doc_id`` rows unless ``batch_name`` is already indexed.

        Each document must appear in only one batch.
        """
        batch_names = self._progress.read().get("batches", [])
        runs = self.runs
        if batch_name in batch_names:
            return
        line_counts = lines.groupBy("line_hash").agg(
            count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc")
        )
        with briefly_staged(line_counts, "line-batch") as batch:
            batch = batch.repartition(self._buckets, "line_hash")
            run = self._write(reduce(self._not_in, runs, batch), level=0)
            repeat_counts = self._not_in(batch, run) if runs else batch.limit(0)
            repeat_counts.write.parquet(self._location(run, "repeats"))
        self._progress.update(
            {
                "buckets": self._buckets,
                "batches": [*batch_names, batch_name],
                "runs": [*runs, run],
            }
        )
        self._compact()

    def common_lines(self, min_docs: int) -> DataFrame:
        """Return the lines that appear in at least ``min_docs`` documents across all batches.

        The result follows ``LINE_COUNTS_SCHEMA``.
        """
        if not self.runs:
            return self._spark.createDataFrame([], LINE_COUNTS_SCHEMA)
        repeat_counts = self._repeats(self.runs).toDF(
            "line_hash", "n_later", "last_later"
        )
        initial_counts = reduce(DataFrame.union, map(self.hashes, self.runs))
        total_counts = initial_counts.join(repeat_counts, "line_hash", "left").select(
            "line_hash",
            (col("n_docs") + coalesce("n_later", lit(0))).alias("n_docs"),
            greatest("last_doc", "last_later").alias("last_doc"),
        )
        return materialize(
            total_counts.filter(col("n_docs") >= min_docs), "common-lines"
        )

    def _compact(self) -> None:
        older_runs = self.runs[: -self._fan_out]
        latest_runs = self.runs[-self._fan_out :]
        if (
            len(latest_runs) < self._fan_out
            or latest_runs[0].level != latest_runs[-1].level
        ):
            return
        hashes = reduce(DataFrame.union, map(self.hashes, latest_runs))
        merged_run = self._write(
            hashes.repartition(self._buckets, "line_hash"), latest_runs[0].level + 1
        )
        self._repeats(latest_runs).write.parquet(self._location(merged_run, "repeats"))
        self._progress.update({"runs": [*older_runs, merged_run]})
        for run in latest_runs:
            self._spark.sql(f"DROP TABLE {run.name}")
            if run in self._written:
                fs, path = get_fs_and_path(self._spark, f"{self._folder}/{run.name}")
                fs.delete(path, True)
        self._compact()

    def _not_in(self, df: DataFrame, run: Run) -> DataFrame:
        return df.join(self.hashes(run).hint("merge"), "line_hash", "left_anti")

    def _repeats(self, runs: list[Run]) -> DataFrame:
        paths = (self._location(run, "repeats") for run in runs)
        counts_by_hash = (
            self._spark.read.schema(LINE_COUNTS_SCHEMA)
            .parquet(*paths)
            .groupBy("line_hash")
        )
        return counts_by_hash.agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")
        )

    def _write(self, df: DataFrame, level: int) -> Run:
        run = Run(level, f"line_run_{uuid4().hex}")
        writer = df.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(
            run.name, format="parquet", path=self._location(run, "hashes")
        )
        self._written.add(run)
        return run

    def _location(self, run: Run, subdir: str) -> str:
        return f"{self._folder}/{run.name}/{subdir}"
