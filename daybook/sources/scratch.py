"""Scratch directories on the cluster's shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daybook.session import is_local
from daybook.sources.storage import get_fs_and_path


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a new folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = f"{_shared_root(spark).rstrip('/')}/daybook-{purpose}-{uuid4().hex}"
    fs, path = get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def move_if_exists(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target`` within a scratch directory, if ``source`` exists."""
    fs, path = get_fs_and_path(spark, source)
    if fs.exists(path) and not fs.rename(path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


class ScratchDir:
    """A scratch directory, deleted when its ``with`` block exits or earlier via ``remove``."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self.folder = create_scratch_dir(spark, purpose)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def keep(self, frame: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write a DataFrame to this directory as Parquet and read it back."""
        location = f"{self.folder}/rows-{uuid4().hex}"
        frame.write.parquet(location, partitionBy=partition_by)
        return frame.sparkSession.read.schema(frame.schema).parquet(location)

    def remove(self) -> None:
        """Delete the directory. DataFrames materialized in it can no longer be read."""
        fs, path = get_fs_and_path(self._spark, self.folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back.

    This truncates its lineage in a way that survives executor loss, and gives downstream queries
    column pruning and accurate size statistics.
    """
    return ScratchDir(frame.sparkSession, purpose).keep(frame)


@contextmanager
def briefly_staged(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running streams do not leak storage."""
    with ScratchDir(frame.sparkSession, purpose) as scratch_dir:
        yield scratch_dir.keep(frame)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()
