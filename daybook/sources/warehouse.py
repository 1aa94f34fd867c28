"""A catalog database of partitioned Parquet tables.

Jobs modify stored data only through Spark's table commands: they overwrite and drop partitions,
and never delete paths directly. A warehouse expects one writer per table at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from daybook.session import prepare
from daybook.sources.scratch import create_scratch_dir
from daybook.sources.storage import ProgressCheckpoint, get_fs_and_path

Partition = Mapping[str, str]


class Warehouse:
    """The database at ``location``, created if it does not exist.

    The default name is derived from the location. A session without a persistent metastore
    re-registers the tables of earlier runs from their directories.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = prepare(spark)
        is_uri = bool(urlparse(location).scheme)
        self.location = (
            location.rstrip("/") if is_uri else str(Path(location).absolute())
        )
        self.name = (
            name or f"daybook_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse whose data is deleted on application exit."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL name of a table or view."""
        return f"`{self.name}`.`{name}`"

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, next to its tables so that they move together."""
        return f"{self.location}/checkpoints/{stream_name}"

    def progress(self, job_name: str) -> ProgressCheckpoint:
        """Return the progress checkpoint for a job."""
        return ProgressCheckpoint(self.spark, f"{self.location}/progress/{job_name}")

    def table(self, name: str, schema_ddl: str, partition_by: Sequence[str]) -> Table:
        """Open a table, creating it on first use. ``schema_ddl`` includes the partition columns."""
        table_dir = f"{self.location}/{name}"
        table = Table(self.spark, self.qualified(name), table_dir, tuple(partition_by))
        if not self.spark.catalog.tableExists(table.name):
            create_sql = (
                f"CREATE TABLE {table.name} ({schema_ddl}) USING parquet "
                "OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({', '.join(partition_by)})"
            )
            try:
                self.spark.sql(create_sql)
                return table
            except PySparkException as error:
                if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                    raise
            self.spark.sql(f"{create_sql} LOCATION {_quote_literal(table_dir)}")
        # A previous run may have failed between writing a partition and registering it.
        table.recover_partitions()
        return table


@dataclass(frozen=True)
class Table:
    """A partitioned table in a warehouse."""

    spark: SparkSession
    name: str
    folder: str
    partition_by: tuple[str, ...]

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Append is deliberately unsupported. An overwrite uses its own staging directory, whereas an
        append also commits any files that a killed job left in the table's staging directory.
        """
        df.select(self.read().columns).write.insertInto(self.name, overwrite=True)
        if df.sparkSession is not self.spark:
            # A micro-batch writes through its own session, leaving this session's file cache stale.
            self.spark.catalog.refreshTable(self.name)

    def recover_partitions(self) -> None:
        """Register existing partition directories in the catalog."""
        self.spark.catalog.recoverPartitions(self.name)

    def partitions(self) -> list[Partition]:
        """List the partitions in the catalog, with their values as strings. No data is read."""
        paths = [
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]
        specs = [
            [segment.split("=", 1) for segment in path.split("/")] for path in paths
        ]
        return [{column: unquote(value) for column, value in spec} for spec in specs]

    def folders_with_data(self, partitions: Iterable[Partition]) -> list[str]:
        """List the directories of the given partitions that contain data, registered or not."""
        non_empty_dirs = []
        for partition in partitions:
            segments = (f"{column}={partition[column]}" for column in self.partition_by)
            fs, path = get_fs_and_path(
                self.spark, part_dir := "/".join([self.folder, *segments])
            )
            if fs.exists(path) and fs.getContentSummary(path).getLength():
                non_empty_dirs.append(part_dir)
        return non_empty_dirs

    def add_partitions(self, partitions: Iterable[Partition]) -> None:
        """Create empty partitions, skipping any that already exist."""
        if clauses := " ".join(
            _format_partition_clause(partition) for partition in partitions
        ):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def overwrite_with_nothing(self, partition: Partition) -> None:
        """Truncate a partition. Needed because ``overwrite`` skips partitions with no new rows."""
        dtypes = self.read().drop(*self.partition_by).dtypes
        null_exprs = ", ".join(f"CAST(NULL AS {dtype})" for _, dtype in dtypes)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {_format_partition_clause(partition)} SELECT {null_exprs} LIMIT 0"
        )

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions from the table.

        Their files are deleted only if the table is managed. A table re-registered from its
        directory is external and keeps them, so callers must handle dropped partitions reappearing.
        """
        if clauses := ", ".join(
            _format_partition_clause(partition) for partition in partitions
        ):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")


def _format_partition_clause(partition: Partition) -> str:
    spec = ", ".join(
        f"{column} = {_quote_literal(value)}" for column, value in partition.items()
    )
    return f"PARTITION ({spec})"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
