"""DataFrame access to the ledger tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daybook.session import prepare
from daybook.sources import schemas
from daybook.sources.schemas import TableSpec


class Ledger:
    """A set of ledger tables, each loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[TableSpec], DataFrame]
    ):
        self.spark = prepare(spark)
        self.table = load_table

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str) -> Ledger:
        """Create a ledger from ``<base_dir>/<table name>.parquet`` files or directories."""
        return cls(
            spark,
            lambda spec: spark.read.schema(spec.schema).parquet(spec.path(base_dir)),
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, **dfs: DataFrame) -> Ledger:
        """Create a ledger from DataFrames keyed by table name, e.g. from JDBC or a catalog."""
        return cls(spark, lambda spec: spec.conformed(dfs[spec.name]))

    def replacing(self, **dfs: DataFrame) -> Ledger:
        """Return a copy of this ledger with the given tables overridden by name."""
        return Ledger(
            self.spark,
            lambda spec: dfs[spec.name] if spec.name in dfs else self.table(spec),
        )

    @cached_property
    def operations(self) -> DataFrame:
        """The journal of executed postings."""
        return self.table(schemas.OPERATIONS)

    @cached_property
    def users(self) -> DataFrame:
        """The accounts, with balances that reflect the entire journal."""
        return self.table(schemas.USERS)

    @cached_property
    def currencies(self) -> DataFrame:
        """Current exchange rates, as units of each currency per unit of the base currency."""
        return self.table(schemas.CURRENCIES)

    @cached_property
    def rate_history(self) -> DataFrame:
        """Historical and future-dated exchange rates with their effective dates."""
        return self.table(schemas.RATE_HISTORY)

    @cached_property
    def countries(self) -> DataFrame:
        """Country names."""
        return self.table(schemas.COUNTRIES)

    @cached_property
    def types(self) -> DataFrame:
        """Operation types with their direction and commission."""
        return self.table(schemas.OPERATION_TYPES)

    @cached_property
    def log(self) -> DataFrame:
        """The audit log."""
        return self.table(schemas.USER_LOG)

    @cached_property
    def summary(self) -> DataFrame:
        """The daily summary as provided by the source, with mixed currencies."""
        return self.table(schemas.OPERATION_AGGREGATES)

    @cached_property
    def requests(self) -> DataFrame:
        """Pending posting requests."""
        return self.table(schemas.REQUESTS)

    @cached_property
    def report_periods(self) -> DataFrame:
        """Time ranges requested for the country reports."""
        return self.table(schemas.REPORT_PERIODS)

    @cached_property
    def user_report_calls(self) -> DataFrame:
        """Users and time ranges requested for the user report."""
        return self.table(schemas.USER_REPORT_CALLS)


def read_stream(
    spark: SparkSession,
    spec: TableSpec,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a streaming DataFrame."""
    reader = prepare(spark).readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
