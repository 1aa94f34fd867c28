"""Schemas and constraints for the ledger tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TIMESTAMP = TimestampType()
_STRING = StringType()
_AMOUNT = DecimalType(19, 2)


@dataclass(frozen=True)
class TableSpec:
    """A table's column types and nullability, plus its primary key, date and amount columns."""

    name: str
    columns: dict[str, DataType]
    optional: tuple[str, ...] = ()
    primary_key: str | None = None
    dated_by: str | None = None
    amount: str | None = None

    @property
    def schema(self) -> StructType:
        """The Spark schema. File sources ignore NOT NULL, so ``required`` is validated on load."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for CREATE TABLE."""
        return ", ".join(
            f"{name} {dtype.simpleString()}" for name, dtype in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [name for name in self.columns if name not in self.optional]

    def path(self, base_dir: str) -> str:
        """Return the table's Parquet path under ``base_dir``."""
        return f"{base_dir}/{self.name}.parquet"

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared names and types, leaving extra columns unchanged."""
        actual_types = {field.name: field.dataType for field in df.schema}
        casts = {
            name: col(name).cast(dtype)
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        }
        return df.withColumns(casts) if casts else df


OPERATIONS = TableSpec(
    "user_operations",
    {
        "id_operation": _ID,
        "dt": _TIMESTAMP,
        "id_user": _ID,
        "id_type_oper": _ID,
        "direction": ByteType(),
        "amount_oper": _AMOUNT,
    },
    primary_key="id_operation",
    dated_by="dt",
    amount="amount_oper",
)
USERS = TableSpec(
    "users",
    {"id_user": _ID, "user_balance": _AMOUNT, "id_currency": _ID, "id_country": _ID},
    optional=("user_balance",),
    primary_key="id_user",
    amount="user_balance",
)
CURRENCIES = TableSpec(
    "currencies",
    {"id_currency": _ID, "name_currency": _STRING, "base_rate": DecimalType(15, 5)},
    optional=("name_currency", "base_rate"),
    primary_key="id_currency",
)
COUNTRIES = TableSpec(
    "countries",
    {"id_country": _ID, "name_country": _STRING},
    optional=("name_country",),
    primary_key="id_country",
)
OPERATION_TYPES = TableSpec(
    "type_opers",
    {
        "id_type_oper": _ID,
        "name_oper": _STRING,
        "commission": DecimalType(5, 2),
        "direction": ByteType(),
    },
    optional=("name_oper", "commission"),
    primary_key="id_type_oper",
)
USER_LOG = TableSpec(
    "log_users",
    {"dt": _TIMESTAMP, "iduser": _ID, "idaction": _ID, "params": _STRING},
    optional=("params",),
    dated_by="dt",
)
OPERATION_AGGREGATES = TableSpec(
    "operations_aggregates",
    {
        "id_aggr_oper": _ID,
        "id_country": _ID,
        "dt_date": DateType(),
        "id_type_oper": _ID,
        "amount_aggregate": DecimalType(38, 2),
    },
    primary_key="id_aggr_oper",
    dated_by="dt_date",
    amount="amount_aggregate",
)
REQUESTS = TableSpec(
    "requests",
    {
        "request_id": _ID,
        "dt": _TIMESTAMP,
        "id_user": _ID,
        "id_type_oper": _ID,
        "amount_oper": _AMOUNT,
    },
    optional=("id_user", "id_type_oper", "amount_oper"),
    primary_key="request_id",
)
OUTCOMES = TableSpec(
    "outcomes",
    {
        **REQUESTS.columns,
        "direction": ByteType(),
        "balance_before": _AMOUNT,
        "balance_after": _AMOUNT,
        "exec_state": _STRING,
        "error": _STRING,
    },
    optional=(
        *REQUESTS.optional,
        "direction",
        "balance_before",
        "balance_after",
        "error",
    ),
    primary_key="request_id",
)
RATE_HISTORY = TableSpec(
    "currency_rates",
    {
        "id_rate": _ID,
        "id_currency": _ID,
        "valid_from": DateType(),
        "base_rate": DecimalType(15, 5),
    },
    optional=("base_rate",),
    primary_key="id_rate",
)
REPORT_PERIODS = TableSpec(
    "report_periods",
    {"period_id": _ID, "p_from": _TIMESTAMP, "p_to": _TIMESTAMP},
    optional=("p_from", "p_to"),
    primary_key="period_id",
)
USER_REPORT_CALLS = TableSpec(
    "user_report_calls",
    {"call_id": _ID, "id_user": _ID, "p_from": _TIMESTAMP, "p_to": _TIMESTAMP},
    optional=("id_user", "p_from", "p_to"),
    primary_key="call_id",
)

# The core ledger tables, as persisted by a load.
LEDGER_TABLES = (
    OPERATIONS,
    USERS,
    CURRENCIES,
    COUNTRIES,
    OPERATION_TYPES,
    USER_LOG,
    OPERATION_AGGREGATES,
)
