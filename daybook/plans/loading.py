"""Loading a source ledger into the warehouse and reading it back."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from daybook.functions.days import DAY_COL, partition_name
from daybook.functions.money import TOTAL, total
from daybook.plans.consolidation import DailySummary
from daybook.session import run_concurrently
from daybook.sources import schemas
from daybook.sources.ledger import Ledger
from daybook.sources.schemas import LEDGER_TABLES, TableSpec
from daybook.sources.store import AUDIT_LOG, LedgerStore
from daybook.sources.warehouse import Warehouse

# Tables that are loaded as is and never modified by any job.
_PASSTHROUGH_TABLES = (
    schemas.CURRENCIES,
    schemas.COUNTRIES,
    schemas.OPERATION_TYPES,
    schemas.OPERATION_AGGREGATES,
)


class NotLoadedError(LookupError):
    """A job requires a ledger, but none has been loaded into the warehouse."""


class LedgerInUseError(RuntimeError):
    """A load would overwrite changes that other jobs have made to the stored ledger."""


class ConstraintError(ValueError):
    """A source table has a missing column, nulls in a required column or duplicate primary keys."""


def check_constraints(spec: TableSpec, df: DataFrame) -> list[str]:
    """Validate ``df`` in a single pass and return a message for each violated constraint."""
    checks = {
        f"null {column}": f"count_if({column} IS NULL)" for column in spec.required
    }
    if key := spec.primary_key:
        checks[f"a repeated {key}"] = f"count({key}) - count(DISTINCT {key})"
    elif spec.required:
        # Only rows with nulls matter here, and predicate pushdown skips row groups that have none.
        df = df.filter(" OR ".join(f"{column} IS NULL" for column in spec.required))
    counts = df.selectExpr(*checks.values()).first()
    return [
        f"{spec.name} has {n} rows with {violation}"
        for violation, n in zip(checks, counts)
        if n
    ]


class StoredLedger:
    """A warehouse's ledger tables, also updated by ``BatchPoster`` and ``PartitionedAuditLog``."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._store = LedgerStore(warehouse)
        self._summary = DailySummary(warehouse)

    def load_folder(self, folder: str) -> None:
        """Check a folder of Parquet tables for missing columns, then ``load`` it.

        Reading with the declared schema would silently fill a missing column with nulls.
        """

        def check_missing_columns(spec: TableSpec) -> list[str]:
            actual_cols = {
                name.lower()
                for name in self._spark.read.parquet(spec.path(folder)).columns
            }
            return [
                f"{spec.name} has no {name}"
                for name in spec.columns
                if name not in actual_cols
            ]

        self._refuse_breaches(check_missing_columns)
        self.load(Ledger.from_folder(self._spark, folder))

    def load(self, source: Ledger) -> None:
        """Validate the source and write all of its rows. Nothing is written if validation fails.

        Overwrites an earlier load, but fails if another job has modified the ledger.
        """
        batches = self._store.batches
        is_modified = batches.last_number() != batches.notes().get("loaded_in", 0)
        if is_modified or self._summary.is_opened():
            raise LedgerInUseError("The ledger is in use. Load into a new warehouse.")
        source_tables = {spec.name: source.table(spec) for spec in LEDGER_TABLES}
        self._refuse_breaches(
            lambda spec: check_constraints(spec, source_tables[spec.name])
        )
        with self._store.change(replace_after=0, opened=True, published=True) as batch:
            batch.notes.update(loaded_in=batch.number, id_offset=None)
            batch.write(
                **self._store.snapshot(batch, source.users),
                **self._store.journalled(batch, source.operations),
                **{AUDIT_LOG: source.log},
                **{spec.name: source_tables[spec.name] for spec in _PASSTHROUGH_TABLES},
            )

    def ledger(self) -> Ledger:
        """Return the ledger with all postings so far. Time range filters prune date partitions."""
        if "loaded_in" not in self._store.batches.notes():
            raise NotLoadedError("No ledger has been loaded into this warehouse.")
        self._store.refresh_log_view()
        readers = {
            schemas.USERS.name: self._store.accounts,
            schemas.OPERATIONS.name: self._store.journal,
            schemas.USER_LOG.name: self._store.audit_log,
            **{
                spec.name: partial(self._store.batches.read, spec.name)
                for spec in _PASSTHROUGH_TABLES
            },
        }
        return Ledger(self._spark, lambda spec: readers[spec.name]())

    def summary(self) -> DailySummary:
        """Return the daily summary that consolidation maintains, seeded from the source summary."""
        self._summary.open_with(self.ledger().summary)
        return self._summary

    def current_summary(self) -> DataFrame:
        """Read the current daily summary without writing anything."""
        return (
            self._summary.table.read()
            if self._summary.is_opened()
            else self.ledger().summary
        )

    def control_totals(self) -> DataFrame:
        """Return the row count and total amount of each stored partition."""
        ledger = self.ledger()
        totals = [
            _compute_control_totals(spec, ledger.table(spec)) for spec in LEDGER_TABLES
        ]
        return reduce(DataFrame.union, totals)

    def _refuse_breaches(self, check: Callable[[TableSpec], list[str]]) -> None:
        results = run_concurrently(
            self._spark, *(partial(check, spec) for spec in LEDGER_TABLES)
        )
        if violations := [violation for result in results for violation in result]:
            raise ConstraintError("; ".join(violations))


def _compute_control_totals(spec: TableSpec, df: DataFrame) -> DataFrame:
    partition = (
        partition_name() if spec.dated_by else lit("all").alias("partition_name")
    )
    amount = total(spec.amount) if spec.amount else lit(None).cast(TOTAL)
    return (
        df.groupBy([DAY_COL] if spec.dated_by else [])
        .agg(count("*").alias("n_rows"), amount.alias("amount_total"))
        .filter("n_rows > 0")
        .select(lit(spec.name).alias("table_name"), partition, "n_rows", "amount_total")
    )
