"""Persistent ledger tables shared by the load, posting and audit log jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from daybook.functions.days import DAY_COL
from daybook.sources import schemas
from daybook.sources.batches import BATCH, Batch, Batches, TableLayout
from daybook.sources.warehouse import Warehouse

ACCOUNTS = "accounts"
JOURNAL = "journal"
AUDIT_LOG = "audit_log"
OUTCOMES = "outcomes"

# Each journal row records the batch that first wrote it and whether it was restored from the log.
_JOURNAL_DDL = (
    f"{schemas.OPERATIONS.ddl}, stored_in int, restored boolean, {DAY_COL} date"
)

_LAYOUTS = {
    ACCOUNTS: TableLayout(schemas.USERS.ddl),
    JOURNAL: TableLayout(_JOURNAL_DDL, "dt", ("id_user", "dt")),
    AUDIT_LOG: TableLayout(
        f"{schemas.USER_LOG.ddl}, {DAY_COL} date", "dt", ("iduser", "dt")
    ),
    OUTCOMES: TableLayout(schemas.OUTCOMES.ddl, order=("request_id",)),
    schemas.OPERATION_AGGREGATES.name: TableLayout(
        schemas.OPERATION_AGGREGATES.ddl, DAY_COL
    ),
    schemas.CURRENCIES.name: TableLayout(schemas.CURRENCIES.ddl),
    schemas.COUNTRIES.name: TableLayout(schemas.COUNTRIES.ddl),
    schemas.OPERATION_TYPES.name: TableLayout(schemas.OPERATION_TYPES.ddl),
}

# Above this count, small batches are compacted before a large batch seals them.
_MAX_SEALED_SMALL_FILES = 8


class LedgerStore:
    """Reads the ledger tables and updates them in batches.

    Accounts are stored as a full snapshot plus a delta of changed accounts for each later batch.
    A new snapshot is written only when small batches are compacted.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.batches = Batches(warehouse, "ledger", _LAYOUTS)
        # Stored separately from the batches so log rotation can run concurrently with a stream.
        self.rotations = warehouse.progress("rotation")

    @contextmanager
    def change(self, seal: bool = False, **options: Any) -> Iterator[Batch]:
        """Wrap ``Batches.begin`` with the compaction and view refresh every writer needs."""
        if seal and self.batches.n_small() > _MAX_SEALED_SMALL_FILES:
            self._merge()
        with self.batches.begin(seal, **options) as batch:
            yield batch
        if self.batches.merge_is_due():
            self._merge()
        self.refresh_log_view()

    def snapshot(self, batch: Batch, accounts_df: DataFrame) -> dict[str, DataFrame]:
        """Mark ``batch`` as a full accounts snapshot and return the ``Batch.write`` kwargs."""
        batch.notes["snapshot"] = batch.number
        return {ACCOUNTS: accounts_df}

    def journalled(
        self, batch: Batch, df: DataFrame, restored: bool = False
    ) -> dict[str, DataFrame]:
        """Add provenance columns to new journal rows and return the ``Batch.write`` kwargs."""
        provenance_cols = {"stored_in": lit(batch.number), "restored": lit(restored)}
        return {JOURNAL: df.withColumns(provenance_cols)}

    def has_accounts(self) -> bool:
        """Return whether an accounts snapshot has been stored."""
        return "snapshot" in self.batches.notes()

    def accounts(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current accounts. ``prefilter`` filters by ``id_user`` before the shuffle."""
        snapshot_batch = self.batches.notes()["snapshot"]
        versions_df = prefilter(
            self.batches.read_numbered(ACCOUNTS).filter(col(BATCH) >= snapshot_batch)
        )
        if snapshot_batch == self.batches.last_number():
            return versions_df.drop(BATCH)
        value_cols = [name for name in schemas.USERS.columns if name != "id_user"]
        return versions_df.groupBy("id_user").agg(
            *(max_by(name, BATCH).alias(name) for name in value_cols)
        )

    def journal(self) -> DataFrame:
        """Return the journal, including ``dt_date``."""
        return self.batches.read(JOURNAL).select(*schemas.OPERATIONS.columns, DAY_COL)

    def audit_log(self) -> DataFrame:
        """Return the audit log rows within the retention period, including ``dt_date``."""
        return self.batches.read(AUDIT_LOG).filter(self._unexpired())

    def first_kept_day(self) -> date | None:
        """Return the audit log's first retained day, or None if it has never been rotated."""
        cutoff = self.rotations.read().get("first_kept_day")
        return cutoff and date.fromisoformat(cutoff)

    def refresh_log_view(self) -> None:
        """Refresh the ``log_users`` SQL view if the audit log has been published."""
        if self.batches.notes().get("published"):
            view_name = self.warehouse.qualified(schemas.USER_LOG.name)
            self.batches.define_view(view_name, AUDIT_LOG, self._unexpired())

    def _merge(self) -> None:
        with self.batches.merging(JOURNAL, AUDIT_LOG, OUTCOMES) as compacted:
            if self.has_accounts():
                compacted.write(**self.snapshot(compacted, self.accounts()))
        table = self.batches.table(ACCOUNTS)
        superseded = (
            part for part in table.partitions() if int(part[BATCH]) < compacted.number
        )
        table.drop_partitions(superseded)

    def _unexpired(self) -> str:
        cutoff = self.first_kept_day()
        return f"{DAY_COL} >= DATE '{cutoff}'" if cutoff else "true"
