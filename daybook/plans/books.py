"""Batch posting to the stored ledger: outcomes, balances, the journal and the audit log."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from daybook.functions.days import DAY_COL, ONE_DAY, day_of, filter_date_range
from daybook.operators import posting
from daybook.operators.joins import get_broadcast_limit
from daybook.operators.reconciliation import recover_missing_operations
from daybook.sources import schemas
from daybook.sources.batches import BATCH
from daybook.sources.scratch import ScratchDir, briefly_staged
from daybook.sources.store import ACCOUNTS, AUDIT_LOG, JOURNAL, OUTCOMES, LedgerStore
from daybook.sources.warehouse import Warehouse

# Request count and id ranges, collected before a batch is posted.
_BATCH_STATS_EXPRS = (
    "count(*) AS n",
    "min(request_id) AS first_request",
    "max(request_id) AS last_request",
    "min(id_user) AS first_user",
    "max(id_user) AS last_user",
)


class BatchPoster:
    """Posts requests in batches. Each batch updates the ledger tables atomically.

    Outcomes and balances are always written. ``records`` controls whether the journal and the
    audit log are written too, and cannot be changed once a batch has been committed.

    ``users`` and ``types`` are optional for a loaded ledger. ``users`` supplies new accounts and
    each account's current country and currency. Once an account has a stored balance, only posting
    changes it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        users: DataFrame | None = None,
        types: DataFrame | None = None,
        records: Iterable[str] = (JOURNAL, AUDIT_LOG),
    ):
        self.warehouse = warehouse
        self._users = None if users is None else users.select(*schemas.USERS.columns)
        self._types = types
        self._records = sorted(records)
        self._store = LedgerStore(warehouse)
        self._batches = self._store.batches

    def open_with(
        self, journal: DataFrame | None = None, audit_log: DataFrame | None = None
    ) -> None:
        """Import all rows of an existing journal or audit log. No-op if already initialized."""
        if self._notes().get("opened"):
            return
        with self._store.change(seal=True, opened=True, records=self._records) as batch:
            tables = {} if journal is None else self._store.journalled(batch, journal)
            batch.write(
                **tables, **({} if audit_log is None else {AUDIT_LOG: audit_log})
            )
            batch.notes["id_offset"] = None

    def post(self, requests: DataFrame) -> None:
        """Post requests, skipping ids that were already processed. Request ids must be unique."""
        stats = requests.selectExpr(*_BATCH_STATS_EXPRS).first()
        if self._may_be_decided(stats):
            requests = self._undecided(requests, stats)
            stats = requests.selectExpr(*_BATCH_STATS_EXPRS).first()
        if stats.n:
            self._post_batch(requests, stats)

    def post_days(self, requests: DataFrame, until: date | None = None) -> None:
        """Post one batch per day after the last posted day, through ``until`` if given.

        Late-arriving requests for already posted days are processed first, in a separate batch.
        Existing outcomes for those days are not recomputed.
        """
        if last_posted := self.posted_through():
            self.post(
                filter_date_range(
                    requests, None, min(last_posted, until or last_posted)
                )
            )
        pending = filter_date_range(
            requests, last_posted and last_posted + ONE_DAY, until
        )
        if self._may_be_decided(
            stats := pending.selectExpr(*_BATCH_STATS_EXPRS).first()
        ):
            pending = self._undecided(pending, stats)
        with ScratchDir(self.warehouse.spark, "requests") as scratch:
            staged = scratch.keep(
                pending.withColumn(DAY_COL, day_of()).hint("rebalance", DAY_COL),
                DAY_COL,
            )
            daily_stats = sorted(
                staged.groupBy(DAY_COL).agg(*map(expr, _BATCH_STATS_EXPRS)).collect()
            )
            for stats in daily_stats:
                day_requests = staged.filter(col(DAY_COL) == stats[DAY_COL])
                self._post_batch(
                    day_requests,
                    stats,
                    len(daily_stats),
                    posted_through=str(stats[DAY_COL]),
                )

    def posted_through(self) -> date | None:
        """Return the last day committed by ``post_days``."""
        day = self._notes().get("posted_through")
        return day and date.fromisoformat(day)

    def restore_journal(self) -> DataFrame:
        """Backfill missing operations from the audit log; return the journal with ``restored``."""
        recovered = recover_missing_operations(
            self.journal(), self.audit_log(), self._last_operation()
        )
        with self._store.change(id_offset=None) as batch:
            batch.write(**self._store.journalled(batch, recovered, restored=True))
        return self._batches.read(JOURNAL).select(
            *schemas.OPERATIONS.columns, "restored"
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of every posted request."""
        return self._batches.read(OUTCOMES)

    def balances(self) -> DataFrame:
        """Return the accounts as of the latest batch."""
        return self._accounts(lambda df: df)

    def journal(self) -> DataFrame:
        """Return the journal, including ``dt_date``.

        A posting's id is its request id, offset past the ids of any imported or restored rows.
        """
        return self._store.journal()

    def journal_since(self, batch_no: int) -> tuple[int, DataFrame]:
        """Return the last committed batch number and the journal rows added after ``batch_no``."""
        last_batch = self._batches.last_number()
        new_rows = self._batches.read_numbered(JOURNAL).filter(col(BATCH) > batch_no)
        return last_batch, new_rows.filter(
            col("stored_in").between(batch_no + 1, last_batch)
        )

    def audit_log(self) -> DataFrame:
        """Return the audit log, including ``dt_date``. Postings may be logged in the same second."""
        return self._store.audit_log()

    def _post_batch(
        self, requests: DataFrame, stats: Row, n_batches: int = 1, **metadata: Any
    ) -> None:
        """Post one of a run's ``n_batches``, writing only changed accounts once a snapshot exists."""
        is_first_batch = not self._store.has_accounts()
        types = (
            self._batches.read(schemas.OPERATION_TYPES.name)
            if self._types is None
            else self._types
        )
        last_request = max(
            stats.last_request, self._notes().get("last_request", stats.last_request)
        )
        with (
            self._opening_accounts(requests, stats, n_batches) as accounts,
            self._store.change(
                records=self._records, last_request=last_request, **metadata
            ) as batch,
        ):
            processed = posting.post_requests(
                requests, accounts, types, n_requests=stats.n
            )
            batch.write(**{OUTCOMES: processed})
            outcomes = batch.read(OUTCOMES)
            if is_first_batch:
                tables = self._store.snapshot(
                    batch, posting.compute_closing_balances(accounts, outcomes)
                )
            else:
                tables = {
                    ACCOUNTS: posting.compute_closing_balances(
                        accounts, outcomes, only_moved=True
                    )
                }
            if JOURNAL in self._records:
                batch.notes["id_offset"] = offset = self._id_offset()
                tables |= self._store.journalled(
                    batch, posting.build_journal_entries(outcomes, offset)
                )
            if AUDIT_LOG in self._records:
                tables[AUDIT_LOG] = posting.build_audit_entries(outcomes)
            batch.write(**tables)

    def _opening_accounts(
        self, requests: DataFrame, stats: Row, n_batches: int
    ) -> AbstractContextManager[DataFrame]:
        """Stage the accounts in ``requests`` so the lookup runs once; use all for the first batch.

        A run's batches share the broadcast limit, so broadcast volume does not grow with its days.
        """
        if not self._store.has_accounts():
            return nullcontext(self.balances())
        can_broadcast = stats.n * n_batches <= get_broadcast_limit(requests)
        user_ids = (
            requests.select("id_user")
            .distinct()
            .hint("broadcast" if can_broadcast else "merge")
        )
        in_range = col("id_user").between(stats.first_user, stats.last_user)
        accounts = self._accounts(
            lambda df: df.filter(in_range).join(user_ids, "id_user", "left_semi")
        )
        return briefly_staged(accounts, "accounts")

    def _accounts(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if not self._store.has_accounts():
            if self._users is None:
                raise LookupError(
                    "The ledger has no accounts: load it, or give the users."
                )
            return filter_fn(self._users)
        if self._users is None:
            return self._store.accounts(filter_fn)
        stored = self._store.accounts(filter_fn).alias("booked")
        incoming = filter_fn(self._users).alias("given")
        return stored.join(incoming, "id_user", "full").selectExpr(
            "id_user",
            "coalesce(booked.user_balance, given.user_balance) AS user_balance",
            "coalesce(given.id_currency, booked.id_currency) AS id_currency",
            "coalesce(given.id_country, booked.id_country) AS id_country",
        )

    def _notes(self) -> dict[str, Any]:
        metadata = self._batches.notes()
        if metadata.get("records", self._records) != self._records:
            raise ValueError(
                f"Earlier batches kept {metadata['records']}, not {self._records}."
            )
        return metadata

    def _may_be_decided(self, stats: Row) -> bool:
        """Check for ids at or below the high-water mark. Higher ids need no outcomes lookup."""
        last_request = self._notes().get("last_request")
        return (
            stats.n > 0
            and last_request is not None
            and stats.first_request <= last_request
        )

    def _undecided(self, requests: DataFrame, stats: Row) -> DataFrame:
        in_range = col("request_id").between(stats.first_request, stats.last_request)
        processed = self.outcomes().filter(in_range)
        return requests.join(processed.hint("merge"), "request_id", "left_anti")

    def _id_offset(self) -> int:
        """Return the offset added to request ids, recomputing it after an import or restore."""
        offset = self._notes().get("id_offset", 0)
        return self._last_operation() if offset is None else offset

    def _last_operation(self) -> int:
        return self.journal().agg(F.max("id_operation")).first()[0] or 0
