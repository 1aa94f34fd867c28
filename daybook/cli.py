"""Run ledger jobs from the command line.

Jobs read their tables from --input, or from the ledger stored in the warehouse if it is omitted.
Results are printed, or written as Parquet to a new --output directory. Naive timestamps are UTC.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from daybook.functions.days import DAY_COL, utc
from daybook.models import forecast, propensity, segments
from daybook.operators import audit_log, controls, posting, reports, revaluation
from daybook.plans.books import BatchPoster
from daybook.plans.consolidation import DailySummary, IncrementalSummary, repair_summary
from daybook.plans.loading import (
    ConstraintError,
    LedgerInUseError,
    NotLoadedError,
    StoredLedger,
)
from daybook.plans.log_lifecycle import (
    PartitionedAuditLog,
    IncompleteCopyError,
    RetentionError,
)
from daybook.queries import catalogue
from daybook.sources import schemas
from daybook.sources.ledger import Ledger, read_stream
from daybook.sources.replay import run_available_now
from daybook.sources.warehouse import Warehouse
from daybook.streaming.alerts import DenialAlerts, UnloggedOperations
from daybook.streaming.posting import ingest_log, post_continuously
from daybook.streaming.totals import ContinuousConsolidation, LiveMonthlyReport


class UsageError(ValueError):
    """Raised when an option required by the job is missing."""


# Errors reported as a message instead of a traceback.
_HANDLED_ERRORS = (
    UsageError,
    ConstraintError,
    NotLoadedError,
    LedgerInUseError,
    IncompleteCopyError,
    RetentionError,
)


class JobContext:
    """Options for a job run, with its lazily initialized Spark session and tables."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.builder.appName(
            f"daybook {self.options.command}"
        ).getOrCreate()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.required("warehouse"), self.options.database)

    @cached_property
    def ledger(self) -> Ledger:
        if self.options.warehouse and not self.options.input:
            return StoredLedger(self.warehouse).ledger()
        return Ledger.from_folder(self.spark, self.required("input"))

    @cached_property
    def books(self) -> BatchPoster:
        users_df = self.ledger.users if self.options.input else None
        return BatchPoster(self.warehouse, users_df, self.ledger.types)

    def required(self, option: str) -> str:
        """Return the value of a required option, raising ``UsageError`` if it is missing."""
        if not (value := getattr(self.options, option)):
            raise UsageError(f"{self.options.command} needs --{option}")
        return value

    def requests(self) -> DataFrame:
        """Read the posting requests, which are not included in the stored ledger."""
        if self.options.requests:
            return self.spark.read.schema(schemas.REQUESTS.schema).parquet(
                self.options.requests
            )
        return Ledger.from_folder(self.spark, self.required("input")).requests

    def with_rates(self) -> Ledger:
        """Return the ledger with the exchange rate history, which the stored ledger lacks."""
        spec = schemas.RATE_HISTORY
        path = self.options.rates or spec.path(self.required("input"))
        rates_df = self.spark.read.schema(spec.schema).parquet(path)
        return self.ledger.replacing(currency_rates=rates_df)

    def summary(self) -> DailySummary:
        """Return the stored summary, seeded from the input summary unless --by-currency is set."""
        summary = DailySummary(self.warehouse, self.options.by_currency)
        if not self.options.by_currency:
            summary.open_with(self.ledger.summary)
        return summary

    def stream(self, spec: schemas.TableSpec, source_dir: str) -> DataFrame:
        """Return a streaming DataFrame over the files arriving in ``source_dir``."""
        return read_stream(self.spark, spec, source_dir, self.options.files_per_batch)

    def start(self, writer: DataStreamWriter) -> None:
        """Run the stream indefinitely if --every is set; otherwise process available data and stop."""
        if self.options.every:
            writer.trigger(processingTime=self.options.every).start().awaitTermination()
        else:
            run_available_now(writer)


Job = Callable[[JobContext], DataFrame | None]
Option = tuple[str, dict[str, Any]]

_JOBS: dict[str, tuple[Job, Sequence[Option]]] = {}


def _register_job(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = (job, options)
        return job

    return register


def _option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"help": help_text, **kwargs}


_COMMON_OPTIONS = (
    _option("--input", "folder with one <table>.parquet per input table"),
    _option("--warehouse", "location of the tables that jobs maintain"),
    _option("--database", "name of the warehouse in the catalog"),
    _option("--output", "new folder to write the result to, instead of showing it"),
    _option("--show", "number of result rows to show", type=int, default=20),
)
_RANGE_OPTIONS = (
    _option(
        "--from", "first instant of the range", dest="start", type=utc, required=True
    ),
    _option("--to", "last instant of the range", dest="end", type=utc, required=True),
)
_STREAM_OPTIONS = (
    _option(
        "--inbox", "folder in which the stream's Parquet files arrive", required=True
    ),
    _option("--every", "keep running with this trigger interval, such as '1 minute'"),
    _option("--files-per-batch", "most files to take in one micro-batch", type=int),
)
_AS_OF = _option(
    "--as-of",
    "day of the run (today)",
    type=date.fromisoformat,
    default=datetime.now(UTC).date(),
)
_BY_CURRENCY = _option("--by-currency", "keep currencies apart", action="store_true")
_MODEL = _option("--model", "new folder to save the model in", required=True)
_REQUESTS = _option(
    "--requests", "Parquet location of the requests, if not in the input folder"
)
_RATES = _option(
    "--rates", "Parquet location of the rate history, if not in the input folder"
)


@_register_job("load")
def _load(run: JobContext) -> DataFrame:
    """Validate the input tables and load them into the warehouse."""
    stored_ledger = StoredLedger(run.warehouse)
    stored_ledger.load_folder(run.required("input"))
    return stored_ledger.control_totals()


@_register_job("open-books")
def _init_ledger(run: JobContext) -> None:
    """Initialize the ledger from only the input journal and audit log, instead of a full load."""
    run.books.open_with(journal=run.ledger.operations, audit_log=run.ledger.log)


@_register_job("post", _REQUESTS)
def _post(run: JobContext) -> DataFrame:
    """Post pending requests."""
    run.books.post(run.requests())
    return run.books.outcomes().select(*posting.DECISION)


@_register_job(
    "post-days",
    _REQUESTS,
    _option("--until", "last day to post", type=date.fromisoformat),
)
def _post_days(run: JobContext) -> DataFrame:
    """Post late-arriving requests, then each day after the last completed day."""
    run.books.post_days(run.requests(), run.options.until)
    return posting.control_totals(run.books.outcomes())


@_register_job("restore-journal")
def _restore_journal(run: JobContext) -> DataFrame:
    """Restore operations missing from the stored journal using the stored audit log."""
    return BatchPoster(run.warehouse).restore_journal().filter("restored")


@_register_job("totals")
def _totals(run: JobContext) -> DataFrame:
    """Compute control totals for the stored ledger."""
    stored_ledger = StoredLedger(run.warehouse)
    return controls.compute_ledger_totals(
        stored_ledger.ledger(), stored_ledger.current_summary()
    )


@_register_job(
    "consolidate-day",
    _option("--day", "day to recompute", type=date.fromisoformat, required=True),
    _BY_CURRENCY,
)
def _consolidate_day(run: JobContext) -> DataFrame:
    """Recompute one day of the stored summary."""
    summary = run.summary()
    summary.consolidate_day(run.ledger.operations, run.ledger.users, run.options.day)
    return summary.table.read()


@_register_job(
    "consolidate",
    _AS_OF,
    _option("--since", "first day to catch up on (yesterday)", type=date.fromisoformat),
    _BY_CURRENCY,
)
def _consolidate(run: JobContext) -> DataFrame:
    """Run the nightly consolidation."""
    summary = run.summary()
    ledger = run.ledger
    options = run.options
    summary.consolidate_closed_days(
        ledger.operations, ledger.users, options.as_of, options.since
    )
    return summary.table.read()


@_register_job(
    "merge", _option("--from-books", "follow the stored journal", action="store_true")
)
def _merge(run: JobContext) -> DataFrame:
    """Merge new journal rows into the incremental summary and report its totals."""
    summary = IncrementalSummary(run.warehouse)
    if run.options.from_books or not run.options.input:
        summary.follow(run.books)
    else:
        summary.merge_new(run.ledger.operations, run.ledger.users)
    return reports.build_totals_report(summary.table.read(), run.ledger)


@_register_job("repair-summary")
def _repair_summary(run: JobContext) -> DataFrame:
    """Store the input summary after removing duplicate rows caused by reruns."""
    return repair_summary(run.warehouse, run.ledger.summary)


@_register_job("period-report", *_RANGE_OPTIONS)
def _period_report(run: JobContext) -> DataFrame:
    """Report journal totals by country and operation type for a time range."""
    return reports.build_period_report(run.ledger, run.options.start, run.options.end)


@_register_job("segmented-report", *_RANGE_OPTIONS)
def _segmented_report(run: JobContext) -> DataFrame:
    """Report the boundary days and the summarized days of a time range separately."""
    summary_df = run.ledger.summary
    if (
        run.options.warehouse
        and (summary_table := DailySummary(run.warehouse).table).periods()
    ):
        summary_df = summary_table.read()
    return reports.build_segmented_report(
        run.ledger, summary_df, run.options.start, run.options.end
    )


@_register_job("reconciled-report", *_RANGE_OPTIONS)
def _reconciled_report(run: JobContext) -> DataFrame:
    """Build the period report, using the stored per-currency summary where available."""
    summary_table = DailySummary(run.warehouse, by_currency=True).table
    options = run.options
    return reports.build_reconciled_report(
        run.ledger,
        summary_table.read(),
        summary_table.periods(),
        options.start,
        options.end,
    )


@_register_job(
    "user-report",
    _option("--user", "id of the user", type=int, required=True),
    *_RANGE_OPTIONS,
)
def _user_report(run: JobContext) -> DataFrame:
    """Report one user's totals by operation type for a time range."""
    return reports.build_user_report(
        run.ledger, run.options.user, run.options.start, run.options.end
    )


@_register_job("historical-report", *_RANGE_OPTIONS, _RATES)
def _historical_report(run: JobContext) -> DataFrame:
    """Report totals for a time range using the exchange rate on each operation's date."""
    return revaluation.build_historical_rate_report(
        run.with_rates(), run.options.start, run.options.end
    )


@_register_job("revalue", *_RANGE_OPTIONS, _RATES)
def _revalue(run: JobContext) -> DataFrame:
    """Revalue every account for each month that overlaps a time range."""
    start_date = run.options.start.date()
    end_date = run.options.end.date()
    return revaluation.compute_monthly_revaluation(
        run.with_rates(), start_date, end_date
    )


@_register_job(
    "store-log",
    _option("--delivery", "name that keeps a rerun from doubling it", required=True),
)
def _store_log(run: JobContext) -> DataFrame:
    """Append all input audit log rows, including duplicates, to the stored log."""
    log = PartitionedAuditLog(run.warehouse)
    log.append(
        Ledger.from_folder(run.spark, run.required("input")).log, run.options.delivery
    )
    return log.read().groupBy(DAY_COL).count()


@_register_job("migrate-log")
def _migrate_log(run: JobContext) -> DataFrame:
    """Copy audit rows whose keys are missing from the stored log, then validate and publish it."""
    return PartitionedAuditLog(run.warehouse).migrate(run.ledger.log)


@_register_job("cut-over")
def _cut_over(run: JobContext) -> DataFrame:
    """Reconcile the stored log with its source, backfill if needed, and publish it."""
    return PartitionedAuditLog(run.warehouse).cut_over(run.ledger.log)


@_register_job("log-partitions")
def _list_log_partitions(run: JobContext) -> DataFrame:
    """List the partitions of the stored audit log with their row counts."""
    return PartitionedAuditLog(run.warehouse).partitions().orderBy("partition_name")


@_register_job(
    "read-partition", _option("name", "name of the partition, such as p20240131")
)
def _read_partition(run: JobContext) -> DataFrame:
    """Read one daily partition of the stored log."""
    return PartitionedAuditLog(run.warehouse).read_partition(run.options.name)


@_register_job(
    "rotate-log",
    _AS_OF,
    _option(
        "--keep-days",
        "days to keep before that",
        type=int,
        default=audit_log.RETENTION_DAYS,
    ),
    _option("--plan", "only show what a rotation would do", action="store_true"),
)
def _rotate_log(run: JobContext) -> DataFrame | None:
    """Drop expired daily partitions from the stored log."""
    options = run.options
    log = PartitionedAuditLog(run.warehouse)
    if options.plan:
        return audit_log.plan_rotation(log.calendar(), options.as_of, options.keep_days)
    for day in log.rotate(options.as_of, options.keep_days):
        print(f"expired {day}")
    return None


@_register_job("stream-posting", *_STREAM_OPTIONS)
def _stream_posting(run: JobContext) -> DataFrame:
    """Post requests as they arrive."""
    run.start(
        post_continuously(run.stream(schemas.REQUESTS, run.options.inbox), run.books)
    )
    return run.books.outcomes().select(*posting.DECISION)


@_register_job("stream-consolidation", *_STREAM_OPTIONS)
def _stream_consolidation(run: JobContext) -> DataFrame:
    """Publish each day's summary as journal rows arrive."""
    job = ContinuousConsolidation(run.warehouse, run.ledger.users)
    run.start(job.writer(run.stream(schemas.OPERATIONS, run.options.inbox)))
    return job.summary()


@_register_job("stream-report", *_STREAM_OPTIONS)
def _stream_report(run: JobContext) -> DataFrame:
    """Update the month-to-date report as journal rows arrive."""
    job = LiveMonthlyReport(run.warehouse, run.ledger)
    run.start(job.writer(run.stream(schemas.OPERATIONS, run.options.inbox)))
    return job.report()


@_register_job("stream-log", *_STREAM_OPTIONS)
def _stream_log(run: JobContext) -> DataFrame:
    """Append audit rows with new keys to the stored log as they arrive."""
    log = PartitionedAuditLog(run.warehouse)
    run.start(ingest_log(run.stream(schemas.USER_LOG, run.options.inbox), log))
    return log.read()


@_register_job("stream-denials", *_STREAM_OPTIONS)
def _stream_denials(run: JobContext) -> DataFrame:
    """Alert on repeated denials as audit rows arrive."""
    job = DenialAlerts(run.warehouse)
    run.start(job.writer(run.stream(schemas.USER_LOG, run.options.inbox)))
    return job.alerts()


@_register_job(
    "stream-unlogged",
    *_STREAM_OPTIONS,
    _option("--log-inbox", "folder in which the audit rows arrive", required=True),
    _option(
        "--grace",
        "seconds by which the log may be out of time order",
        type=int,
        default=0,
    ),
    _option(
        "--ended",
        "both streams have ended: settle what still waits",
        action="store_true",
    ),
)
def _stream_unlogged(run: JobContext) -> DataFrame:
    """Alert on incoming journal rows that have no audit entry."""
    job = UnloggedOperations(run.warehouse, timedelta(seconds=run.options.grace))
    operations_df = run.stream(schemas.OPERATIONS, run.options.inbox)
    run.start(
        job.writer(operations_df, run.stream(schemas.USER_LOG, run.options.log_inbox))
    )
    if run.options.ended:
        job.finish()
    return job.alerts()


@_register_job(
    "learn-segments", _MODEL, _option("--segments", "how many", type=int, default=4)
)
def _train_segmentation(run: JobContext) -> DataFrame:
    """Train and save a behavioral segmentation model, and assign users to segments."""
    return segments.segment_users(run.ledger, run.options.model, run.options.segments)


@_register_job("learn-denials", _MODEL, _AS_OF)
def _train_denial_risk(run: JobContext) -> DataFrame:
    """Train and save a model of denial risk over the next two weeks, and score users."""
    ledger, options = run.ledger, run.options
    return propensity.denial_risk(
        ledger.log, ledger.users, options.as_of, options.model
    )


@_register_job("learn-dormancy", _MODEL, _AS_OF)
def _train_dormancy_risk(run: JobContext) -> DataFrame:
    """Train and save a model of dormancy risk (no operations for two weeks), and score users."""
    ledger, options = run.ledger, run.options
    return propensity.dormancy_risk(
        ledger.operations, ledger.users, options.as_of, options.model
    )


@_register_job("forecast", _AS_OF)
def _forecast(run: JobContext) -> DataFrame:
    """Forecast daily operation counts per country for the next two weeks."""
    return forecast.forecast_volume(
        run.ledger.operations, run.ledger.users, run.options.as_of
    )


@_register_job(
    "query",
    _option("name", "see the command 'queries'", choices=catalogue(), metavar="name"),
)
def _query(run: JobContext) -> DataFrame:
    """Run a predefined query on the input directory."""
    return catalogue()[run.options.name](run.spark, run.required("input"))


@_register_job("queries")
def _list_queries(_: JobContext) -> None:
    """List the predefined queries."""
    for name, query in catalogue().items():
        print(f"{name}: {inspect.getdoc(query)}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in ``argv`` and return the exit status."""
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag, kwargs in (*options, *_COMMON_OPTIONS):
            subparser.add_argument(flag, **kwargs)
    run = JobContext(parser.parse_args(argv))

    try:
        result_df = _JOBS[run.options.command][0](run)
    except _HANDLED_ERRORS as exc:
        print(f"daybook: {exc}", file=sys.stderr)
        return 1
    if result_df is not None and run.options.output:
        result_df.write.parquet(run.options.output)
    elif result_df is not None:
        result_df.show(run.options.show, truncate=False)
    return 0
