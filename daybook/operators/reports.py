"""Turnover and commission in the base currency, for one time range or for the whole journal.

Reports use the current country, currency, rate and commission, and exclude operations with a
missing dimension row; ``controls.summarise_report_exclusions`` accounts for those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, grouping, lit, when

from daybook.functions.days import (
    DAY_COL,
    MONTH_COL,
    ONE_DAY,
    filter_before,
    filter_time_range,
    exclude_days,
    start_of_day,
    utc,
)
from daybook.functions.money import (
    divided_by_rate,
    sum_amount_columns,
    amount_columns,
    multiplied_by_rate,
    at_face_value,
)
from daybook.operators.joins import Lookup
from daybook.operators.summaries import (
    aggregate_by_account,
    aggregate_by_group,
    regrouped,
)
from daybook.sources.ledger import Ledger

# Maps the name of an amount column to its value in the base currency.
Conversion = Callable[[str], Column]

# Amounts are summed by these columns before currency conversion.
CONVERSION_GROUP = ("id_country", "id_type_oper", "id_currency")

# The country reports label type 1 as a deposit and every other type as a withdrawal.
DEPOSIT_TYPE = 1
DEPOSIT_LABEL = "Deposit"
WITHDRAWAL_LABEL = "Withdrawal"
TOTAL_LABEL = "TOTAL"


def build_period_report(
    ledger: Ledger,
    start: datetime | None,
    end: datetime | None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Report amounts from ``start`` through ``end`` by country and type, with rollup totals.

    Pass the range's precomputed ``totals`` per ``CONVERSION_GROUP`` to skip the journal scan.
    """
    if totals is None:
        totals = aggregate_by_group(
            filter_time_range(ledger.operations, start, end),
            ledger.users,
            CONVERSION_GROUP,
        )
    return rollup_by_country(convert_to_base_currency(totals, ledger), ledger)


def build_segmented_report(
    ledger: Ledger, summary: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build the by-date report as three separate rollups, only two of which read the journal.

    ``head`` and ``tail`` are the range's first and last day, *multiplied* by the rate. ``middle``
    is the daily ``summary`` of the days between, unconverted. A range within one day has only a
    head, which excludes ``end``. Unlike ``build_reconciled_report``, this report does not reconcile
    with ``build_period_report``; ``batch_reports.compute_report_gap`` measures the difference.
    """
    start, end = utc(start), utc(end)
    head_end = min(end, start_of_day(start.date() + ONE_DAY))
    boundary_df = _with_segment(
        "head",
        filter_before(filter_time_range(ledger.operations, start, None), head_end),
    )
    if start.date() != end.date():
        tail_df = filter_time_range(ledger.operations, start_of_day(end.date()), end)
        boundary_df = boundary_df.unionByName(_with_segment("tail", tail_df))
    boundary_df = aggregate_by_group(
        boundary_df, ledger.users, ["segment", *CONVERSION_GROUP]
    )
    boundary_df = convert_to_base_currency(boundary_df, ledger, multiplied_by_rate)

    middle_summary = summary.filter(
        (col(DAY_COL) > start.date()) & (col(DAY_COL) < end.date())
    )
    middle_df = _with_segment("middle", middle_summary).withColumn(
        "net", at_face_value("amount_aggregate")
    )
    union_cols = ["segment", "id_country", "id_type_oper", "net"]
    return rollup_by_country(
        boundary_df.select(union_cols).union(middle_df.select(union_cols)),
        ledger,
        "segment",
    )


def build_reconciled_report(
    ledger: Ledger,
    summary: DataFrame,
    summarised_days: Iterable[date],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Build the period report, reading the journal only for boundary and unsummarised days.

    ``summary`` is a daily summary by currency that covers ``summarised_days``. The result matches
    ``build_period_report`` as long as the summary is up to date.
    """
    full_days = [
        day for day in summarised_days if utc(start).date() < day < utc(end).date()
    ]
    remaining_operations = exclude_days(
        filter_time_range(ledger.operations, start, end), full_days
    )
    union_cols = [*CONVERSION_GROUP, "amount_aggregate"]
    summary_totals = summary.filter(col(DAY_COL).isin(full_days)).select(union_cols)
    journal_totals = aggregate_by_group(
        remaining_operations, ledger.users, CONVERSION_GROUP
    ).select(union_cols)
    totals = regrouped(summary_totals.union(journal_totals), CONVERSION_GROUP)
    return rollup_by_country(convert_to_base_currency(totals, ledger), ledger)


def build_user_report(
    ledger: Ledger, id_user: int, start: datetime, end: datetime
) -> DataFrame:
    """Report one user's amounts per type from ``start`` through ``end``, labelled by type name."""
    user_filter = col("id_user") == id_user
    operations = filter_time_range(ledger.operations, start, end).filter(user_filter)
    totals = aggregate_by_account(
        operations, ledger.users.filter(user_filter), ["id_type_oper"]
    )
    return with_type(convert_to_base_currency(totals, ledger), ledger).select(
        "name_oper", *amount_columns()
    )


def build_monthly_user_reports(ledger: Ledger) -> DataFrame:
    """Build the user report for every user and calendar month."""
    totals = aggregate_by_account(
        ledger.operations, ledger.users, [MONTH_COL, "id_type_oper"]
    )
    return with_type(convert_to_base_currency(totals, ledger), ledger).select(
        "id_user",
        MONTH_COL,
        "id_type_oper",
        "name_oper",
        "n_operations",
        *amount_columns(),
    )


def value_operations(
    ledger: Ledger, conversion: Conversion = divided_by_rate
) -> DataFrame:
    """Compute the base-currency amounts of each operation."""
    operations = ledger.operations.withColumnRenamed("amount_oper", "amount_aggregate")
    account_lookup = Lookup(
        ledger.users.select("id_user", "id_currency"), ["id_user"], operations
    )
    converted_df = convert_to_base_currency(
        account_lookup.join(operations), ledger, conversion
    )
    return with_type(converted_df, ledger).select("id_operation", *amount_columns())


def build_totals_report(
    totals: DataFrame, ledger: Ledger, *group_cols: str
) -> DataFrame:
    """Report operation counts and amounts by ``group_cols``, country and type from currency totals."""
    currency_totals = regrouped(totals, [*group_cols, *CONVERSION_GROUP])
    matched_df = convert_to_base_currency(currency_totals, ledger).join(
        ledger.countries, "id_country", "left_semi"
    )
    return (
        with_type(matched_df, ledger)
        .groupBy(*group_cols, "id_country", "id_type_oper")
        .agg(F.sum("n_operations").alias("n_operations"), *sum_amount_columns())
    )


def normalise_country_names(ledger: Ledger) -> Ledger:
    """Return the ledger with one spelling for country names that differ only in case or accents.

    Reports compare names exactly, whereas a database with a case-insensitive collation does not.
    The spelling that sorts first becomes the canonical name.
    """
    name_window = Window.partitionBy(collate(col("name_country"), "UNICODE_CI_AI"))
    canonical_name = F.min("name_country").over(name_window)
    return ledger.replacing(
        countries=ledger.countries.withColumn("name_country", canonical_name)
    )


def convert_to_base_currency(
    totals: DataFrame, ledger: Ledger, conversion: Conversion = divided_by_rate
) -> DataFrame:
    """Add ``net``, the converted ``amount_aggregate``, dropping rows with an unknown currency."""
    rates = ledger.currencies.select("id_currency", "base_rate")
    return totals.join(rates, "id_currency").withColumn(
        "net", conversion("amount_aggregate")
    )


def with_type(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``name_oper`` and ``commission``, dropping rows with an unknown operation type."""
    return df.join(
        ledger.types.select("id_type_oper", "name_oper", "commission"), "id_type_oper"
    )


def rollup_by_country(df: DataFrame, ledger: Ledger, *group_cols: str) -> DataFrame:
    """Roll up amounts by country name and type, by country name, and overall, per ``group_cols``.

    ``df`` must have a ``net`` column. Labels are applied after grouping, so a null name stays
    separate from the total and two types with the same label are not merged.
    """
    return rollup_with_keys(df, ledger, *group_cols).drop(
        "name_country", "id_type_oper"
    )


def rollup_with_keys(df: DataFrame, ledger: Ledger, *group_cols: str) -> DataFrame:
    """Roll up like ``rollup_by_country``, keeping the keys ``name_country`` and ``id_type_oper``."""
    grouping_sets = [
        [*group_cols, "name_country", "id_type_oper"],
        [*group_cols, "name_country"],
        [*group_cols],
    ]
    country_label = when(grouping("name_country") == 1, TOTAL_LABEL).otherwise(
        col("name_country")
    )
    operation_label = (
        when(grouping("id_type_oper") == 1, TOTAL_LABEL)
        .when(col("id_type_oper") == DEPOSIT_TYPE, DEPOSIT_LABEL)
        .otherwise(WITHDRAWAL_LABEL)
    )
    return (
        with_type(df.join(ledger.countries, "id_country"), ledger)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            country_label.alias("country_name"),
            operation_label.alias("oper_name"),
            *sum_amount_columns(),
        )
    )


def _with_segment(name: str, df: DataFrame) -> DataFrame:
    return df.withColumn("segment", lit(name))
