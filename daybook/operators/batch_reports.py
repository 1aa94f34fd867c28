"""Batch reports for a table of requested time ranges, computed in one pass over the journal."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_trunc,
    explode,
    expr,
    inline,
    least,
    lit,
    struct,
    to_date,
    unix_micros,
    when,
)

from daybook.functions.days import DAY_COL, start_of_next_day
from daybook.functions.money import (
    VALUE_TYPE,
    divided_by_rate,
    amount_columns,
    multiplied_by_rate,
)
from daybook.operators.joins import prefilter_by_keys, salted_join
from daybook.operators.ranges import (
    SPAN,
    inclusive_range,
    sum_ranges_by_key,
    join_range_totals,
    with_time_cells,
)
from daybook.operators.reports import (
    CONVERSION_GROUP,
    convert_to_base_currency,
    rollup_by_country,
    with_type,
)
from daybook.operators.summaries import aggregate_by_group, regrouped
from daybook.sources.ledger import Ledger
from daybook.sources.scratch import materialize


def build_user_report_batch(ledger: Ledger, calls: DataFrame) -> DataFrame:
    """Build the user report per call. Calls with null arguments or reversed bounds yield no rows."""
    user_operations = prefilter_by_keys(ledger.operations, calls, ["id_user"])
    operations = user_operations.join(ledger.types, "id_type_oper", "left_semi")
    accounts = (
        operations.groupBy("id_user")
        .agg(collect_set("id_type_oper").alias("types_used"))
        .join(ledger.users.select("id_user", "id_currency"), "id_user")
    )
    requested_ranges = (
        salted_join(calls.filter("p_from <= p_to"), accounts, ["id_user"])
        .withColumns(inclusive_range("p_from", "p_to"))
        .withColumn("id_type_oper", explode("types_used"))
        .select("call_id", "id_user", "id_currency", "id_type_oper", "lo", "hi")
    )
    totals = sum_ranges_by_key(
        operations,
        materialize(requested_ranges, "calls"),
        keys=["id_user", "id_type_oper"],
        range_id=["call_id", "id_currency"],
        n_operations=lit(1),
        amount_aggregate=col("amount_oper"),
    )
    report = with_type(
        convert_to_base_currency(totals.filter("n_operations > 0"), ledger), ledger
    )
    return report.select("call_id", "id_type_oper", "name_oper", *amount_columns())


def build_period_report_batch(ledger: Ledger, periods: DataFrame) -> DataFrame:
    """Build the report for each period. Periods with null or reversed bounds yield no rows."""
    ranges = periods.withColumns(inclusive_range("p_from", "p_to"))
    totals = _sum_in_native_currency(ledger, ranges, "period_id")
    return rollup_by_country(
        convert_to_base_currency(totals, ledger), ledger, "period_id"
    )


def compute_report_gap(ledger: Ledger, periods: DataFrame) -> DataFrame:
    """Reconcile each period report's net total against the sum of its by-date segments."""
    periods = periods.dropna(subset=["p_from", "p_to"])
    ranges = _build_segment_ranges(periods)
    is_middle = col("part") == "middle"

    def convert_amount(amount_col: str) -> Column:
        is_direct = col("part") == "direct"
        return when(is_direct, divided_by_rate(amount_col)).otherwise(
            multiplied_by_rate(amount_col)
        )

    journal_totals = _sum_in_native_currency(
        ledger, ranges.filter(~is_middle), "period_id", "part"
    )
    journal_nets = convert_to_base_currency(
        _filter_reportable(journal_totals, ledger), ledger, convert_amount
    )
    daily_nets = (
        _filter_reportable(ledger.summary, ledger)
        .groupBy(unix_micros(col(DAY_COL).cast("timestamp")).alias("cell"))
        .agg(F.sum("amount_aggregate").cast(VALUE_TYPE).alias("net"))
    )
    summary_nets = join_range_totals(
        daily_nets,
        ranges.filter(is_middle),
        lambda spans: spans.groupBy(SPAN).agg(F.sum("net").alias("net")),
    )

    common_cols = ["period_id", "part", "net"]
    nets = journal_nets.select(common_cols).union(summary_nets.select(common_cols))
    agg_exprs = [
        expr(f"coalesce(sum(net) FILTER (WHERE part = '{part}'), 0) AS net_{part}")
        for part in ("direct", "head", "middle", "tail")
    ]
    return (
        nets.unionByName(periods.select("period_id"), allowMissingColumns=True)
        .groupBy("period_id")
        .agg(*agg_exprs)
        .withColumn("gap", expr("net_head + net_middle + net_tail - net_direct"))
    )


def _build_segment_ranges(periods: DataFrame) -> DataFrame:
    """Build four ranges per period: the full period and the by-date report's three segments."""
    start = unix_micros("p_from")
    end = unix_micros("p_to")
    second_day = unix_micros(start_of_next_day(to_date("p_from")))
    last_day = unix_micros(date_trunc("day", "p_to"))
    is_multi_day = to_date("p_from") != to_date("p_to")
    bounds_by_part = {
        "direct": (start, end + 1),
        "head": (start, least(end, second_day)),
        "middle": (second_day, last_day),
        "tail": (last_day, when(is_multi_day, end + 1).otherwise(last_day)),
    }
    range_structs = [
        struct(lit(part).alias("part"), lo.alias("lo"), hi.alias("hi"))
        for part, (lo, hi) in bounds_by_part.items()
    ]
    return periods.select("period_id", inline(array(*range_structs)))


def _sum_in_native_currency(
    ledger: Ledger, ranges: DataFrame, *range_id: str
) -> DataFrame:
    operations = with_time_cells(ledger.operations, ranges)
    per_cell = aggregate_by_group(operations, ledger.users, ["cell", *CONVERSION_GROUP])
    aggregate_by_span = partial(regrouped, group=[SPAN, *CONVERSION_GROUP])
    return regrouped(
        join_range_totals(per_cell, ranges, aggregate_by_span),
        [*range_id, *CONVERSION_GROUP],
    )


def _filter_reportable(totals: DataFrame, ledger: Ledger) -> DataFrame:
    with_known_country = totals.join(ledger.countries, "id_country", "left_semi")
    return with_known_country.join(ledger.types, "id_type_oper", "left_semi")
