"""Tests for physical plan properties that determine performance at scale."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from daybook import Ledger
from daybook.functions.days import collect_day_spans, filter_by_spans
from daybook.operators import (
    audit_log,
    balances,
    posting,
    reconciliation,
    reports,
    summaries,
    turnover,
)
from daybook.operators.slices import SLICE_ROWS_SETTING
from daybook.plans.log_lifecycle import PartitionedAuditLog
from daybook.sources import schemas
from daybook.sources.batches import repartition_by_day
from tests import ledgers
from tests.support import plan, collect_sorted_rows, settings, tallied


@pytest.fixture
def ledger(spark, awkward_folder):
    """Yield the edge-case ledger with auto-broadcast disabled, so only explicit hints apply."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Ledger.from_folder(spark, awkward_folder)


def get_shuffle_input_columns(df) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    nodes = plan(df).split("\n\n")
    return [node.strip().splitlines()[1] for node in nodes if ") Exchange\n" in node]


def test_summary_shuffles_only_partial_aggregates_for_small_accounts_table(ledger):
    [shuffle_columns] = get_shuffle_input_columns(
        summaries.build_daily_summary(ledger.operations, ledger.users)
    )
    assert "id_user" not in shuffle_columns


def test_large_accounts_table_is_joined_after_aggregation_without_broadcast(
    ledger, as_if_large
):
    summary = summaries.build_daily_summary(ledger.operations, ledger.users)
    assert "Broadcast" not in plan(summary)
    assert not any(
        "amount_oper" in columns for columns in get_shuffle_input_columns(summary)
    )


def test_row_level_join_to_large_accounts_table_is_salted(ledger, as_if_large):
    plan_lines = plan(reports.value_operations(ledger)).splitlines()
    partitionings = [line for line in plan_lines if "hashpartitioning(id_user" in line]
    assert partitionings and all("slice_no" in line for line in partitionings)


def test_statements_shuffle_journal_once(ledger, as_if_large):
    statements = balances.build_account_statements(ledger.operations, ledger.users)
    assert (
        sum(
            "id_operation" in columns
            for columns in get_shuffle_input_columns(statements)
        )
        == 1
    )


def test_posting_shuffles_requests_once_and_uses_single_map_in_arrow(
    ledger, as_if_large
):
    outcomes = posting.post_requests(
        ledger.requests, ledger.users, ledger.types.hint("broadcast")
    )
    assert (
        sum("request_id" in columns for columns in get_shuffle_input_columns(outcomes))
        == 1
    )
    assert plan(outcomes).count(") MapInArrow") == 1


def test_top_users_limit_is_applied_before_shuffle(ledger):
    assert "row_number(), 10, Partial" in plan(
        turnover.get_top_users_by_country(ledger)
    )


def test_skewed_day_is_split_across_write_tasks(spark):
    day_expr = "IF(id % 3 = 0, 0, id % 89)"
    log = spark.range(0, 90_000, numPartitions=16).selectExpr(
        f"timestamp_seconds(86400 * {day_expr}) AS dt", "xxhash64(id) AS iduser"
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, small_partition_conf):
        rows = collect_sorted_rows(
            repartition_by_day(log).select(spark_partition_id(), "iduser")
        )
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 90_000 / 8


def test_payload_is_parsed_once(ledger):
    assert plan(reconciliation.logged_postings(ledger.log)).count("from_json") == 1


def test_log_deduplication_shuffles_payloads_once(ledger):
    new_entries = audit_log.get_new_log_entries(
        ledger.log, ledger.log.filter("iduser = 1"), collect_day_spans(ledger.log)
    )
    assert (
        len(get_shuffle_input_columns(new_entries))
        == len(get_shuffle_input_columns(audit_log.deduplicate_with_counts(ledger.log)))
        == 1
    )


def test_batch_time_range_is_pushed_down_to_stored_log_scan(warehouse, small):
    log = PartitionedAuditLog(warehouse)
    log.add_missing_keys(small.log)
    stored_entries = filter_by_spans(
        log.read(), collect_day_spans(small.log.filter("idaction = 2"))
    )
    [pushed_filters] = [
        line
        for line in plan(stored_entries).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "GreaterThanOrEqual(dt," in pushed_filters
        and "LessThanOrEqual(dt," in pushed_filters
    )
    assert stored_entries.count() == 2


@pytest.mark.parametrize(("n_days", "n_passes", "n_shuffles"), [(20, 0, 1), (1, 1, 2)])
def test_hot_key_detection_runs_only_for_high_volume_days(
    spark, n_days, n_passes, n_shuffles
):
    entries = [(f"2024-01-{1 + i % n_days:02}", 1, 1, None) for i in range(40)]
    source = ledgers.create_df(spark, schemas.USER_LOG, entries)
    log, rows_read = tallied(source)
    with settings(spark, {SLICE_ROWS_SETTING: "12"}):
        new_entries = audit_log.get_new_log_entries(
            log, source.limit(0), collect_day_spans(source)
        )
    assert rows_read.value == n_passes * len(entries)
    assert len(get_shuffle_input_columns(new_entries)) == n_shuffles
    assert new_entries.count() == n_days


def test_null_and_duplicate_log_keys_are_stored_once_in_two_passes(spark, warehouse):
    keys = [(1, 1), (None, 1), (1, None)]
    entries = [
        ("2024-01-01", *key, payload)
        for key in keys
        for payload in (None, "2", "1", "1")
    ]
    source, rows_read = tallied(ledgers.create_df(spark, schemas.USER_LOG, entries))
    log = PartitionedAuditLog(warehouse)
    log.add_missing_keys(ledgers.create_df(spark, schemas.USER_LOG, []))
    log.add_missing_keys(source)
    assert rows_read.value == 2 * len(entries)
    log.add_missing_keys(source)
    assert Counter(row[1:4] for row in collect_sorted_rows(log.read())) == {
        (*key, "1"): 1 for key in keys
    }
