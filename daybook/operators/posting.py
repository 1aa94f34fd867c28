"""Posting of credit and debit requests, and the datasets derived from the outcomes.

An *outcome* is a request together with its type's ``direction``, its ``exec_state`` and ``error``,
and the balance before and after it. New balances, journal rows and audit rows all derive from
outcomes, which keeps them consistent with each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from daybook.functions import payloads
from daybook.functions.days import day_of
from daybook.functions.money import (
    AMOUNT_TYPE,
    CREDIT,
    DEBIT,
    TOTAL,
    signed_amount,
    sum_or_zero,
)
from daybook.functions.payloads import DENIED, ERROR, EXECUTED
from daybook.operators import fold
from daybook.operators.joins import Lookup
from daybook.operators.relay import compute_slice_opening_balances
from daybook.operators.slices import SLICE, Slices, running_sum
from daybook.sources import schemas
from daybook.sources.scratch import ScratchDir

POSTING_ORDER = ("dt", "request_id")
ARRIVAL_ORDER = ("request_id",)

# The outcome columns that are returned to the caller.
DECISION = ("request_id", "exec_state", "error", "balance_before", "balance_after")

_TYPED_REQUEST = [*schemas.REQUESTS.columns, "direction"]
_FOLD_OUTPUT_DDL = (
    f"{schemas.REQUESTS.ddl}, direction tinyint, balance_before {AMOUNT_TYPE}"
)

# The audit log's action codes.
UNKNOWN_TYPE_ACTION = 0
CREDIT_ACTION = 1
DEBIT_ACTION = 2


def validate_requests(
    requests: DataFrame, users: DataFrame, types: DataFrame
) -> DataFrame:
    """Validate each request independently, without a funds check, and derive its audit action."""
    accounts = Lookup(_get_opening_balances(users), ["id_user"], requests)
    enriched = accounts.join(_with_direction(requests, types), "left")
    error = _argument_error("opening_balance").when(
        isnull("amount_oper"), payloads.CONSTRAINT_VIOLATION
    )
    return enriched.select(
        "request_id",
        "direction",
        _audit_action().alias("action_id"),
        "opening_balance",
        error.alias("error"),
    )


def post_requests(
    requests: DataFrame,
    users: DataFrame,
    types: DataFrame,
    order: Sequence[str] = POSTING_ORDER,
    n_requests: int | None = None,
) -> DataFrame:
    """Apply each user's requests in ``order`` (event time by default) and return their outcomes.

    A debit is denied when it exceeds the current balance. Amounts are otherwise applied as is,
    including zero and negative ones; commission and exchange rates are ignored. Pass
    ``n_requests`` to avoid counting the requests.
    """
    sizes = None if n_requests is None else [n_requests]
    slices = Slices.sample(requests, ["id_user"], order, sizes)
    return _compute_outcomes(
        _with_direction(requests, types), _get_opening_balances(users), slices
    )


def compute_closing_balances(
    users: DataFrame, outcomes: DataFrame, only_moved: bool = False
) -> DataFrame:
    """Return ``users`` with the executed requests applied to their balances.

    With ``only_moved``, return only the users that have an executed request.
    """
    net_changes = (
        _filter_executed(outcomes)
        .groupBy("id_user")
        .agg(F.sum(signed_amount()).alias("moved"))
    )
    closing_balance = expr(f"CAST(user_balance + coalesce(moved, 0) AS {AMOUNT_TYPE})")
    joined = users.join(
        net_changes.hint("merge"), "id_user", "inner" if only_moved else "left"
    )
    return joined.withColumn("user_balance", closing_balance).select(users.columns)


def build_journal_entries(outcomes: DataFrame, id_offset: int = 0) -> DataFrame:
    """Build one journal row per executed request, with ``request_id + id_offset`` as its id."""
    entries = _filter_executed(outcomes).withColumn(
        "id_operation", col("request_id") + id_offset
    )
    return entries.select(*schemas.OPERATIONS.columns)


def build_audit_entries(outcomes: DataFrame) -> DataFrame:
    """Build one audit row per outcome. Constraint violations are not logged."""
    logged = outcomes.filter(~col("error").eqNullSafe(payloads.CONSTRAINT_VIOLATION))
    return logged.select(
        "dt",
        col("id_user").alias("iduser"),
        _audit_action().alias("idaction"),
        payloads.build_payload().alias("params"),
    )


def control_totals(outcomes: DataFrame) -> DataFrame:
    """Return daily request counts by state, unconverted totals and counts of accounts posted to."""
    state = col("exec_state")
    is_executed = state == EXECUTED

    def sum_executed(direction: int) -> Column:
        in_direction = is_executed & (col("direction") == direction)
        return sum_or_zero(when(in_direction, col("amount_oper")))

    return outcomes.groupBy(day_of()).agg(
        count_if(is_executed).alias("n_executed"),
        count_if(state == DENIED).alias("n_denied"),
        count_if(state == ERROR).alias("n_failed"),
        sum_executed(CREDIT).alias("credited"),
        sum_executed(DEBIT).alias("debited"),
        count_distinct(when(is_executed, col("id_user"))).alias("n_users"),
    )


def retry_denied(requests: DataFrame, users: DataFrame, types: DataFrame) -> DataFrame:
    """Post the requests, then retry the denied ones until a round executes none.

    Returns every initially denied request, with the round that settled it and the balance after it.
    The loop converges quickly: only debits are retried, an executed debit never leaves a negative
    balance, and once the negative amounts have been applied a balance can only decrease.
    """
    spark = requests.sparkSession
    results_dir = ScratchDir(spark, "retries")
    round_dir = ScratchDir(spark, "replay")
    outcomes = round_dir.keep(post_requests(requests, users, types))
    initially_denied = results_dir.keep(
        _filter_denied(outcomes).select("request_id", "id_user")
    )
    settlements = [
        spark.createDataFrame([], _get_round_settlements(outcomes, 1).schema)
    ]
    balances = _get_opening_balances(users)
    for round_no in count(2):
        previous_dir = round_dir
        round_dir = ScratchDir(spark, "replay")
        with previous_dir:
            balances = round_dir.keep(_get_retryable_balances(balances, outcomes))
            if balances.isEmpty():
                break
            denied = _filter_denied(outcomes).select(*_TYPED_REQUEST)
            slices = Slices.sample(denied, ["id_user"], POSTING_ORDER)
            # Accounts that cannot cover any debit have no balance here, so their rows are dropped.
            retried = _compute_outcomes(denied, balances, slices).filter(
                col("exec_state") != ERROR
            )
            outcomes = round_dir.keep(retried)
        settlements.append(results_dir.keep(_get_round_settlements(outcomes, round_no)))
    round_dir.remove()
    return initially_denied.join(
        reduce(DataFrame.unionByName, settlements), "request_id", "left"
    )


def compute_required_funding(
    requests: DataFrame, users: DataFrame, types: DataFrame
) -> DataFrame:
    """Compute the minimum top-up each account needs for none of its debits to be denied.

    Also returns the first request with insufficient funds and the first that needs the full top-up.
    """
    slices = Slices.sample(requests, ["id_user"], POSTING_ORDER)
    movements = _with_direction(requests, types).filter(
        col("direction").isin(CREDIT, DEBIT) & isnotnull("amount_oper")
    )
    running_totals = slices.running(movements, moved=running_sum(signed_amount()))
    debits = slices.join(
        running_totals.filter(col("direction") == DEBIT), _get_opening_balances(users)
    )
    overdrafts = debits.withColumn("left", expr("opening_balance + moved")).filter(
        "left < 0"
    )
    return overdrafts.groupBy("id_user").agg(
        (-F.min("left")).cast(TOTAL).alias("top_up"),
        min_by("request_id", struct("left", *POSTING_ORDER)).alias("peak_request"),
        min_by("request_id", struct(*POSTING_ORDER)).alias("first_short_request"),
    )


def find_arrival_order_changes(
    requests: DataFrame, users: DataFrame, types: DataFrame
) -> DataFrame:
    """Find the requests whose state differs between arrival order and event-time order.

    A stream cannot wait for late-arriving requests, so these are the decisions on which it may
    differ from a batch run.
    """
    by_time, by_arrival = (
        post_requests(requests, users, types, order)
        for order in (POSTING_ORDER, ARRIVAL_ORDER)
    )
    return (
        by_time.selectExpr(
            "request_id", "id_user", "amount_oper", "exec_state AS state_by_time"
        )
        .join(
            by_arrival.selectExpr("request_id", "exec_state AS state_by_arrival"),
            "request_id",
        )
        .filter("state_by_time != state_by_arrival")
    )


def _compute_outcomes(
    requests: DataFrame, balances: DataFrame, slices: Slices
) -> DataFrame:
    """Compute the outcomes of requests that already have a ``direction`` column.

    Only ``balance_before`` is computed in Python; the rest uses native Spark expressions.
    """
    requests = slices.assign(requests)
    opening_balances = compute_slice_opening_balances(requests, balances, slices)
    # The requests are shuffled by account anyway, so broadcasting the balances would save nothing.
    with_balances = (
        requests.repartition(*slices.partition)
        .join(opening_balances.hint("merge"), slices.partition, "left")
        .sortWithinPartitions(*slices.partition, *slices.order)
        .select(*_TYPED_REQUEST, SLICE, "opening_balance")
        .mapInArrow(fold.add_balances_met, _FOLD_OUTPUT_DDL)
    )
    balance = col("balance_before")
    error = col("error")
    new_balance = (balance + signed_amount()).try_cast(AMOUNT_TYPE)
    is_overdraft = (col("direction") == DEBIT) & (balance < col("amount_oper"))
    error_expr = (
        _argument_error("balance_before")
        .when(is_overdraft, payloads.NOT_ENOUGH_FUNDS)
        .when(new_balance.isNull(), payloads.CONSTRAINT_VIOLATION)
    )
    is_executed = error.isNull()
    is_denied = error == payloads.NOT_ENOUGH_FUNDS
    return with_balances.withColumn("error", error_expr).select(
        *_TYPED_REQUEST,
        when(isnotnull("direction"), balance).alias("balance_before"),
        when(is_executed, new_balance).when(is_denied, balance).alias("balance_after"),
        when(is_executed, EXECUTED)
        .when(is_denied, DENIED)
        .otherwise(ERROR)
        .alias("exec_state"),
        "error",
    )


def _argument_error(balance_col: str) -> Column:
    """Return the error for an invalid user or type, as a ``when`` chain that callers can extend."""
    return (
        when(isnull("id_user"), payloads.CONSTRAINT_VIOLATION)
        .when(isnull("direction"), payloads.INVALID_TYPE)
        .when(~col("direction").isin(CREDIT, DEBIT), payloads.CONSTRAINT_VIOLATION)
        .when(isnull(balance_col), payloads.INVALID_USER)
    )


def _audit_action() -> Column:
    direction = col("direction")
    return (
        when(direction.isNull(), UNKNOWN_TYPE_ACTION)
        .when(direction == CREDIT, CREDIT_ACTION)
        .when(direction == DEBIT, DEBIT_ACTION)
        .cast("long")
    )


def _get_retryable_balances(balances: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return new opening balances for the accounts that can now cover a denied debit."""
    state = col("exec_state")
    per_account = outcomes.groupBy("id_user").agg(
        sum_or_zero(when(state == EXECUTED, signed_amount())).alias("moved"),
        F.min(when(state == DENIED, col("amount_oper"))).alias("cheapest"),
    )
    closing_balance = expr(f"CAST(opening_balance + moved AS {AMOUNT_TYPE})")
    retryable = balances.join(per_account, "id_user").filter(
        closing_balance >= col("cheapest")
    )
    return retryable.select("id_user", closing_balance.alias("opening_balance"))


def _get_round_settlements(outcomes: DataFrame, round_no: int) -> DataFrame:
    settled_round = lit(round_no).alias("settled_round")
    return _filter_executed(outcomes).select(
        "request_id", settled_round, "balance_after"
    )


def _with_direction(requests: DataFrame, types: DataFrame) -> DataFrame:
    directions = types.select("id_type_oper", col("direction").cast("tinyint"))
    return schemas.REQUESTS.conformed(requests).join(directions, "id_type_oper", "left")


def _get_opening_balances(users: DataFrame) -> DataFrame:
    return users.select(
        "id_user", col("user_balance").cast(AMOUNT_TYPE).alias("opening_balance")
    )


def _filter_executed(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("exec_state") == EXECUTED)


def _filter_denied(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("exec_state") == DENIED)
