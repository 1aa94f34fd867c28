"""Serialization and parsing of audit log JSON payloads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from daybook.functions.money import AMOUNT_TYPE

# Terminal states of a posting call.
EXECUTED = "executed"
DENIED = "denied"
ERROR = "error"

# Failure reasons for calls that did not execute.
INVALID_TYPE = "invalid id_type_oper"
INVALID_USER = "invalid id_user"
NOT_ENOUGH_FUNDS = "not enough funds"
CONSTRAINT_VIOLATION = "constraint violation"

# Payload keys for executed and rejected calls, in serialization order.
EXECUTED_KEYS = (
    "exec_state",
    "amount_oper",
    "id_type_oper",
    "balance_before",
    "balance_after",
)
REFUSED_KEYS = ("exec_state", "error", "amount_oper", "id_type_oper")

# Data type used to parse each field. The type id is parsed as a decimal so that 2.0 counts as 2.
FIELD_TYPES = {
    "exec_state": "string",
    "error": "string",
    "id_type_oper": "decimal(38,18)",
    "amount_oper": AMOUNT_TYPE,
    "balance_before": AMOUNT_TYPE,
    "balance_after": AMOUNT_TYPE,
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end_of_payload"


def build_payload() -> Column:
    """Serialize a posting outcome as a JSON audit payload, including null fields."""
    executed_json, rejected_json = (
        to_json(struct(*keys), {"ignoreNullFields": "false"})
        for keys in (EXECUTED_KEYS, REFUSED_KEYS)
    )
    return when(col("exec_state") == EXECUTED, executed_json).otherwise(rejected_json)


def with_payload_fields(log: DataFrame, *fields: str) -> DataFrame:
    """Add top-level fields of ``params`` as typed columns; missing or malformed fields are null.

    The payload must be exactly one complete JSON object, and numbers must not be quoted.
    """
    # Spark's parser ignores trailing content after an object. Wrapping the payload in an array
    # turns that content into a parse error or a second element.
    wrapped_json = concat(
        lit('{"payloads":['), _mask_quoted_numbers(fields), lit(f'],"{_END}":1}}')
    )
    schema = ", ".join(f"{field}: {FIELD_TYPES[field]}" for field in fields)
    envelope = from_json(
        wrapped_json, f"payloads array<struct<{schema}>>, {_END} int", _STRICT_JSON
    )
    # With a plain projection, Spark would inline from_json into every filter on a parsed field.
    # Using a generator ensures each payload is parsed only once.
    value_expr = f"IF({_END} = 1 AND size(payloads) = 1, payloads[0], NULL)"
    parsed_df = log.select("*", inline(array(envelope))).select(
        *log.columns, *(expr(f"{value_expr}.{name}").alias(name) for name in fields)
    )
    if "id_type_oper" in fields:
        value_expr = col("id_type_oper").try_cast("long")
        parsed_df = parsed_df.withColumn(
            "id_type_oper", when(value_expr == col("id_type_oper"), value_expr)
        )
    return parsed_df


def parse_entries_in_state(
    log: DataFrame, state: str, *fields: str, keep_others: bool = False
) -> DataFrame:
    """Return log rows whose ``exec_state`` is ``state``, replacing the payload with ``fields``.

    If ``keep_others`` is set, non-matching rows are kept with all of ``fields`` set to null.
    """
    # The state can only appear literally or with Unicode escapes, so skip parsing other payloads.
    may_match = col("params").contains(state) | col("params").contains("\\u")
    parsed_df = with_payload_fields(
        _filter_or_nullify(log, may_match, ["params"], keep_others),
        "exec_state",
        *fields,
    )
    entries_df = _filter_or_nullify(
        parsed_df, col("exec_state") == state, fields, keep_others
    )
    return entries_df.drop("idaction", "params", "exec_state")


def parse_complete_entries(
    log: DataFrame, state: str, *fields: str, keep_others: bool = False
) -> DataFrame:
    """Like ``parse_entries_in_state``, but a row only matches if all ``fields`` are non-null."""
    entries_df = parse_entries_in_state(log, state, *fields, keep_others=keep_others)
    return _filter_or_nullify(
        entries_df, reduce(and_, map(isnotnull, fields), lit(True)), fields, keep_others
    )


def _filter_or_nullify(
    df: DataFrame, wanted: Column, columns: Sequence[str], keep_others: bool
) -> DataFrame:
    """Drop rows not matching ``wanted``, or set their ``columns`` to null if ``keep_others`` is set."""
    if keep_others:
        return df.withColumns({name: when(wanted, col(name)) for name in columns})
    return df.filter(wanted)


def _mask_quoted_numbers(fields: Sequence[str]) -> Column:
    """Rename numeric fields in ``params`` whose values are quoted, so the parser ignores them.

    Spark would otherwise parse the string as a decimal and strip commas, turning "12,50" into 1250.
    """
    numeric_fields = [field for field in fields if FIELD_TYPES[field] != "string"]
    if not numeric_fields:
        return col("params")
    key_patterns = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in field)
        for field in numeric_fields
    )
    return regexp_replace(
        "params", rf'"(?:{"|".join(key_patterns)})(?="\s*:\s*")', '"text'
    )
