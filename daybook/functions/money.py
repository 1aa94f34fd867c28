"""Exact decimal arithmetic for balances, currency conversion and commission.

Amounts are summed in their original currency, converted once and rounded to six decimal places.
Commission keeps its full scale of ten and is rounded only in the final result. This order makes
reports independent of how the input was batched or partitioned. All rounding is HALF_UP (ties
away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

AMOUNT_TYPE = "decimal(19,2)"
TOTAL = "decimal(38,2)"
VALUE_TYPE = "decimal(38,6)"

CREDIT = 1
DEBIT = -1

# Multipliers applied to the net amount to get the commission and the gross amount.
_FEE_FACTOR = "CAST(commission * 0.01 AS DECIMAL(6,4))"
_GROSS_FACTOR = f"(1 + {_FEE_FACTOR})"


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def signed_amount() -> Column:
    """Return an operation's balance change: ``amount_oper`` times ``direction``."""
    return expr("amount_oper * direction")


def divided_by_rate(amount: str) -> Column:
    """Convert an amount to the base currency, returning null if ``base_rate`` is null or zero.

    With a precision-38 dividend, Spark rounds the exact quotient directly to six decimal places.
    A lower precision would cause double rounding.
    """
    return expr(
        f"CAST(try_divide(CAST({amount} AS {TOTAL}), base_rate) AS {VALUE_TYPE})"
    )


def multiplied_by_rate(amount: str) -> Column:
    """Multiply an amount by ``base_rate``, as the segmented report does for boundary days."""
    return expr(f"CAST(CAST({amount} AS {TOTAL}) * base_rate AS {VALUE_TYPE})")


def at_face_value(amount: str) -> Column:
    """Cast an amount without currency conversion, as the segmented report does for summarized days."""
    return col(amount).cast(VALUE_TYPE)


def amount_columns() -> list[Column]:
    """Return per-row gross, commission and net columns from ``net`` and ``commission`` (in percent)."""
    return [
        expr(f"CAST(net * {_GROSS_FACTOR} AS {VALUE_TYPE}) AS amount_rub"),
        expr(f"CAST(net * {_FEE_FACTOR} AS {VALUE_TYPE}) AS amount_comiss_rub"),
        col("net").alias("amount_no_comiss_rub"),
    ]


def sum_amount_columns() -> list[Column]:
    """Sum gross, commission and net. Each skips nulls independently, so they may not reconcile."""
    gross = _sum_net_product(_GROSS_FACTOR).alias("amount_rub")
    return [gross, sum_commission(), F.sum("net").alias("amount_no_comiss_rub")]


def sum_commission() -> Column:
    """Sum the commission for a group."""
    return _sum_net_product(_FEE_FACTOR).alias("amount_comiss_rub")


def _sum_net_product(factor: str) -> Column:
    """Sum ``net * factor`` exactly, rounding only the result.

    The product needs a scale of ten, which would exceed the 38-digit precision limit and make Spark
    round each row. The integer and fractional parts are therefore multiplied and summed separately.
    """
    int_part = "floor(net)"
    frac_part = "CAST(net - floor(net) AS DECIMAL(6,6))"
    return expr(
        f"CAST(sum({int_part} * {factor}) + sum({frac_part} * {factor}) AS {VALUE_TYPE})"
    )
