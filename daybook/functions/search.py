"""Binary search in an array column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit


def with_binary_search(
    df: DataFrame, array: str, value: str, max_size: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the number of elements in the sorted ``array`` that are <= ``value``.

    A null array yields 0. The loop is unrolled to keep the search in generated code, where an
    array from a broadcast table is read in place instead of being copied for every row.
    """
    input_cols = df.columns
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_size.bit_length())):
        next_index = f"{output_col} + {2**power}"
        step_expr = f"IF(try_element_at({array}, {next_index}) <= {value}, {next_index}, {output_col})"
        df = df.withColumn(output_col, expr(step_expr))
    # The generator blocks predicate pushdown on the output column. Otherwise each unrolled step
    # would multiply the size of the filter expression.
    return df.select(*input_cols, explode(F.array(output_col)).alias(output_col))
