"""Helpers for comparing results and for interrupting jobs."""

import contextlib
import io
import math
import threading
from datetime import datetime
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from daybook import Warehouse
from daybook.functions.days import utc
from daybook.sources.batches import Batches
from daybook.sources.warehouse import Table


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """The rows of a result in a fixed order, with times in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [
            utc(value) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Decimals must be equal; floats may differ in their last digits."""
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        for one, other in zip(left, right, strict=True):
            if isinstance(one, float) and isinstance(other, float):
                assert math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9), (
                    left,
                    right,
                )
            else:
                assert one == other, (left, right)


def plan(frame: DataFrame) -> str:
    """The physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        frame.explain("formatted")
    return text.getvalue()


def tallied(frame: DataFrame) -> tuple[DataFrame, Accumulator]:
    """The same rows, and a counter of how many of them are read."""
    tally = frame.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            tally.add(len(batch))
            yield batch

    return frame.mapInArrow(count, frame.schema), tally


@contextlib.contextmanager
def settings(spark, values: dict[str, str]):
    """Change session settings for a block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def reopen_in_new_catalog(warehouse: Warehouse) -> Warehouse:
    """The same folders as a later session without a metastore would find them."""
    return Warehouse(warehouse.spark, warehouse.location, f"later_{uuid4().hex}")


@contextlib.contextmanager
def stopped_after(n_changes: int):
    """Let a job make this many changes to stored tables, then stop it. It must try to make more."""
    left, lock = n_changes, threading.Lock()

    def guarded(change):
        def wrapper(table, argument):
            nonlocal left
            if change.__name__.endswith("_partitions") and not (
                argument := list(argument)
            ):
                return
            with lock:
                left -= 1
                if left < 0:
                    raise RuntimeError("stopped by the test")
            change(table, argument)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("overwrite", "add_partitions", "drop_partitions"):
            patch.setattr(Table, name, guarded(getattr(Table, name)))
        patch.setattr(Batches, "_commit", guarded(Batches._commit))
        with pytest.raises(Exception, match="stopped by the test"):
            yield
