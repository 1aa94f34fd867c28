"""Run a sequence of jobs against one warehouse and snapshot the results after each."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse


def run_stages(
    spark: SparkSession,
    snapshot_fn: Callable[[Warehouse], DataFrame],
    **stages: Callable[[Warehouse], object],
) -> DataFrame:
    """Run the stages in order and union the output of ``snapshot_fn`` after each.

    Rows are labelled by ``stage``. The stages share only a new scratch warehouse location.
    """
    location = Warehouse.scratch(spark).location
    snapshots = []
    for name, stage in stages.items():
        stage(Warehouse(spark, location))
        snapshot_df = snapshot_fn(Warehouse(spark, location))
        snapshots.append(
            materialize(snapshot_df.select(lit(name).alias("stage"), "*"), name)
        )
    return reduce(DataFrame.union, snapshots)
