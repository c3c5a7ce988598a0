"""Running totals over a whole table in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def running_total(df: DataFrame, value: str, order: list, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and all before it in
    ``order``, which must leave no ties.

    No task sees the whole table. Rows are dealt out by ranges of the order and
    written to the checkpoint folder, so that the ranges stay as they are; each
    range is summed, and its rows start from the sum of the ranges before. Only
    those sums, one a range, come together."""
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("__range").agg(F.sum(value).alias("__sum")).select(
        "__range", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start")
    )
    within = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(starts, "__range").withColumn(name, F.col("__start") + F.sum(value).over(within)).drop("__range", "__start")
