"""Comparing the two feeds that report the same measures: submitted return
lines and decoded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_LAYOUT, METRIC_COLUMNS, SheetLayout
from ..operators.reshape import workbook_observations


def feed_values(lines: DataFrame, cells: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT, tasks: int | None = None) -> DataFrame:
    """Both feeds' value of every date, provider code and metric that either of
    them reports, null where it is absent. Lines add up; of workbooks the
    largest value counts, so revised copies change nothing.

    Each feed has one row per date and code when they meet, and is turned into
    one row per metric only afterwards. ``tasks`` says how many tasks share
    the dates and codes; by default Spark decides."""
    dealt = lambda rows: rows.repartition(tasks, "date", "contract_code") if tasks else rows
    # A date lies in one week, by which the lines are brought together already.
    returns = lines.groupBy("week_ending", "date", "contract_code").agg(*[F.sum(name).alias(f"returns_{code}") for code, name in METRIC_COLUMNS.items()])
    values = dealt(workbook_observations(cells, layout)).groupBy("date", "contract_code").agg(
        *[F.max(F.when(F.col("metric_code") == code, F.col("value"))).alias(f"workbooks_{code}") for code in METRIC_COLUMNS]
    )
    metrics = F.array(*[
        F.struct(F.lit(code).alias("metric_code"), F.col(f"returns_{code}").alias("returns_value"), F.col(f"workbooks_{code}").alias("workbooks_value"))
        for code in METRIC_COLUMNS
    ])
    both = dealt(returns.drop("week_ending")).join(values, ["date", "contract_code"], "full_outer").select("date", "contract_code", F.inline(metrics))
    return both.where(F.coalesce("returns_value", "workbooks_value").isNotNull())


def differences(values: DataFrame) -> DataFrame:
    """Dates on which both feeds have a value, and not the same one."""
    return values.where(F.col("returns_value") != F.col("workbooks_value"))


def reconciliation(values: DataFrame) -> DataFrame:
    """Per provider code and metric: dates on which the feeds agree, differ or
    stand alone, and both totals over the dates that they share."""
    ours, theirs = F.col("returns_value"), F.col("workbooks_value")
    shared = ours.isNotNull() & theirs.isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(shared, value)), F.lit(0))
    return values.groupBy("contract_code", "metric_code").agg(
        F.count_if(ours == theirs).alias("days_equal"),
        F.count_if(ours != theirs).alias("days_different"),
        F.count_if(theirs.isNull()).alias("days_returns_only"),
        F.count_if(ours.isNull()).alias("days_workbooks_only"),
        total(ours).alias("returns_total"),
        total(theirs).alias("workbooks_total"),
    )
