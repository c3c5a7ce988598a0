"""Forecasting each provider's weekly calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shares of the last weeks in a forecast, the latest first: each counts half of the one after it.
WEIGHTS = (8, 4, 2, 1)


def demand_forecast(weekly: DataFrame, past_weeks: int = 26, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Expected calls per provider code for the week after the latest one with
    any calls, and for the ``past_weeks`` before that beside the calls that
    came (``actual``).

    A forecast is the weighted mean of the weeks right before its own, a week
    without returns counting as 0. It follows a change within two weeks, yet one
    odd week moves it by about half."""
    totals = weekly.groupBy("contract_code", "week_ending").agg(F.sum("calls_received").alias("calls"))
    latest = totals.where("calls > 0").agg(F.max("week_ending")).scalar()
    first = F.date_sub(latest, 7 * (past_weeks - 1 + len(weights)))
    grid = weekly.select("contract_code").distinct().select(
        "contract_code", F.explode(F.sequence(first, F.date_add(latest, 7), F.expr("INTERVAL 7 DAYS"))).alias("week_ending")
    )
    series = grid.join(totals, ["contract_code", "week_ending"], "left").withColumn("calls", F.coalesce("calls", F.lit(0)))
    by_week = Window.partitionBy("contract_code").orderBy("week_ending")
    expected = sum(F.lag("calls", i + 1).over(by_week) * F.lit(float(w)) for i, w in enumerate(weights)) / F.lit(float(sum(weights)))
    return series.select(
        "contract_code", "week_ending", expected.alias("forecast"), F.when(F.col("week_ending") <= latest, F.col("calls")).alias("actual")
    ).where(F.col("week_ending") > F.date_sub(latest, 7 * past_weeks))
