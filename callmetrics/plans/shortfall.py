"""Which providers the national shortfall against the answer target comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_TARGETS
from ..functions import idiv
from ..operators.aggregates import attach_one_row, summed
from ..operators.running import running_total


def target_shortfall(weekly: DataFrame, target: float = DEFAULT_TARGETS.answer_60s) -> DataFrame:
    """Per provider code with calls answered: the fewest further fast answers
    that would have met the target, their share of all, and the share of this
    and all worse providers. ``target`` is taken to one decimal place."""
    tenths = int(round(target * 10))
    needed = idiv(F.col("calls_answered") * tenths + 999, F.lit(1000))
    codes = (
        weekly.groupBy("contract_code").agg(*summed("calls_answered", "calls_answered_60s"))
        .where("calls_answered > 0")
        .withColumn("shortfall_calls", F.greatest(needed - F.col("calls_answered_60s"), F.lit(0)))
    )
    so_far = running_total(codes, "shortfall_calls", [F.desc("shortfall_calls"), F.asc("contract_code")], "so_far")
    shares = attach_one_row(so_far, so_far.agg(F.sum("shortfall_calls").alias("total")))
    share = lambda part: F.try_divide(F.col(part) * F.lit(100.0), F.col("total").cast("double"))
    return shares.select(
        "contract_code", "calls_answered", "calls_answered_60s", "shortfall_calls",
        share("shortfall_calls").alias("share_pct"), share("so_far").alias("cumulative_pct"),
    )
