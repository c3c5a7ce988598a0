"""What a single provider did over time: its names and regions, and days on
which far more people called than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.windows import calendar_window


def provider_history(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """One name and region of each provider code at any time, with the dates
    they held. ``lines`` are clean lines with ``submitted_at``.

    A day has the name of its latest line; days in a row with one name form a
    row, which lasts until the next begins. Lines without a name count only for
    codes that never have one. Lines are summed up by day first, so a provider
    with many lines a day is no longer than any other."""
    texts = regions.select(F.lower("region_code").alias("text"), "region_code").unionAll(regions.select(F.lower("region_name"), "region_code"))
    texts = texts.groupBy("text").agg(F.min("region_code").alias("region"))
    decoded = lines.withColumn("text", F.lower("region_code")).join(texts, "text", "left")
    latest, named = F.struct("submitted_at", "line_id"), F.col("contract_name") != ""
    known = F.col("region").isNotNull()
    days = decoded.groupBy("contract_code", "date").agg(
        F.max_by(F.when(named, F.col("contract_name")), F.when(named, latest)).alias("name"),
        F.max_by("region", F.when(named & known, latest)).alias("named_region"),
        F.max_by("region", F.when(known, latest)).alias("any_region"),
    )
    ever_named = F.max(F.col("name").isNotNull()).over(Window.partitionBy("contract_code"))
    days = days.withColumn("ever_named", ever_named).where("name is not null or not ever_named").select(
        "contract_code", "date", F.coalesce("name", F.lit("")).alias("contract_name"),
        F.when(F.col("ever_named"), F.col("named_region")).otherwise(F.col("any_region")).alias("region"),
    )
    in_order = Window.partitionBy("contract_code").orderBy("date")
    new = ~F.col("contract_name").eqNullSafe(F.lag("contract_name").over(in_order))
    spells = days.withColumn("new", new).withColumn("spell", F.count_if("new").over(in_order)).groupBy("contract_code", "spell").agg(
        F.first("contract_name").alias("contract_name"), F.min("date").alias("valid_from"),
        F.max_by("region", F.when(F.col("region").isNotNull(), F.col("date"))).alias("region_code"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("contract_code").orderBy("valid_from"))
    return spells.select("contract_code", "contract_name", "region_code", "valid_from", F.date_sub(following, 1).alias("valid_to"))


def demand_surges(lines: DataFrame, times: float = 2, weeks: int = 8, least_weeks: int = 4) -> DataFrame:
    """Days on which a provider code received at least ``times`` its usual
    calls: the median of the same weekday over the ``weeks`` before, of which
    ``least_weeks`` must be known. ``providers_surging`` tells how many codes
    had such a day at once."""
    days = lines.groupBy("contract_code", "date").agg(F.sum("calls_received").alias("calls_received")).where("calls_received is not null")
    same_weekday = calendar_window("date", ["contract_code", "weekday"], -7 * weeks, -7)
    earlier = days.withColumn("weekday", F.weekday("date")).withColumn("earlier", F.sort_array(F.collect_list("calls_received").over(same_weekday)))
    known = earlier.withColumn("known", F.size("earlier")).where(F.col("known") >= least_weeks)
    middle = lambda shift: F.col("earlier")[F.floor((F.col("known") - shift) / 2).cast("int")]
    surges = known.withColumn("usual_calls", (middle(1) + middle(0)) / F.lit(2.0)).where((F.col("usual_calls") > 0) & (F.col("calls_received") >= times * F.col("usual_calls")))
    at_once = surges.groupBy("date").agg(F.count("*").alias("providers_surging"))
    return surges.join(at_once, "date").select(
        "contract_code", "date", "calls_received", "usual_calls", (F.col("calls_received") / F.col("usual_calls")).alias("times_usual"), "providers_surging"
    )
