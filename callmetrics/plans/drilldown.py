"""The measures at several levels at once, under selections through the
provider list, and over any range of weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CALL_COUNTS, DEFAULT_BANDS, DEFAULT_TARGETS
from ..functions import gap_to_target, rag_high, safe_pct, share_pct, target_status
from ..operators.aggregates import summed


def rate_measures(target: float = DEFAULT_TARGETS.answer_60s) -> dict[str, Column]:
    """Pooled unrounded rates, gap, status and band from summed counts."""
    rate = safe_pct("calls_answered_60s", "calls_answered")
    return {
        "pct_answered_60s": rate,
        "pct_abandoned": share_pct("calls_abandoned", "calls_answered"),
        "target_status": target_status(F.coalesce(rate >= F.lit(float(target)), F.lit(False))),
        "gap_to_target": gap_to_target(rate, target),
        "rag_status": rag_high(rate, DEFAULT_BANDS.answer_green, DEFAULT_BANDS.answer_amber, "Red"),
    }


def measures_with_selection(weekly: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each provider's measures under the selection of every region of the
    provider list: a code belongs to all regions that it is listed under. Codes
    are summed before they meet the list, so its repeats multiply nothing."""
    chosen = lookup.where("region_name is not null").select(F.col("region_name").alias("selected_region"), "contract_code").distinct()
    totals = weekly.groupBy("contract_code").agg(*summed(*CALL_COUNTS))
    return chosen.join(totals, "contract_code").select("selected_region", "contract_code", *CALL_COUNTS, *[c.alias(n) for n, c in rate_measures().items()])


def performance_drilldown(weekly: DataFrame) -> DataFrame:
    """Measures of the nation, of regions and of providers, by week and for the
    whole period (``week_ending`` null), from one pass over weekly rows with
    their ``region_name``. Providers without a region form a region of their
    own with a null name, which the ``level`` tells from a total."""
    region, code, week = "region_name", "contract_code", "week_ending"
    sets = [[], [region], [region, code]]
    rows = weekly.groupBy(region, code, week).agg(*summed(*CALL_COUNTS))
    grouped = rows.groupingSets([[*s, *w] for s in sets for w in ([], [week])], region, code, week).agg(
        F.grouping(region).alias("all_regions"), F.grouping(code).alias("all_codes"),
        F.count_distinct(F.col("contract_code")).alias("providers"), *summed(*CALL_COUNTS),
    )
    level = F.when(F.col("all_codes") == 0, "provider").when(F.col("all_regions") == 0, "region").otherwise("nation")
    measures = rate_measures()
    return grouped.select(
        level.alias("level"), week, region, code, "providers", *CALL_COUNTS,
        *[measures[n].alias(n) for n in ("pct_answered_60s", "pct_abandoned", "gap_to_target", "target_status", "rag_status")],
    )


# --- any range of weeks ---------------------------------------------------------------


def active_weeks(weekly: DataFrame, last_seen: DataFrame | None = None) -> DataFrame:
    """A summary that answers for any range of weeks: per week, region and the
    week in which its providers were active before (null: never), how many
    they are and their calls. A provider counts once in a range that begins
    after its previous week, so no range needs the providers themselves.

    For new weeks pass only their rows, and ``last_seen``: each code's latest
    week so far (``contract_code``, ``previous_week``)."""
    codes = weekly.where("calls_received > 0").groupBy("week_ending", "region_name", "contract_code").agg(F.sum("calls_received").alias("calls"))
    previous = F.lag("week_ending").over(Window.partitionBy("contract_code").orderBy("week_ending"))
    codes = codes.withColumn("previous", previous)
    if last_seen is not None:
        codes = codes.join(last_seen, "contract_code", "left").withColumn("previous", F.coalesce("previous", "previous_week"))
    return codes.groupBy("week_ending", "region_name", F.col("previous").alias("previous_week")).agg(
        F.count("*").alias("providers"), F.sum("calls").alias("calls_received")
    )


def providers_in_period(summary: DataFrame) -> DataFrame:
    """Exact numbers of providers and calls for every range between two weeks of
    the ``summary``, per region with activity in the range."""
    bounds = summary.agg(F.min("week_ending").alias("first"), F.max("week_ending").alias("last")).first()
    first, last = (F.lit(bounds[c] or dt.date(1970, 1, 4)) for c in ("first", "last"))
    weeks = summary.select("week_ending").distinct()
    every_week = lambda start, end: F.explode(F.sequence(start, end, F.expr("INTERVAL 7 DAYS")))
    new_to_range = F.col("previous_week").isNull() | (F.col("previous_week") < F.col("first_week"))
    added = (
        summary.withColumn("first_week", every_week(first, F.col("week_ending")))
        .groupBy("region_name", "first_week", "week_ending")
        .agg(F.coalesce(F.sum(F.when(new_to_range, F.col("providers"))), F.lit(0)).alias("providers"), F.sum("calls_received").alias("calls_received"))
    )
    # A week in which a region has no calls still ends a range.
    following = F.lead("week_ending").over(Window.partitionBy("region_name", "first_week").orderBy("week_ending"))
    running = Window.partitionBy("region_name", "first_week").orderBy("week_ending")
    totals = added.select(
        "region_name", "first_week", F.sum("providers").over(running).alias("providers"), F.sum("calls_received").over(running).alias("calls_received"),
        "week_ending", F.coalesce(F.date_sub(following, 7), last).alias("until"),
    ).withColumn("last_week", every_week(F.col("week_ending"), F.col("until")))
    return (
        totals.join(weeks.select(F.col("week_ending").alias("first_week")), "first_week", "left_semi")
        .join(weeks.select(F.col("week_ending").alias("last_week")), "last_week", "left_semi")
        .select("first_week", "last_week", "region_name", "providers", "calls_received")
    )
