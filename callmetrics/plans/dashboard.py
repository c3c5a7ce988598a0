"""Datasets behind the dashboard pages.

The dashboard drops weeks with no calls, recomputes its rates rounded half
to even, tests targets on the rounded rate and takes each provider's region
name from the provider list entry stored last. Its national figures follow
the date selection only; the region selection applies to provider rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_BANDS, DEFAULT_TARGETS, WEEKLY_KEYS
from ..functions import (
    abandon_pct_half_even,
    mean_half_even,
    pct_half_even,
    quotient_half_even,
    rag_high,
    safe_pct,
    share_pct,
    tenths,
)
from ..operators.aggregates import attach_one_row
from ..operators.joins import lookup_last
from ..operators.windows import period_change_pct, trailing_rows

TARGET = DEFAULT_TARGETS.answer_60s

SLICE_COLUMNS = WEEKLY_KEYS + (
    "region_name",
    "calls_received",
    "calls_answered",
    "calls_answered_60s",
    "calls_abandoned",
    "calls_triaged",
    "pct_60s",
    "pct_abandoned",
    "meets_target",
)


def region_names_last(weekly: DataFrame, provider_lookup: DataFrame) -> DataFrame:
    """Weekly rows with the region name of the provider-list row stored last
    for their code (``provider_lookup`` needs ``lookup_file`` and
    ``lookup_pos`` giving storage order). Rows never multiply or vanish."""
    order = F.struct("lookup_file", "lookup_pos")
    return lookup_last(weekly, provider_lookup, "contract_code", "region_name", order)


def drop_empty_periods(df: DataFrame, volume: str = "calls_received") -> DataFrame:
    """Keep rows with some volume; a partial week with any calls stays."""
    return df.filter(F.col(volume) > 0)


def filter_period(df: DataFrame, start: dt.date | None, end: dt.date | None, col: str = "week_ending") -> DataFrame:
    """Inclusive range; an incomplete pair of bounds means the whole range."""
    if start is None or end is None:
        return df
    return df.filter(F.col(col).between(F.lit(start), F.lit(end)))


def filter_members(df: DataFrame, col: str, values: Sequence[str] | None) -> DataFrame:
    """Selection by value list; ``None`` keeps every non-null value, an empty
    list keeps nothing and null never matches."""
    if values is None:
        return df.filter(F.col(col).isNotNull())
    if not values:
        return df.limit(0)
    return df.filter(F.col(col).isin(list(values)))


def reporting_slice(
    weekly: DataFrame,
    national: DataFrame,
    provider_lookup: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    regions: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The dashboard's base datasets ``(nat, wk)``: non-empty weeks with
    recomputed KPIs; both filtered by date, only ``wk`` by region."""
    wk = drop_empty_periods(region_names_last(weekly, provider_lookup))
    wk = filter_members(filter_period(wk, start, end), "region_name", regions)
    wk = wk.withColumns(
        {
            "pct_60s": pct_half_even("calls_answered_60s", "calls_answered"),
            "pct_abandoned": abandon_pct_half_even("calls_abandoned", "calls_answered"),
        }
    ).withColumn("meets_target", F.coalesce(F.col("pct_60s") >= F.lit(TARGET), F.lit(False)))
    nat = filter_period(drop_empty_periods(national), start, end)
    return nat, wk.select(*SLICE_COLUMNS)


def headline_kpis(nat: DataFrame) -> DataFrame:
    """One row of cards: totals, pooled unrounded rates (0 without a
    denominator), gap to target and weeks whose rounded rate meets it."""
    agg = nat.agg(
        F.coalesce(F.sum("calls_received"), F.lit(0)).alias("total_calls_received"),
        F.coalesce(F.sum("calls_answered"), F.lit(0)).alias("total_calls_answered"),
        F.coalesce(F.sum("calls_answered_60s"), F.lit(0)).alias("total_answered_60s"),
        F.coalesce(F.sum("calls_abandoned"), F.lit(0)).alias("total_abandoned"),
        F.count_if(pct_half_even("calls_answered_60s", "calls_answered") >= F.lit(TARGET)).alias(
            "weeks_meeting_target"
        ),
        F.count(F.lit(1)).alias("weeks"),
    )
    rate = safe_pct("total_answered_60s", "total_calls_answered", default=0.0)
    return agg.select(
        "total_calls_received",
        "total_calls_answered",
        "total_answered_60s",
        "total_abandoned",
        rate.alias("pct_answered_60s"),
        share_pct("total_abandoned", "total_calls_answered", default=0.0).alias("pct_abandoned"),
        (rate - F.lit(TARGET)).alias("gap_to_target"),
        "weeks_meeting_target",
        "weeks",
    )


def provider_summary(wk: DataFrame) -> DataFrame:
    """Provider table: sums, weeks, pooled rates (half to even) and a band
    from the rounded answer rate (null is Red). Best first."""
    agg = wk.groupBy("contract_code", "contract_name", "region_name").agg(
        F.sum("calls_received").alias("total_calls"),
        F.sum("calls_answered").alias("calls_answered"),
        F.sum("calls_answered_60s").alias("calls_answered_60s"),
        F.sum("calls_abandoned").alias("calls_abandoned"),
        F.count_distinct("week_ending").alias("weeks"),
    )
    out = agg.withColumns(
        {
            "pct_60s": pct_half_even("calls_answered_60s", "calls_answered"),
            "pct_abandoned": abandon_pct_half_even("calls_abandoned", "calls_answered"),
        }
    ).withColumn("rag", rag_high("pct_60s", DEFAULT_BANDS.answer_green, DEFAULT_BANDS.answer_amber, "Red"))
    return out.select(
        "contract_code", "contract_name", "region_name", "total_calls", "calls_answered",
        "calls_answered_60s", "calls_abandoned", "weeks", "pct_60s", "pct_abandoned", "rag",
    ).orderBy(F.desc_nulls_last("pct_60s"), "contract_code", "contract_name", F.asc_nulls_first("region_name"))


def region_summary(wk: DataFrame) -> DataFrame:
    """Regional comparison: sums, distinct providers and pooled answer rate
    per region name, best first."""
    agg = wk.groupBy("region_name").agg(
        F.sum("calls_answered").alias("calls_answered"),
        F.sum("calls_answered_60s").alias("calls_answered_60s"),
        F.sum("calls_received").alias("calls_received"),
        F.sum("calls_abandoned").alias("calls_abandoned"),
        F.count_distinct("contract_code").alias("providers"),
    )
    out = agg.withColumn("pct_60s", pct_half_even("calls_answered_60s", "calls_answered"))
    return out.orderBy(F.desc_nulls_last("pct_60s"), F.asc_nulls_first("region_name"))


def _exception_groups(wk: DataFrame, target: float = TARGET) -> DataFrame:
    """Per provider over rows with calls answered: distinct weeks, exception
    rows (rounded rate below target), worst and mean rate, row count."""
    answered = wk.filter(F.col("calls_answered") > 0)
    agg = answered.groupBy("contract_code", "contract_name", "region_name").agg(
        F.count_distinct("week_ending").alias("total_weeks"),
        F.count_if(F.col("pct_60s") < F.lit(float(target))).alias("exception_weeks"),
        F.min("pct_60s").alias("worst_pct"),
        F.avg("pct_60s").alias("avg_pct"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.withColumn(
        "pct_exception",
        quotient_half_even(F.col("exception_weeks") * F.lit(100), "total_weeks").cast("double"),
    )


def exception_profile(wk: DataFrame, target: float = TARGET) -> DataFrame:
    """Exception profile per provider, with ``is_max`` marking every provider
    tied for the most exception rows."""
    groups = _exception_groups(wk, target)
    top = groups.agg(F.max("exception_weeks").alias("max_exceptions"))
    flagged = attach_one_row(groups, top).withColumn(
        "is_max", F.coalesce(F.col("exception_weeks") == F.col("max_exceptions"), F.lit(False))
    )
    return flagged.select(
        "contract_code", "contract_name", "region_name", "total_weeks", "exception_weeks",
        "worst_pct", "avg_pct", "pct_exception", "is_max",
    ).orderBy(F.desc("exception_weeks"), "contract_code", "contract_name", F.asc_nulls_first("region_name"))


def exception_kpis(wk: DataFrame, target: float = TARGET) -> DataFrame:
    """One row of exception cards, aggregated from the exception profile's
    groups: exception rows and their share, providers always below target,
    the lowest weekly rate and the provider with most exception rows (ties
    to the smallest code)."""
    groups = _exception_groups(wk, target)
    agg = groups.agg(
        F.sum("exception_weeks").alias("exception_provider_weeks"),
        F.sum("rows").alias("provider_weeks"),
        F.count_if(F.col("pct_exception") == 100.0).alias("providers_always_below"),
        F.min("worst_pct").alias("lowest_pct"),
        F.min_by(
            "contract_name",
            F.struct(-F.col("exception_weeks"), F.col("contract_code"), F.col("contract_name")),
        ).alias("worst_provider"),
    )
    return agg.select(
        F.coalesce(F.col("exception_provider_weeks"), F.lit(0)).cast("long").alias("exception_provider_weeks"),
        F.coalesce(F.col("provider_weeks"), F.lit(0)).cast("long").alias("provider_weeks"),
        quotient_half_even(F.col("exception_provider_weeks") * F.lit(100), "provider_weeks")
        .cast("double")
        .alias("share_below_pct"),
        "providers_always_below",
        "lowest_pct",
        "worst_provider",
    )


def exception_detail(wk: DataFrame, target: float = TARGET) -> DataFrame:
    """Provider-weeks whose rounded answer rate is below target, worst first,
    banded Amber (at or above the amber cut-off) or Red."""
    below = wk.filter((F.col("calls_answered") > 0) & (F.col("pct_60s") < F.lit(float(target))))
    out = below.select(
        "week_ending", "contract_code", "contract_name", "region_name", "calls_received",
        "pct_60s", "pct_abandoned",
        F.when(F.col("pct_60s") >= F.lit(DEFAULT_BANDS.answer_amber), F.lit("Amber")).otherwise(F.lit("Red")).alias("band"),
    )
    return out.orderBy("pct_60s", "contract_code", "week_ending", "contract_name", F.asc_nulls_first("region_name"))


def high_abandonment(wk: DataFrame, limit: float = DEFAULT_TARGETS.abandon) -> DataFrame:
    """Provider-weeks whose rounded abandon rate is above the limit, highest
    first."""
    over = wk.filter((F.col("calls_answered") > 0) & (F.col("pct_abandoned") > F.lit(float(limit))))
    out = over.select(
        "week_ending", "contract_code", "contract_name", "region_name", "calls_received",
        "calls_abandoned", "pct_abandoned",
    )
    return out.orderBy(F.desc("pct_abandoned"), "contract_code", "week_ending", "contract_name", F.asc_nulls_first("region_name"))


def smoothed_trend(nat: DataFrame) -> DataFrame:
    """Trend page: four-row means of the rounded answer rate (1 dp) and of
    calls (0 dp), both half to even over exact sums, and the unrounded
    percent change in calls. Empty weeks are removed before any window."""
    rate = pct_half_even("calls_answered_60s", "calls_answered")
    base = drop_empty_periods(nat).select("week_ending", "calls_received", rate.alias("pct_answered_60s"))
    w4 = trailing_rows(["week_ending"])
    return base.select(
        "week_ending",
        "calls_received",
        "pct_answered_60s",
        mean_half_even(F.sum(tenths("pct_answered_60s")).over(w4), F.count("pct_answered_60s").over(w4), 10).alias(
            "rolling_4wk_pct_60s"
        ),
        mean_half_even(F.sum("calls_received").over(w4), F.count(F.lit(1)).over(w4)).alias("rolling_4wk_calls"),
        period_change_pct("calls_received", ["week_ending"]).alias("wow_change_pct"),
    ).orderBy("week_ending")


def first_members(df: DataFrame, col: str, n: int = 4) -> DataFrame:
    """The first ``n`` distinct non-null values in code-point order."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col).limit(n)


def compare_providers(wk: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Weekly answer rate for the chosen provider names (exact match); by
    default the first four names."""
    if names is None:
        chosen = wk.join(F.broadcast(first_members(wk, "contract_name")), "contract_name", "left_semi")
    elif not names:
        chosen = wk.limit(0)
    else:
        chosen = wk.filter(F.col("contract_name").isin(list(names)))
    return chosen.select("week_ending", "contract_code", "contract_name", "region_name", "pct_60s").orderBy(
        "contract_name", "week_ending", "contract_code", F.asc_nulls_first("region_name")
    )


def busiest_weeks(nat: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest non-empty national weeks with both rates, no rank."""
    top = drop_empty_periods(nat).orderBy(F.desc("calls_received"), "week_ending").limit(k)
    return top.select(
        "week_ending",
        "calls_received",
        pct_half_even("calls_answered_60s", "calls_answered").alias("pct_answered_60s"),
        abandon_pct_half_even("calls_abandoned", "calls_answered").alias("pct_abandoned"),
    ).orderBy(F.desc("calls_received"), "week_ending")


def national_series(nat: DataFrame) -> DataFrame:
    """Weekly series for the overview charts with a band per week (N/A when
    the rate is null)."""
    base = drop_empty_periods(nat).select(
        "week_ending",
        "calls_received",
        pct_half_even("calls_answered_60s", "calls_answered").alias("pct_answered_60s"),
        abandon_pct_half_even("calls_abandoned", "calls_answered").alias("pct_abandoned"),
    )
    return base.withColumn(
        "rag_60s", rag_high("pct_answered_60s", DEFAULT_BANDS.answer_green, DEFAULT_BANDS.answer_amber, "N/A")
    ).orderBy("week_ending")


def filter_domains(weekly: DataFrame, national: DataFrame, provider_lookup: DataFrame) -> DataFrame:
    """Selection domains: each distinct region name of non-empty provider
    weeks, with the first and last non-empty national week on every row."""
    regions = drop_empty_periods(region_names_last(weekly, provider_lookup)).select("region_name")
    regions = regions.filter(F.col("region_name").isNotNull()).distinct()
    span = drop_empty_periods(national).agg(
        F.min("week_ending").alias("first_week"), F.max("week_ending").alias("last_week")
    )
    return attach_one_row(regions, span).orderBy("region_name")


def slice_star(weekly: DataFrame, provider_lookup: DataFrame, predicate) -> DataFrame:
    """Weekly rows whose provider code has at least one provider-list row
    satisfying ``predicate``; each row at most once."""
    chosen = provider_lookup.filter(F.coalesce(predicate, F.lit(False))).select("contract_code").distinct()
    return weekly.join(chosen, "contract_code", "left_semi").select(
        *weekly.columns
    )


def formatted_exception_table(detail: DataFrame) -> DataFrame:
    """Display labels for the exception list, in its order."""
    from ..functions import count_label, date_label, pct_label
    from ..functions.text import MISSING_LABEL

    return detail.select(
        date_label("week_ending").alias("week_label"),
        F.col("contract_name").alias("provider"),
        F.coalesce(F.col("region_name"), F.lit(MISSING_LABEL)).alias("region"),
        count_label("calls_received").alias("calls_label"),
        pct_label("pct_60s").alias("pct_60s_label"),
        pct_label("pct_abandoned").alias("pct_abandoned_label"),
    )
