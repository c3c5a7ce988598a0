"""Standard reports over the weekly and national model tables.

These follow SQL conventions: rates are rounded half away from zero to one
decimal place with exact integer arithmetic, target tests use the unrounded
ratio unless a report says it reads the stored flag, and joins to the
provider list pair each fact with every provider row of its code (a code
listed twice counts twice, as a plain SQL join would).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_TARGETS
from ..functions import (
    abandon_pct_half_up,
    change_pct_half_up,
    gap_half_up,
    mean_half_up,
    pct_half_up,
    round_double_half_up,
    safe_pct,
    target_status,
    tenths,
)
from ..operators.aggregates import (
    abandon_breach,
    answer_breach,
    ratio_at_least,
    ratio_at_most,
)
from ..operators.joins import join_providers
from ..operators.windows import previous_value, rank_desc, trailing_rows

TARGET = DEFAULT_TARGETS.answer_60s


def _rag_high_ratio(num, den, green: float, amber: float):
    return (
        F.when(F.coalesce(ratio_at_least(num, den, green), F.lit(False)), F.lit("Green"))
        .when(F.coalesce(ratio_at_least(num, den, amber), F.lit(False)), F.lit("Amber"))
        .otherwise(F.lit("Red"))
    )


def _rag_low_ratio(num, den, green: float, amber: float):
    return (
        F.when(F.coalesce(ratio_at_most(num, den, green), F.lit(False)), F.lit("Green"))
        .when(F.coalesce(ratio_at_most(num, den, amber), F.lit(False)), F.lit("Amber"))
        .otherwise(F.lit("Red"))
    )


# --- national -----------------------------------------------------------------


def national_weekly_kpis(national: DataFrame) -> DataFrame:
    """Every national week with its seven counts, four rates (half away from
    zero), the change in calls from the previous week present, and whether
    the unrounded answer ratio meets the target."""
    return national.select(
        "week_ending",
        "calls_received",
        "calls_answered",
        "calls_answered_60s",
        "calls_abandoned",
        "calls_triaged",
        "referred_ambulance",
        "recommended_etc",
        pct_half_up("calls_answered_60s", "calls_answered").alias("pct_answered_60s"),
        abandon_pct_half_up("calls_abandoned", "calls_answered").alias("pct_abandoned"),
        pct_half_up("referred_ambulance", "calls_triaged").alias("pct_referred_ambulance"),
        pct_half_up("recommended_etc", "calls_triaged").alias("pct_recommended_etc"),
        (F.col("calls_received") - previous_value("calls_received", ["week_ending"])).alias(
            "wow_calls_change"
        ),
        target_status(
            F.coalesce(ratio_at_least("calls_answered_60s", "calls_answered", TARGET), F.lit(False))
        ).alias("target_status"),
    ).orderBy("week_ending")


def period_summary(national: DataFrame) -> DataFrame:
    """One row for the whole period: range, totals, the unweighted mean of the
    stored weekly rates (summed as exact tenths) and weeks meeting target by
    the stored flag."""
    agg = national.agg(
        F.min("week_ending").alias("period_start"),
        F.max("week_ending").alias("period_end"),
        F.count_distinct("week_ending").alias("weeks_in_period"),
        F.sum("calls_received").alias("total_calls_received"),
        F.sum("calls_answered").alias("total_calls_answered"),
        F.sum("calls_abandoned").alias("total_abandoned"),
        F.sum(tenths("pct_answered_60s")).alias("t60"),
        F.count("pct_answered_60s").alias("n60"),
        F.sum(tenths("pct_abandoned")).alias("tab"),
        F.count("pct_abandoned").alias("nab"),
        F.count_if(F.col("meets_60s_target") == 1).alias("weeks_meeting_target"),
        F.count(F.lit(1)).alias("total_weeks"),
    )
    return agg.select(
        "period_start",
        "period_end",
        "weeks_in_period",
        "total_calls_received",
        "total_calls_answered",
        "total_abandoned",
        mean_half_up("t60", "n60", 10).alias("avg_pct_answered_60s"),
        mean_half_up("tab", "nab", 10).alias("avg_pct_abandoned"),
        "weeks_meeting_target",
        "total_weeks",
        pct_half_up("weeks_meeting_target", F.nullif(F.col("total_weeks"), F.lit(0)), 0).alias(
            "pct_weeks_meeting_target"
        ),
    )


def national_trend(national: DataFrame) -> DataFrame:
    """National trend: percent change in demand from the previous row and
    four-row rolling means of calls (0 dp) and of the stored answer rate
    (1 dp, nulls skipped but occupying a slot)."""
    w4 = trailing_rows(["week_ending"])
    prev = previous_value("calls_received", ["week_ending"])
    return national.select(
        "week_ending",
        "calls_received",
        "calls_answered_60s",
        "pct_answered_60s",
        "pct_abandoned",
        change_pct_half_up("calls_received", prev).alias("wow_demand_change_pct"),
        mean_half_up(F.sum("calls_received").over(w4), F.count(F.lit(1)).over(w4)).alias(
            "rolling_4wk_avg_calls"
        ),
        mean_half_up(
            F.sum(tenths("pct_answered_60s")).over(w4), F.count("pct_answered_60s").over(w4), 10
        ).alias("rolling_4wk_avg_60s"),
        "meets_60s_target",
    ).orderBy("week_ending")


def peak_demand(national: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` weeks with most calls (ties by earlier week, never extending
    the result), with the demand rank among all weeks."""
    ranked = national.select(
        "week_ending",
        "calls_received",
        "pct_answered_60s",
        "pct_abandoned",
        rank_desc("calls_received").alias("demand_rank"),
    )
    return ranked.orderBy(F.desc("calls_received"), "week_ending").limit(k)


def latest_week_kpis(national: DataFrame) -> DataFrame:
    """The most recent national week, even when all its counts are 0, with the
    status read from the stored flag."""
    latest = national.orderBy(F.desc("week_ending")).limit(1)
    return latest.select(
        F.col("week_ending").alias("latest_week"),
        "calls_received",
        "calls_answered",
        "pct_answered_60s",
        "pct_abandoned",
        target_status(F.col("meets_60s_target") == 1).alias("target_status"),
    )


def linear_trend(national: DataFrame) -> DataFrame:
    """Least-squares line of weekly calls on the week index (weeks since the
    first Sunday of 2024): slope, intercept and the fitted value per week."""
    from ..functions import week_index
    from ..operators.aggregates import attach_one_row

    points = national.select("week_ending", "calls_received", week_index("week_ending").alias("x"))
    fit = points.agg(
        F.regr_slope(F.col("calls_received").cast("double"), "x").alias("slope"),
        F.regr_intercept(F.col("calls_received").cast("double"), "x").alias("intercept"),
        F.count_distinct("x").alias("distinct_x"),
    ).select(
        F.when(F.col("distinct_x") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("distinct_x") >= 2, F.col("intercept")).alias("intercept"),
    )
    out = attach_one_row(points, fit)
    return out.select(
        "week_ending",
        "calls_received",
        "slope",
        "intercept",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"),
    ).orderBy("week_ending")


# --- providers ----------------------------------------------------------------


def provider_league(weekly: DataFrame, providers: DataFrame) -> DataFrame:
    """Whole-period league: totals, pooled rates, weeks reported and weeks on
    target (stored flag) per provider and region name; RAG from the unrounded
    pooled ratio at 95/90. Best answer rate first."""
    paired = join_providers(weekly, providers)
    agg = paired.groupBy("contract_code", "contract_name", "region_name").agg(
        F.sum("calls_received").alias("total_calls_received"),
        F.sum("calls_answered").alias("total_calls_answered"),
        F.sum("calls_answered_60s").alias("total_answered_60s"),
        F.sum("calls_abandoned").alias("total_abandoned"),
        F.count_distinct("week_ending").alias("weeks_reported"),
        F.count_if(F.col("meets_60s_target") == 1).alias("weeks_meeting_target"),
    )
    out = agg.select(
        "region_name",
        "contract_code",
        "contract_name",
        "total_calls_received",
        "total_calls_answered",
        "total_answered_60s",
        pct_half_up("total_answered_60s", "total_calls_answered").alias("pct_answered_60s"),
        abandon_pct_half_up("total_abandoned", "total_calls_answered").alias("pct_abandoned"),
        "weeks_reported",
        "weeks_meeting_target",
        _rag_high_ratio("total_answered_60s", "total_calls_answered", 95.0, 90.0).alias("rag_status"),
    )
    return out.orderBy(
        F.desc_nulls_last("pct_answered_60s"), "contract_code", "contract_name", F.asc_nulls_first("region_name")
    )


def provider_weekly_trend(weekly: DataFrame, providers: DataFrame) -> DataFrame:
    """Provider-week series with stored rates and a four-row rolling mean of
    the unrounded answer rate within each provider code."""
    paired = join_providers(weekly, providers)
    order = ["week_ending", "contract_name", "region_code", F.asc_nulls_first("region_name")]
    w4 = trailing_rows(order, ["contract_code"])
    rolling = F.avg(safe_pct("calls_answered_60s", "calls_answered")).over(w4)
    out = paired.select(
        "week_ending",
        "contract_code",
        "contract_name",
        "region_name",
        "calls_received",
        "calls_answered",
        "calls_answered_60s",
        "calls_abandoned",
        "pct_answered_60s",
        "pct_abandoned",
        "meets_60s_target",
        round_double_half_up(rolling, 1).alias("rolling_4wk_pct_60s"),
        "region_code",
    )
    return out.orderBy("contract_code", *order).drop("region_code")


def regional_weekly(weekly: DataFrame, providers: DataFrame) -> DataFrame:
    """Per week, provider-list region name and the facts' region code: four
    sums and pooled rates."""
    paired = join_providers(weekly, providers)
    agg = paired.groupBy("week_ending", "region_name", "region_code").agg(
        F.sum("calls_received").alias("calls_received"),
        F.sum("calls_answered").alias("calls_answered"),
        F.sum("calls_answered_60s").alias("calls_answered_60s"),
        F.sum("calls_abandoned").alias("calls_abandoned"),
    )
    out = agg.select(
        "week_ending",
        "region_name",
        "region_code",
        "calls_received",
        "calls_answered",
        "calls_answered_60s",
        "calls_abandoned",
        pct_half_up("calls_answered_60s", "calls_answered").alias("pct_answered_60s"),
        abandon_pct_half_up("calls_abandoned", "calls_answered").alias("pct_abandoned"),
    )
    return out.orderBy("week_ending", F.asc_nulls_first("region_name"), "region_code")


def region_comparison(weekly: DataFrame, providers: DataFrame) -> DataFrame:
    """Whole-period comparison per region name (unknown providers grouped
    under null): providers, calls and pooled rates, best first."""
    paired = join_providers(weekly, providers)
    agg = paired.groupBy("region_name").agg(
        F.count_distinct("contract_code").alias("n_providers"),
        F.sum("calls_received").alias("total_calls"),
        F.sum("calls_answered").alias("answered"),
        F.sum("calls_answered_60s").alias("answered_60s"),
        F.sum("calls_abandoned").alias("abandoned"),
    )
    out = agg.select(
        "region_name",
        "n_providers",
        "total_calls",
        pct_half_up("answered_60s", "answered").alias("pct_answered_60s"),
        abandon_pct_half_up("abandoned", "answered").alias("pct_abandoned"),
    )
    return out.orderBy(F.desc_nulls_last("pct_answered_60s"), F.asc_nulls_first("region_name"))


def disposition_rates(weekly: DataFrame) -> DataFrame:
    """Where triaged calls go, per provider code, name and region text:
    ambulance and emergency-treatment totals and rates. Providers with no
    triaged calls are left out; the code itself is not shown."""
    agg = weekly.groupBy("contract_code", "contract_name", "region_code").agg(
        F.sum("calls_triaged").alias("total_triaged"),
        F.sum("referred_ambulance").alias("referred_ambulance"),
        F.sum("recommended_etc").alias("recommended_etc"),
    ).filter(F.col("total_triaged") > 0)
    out = agg.select(
        "contract_name",
        "region_code",
        "total_triaged",
        "referred_ambulance",
        "recommended_etc",
        pct_half_up("referred_ambulance", "total_triaged").alias("pct_ambulance"),
        pct_half_up("recommended_etc", "total_triaged").alias("pct_etc"),
        "contract_code",
    )
    return out.orderBy(F.desc_nulls_last("pct_ambulance"), "contract_code", "contract_name", "region_code").drop(
        "contract_code"
    )


def provider_rag(weekly: DataFrame) -> DataFrame:
    """Red/amber/green per provider code, name and region text: answer rate at
    95/88 and abandon rate at 5/8, both from unrounded pooled ratios."""
    agg = weekly.groupBy("contract_code", "contract_name", "region_code").agg(
        F.sum("calls_answered").alias("answered"),
        F.sum("calls_answered_60s").alias("answered_60s"),
        F.sum("calls_abandoned").alias("abandoned"),
    )
    return agg.select(
        "contract_code",
        "contract_name",
        "region_code",
        pct_half_up("answered_60s", "answered").alias("overall_pct_60s"),
        _rag_high_ratio("answered_60s", "answered", 95.0, 88.0).alias("rag_60s"),
        _rag_low_ratio("abandoned", F.col("abandoned") + F.col("answered"), 5.0, 8.0).alias("rag_abandoned"),
    )


# --- exceptions -----------------------------------------------------------------


def exception_weeks(weekly: DataFrame, providers: DataFrame) -> DataFrame:
    """Provider-weeks whose unrounded answer ratio is below target, with the
    gap to target, worst first. A row may show 95.0 with a gap of 0.0."""
    below = weekly.filter(answer_breach())
    paired = join_providers(below, providers)
    out = paired.select(
        "week_ending",
        "region_name",
        "contract_code",
        "contract_name",
        "calls_received",
        "calls_answered",
        "calls_answered_60s",
        pct_half_up("calls_answered_60s", "calls_answered").alias("pct_answered_60s"),
        gap_half_up("calls_answered_60s", "calls_answered", TARGET).alias("gap_to_target"),
    )
    return out.orderBy("gap_to_target", "contract_code", "week_ending", "contract_name", F.asc_nulls_first("region_name"))


def persistent_exceptions(weekly: DataFrame, providers: DataFrame) -> DataFrame:
    """Per provider and region name, over weeks with calls answered: weeks,
    exception weeks and their share (0 dp). Providers without exceptions
    stay in the list."""
    answered = weekly.filter(F.col("calls_answered") > 0)
    paired = join_providers(answered, providers)
    agg = paired.groupBy("contract_code", "contract_name", "region_name").agg(
        F.count(F.lit(1)).alias("total_weeks"),
        F.count_if(answer_breach()).alias("exception_weeks"),
    )
    out = agg.select(
        "region_name",
        "contract_code",
        "contract_name",
        "total_weeks",
        "exception_weeks",
        pct_half_up("exception_weeks", "total_weeks", 0).alias("pct_weeks_below_target"),
    )
    return out.orderBy(
        F.desc("pct_weeks_below_target"), F.desc("exception_weeks"), "contract_code", "contract_name",
        F.asc_nulls_first("region_name"),
    )


def abandonment_exceptions(weekly: DataFrame, providers: DataFrame) -> DataFrame:
    """Provider-weeks with calls answered whose unrounded abandon ratio is
    above the limit, highest first."""
    over = weekly.filter(abandon_breach())
    paired = join_providers(over, providers)
    out = paired.select(
        "week_ending",
        "region_name",
        "contract_code",
        "contract_name",
        "calls_received",
        "calls_abandoned",
        abandon_pct_half_up("calls_abandoned", "calls_answered").alias("pct_abandoned"),
    )
    return out.orderBy(F.desc("pct_abandoned"), "contract_code", "week_ending", "contract_name", F.asc_nulls_first("region_name"))


def exception_count(weekly: DataFrame, target: float = TARGET) -> DataFrame:
    """Per provider code: weekly rows whose stored answer rate is below target
    (a null stored rate is not counted) and all weekly rows."""
    return weekly.groupBy("contract_code").agg(
        F.count_if(F.col("pct_answered_60s") < F.lit(float(target))).alias("exception_weeks"),
        F.count(F.lit(1)).alias("weekly_rows"),
    )


def exception_gaps(weekly: DataFrame, target: float = TARGET) -> DataFrame:
    """Rows selected by the stored rate, reporting calls, the unrounded rate
    and its gap to target, worst first."""
    below = weekly.filter(F.col("pct_answered_60s") < F.lit(float(target)))
    raw = safe_pct("calls_answered_60s", "calls_answered")
    out = below.select(
        "week_ending",
        "contract_code",
        "contract_name",
        "region_code",
        "calls_received",
        raw.alias("pct_answered_60s_raw"),
        (raw - F.lit(float(target))).alias("gap_to_target"),
    )
    return out.orderBy("gap_to_target", "contract_code", "week_ending", "contract_name", "region_code")


def disposition_breakdown(weekly: DataFrame) -> DataFrame:
    """Triaged, ambulance and emergency-treatment totals per provider code and
    name, one row per series. Triaged is the outcomes' denominator, so the
    series overlap and do not add up to a total."""
    agg = weekly.groupBy("contract_code", "contract_name").agg(
        F.coalesce(F.sum("calls_triaged"), F.lit(0)).alias("calls_triaged"),
        F.sum("referred_ambulance").alias("referred_ambulance"),
        F.sum("recommended_etc").alias("recommended_etc"),
    )
    return agg.unpivot(
        ["contract_code", "contract_name"],
        ["calls_triaged", "referred_ambulance", "recommended_etc"],
        "series",
        "value",
    )


def provider_scorecard(weekly: DataFrame, target: float = TARGET) -> DataFrame:
    """One row per provider code: weeks, calls, pooled answer rate, exception
    and abandonment-breach weeks, the least-squares slope of weekly demand and
    the latest week."""
    from ..functions import week_index

    per_week = weekly.groupBy("contract_code", "week_ending").agg(
        F.sum("calls_received").alias("calls_received"),
        F.sum("calls_answered").alias("answered"),
        F.sum("calls_answered_60s").alias("answered_60s"),
        F.count_if(answer_breach(target=target)).alias("exception_rows"),
        F.count_if(abandon_breach()).alias("breach_rows"),
    )
    x = week_index("week_ending")
    agg = per_week.groupBy("contract_code").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("calls_received").alias("calls_received"),
        F.sum("answered").alias("answered"),
        F.sum("answered_60s").alias("answered_60s"),
        F.sum("exception_rows").alias("exception_weeks"),
        F.sum("breach_rows").alias("abandon_breach_weeks"),
        F.regr_slope(F.col("calls_received").cast("double"), x).alias("slope"),
        F.max("week_ending").alias("latest_week"),
    )
    return agg.select(
        "contract_code",
        "weeks",
        "calls_received",
        pct_half_up("answered_60s", "answered").alias("pct_answered_60s"),
        "exception_weeks",
        "abandon_breach_weeks",
        F.when(F.col("weeks") >= 2, F.col("slope")).alias("demand_slope"),
        "latest_week",
    )


__all__ = [
    "abandonment_exceptions",
    "disposition_breakdown",
    "disposition_rates",
    "exception_count",
    "exception_gaps",
    "exception_weeks",
    "latest_week_kpis",
    "linear_trend",
    "national_trend",
    "national_weekly_kpis",
    "peak_demand",
    "period_summary",
    "persistent_exceptions",
    "provider_league",
    "provider_rag",
    "provider_scorecard",
    "provider_weekly_trend",
    "region_comparison",
    "regional_weekly",
]
