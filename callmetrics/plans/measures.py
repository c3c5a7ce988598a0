"""Measures at any grain under any selection, and calendar-based time
measures.

``evaluate_measures`` is the model's general query: choose dimensions,
measures and filters on the provider and region dimensions; the facts are
restricted through semi-joins (a selection never multiplies fact rows) and
aggregated once at the requested grain. Calendar measures compare a week
with the week exactly seven days earlier, or average the weeks present in
the last 28 days, so a missing week stays missing instead of being bridged
by the previous row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_BANDS, DEFAULT_TARGETS
from ..functions import gap_to_target, rag_high, safe_pct, share_pct, target_status
from ..operators.windows import calendar_previous, calendar_window


def standard_measures(target: float = DEFAULT_TARGETS.answer_60s) -> dict[str, Column]:
    """Sums, pooled unrounded rates, status, gap and band, as aggregate
    expressions over weekly facts."""
    answered = F.sum("calls_answered")
    in_60s = F.sum("calls_answered_60s")
    abandoned = F.sum("calls_abandoned")
    rate = safe_pct(in_60s, answered)
    return {
        "calls_received": F.sum("calls_received"),
        "calls_answered": answered,
        "calls_answered_60s": in_60s,
        "calls_abandoned": abandoned,
        "pct_answered_60s": rate,
        "pct_abandoned": share_pct(abandoned, answered),
        "target_status": target_status(F.coalesce(rate >= F.lit(float(target)), F.lit(False))),
        "gap_to_target": gap_to_target(rate, target),
        "rag_60s": rag_high(rate, DEFAULT_BANDS.answer_green, DEFAULT_BANDS.answer_amber, "Red"),
    }


def evaluate_measures(
    weekly: DataFrame,
    dims: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
    fact_filter: Column | None = None,
    providers: DataFrame | None = None,
    provider_filter: Column | None = None,
) -> DataFrame:
    """Measures grouped by ``dims`` (none: one grand-total row). Facts may be
    filtered directly, or through the provider list: only codes having a
    provider row that satisfies ``provider_filter`` are kept, each fact row
    at most once."""
    facts = weekly if fact_filter is None else weekly.filter(fact_filter)
    if providers is not None and provider_filter is not None:
        chosen = providers.filter(F.coalesce(provider_filter, F.lit(False))).select("contract_code").distinct()
        facts = facts.join(chosen, "contract_code", "left_semi")
    chosen_measures = dict(measures or standard_measures())
    aggs = [expr.alias(name) for name, expr in chosen_measures.items()]
    grouped = facts.groupBy(*dims).agg(*aggs) if dims else facts.agg(*aggs)
    return grouped


def code_weeks(weekly: DataFrame) -> DataFrame:
    """Calls received per provider code and week."""
    return weekly.groupBy("contract_code", "week_ending").agg(F.sum("calls_received").alias("calls_received"))


def calendar_change_pct(weekly: DataFrame, days: int = 7) -> DataFrame:
    """Percent change in calls per provider against exactly ``days`` earlier;
    null when that week is absent or had no calls."""
    weeks = code_weeks(weekly)
    with_prev = weeks.withColumn(
        "prev_calls", calendar_previous("calls_received", "week_ending", ["contract_code"], days)
    )
    return with_prev.select(
        "contract_code",
        "week_ending",
        "calls_received",
        "prev_calls",
        safe_pct(F.col("calls_received") - F.col("prev_calls"), "prev_calls").alias("wow_change_pct"),
    )


def calendar_rolling_mean(weekly: DataFrame, days: int = 28) -> DataFrame:
    """Mean weekly calls per provider over the weeks present in the ``days``
    days ending on each week."""
    weeks = code_weeks(weekly)
    w = calendar_window("week_ending", ["contract_code"], -(days - 1), 0)
    return weeks.select(
        "contract_code",
        "week_ending",
        "calls_received",
        F.count(F.lit(1)).over(w).alias("weeks_in_window"),
        F.avg("calls_received").over(w).alias("rolling_28d_avg_calls"),
    )


def demand_matrix(weekly: DataFrame, row_key: str = "contract_name") -> DataFrame:
    """Calls received per provider name and week, one row for each cell of a
    demand heatmap that has a value. Names that share a week add up."""
    return weekly.groupBy(row_key, "week_ending").agg(F.sum("calls_received").alias("calls_received"))
