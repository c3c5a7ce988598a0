"""Scalar column expressions: rates, rounding, bands, calendar and labels."""

from .calendar import as_date, lag_days, week_ending, week_index
from .rates import (
    abandon_pct_half_even,
    as_count,
    abandon_pct_half_up,
    change_pct_half_up,
    gap_half_up,
    gap_to_target,
    idiv,
    mean_half_even,
    mean_half_up,
    meets_flag,
    pct_half_even,
    pct_half_up,
    quotient_half_even,
    quotient_half_up,
    rag_high,
    rag_low,
    ratio,
    round_double_half_up,
    round_half_even,
    safe_pct,
    share_pct,
    target_status,
    tenths,
)
from .text import clean_label, count_label, date_label, pct_label, points_label, ratio_label, strip_space

__all__ = [
    "abandon_pct_half_even",
    "abandon_pct_half_up",
    "as_count",
    "as_date",
    "change_pct_half_up",
    "clean_label",
    "count_label",
    "date_label",
    "gap_half_up",
    "gap_to_target",
    "idiv",
    "lag_days",
    "mean_half_even",
    "mean_half_up",
    "meets_flag",
    "pct_half_even",
    "pct_half_up",
    "pct_label",
    "points_label",
    "quotient_half_even",
    "quotient_half_up",
    "rag_high",
    "rag_low",
    "ratio",
    "ratio_label",
    "round_double_half_up",
    "round_half_even",
    "safe_pct",
    "share_pct",
    "strip_space",
    "target_status",
    "tenths",
    "week_ending",
    "week_index",
]
