"""Rate, rounding and banding expressions.

Two rounding modes are in use and they disagree on ties:

* ``half_even`` -- the rate is computed in floating point as
  ``num / den * 100`` and rounded to even with ``rint``. This is what the
  stored KPIs and the dashboard datasets hold, including ties that floating
  point misses (23/80 gives 28.7).
* ``half_up`` -- exact rational rounding away from zero, done in integer
  arithmetic (``div``), so SQL-style reports do not depend on floating point.

Everything here is a built-in Spark ``Column`` expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_BANDS, DEFAULT_TARGETS

ColumnOrName = Column | str


def col_(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def idiv(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Integer division truncating toward zero; null when den is 0 or null."""
    return F.call_function("div", col_(num), F.nullif(col_(den), F.lit(0)))


def as_count(value: ColumnOrName) -> Column:
    """A valid numeric cell as a count, truncated toward zero (12.9 gives
    12); a value outside the count range gives null instead of failing."""
    return col_(value).try_cast("long")


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; null when den is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def safe_pct(num: ColumnOrName, den: ColumnOrName, default: float | None = None) -> Column:
    """Unrounded ``num / den * 100``; null (or ``default``) when den is 0 or null."""
    pct = ratio(num, den) * F.lit(100.0)
    return pct if default is None else F.coalesce(pct, F.lit(float(default)))


def share_pct(part: ColumnOrName, other: ColumnOrName, default: float | None = None) -> Column:
    """``part / (part + other) * 100``: the abandon rate."""
    return safe_pct(part, col_(part) + col_(other), default)


# --- half to even (stored KPIs, dashboard) ---------------------------------


def round_half_even(x: ColumnOrName, places: int = 1) -> Column:
    """Round a double to ``places`` decimals with ties to even."""
    scale = float(10**places)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def round_double_half_up(x: ColumnOrName, places: int = 1) -> Column:
    """Round a double away from zero on a tie, for values that are not ratios
    of counts (means of unrounded rates, fitted values)."""
    scale = float(10**places)
    return F.round(col_(x) * F.lit(scale), 0) / F.lit(scale)


def pct_half_even(num: ColumnOrName, den: ColumnOrName, places: int = 1) -> Column:
    """``num / den * 100`` rounded half to even; null on a zero denominator."""
    return round_half_even(safe_pct(num, den), places)


def abandon_pct_half_even(abandoned: ColumnOrName, answered: ColumnOrName) -> Column:
    return pct_half_even(abandoned, col_(abandoned) + col_(answered))


def quotient_half_even(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Exact ``num / den`` for integers ``num >= 0, den > 0``, rounded to the
    nearest integer with ties to even; null when den is 0."""
    n, d = col_(num).cast("long"), F.nullif(col_(den).cast("long"), F.lit(0))
    q = F.call_function("div", n, d)
    twice_r = F.lit(2) * (n - q * d)
    return (
        F.when(twice_r > d, q + 1)
        .when((twice_r == d) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )


def mean_half_even(total: ColumnOrName, count: ColumnOrName, scale: int = 1) -> Column:
    """Mean ``total / count`` of integer values rounded half to even, as a
    double divided by ``scale`` (``scale=10`` for means of values held in
    tenths)."""
    return quotient_half_even(total, count).cast("double") / F.lit(float(scale))


# --- half away from zero (SQL reports) --------------------------------------


def quotient_half_up(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Exact ``num / den`` for integer columns with ``den > 0``, rounded to the
    nearest integer with ties away from zero; the sign of ``num`` is kept and
    a zero result is never negative."""
    n, d = col_(num).cast("long"), col_(den).cast("long")
    mag = idiv(F.lit(2) * F.abs(n) + d, F.lit(2) * d)
    return F.when(n < 0, -mag).otherwise(mag)


def pct_half_up(num: ColumnOrName, den: ColumnOrName, places: int = 1) -> Column:
    """``100 * num / den`` rounded half away from zero to ``places``; exact."""
    scale = 10**places
    return quotient_half_up(col_(num) * F.lit(100 * scale), den).cast("double") / F.lit(
        float(scale)
    )


def abandon_pct_half_up(abandoned: ColumnOrName, answered: ColumnOrName, places: int = 1) -> Column:
    return pct_half_up(abandoned, col_(abandoned) + col_(answered), places)


def gap_half_up(num: ColumnOrName, den: ColumnOrName, target: float = DEFAULT_TARGETS.answer_60s) -> Column:
    """``100 * num / den - target`` to 1 dp, rounded half away from zero on its
    magnitude with the sign kept; exact, never -0.0. ``target`` is taken to
    one decimal place."""
    target_tenths = int(round(target * 10))
    n, d = col_(num).cast("long"), col_(den).cast("long")
    return quotient_half_up(n * F.lit(1000) - F.lit(target_tenths) * d, d).cast("double") / F.lit(10.0)


def change_pct_half_up(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """``100 * (current - previous) / previous`` to 1 dp, half away from zero;
    null when previous is null or 0."""
    cur, prev = col_(current).cast("long"), col_(previous).cast("long")
    return quotient_half_up((cur - prev) * F.lit(1000), F.nullif(prev, F.lit(0))).cast(
        "double"
    ) / F.lit(10.0)


def mean_half_up(total: ColumnOrName, count: ColumnOrName, scale: int = 1) -> Column:
    """Mean of integer values rounded half away from zero, divided by
    ``scale``; null when count is 0."""
    return quotient_half_up(total, F.nullif(col_(count), F.lit(0))).cast("double") / F.lit(float(scale))


def tenths(rate: ColumnOrName) -> Column:
    """A rate already stored to 1 dp, as an exact count of tenths."""
    return F.round(col_(rate) * F.lit(10.0), 0).cast("long")


# --- targets and bands ------------------------------------------------------


def gap_to_target(rate: ColumnOrName, target: float = DEFAULT_TARGETS.answer_60s) -> Column:
    """Signed percentage points from the target, unrounded."""
    return col_(rate) - F.lit(float(target))


def meets_flag(rate: ColumnOrName, target: float = DEFAULT_TARGETS.answer_60s) -> Column:
    """1 when ``rate >= target``, else 0; a null rate gives 0."""
    return F.when(col_(rate) >= F.lit(float(target)), F.lit(1)).otherwise(F.lit(0))


def target_status(meets: Column) -> Column:
    """'Meets Target' when the predicate is true, else 'Below Target' (null
    included)."""
    return F.when(meets, F.lit("Meets Target")).otherwise(F.lit("Below Target"))


def rag_high(
    rate: ColumnOrName,
    green: float = DEFAULT_BANDS.answer_green,
    amber: float = DEFAULT_BANDS.answer_amber,
    null_label: str | None = "Red",
) -> Column:
    """Higher is better: Green at or above ``green``, Amber at or above
    ``amber``, else Red; a null rate gets ``null_label``."""
    r = col_(rate)
    banded = (
        F.when(r >= F.lit(float(green)), F.lit("Green"))
        .when(r >= F.lit(float(amber)), F.lit("Amber"))
        .otherwise(F.lit("Red"))
    )
    return F.when(r.isNull(), F.lit(null_label)).otherwise(banded)


def rag_low(
    rate: ColumnOrName,
    green: float = DEFAULT_BANDS.abandon_green,
    amber: float = DEFAULT_BANDS.abandon_amber,
    null_label: str | None = "Red",
) -> Column:
    """Lower is better: Green at or below ``green``, Amber at or below
    ``amber``, else Red; a null rate gets ``null_label``."""
    r = col_(rate)
    banded = (
        F.when(r <= F.lit(float(green)), F.lit("Green"))
        .when(r <= F.lit(float(amber)), F.lit("Amber"))
        .otherwise(F.lit("Red"))
    )
    return F.when(r.isNull(), F.lit(null_label)).otherwise(banded)
