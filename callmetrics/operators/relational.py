"""Generic selections, rates at any grain and report shaping.

The reports use these with their own parameters: which side of a limit is a
breach, whether the limit is tested on the unrounded ratio or on the rate
rounded half to even, and the grain at which pooled rates are computed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import pct_half_even, safe_pct
from ..sources.tables import REGION_LOOKUP_SCHEMA
from .aggregates import ratio_above, ratio_below


def breach(num: str, den: str, limit: float, side: str = "below", basis: str = "raw") -> Column:
    """``num / den`` beyond ``limit`` percent, with ``den > 0``. ``side`` is
    ``below`` (a target to reach) or ``above`` (a ceiling); ``basis`` is
    ``raw`` for the exact unrounded ratio or ``rounded`` for the rate rounded
    half to even to one decimal."""
    if side not in ("below", "above") or basis not in ("raw", "rounded"):
        raise ValueError("side is 'below' or 'above'; basis is 'raw' or 'rounded'")
    if basis == "raw":
        test = ratio_below(num, den, limit) if side == "below" else ratio_above(num, den, limit)
    else:
        rate = pct_half_even(num, den)
        test = rate < F.lit(float(limit)) if side == "below" else rate > F.lit(float(limit))
    return F.coalesce((F.col(den) > 0) & test, F.lit(False))


def filter_breaches(df: DataFrame, num: str, den: str, limit: float, side: str = "below", basis: str = "raw") -> DataFrame:
    """Rows whose rate breaches ``limit`` (see ``breach``)."""
    return df.filter(breach(num, den, limit, side, basis))


def pooled_rates(df: DataFrame, keys: Sequence[str] = (), rates: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Ratios of sums (not means of ratios), unrounded and times 100, at the
    grain of ``keys`` (none: the grand total). ``rates`` maps an output name
    to (numerator column, denominator column); the default is the answer and
    abandon rates."""
    rates = rates or {
        "pct_answered_60s": ("calls_answered_60s", "calls_answered"),
        "pct_abandoned": ("calls_abandoned", "abandon_base"),
    }
    base = df.withColumn("abandon_base", F.col("calls_abandoned") + F.col("calls_answered"))
    columns = sorted({c for pair in rates.values() for c in pair})
    sums = [F.sum(c).alias(c) for c in columns]
    agg = base.groupBy(*keys).agg(*sums) if keys else base.agg(*sums)
    return agg.select(*keys, *[safe_pct(n, d).alias(name) for name, (n, d) in rates.items()])


def summary_stats(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Minimum, maximum and unweighted mean of each column, nulls skipped."""
    aggs = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max), ("avg", F.avg))]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def distinct_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values of each column."""
    aggs = [F.count_distinct(c).alias(f"distinct_{c}") for c in columns]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def filter_groups(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], predicate: Column) -> DataFrame:
    """Aggregate by ``keys`` and keep the groups satisfying ``predicate``,
    which may refer to the aggregates' names (SQL's HAVING)."""
    return df.groupBy(*keys).agg(*aggs).filter(predicate)


def report_table(df: DataFrame, columns: Mapping[str, Column | str], order: Sequence[Column | str] = ()) -> DataFrame:
    """Select, relabel and format columns for export (``columns`` maps the
    output label to a column or an expression), ordered by ``order``
    evaluated on the input."""
    ordered = df.orderBy(*order) if order else df
    return ordered.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def top_k(df: DataFrame, value: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``value``; ties are settled by
    ``tie_break`` ascending and never extend the result. Spark runs this as
    a top-k per task followed by one merge of at most ``k`` rows per task."""
    return df.orderBy(F.desc(value), *tie_break).limit(k)


def latest_row(df: DataFrame, time: str) -> DataFrame:
    """The row with the greatest ``time``."""
    return df.orderBy(F.desc(time)).limit(1)


def region_dimension(spark: SparkSession, mapping: Mapping[str, str]) -> DataFrame:
    """A joinable region table from a code-to-name mapping."""
    return spark.createDataFrame(sorted(mapping.items()), REGION_LOOKUP_SCHEMA)
