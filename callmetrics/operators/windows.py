"""Row-based and calendar-based window operators.

Row-based windows take the previous *rows* of a series; calendar windows
take the weeks that lie a fixed number of days back, so the two disagree
when a week is missing. Provider series are always partitioned by provider;
only the national series (one row per week, so bounded by the calendar) is
windowed without a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(order: Sequence[str], keys: Sequence[str] = ()) -> WindowSpec:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*order)


def trailing_rows(order: Sequence[str], keys: Sequence[str] = (), n: int = 4) -> WindowSpec:
    """This row and up to ``n - 1`` rows before it."""
    return series_window(order, keys).rowsBetween(-(n - 1), 0)


def previous_value(value: str, order: Sequence[str], keys: Sequence[str] = ()) -> Column:
    """The previous row's value; null on the first row."""
    return F.lag(value).over(series_window(order, keys))


def period_change(value: str, order: Sequence[str], keys: Sequence[str] = ()) -> Column:
    """Value minus the previous row's value; null on the first row."""
    return F.col(value) - previous_value(value, order, keys)


def period_change_pct(value: str, order: Sequence[str], keys: Sequence[str] = ()) -> Column:
    """Unrounded percent change from the previous row; null on the first row
    or when the previous value is 0."""
    prev = previous_value(value, order, keys)
    return F.try_divide((F.col(value) - prev).cast("double") * F.lit(100.0), prev.cast("double"))


def rolling_mean(value: str, order: Sequence[str], keys: Sequence[str] = (), n: int = 4) -> Column:
    """Mean of this row and up to ``n - 1`` rows before it; nulls take a slot
    but are skipped."""
    return F.avg(value).over(trailing_rows(order, keys, n))


def day_number(date: str) -> Column:
    return F.unix_date(F.col(date))


def calendar_window(date: str, keys: Sequence[str], start_days: int, end_days: int) -> WindowSpec:
    """Rows whose date lies ``start_days``..``end_days`` from this row's date."""
    return Window.partitionBy(*keys).orderBy(day_number(date)).rangeBetween(start_days, end_days)


def calendar_previous(value: str, date: str, keys: Sequence[str], days: int = 7) -> Column:
    """The value of the row exactly ``days`` earlier in the same series; null
    when that row is absent. Assumes one row per key and date."""
    return F.max(value).over(calendar_window(date, keys, -days, -days))


def rank_desc(value: str, keys: Sequence[str] = ()) -> Column:
    """1 + the number of rows with a strictly larger value."""
    return F.rank().over(series_window([F.desc(value)], keys))


def series_gaps(df: DataFrame, key: str, date: str, step_days: int = 7) -> DataFrame:
    """Runs of missing periods between consecutive dates of each series: one
    row per gap with its first and last missing date and its length."""
    prev = F.lag(date).over(Window.partitionBy(key).orderBy(date))
    pairs = df.select(key, date).distinct().withColumn("prev", prev)
    gaps = pairs.filter(F.datediff(F.col(date), F.col("prev")) > step_days)
    return gaps.select(
        key,
        F.date_add("prev", step_days).alias("gap_start"),
        F.date_sub(F.col(date), step_days).alias("gap_end"),
        (F.datediff(F.col(date), F.col("prev")) / step_days - 1).cast("long").alias("missing_weeks"),
    )
