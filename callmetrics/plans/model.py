"""The reporting model: clean return lines, then the daily provider table,
provider weeks and national weeks, each with its stored KPIs.

Plan shape at scale: one shuffle brings the lines of each provider week
together. Copies of a line meet there, and the daily and weekly tables are
summed in the same place, so lines cross the network once. A provider that
files a third of all lines is spread over its weeks. Coarser rollups
pre-aggregate map-side before their shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..config import ALL_COUNTS, CALL_COUNTS, DAILY_KEYS, OUTCOME_COUNTS, PROVIDER_KEYS, WEEKLY_KEYS
from ..functions import abandon_pct_half_even, clean_label, meets_flag, pct_half_even, week_ending
from ..operators.partitions import task_count

KPI_COLUMNS = ("pct_answered_60s", "pct_abandoned", "meets_60s_target")

DAILY_COLUMNS = DAILY_KEYS + ALL_COUNTS + ("week_ending",) + KPI_COLUMNS
WEEKLY_COLUMNS = WEEKLY_KEYS + ALL_COUNTS + KPI_COLUMNS
NATIONAL_COLUMNS = ("week_ending",) + ALL_COUNTS + KPI_COLUMNS
PROVIDER_COLUMNS = ("contract_code", "contract_name", "region_code", "region_name")


def valid_count(value: Column) -> Column:
    """A count as supplied; negative 'not available' codes read as null."""
    return F.when(value >= 0, value)


def dedupe_lines(lines: DataFrame, repeats: Observation | None = None) -> DataFrame:
    """Each ``line_id`` once. Reloaded copies carry identical values, so any
    copy may stand for the line, and all of them lie in one provider week, by
    which the lines are dealt out; a stream uses stateful ``dropDuplicates``.
    ``repeats`` observes how many ids occur more than once
    (``repeated_lines``)."""
    if lines.isStreaming:
        return lines.dropDuplicates(["line_id"])
    by_week = ["contract_code", "week_ending"]
    first = F.row_number().over(Window.partitionBy(*by_week, "line_id").orderBy("line_id"))
    copies = lines.repartition(task_count(lines), *by_week).withColumn("__copy", first)
    if repeats is not None:
        copies = copies.observe(repeats, F.count_if(F.col("__copy") == 2).alias("repeated_lines"))
    return copies.filter(F.col("__copy") == 1).drop("__copy")


def labelled_lines(returns: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Return lines as in ``clean_lines``, but with copies and blank codes."""
    return returns.select(
        "line_id",
        "date",
        week_ending("date").alias("week_ending"),
        *[clean_label(k).alias(k) for k in PROVIDER_KEYS],
        *[valid_count(F.col(c)).alias(c) for c in ALL_COUNTS],
        *extra,
    )


def clean_lines(returns: DataFrame, extra: Iterable[str] = (), repeats: Observation | None = None) -> DataFrame:
    """Validated return lines: each line once, labels stripped of surrounding
    white space (null becomes ''), blank-code lines dropped, negative counts
    read as null, and the reporting week added. ``extra`` keeps further
    input columns such as ``submitted_at`` or ``source_file``; ``repeats`` as
    in ``dedupe_lines``."""
    return dedupe_lines(labelled_lines(returns, extra), repeats).filter(F.col("contract_code") != "")


def add_kpis(df: DataFrame) -> DataFrame:
    """Stored KPIs: both rates to 1 dp, half to even, null on a zero
    denominator, and a 0/1 flag for a rounded answer rate of at least 95.
    Recomputing on a table that already has them gives the same values."""
    return df.withColumns(
        {
            "pct_answered_60s": pct_half_even("calls_answered_60s", "calls_answered"),
            "pct_abandoned": abandon_pct_half_even("calls_abandoned", "calls_answered"),
        }
    ).withColumn("meets_60s_target", meets_flag("pct_answered_60s"))


def _sums(zero_when_empty: Iterable[str], null_when_empty: Iterable[str]) -> list[Column]:
    """Sums that read 0, or stay null, when every value of the group is null."""
    return [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in zero_when_empty] + [
        F.sum(c).alias(c) for c in null_when_empty
    ]


def daily_model(lines: DataFrame) -> DataFrame:
    """One row per date and provider labels; each count sums the group's lines
    and is null only when null on every line."""
    dated = lines if "week_ending" in lines.columns else lines.withColumn("week_ending", week_ending("date"))
    # Grouping by the week, too, changes no group, and lets the rows stay where they are.
    return add_kpis(dated.groupBy("week_ending", *DAILY_KEYS).agg(*_sums((), ALL_COUNTS))).select(*DAILY_COLUMNS)


def weekly_model(rows: DataFrame) -> DataFrame:
    """Provider weeks from clean lines or daily rows: call counts sum to 0 when
    every value is null, outcome counts stay null."""
    agg = rows.groupBy(*WEEKLY_KEYS).agg(*_sums(CALL_COUNTS, OUTCOME_COUNTS))
    return add_kpis(agg).select(*WEEKLY_COLUMNS)


def national_model(rows: DataFrame) -> DataFrame:
    """National weeks from clean lines, daily or weekly rows; every week
    present in the input is kept, including weeks whose counts are all 0."""
    agg = rows.groupBy("week_ending").agg(*_sums(CALL_COUNTS, OUTCOME_COUNTS))
    return add_kpis(agg).select(*NATIONAL_COLUMNS)


def region_matcher(regions: DataFrame) -> DataFrame:
    """Region text to canonical region: every code maps to itself and every
    name to its code. Codes are matched before names."""
    by_code = regions.select(
        F.col("region_code").alias("region_text"),
        F.col("region_code").alias("decoded_region_code"),
        F.col("region_name").alias("decoded_region_name"),
        F.lit(0).alias("match_rank"),
    )
    by_name = regions.select(
        F.col("region_name").alias("region_text"),
        F.col("region_code").alias("decoded_region_code"),
        F.col("region_name").alias("decoded_region_name"),
        F.lit(1).alias("match_rank"),
    )
    both = by_code.unionByName(by_name)
    best = both.groupBy("region_text").agg(F.min("match_rank").alias("match_rank"))
    return both.join(best, ["region_text", "match_rank"]).drop("match_rank")


def decode_region(df: DataFrame, regions: DataFrame, text_col: str = "region_code") -> DataFrame:
    """Add ``decoded_region_code`` and ``decoded_region_name`` for the region
    text in ``text_col``: an exact code match, else an exact name match, else
    null. Rows never multiply."""
    matcher = region_matcher(regions)
    return df.join(matcher, df[text_col] == matcher["region_text"], "left").drop("region_text")


def provider_dimension(weekly: DataFrame, regions: DataFrame) -> DataFrame:
    """Providers as seen in the facts: one row per distinct code, name and
    region text, with the region name decoded (a renamed provider has one row
    per name)."""
    distinct = weekly.select("contract_code", "contract_name", "region_code").distinct()
    decoded = decode_region(distinct, regions)
    return decoded.select(
        "contract_code",
        "contract_name",
        "region_code",
        F.col("decoded_region_name").alias("region_name"),
    )
