"""Data-quality reports on the returns, the provider list and the model.

Each report is a distributed aggregation; none collects rows to the driver.
Where a report needs the distinct values of a large column per group, the
group is first reduced map-side (partial aggregation), so a provider or
source file holding a large share of all lines does not become one hot
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ALL_COUNTS
from ..functions import clean_label, lag_days, strip_space, week_ending
from ..operators.joins import anti_join
from ..operators.windows import series_gaps
from .model import dedupe_lines, valid_count

LATE_AFTER_DAYS = 14


def provider_name_changes(lines: DataFrame) -> DataFrame:
    """Codes that appear with two or more (name, region text) spellings, one
    row per spelling with its first and last date and line count."""
    spellings = lines.groupBy("contract_code", "contract_name", "region_code").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
    )
    counts = spellings.groupBy("contract_code").agg(F.count(F.lit(1)).alias("spellings"))
    changed = counts.filter(F.col("spellings") >= 2).select("contract_code")
    return spellings.join(changed, "contract_code", "left_semi").orderBy(
        "contract_code", "first_date", "contract_name", "region_code"
    )


def _changes(value: Column, window) -> Column:
    """1 on the first row of a sorted group and wherever ``value`` differs
    from the previous row (nulls compare equal), else 0."""
    prev = F.lag(value).over(window)
    first = F.row_number().over(window) == 1
    return F.when(first | ~value.eqNullSafe(prev), F.lit(1)).otherwise(F.lit(0))


def duplicate_lines_report(returns: DataFrame) -> DataFrame:
    """Line ids loaded more than once: copies, distinct full versions (nulls
    equal), first and last load time and distinct source files. One shuffle
    by ``line_id`` serves everything: distinct versions and files are
    counted by comparing neighbours in each id's sorted rows, so no row is
    expanded per distinct count."""
    version = F.struct(*[F.col(c) for c in returns.columns])
    by_version = Window.partitionBy("line_id").orderBy(*[F.col(c).asc_nulls_first() for c in returns.columns])
    by_file = Window.partitionBy("line_id").orderBy(F.col("source_file").asc_nulls_first())
    flagged = returns.select(
        "line_id",
        "submitted_at",
        _changes(version, by_version).alias("new_version"),
        F.when(F.col("source_file").isNull(), F.lit(0)).otherwise(_changes(F.col("source_file"), by_file)).alias("new_file"),
    )
    agg = flagged.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("new_version").cast("long").alias("distinct_versions"),
        F.min("submitted_at").alias("first_loaded"),
        F.max("submitted_at").alias("last_loaded"),
        F.sum("new_file").cast("long").alias("source_files"),
    )
    return agg.filter(F.col("copies") > 1)


def late_returns_report(lines: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per week and provider code with any line more than ``late_after`` days
    late: lines, late lines, the largest lag, calls on late lines and the
    last arrival."""
    lag = lag_days("date", "submitted_at")
    late = lag > F.lit(late_after)
    agg = lines.groupBy("week_ending", "contract_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.max(lag).alias("max_lag_days"),
        F.coalesce(F.sum(F.when(late, F.col("calls_received"))), F.lit(0)).alias("late_calls_received"),
        F.max("submitted_at").alias("last_submitted"),
    )
    return agg.filter(F.col("late_lines") > 0)


def impossible_totals_report(weekly: DataFrame) -> DataFrame:
    """Provider-weeks whose counts cannot all be true, one row per broken
    rule with the excess of the left side over the right."""
    c = F.col
    outcome_excess = F.greatest(c("referred_ambulance") - c("calls_triaged"), c("recommended_etc") - c("calls_triaged"))
    rules = [
        ("in_60s_over_answered", c("calls_answered_60s") - c("calls_answered")),
        ("answered_over_received", c("calls_answered") - c("calls_received")),
        ("answered_abandoned_over_received", c("calls_answered") + c("calls_abandoned") - c("calls_received")),
        ("triaged_over_answered", c("calls_triaged") - c("calls_answered")),
        ("outcomes_over_triaged", outcome_excess),
    ]
    checks = F.array(*[F.struct(F.lit(name).alias("rule"), excess.cast("long").alias("excess")) for name, excess in rules])
    broken = F.filter(checks, lambda r: r["excess"] > 0)
    exploded = weekly.select(
        "week_ending", "region_code", "contract_code", "contract_name", F.explode(broken).alias("r")
    )
    return exploded.select("week_ending", "region_code", "contract_code", "contract_name", "r.rule", "r.excess")


def unknown_providers_report(weekly: DataFrame, provider_lookup: DataFrame) -> DataFrame:
    """Codes filing returns that the provider list does not hold (exact
    match), with names, weeks, calls and first and last week."""
    unknown = anti_join(weekly, provider_lookup, "contract_code")
    return unknown.groupBy("contract_code").agg(
        F.count_distinct("contract_name").alias("names"),
        F.count_distinct("week_ending").alias("weeks"),
        F.sum("calls_received").alias("calls_received"),
        F.min("week_ending").alias("first_week"),
        F.max("week_ending").alias("last_week"),
    )


def lookup_key_conflicts(provider_lookup: DataFrame) -> DataFrame:
    """Codes listed more than once in the provider list."""
    agg = provider_lookup.groupBy("contract_code").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_distinct("contract_name").alias("names"),
        F.count_distinct("region_code").alias("regions"),
        F.count_distinct("region_name").alias("region_names"),
    )
    return agg.filter(F.col("listed") >= 2)


def region_label_conflicts(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Region texts on clean lines that are not exactly a region code, with
    the code they decode to: by exact name, else by code ignoring case."""
    texts = lines.groupBy(F.col("region_code").alias("region_text")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("contract_code").alias("providers"),
    )
    codes = regions.select("region_code")
    not_codes = texts.join(codes, texts["region_text"] == codes["region_code"], "left_anti")
    by_name = regions.groupBy(F.col("region_name").alias("t1")).agg(F.min("region_code").alias("by_name"))
    by_code = regions.groupBy(F.lower("region_code").alias("t2")).agg(F.min("region_code").alias("by_code"))
    out = not_codes.join(by_name, not_codes["region_text"] == F.col("t1"), "left")
    out = out.join(by_code, F.lower(out["region_text"]) == F.col("t2"), "left")
    return out.select(
        "region_text", F.coalesce("by_name", "by_code").alias("decoded_code"), "lines", "providers"
    ).orderBy("region_text")


def provider_series_gaps(weekly: DataFrame) -> DataFrame:
    """Runs of missing weeks inside each provider's weekly series."""
    return series_gaps(weekly, "contract_code", "week_ending").orderBy("contract_code", "gap_start")


def empty_weeks_report(weekly: DataFrame, national: DataFrame) -> DataFrame:
    """Provider weeks and national weeks with no calls received."""
    provider = weekly.filter(F.col("calls_received") == 0).select(
        F.lit("provider").alias("scope"), "week_ending", "region_code", "contract_code", "contract_name", "calls_answered"
    )
    nat = national.filter(F.col("calls_received") == 0).select(
        F.lit("national").alias("scope"),
        "week_ending",
        F.lit(None).cast("string").alias("region_code"),
        F.lit(None).cast("string").alias("contract_code"),
        F.lit(None).cast("string").alias("contract_name"),
        "calls_answered",
    )
    return provider.unionByName(nat)


def outcome_coverage_report(lines: DataFrame) -> DataFrame:
    """Per week: lines, lines carrying each outcome, and triaged calls on lines
    with both outcomes against all triaged calls."""
    both = F.col("referred_ambulance").isNotNull() & F.col("recommended_etc").isNotNull()
    return lines.groupBy("week_ending").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("referred_ambulance").alias("lines_with_ambulance"),
        F.count("recommended_etc").alias("lines_with_etc"),
        F.coalesce(F.sum(F.when(both, F.col("calls_triaged"))), F.lit(0)).alias("triaged_covered"),
        F.coalesce(F.sum("calls_triaged"), F.lit(0)).alias("triaged_total"),
    )


def source_file_arrivals(returns: DataFrame) -> DataFrame:
    """Per source file: rows, distinct lines, repeated rows, providers
    (trimmed, non-blank codes), date coverage, arrival span and the largest
    lag in days. Rows are first reduced to one per file and line (copies of a
    line are identical, so its code is part of that key); the file totals
    then need a single distinct count, of codes, over far fewer rows, so no
    row is expanded per distinct count."""
    per_line = returns.groupBy(
        "source_file", "line_id", F.nullif(strip_space("contract_code"), F.lit("")).alias("code")
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("submitted_at").alias("first_arrival"),
        F.max("submitted_at").alias("last_arrival"),
        F.max(lag_days("date", "submitted_at")).alias("max_lag_days"),
    )
    agg = per_line.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.count("line_id").alias("distinct_lines"),
        F.count_distinct("code").alias("providers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.max("max_lag_days").alias("max_lag_days"),
    )
    return agg.select(
        "source_file",
        F.col("rows").cast("long").alias("rows"),
        F.col("distinct_lines").cast("long").alias("distinct_lines"),
        (F.col("rows") - F.col("distinct_lines")).cast("long").alias("repeated_rows"),
        "providers",
        "first_date",
        "last_date",
        "first_arrival",
        "last_arrival",
        "max_lag_days",
    )


QUARANTINE_REASONS = ("blank_code", "negative_count", "answered_over_received", "in_60s_over_answered")


def quarantine_invalid_returns(returns: DataFrame) -> DataFrame:
    """Each distinct line with each validation reason that applies to it.
    Blank-code lines are kept out of the model; lines with the other reasons
    stay in it (negative counts read as null)."""
    columns = ["line_id", "contract_code", "date", week_ending("date").alias("week_ending"), "source_file", *ALL_COUNTS]
    lines = dedupe_lines(returns.select(*columns))
    code = clean_label("contract_code")
    c = {k: valid_count(F.col(k)) for k in ("calls_received", "calls_answered", "calls_answered_60s")}
    checks = [
        ("blank_code", code == ""),
        ("negative_count", F.greatest(*[F.col(k) < 0 for k in ALL_COUNTS])),
        ("answered_over_received", c["calls_answered"] > c["calls_received"]),
        ("in_60s_over_answered", c["calls_answered_60s"] > c["calls_answered"]),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in checks]),
        lambda r: r.isNotNull(),
    )
    flagged = lines.select("line_id", code.alias("contract_code"), "date", "source_file", F.explode(reasons).alias("reason"))
    return flagged.select("line_id", "reason", "contract_code", "date", "source_file")


def approx_weekly_rate_quantiles(weekly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of provider answer rates per week (rank error at
    most ``n / accuracy``), with the exact count, minimum and maximum."""
    from ..functions import safe_pct

    rates = weekly.filter(F.col("calls_answered") > 0).select(
        "week_ending", safe_pct("calls_answered_60s", "calls_answered").alias("rate")
    )
    agg = rates.groupBy("week_ending").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    return agg.select(
        "week_ending", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        "min_rate", "max_rate",
    )


def providers_per_region_week(lines: DataFrame) -> DataFrame:
    """Distinct reporting providers and lines per week and region text. Lines
    are first counted per provider, so a week's lines never meet in one task."""
    keys = ["week_ending", "region_code"]
    per_provider = lines.groupBy(*keys, "contract_code").agg(F.count(F.lit(1)).alias("lines"))
    return per_provider.groupBy(*keys).agg(
        F.count("contract_code").alias("providers"), F.sum("lines").alias("lines")
    )
