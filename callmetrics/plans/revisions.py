"""Figures as they stood on an earlier day, beside today's, and releases of the
weekly table that stay as they were published.

Both follow from when each line arrived. Lines are summed once per provider
week and arrival period; running sums over those few rows then give the table
of any past day, without reading the lines again for each."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ALL_COUNTS, CALL_COUNTS, WEEKLY_KEYS
from ..functions import meets_flag, pct_half_even
from .model import WEEKLY_COLUMNS, add_kpis
from .publish import TABLE_SCHEMAS

#: Days after a week's end on which its figures are published first.
FIRST_PUBLISHED_AFTER = 7


def published_figure_revisions(lines: DataFrame, days: int = FIRST_PUBLISHED_AFTER) -> DataFrame:
    """Calls, answer rate and target flag of every provider week from the lines
    that had arrived ``days`` after its end (null without any), beside the same
    figures from all lines. ``lines`` are clean lines with ``submitted_at``."""
    on_time = F.to_date("submitted_at") <= F.date_add("week_ending", days)
    counts = ("calls_received", "calls_answered", "calls_answered_60s")
    sums = lines.groupBy("week_ending", "contract_code").agg(
        F.count_if(on_time).alias("lines_on_time"),
        *[F.coalesce(F.sum(F.when(on_time, F.col(c))), F.lit(0)).alias(f"first_{c}") for c in counts],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"final_{c}") for c in counts],
    )
    for stage in ("first", "final"):
        sums = sums.withColumn(f"{stage}_pct_answered_60s", pct_half_even(f"{stage}_calls_answered_60s", f"{stage}_calls_answered"))
        sums = sums.withColumn(f"{stage}_meets_target", meets_flag(f"{stage}_pct_answered_60s"))
    known = F.col("lines_on_time") > 0
    figures = ("calls_received", "pct_answered_60s", "meets_target")
    sums = sums.withColumns({f"first_{f}": F.when(known, F.col(f"first_{f}")) for f in figures})
    return sums.select(
        "week_ending", "contract_code", *[f"{stage}_{f}" for f in figures for stage in ("first", "final")],
        (F.col("first_meets_target") != F.col("final_meets_target")).alias("verdict_changed"),
    )


# --- releases -----------------------------------------------------------------------

VERSION_COLUMNS = ("release_date", "next_date", "is_new", "is_changed", "calls_added", *WEEKLY_COLUMNS)
CATALOG = "release_date date, data string, weekly_rows long, calls_received long, new_rows long, changed_rows long"


def row_versions(lines: DataFrame) -> DataFrame:
    """Every state that a row of the weekly table has had at a month's end: from
    which release on, and up to which later one (null: to this day). ``lines``
    are clean lines with ``submitted_at``."""
    arrived = lines.groupBy(*WEEKLY_KEYS, F.last_day("submitted_at").alias("release_date")).agg(*[F.sum(c).alias(c) for c in ALL_COUNTS])
    order = Window.partitionBy(*WEEKLY_KEYS).orderBy("release_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = arrived.select(
        *WEEKLY_KEYS, "release_date",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) if c in CALL_COUNTS else F.sum(c).over(so_far).alias(c) for c in ALL_COUNTS],
    )
    state, before = F.struct(*ALL_COUNTS), F.lag(F.struct(*ALL_COUNTS)).over(order)
    compared = states.select(
        "*", before.isNull().alias("is_new"), (before.isNotNull() & ~before.eqNullSafe(state)).alias("is_changed"),
        (F.col("calls_received") - F.coalesce(F.lag("calls_received").over(order), F.lit(0))).alias("calls_added"),
    ).where("is_new or is_changed")  # late lines without counts make no new state
    return add_kpis(compared.withColumn("next_date", F.lead("release_date").over(order))).select(*VERSION_COLUMNS)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """All releases published under ``root``. Only what stands here exists for
    readers; the current release is the one with the latest date."""
    try:
        return spark.read.schema(CATALOG).parquet(f"{root}/catalog")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], CATALOG)
        raise


def read_release(spark: SparkSession, root: str, date=None) -> DataFrame:
    """The weekly table as published on ``date``, by default the current one."""
    catalog = read_catalog(spark, root)
    found = (catalog if date is None else catalog.where(F.col("release_date") == F.lit(date))).orderBy(F.desc("release_date")).first()
    if found is None:
        raise LookupError("there is no such release")
    schema = T.StructType([*TABLE_SCHEMAS["weekly_metrics"].fields, T.StructField("release_date", T.DateType())])
    rows = spark.read.schema(schema).parquet(f"{root}/{found['data']}")
    return rows.where(F.col("release_date") == F.lit(found["release_date"])).select(*WEEKLY_COLUMNS)


def publish_releases(spark: SparkSession, returns: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Publish the weekly table as it stood at the end of every month in which a
    line arrived, and report how each release differs from the one before.

    The new releases are written to a folder that no reader knows. One small
    file added to the catalog then makes them all visible at once, so a run
    that stops half-way leaves everything as it was, and a release that is in
    the catalog is never written again."""
    months = returns.select(F.last_day("submitted_at").alias("release_date")).distinct()
    pending = months.join(read_catalog(spark, root).select("release_date"), "release_date", "left_anti").checkpoint()
    if not pending.isEmpty():
        versions_at = f"{root}/versions-{uuid.uuid4().hex}"
        row_versions(lines).write.parquet(versions_at)
        versions = spark.read.parquet(versions_at)
        data = f"releases-{uuid.uuid4().hex}"
        for (date,) in pending.collect():  # one a month, each copied from the versions without a shuffle
            valid = (F.col("release_date") <= F.lit(date)) & (F.col("next_date").isNull() | (F.col("next_date") > F.lit(date)))
            versions.where(valid).select(*WEEKLY_COLUMNS).write.parquet(f"{root}/{data}/release_date={date}")
        changes = versions.groupBy("release_date").agg(
            F.count_if("is_new").alias("new_rows"), F.count_if("is_changed").alias("changed_rows"), F.sum("calls_added").alias("calls_added")
        )
        so_far = Window.orderBy("release_date").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
        report = months.join(changes, "release_date", "left").fillna(0).select(
            "release_date", F.lit(data).alias("data"), F.sum("new_rows").over(so_far).alias("weekly_rows"),
            F.sum("calls_added").over(so_far).alias("calls_received"), "new_rows", "changed_rows",
        )
        report.join(pending, "release_date", "left_semi").coalesce(1).write.mode("append").parquet(f"{root}/catalog")
    return read_catalog(spark, root).drop("data")
