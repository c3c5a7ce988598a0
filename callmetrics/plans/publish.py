"""Refreshes: build the model from return lines or from workbooks, publish
the five tables, export them as CSV and summarise a load."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import CALL_COUNTS, DAILY_KEYS, DEFAULT_LAYOUT, SheetLayout
from ..functions import week_ending
from ..operators.partitions import task_count
from ..operators.reshape import pivot_metrics, workbook_observations
from ..sources.sinks import export_csv, keep, new_folder, read_written, register, scan_csv, table_folder, write_table
from ..sources.workbooks import open_workbooks, scan_workbooks, workbook_cells
from .model import (
    DAILY_COLUMNS,
    NATIONAL_COLUMNS,
    PROVIDER_COLUMNS,
    WEEKLY_COLUMNS,
    add_kpis,
    clean_lines,
    daily_model,
    national_model,
    provider_dimension,
    weekly_model,
)

MODEL_TABLES = ("daily_metrics", "weekly_metrics", "national_weekly", "providers", "regions")

_COUNT = T.LongType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_KPI = [("pct_answered_60s", T.DoubleType()), ("pct_abandoned", T.DoubleType()), ("meets_60s_target", T.IntegerType())]
_LABELS = [("region_code", T.StringType()), ("contract_code", T.StringType()), ("contract_name", T.StringType())]
_COUNTS = [(c, _COUNT) for c in DAILY_COLUMNS if c.startswith(("calls_", "referred_", "recommended_"))]

TABLE_SCHEMAS = {
    "daily_metrics": _schema([("date", T.DateType()), *_LABELS, *_COUNTS, ("week_ending", T.DateType()), *_KPI]),
    "weekly_metrics": _schema([("week_ending", T.DateType()), *_LABELS, *_COUNTS, *_KPI]),
    "national_weekly": _schema([("week_ending", T.DateType()), *_COUNTS, *_KPI]),
    "providers": _schema([(c, T.StringType()) for c in PROVIDER_COLUMNS]),
    "regions": _schema([("region_code", T.StringType()), ("region_name", T.StringType())]),
}

TABLE_COLUMNS = {
    "daily_metrics": list(DAILY_COLUMNS),
    "weekly_metrics": list(WEEKLY_COLUMNS),
    "national_weekly": list(NATIONAL_COLUMNS),
    "providers": list(PROVIDER_COLUMNS),
    "regions": ["region_code", "region_name"],
}

PARTITIONS = {"daily_metrics": "week_ending", "weekly_metrics": "week_ending", "national_weekly": None,
              "providers": None, "regions": None}


@dataclass
class Model:
    """The five model tables as DataFrames."""

    daily: DataFrame
    weekly: DataFrame
    national: DataFrame
    providers: DataFrame
    regions: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "daily_metrics": self.daily,
            "weekly_metrics": self.weekly,
            "national_weekly": self.national,
            "providers": self.providers,
            "regions": self.regions,
        }


def model_from_returns(returns: DataFrame, regions: DataFrame) -> Model:
    """The model built from submitted return lines."""
    lines = clean_lines(returns)
    weekly = weekly_model(lines)
    return Model(
        daily=daily_model(lines),
        weekly=weekly,
        national=national_model(lines),
        providers=provider_dimension(weekly, regions),
        regions=regions.select("region_code", "region_name"),
    )


def write_model_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Replace one model table under ``root`` and return it read back."""
    path = table_folder(root, name)
    write_table(df.select(*TABLE_COLUMNS[name]), path, PARTITIONS[name])
    return read_written(spark, path, TABLE_SCHEMAS[name], TABLE_COLUMNS[name])


def publish_returns_model(spark: SparkSession, returns: DataFrame, regions: DataFrame, root: str) -> Model:
    """Build and replace the five tables from return lines, reading the raw
    lines once: the daily table is written first, and the weekly, national
    and provider tables are derived from the written daily table, which is
    far smaller than the lines (a week's sums over days equal its sums over
    lines). Returns the published tables."""
    daily = write_model_table(spark, root, "daily_metrics", daily_model(clean_lines(returns)))
    weekly = write_model_table(spark, root, "weekly_metrics", weekly_model(daily))
    national = write_model_table(spark, root, "national_weekly", national_model(weekly))
    providers = write_model_table(spark, root, "providers", provider_dimension(weekly, regions))
    region_table = write_model_table(spark, root, "regions", regions.select("region_code", "region_name"))
    return Model(daily, weekly, national, providers, region_table)


def publish_tables(spark: SparkSession, model: Model, root: str, written: bool = False) -> DataFrame:
    """Replace the five tables under ``root`` (unless ``written`` says they
    already are), register each by name for SQL, and return one row per table
    with its row count after publishing."""
    for name, df in model.tables().items():
        register(spark, name, df if written else write_model_table(spark, root, name, df))
    rows = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in MODEL_TABLES
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


VERSION_SCHEMA = "version long, folder string"


def published_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the tables that readers see now; None before the first."""
    try:
        last = spark.read.schema(VERSION_SCHEMA).parquet(table_folder(root, "versions")).orderBy(F.desc("version")).first()
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise
    return last["folder"] if last else None


def publish_version(spark: SparkSession, returns: DataFrame, regions: DataFrame, root: str) -> DataFrame:
    """Build the five tables in a folder of their own and only then point
    readers to it, by one row added to the list of versions. Until that moment
    they see the tables published before, whole, and a refresh that stops
    half-way changes nothing for them. Earlier versions stay for whoever still
    reads them. Returns row counts as ``publish_tables`` does."""
    folder = new_folder(root, "version")
    model = publish_returns_model(spark, returns, regions, folder)
    counts = publish_tables(spark, model, folder, written=True)
    versions = spark.createDataFrame([(time.time_ns(), folder)], VERSION_SCHEMA)
    versions.coalesce(1).write.mode("append").parquet(table_folder(root, "versions"))
    return counts


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the five tables as published last."""
    folder = published_folder(spark, root)
    if folder is None:
        raise LookupError("no tables have been published yet")
    return read_written(spark, table_folder(folder, name), TABLE_SCHEMAS[name], TABLE_COLUMNS[name])


def verify_csv_export(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Read the CSV folders under ``root`` back and compare them with the tables
    they were written from: the number of rows read, and whether they hold the
    same rows, however often each occurs. Rows are compared by sums of hashes,
    so nothing is sorted or shuffled."""
    out = None
    for name, df in tables.items():
        table = df.select(*TABLE_COLUMNS[name])
        back = scan_csv(spark, table_folder(root, name), T.StructType([TABLE_SCHEMAS[name][c] for c in table.columns]))
        digest = lambda rows: rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h"))
        found = digest(back).select(F.lit(name).alias("table_name"), F.col("n").alias("row_count"), F.struct("n", "h").alias("read"))
        written = digest(table).select(F.struct("n", "h").alias("w")).scalar()
        row = found.select("table_name", "row_count", F.col("read").eqNullSafe(written).alias("same_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as a headed CSV folder under ``root`` and return the
    number of rows that were written, counted on the way."""
    rows = []
    for name, df in tables.items():
        written = Observation(f"export_{name}")
        counted = df.select(*TABLE_COLUMNS.get(name, df.columns)).observe(written, F.count(F.lit(1)).alias("rows"))
        export_csv(counted, table_folder(root, name))
        rows.append((name, written.get["rows"]))
    return spark.createDataFrame(rows, "table_name string, row_count long")


def model_summary(daily: DataFrame, weekly: DataFrame) -> dict[str, object]:
    """Sizes, dates, providers, regions and impossible weeks of written tables."""
    days = daily.agg(F.count(F.lit(1)).alias("daily_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    answered, abandoned = F.col("calls_answered"), F.col("calls_abandoned")
    weeks = weekly.agg(
        F.count(F.lit(1)).alias("weekly_rows"),
        F.count_distinct("contract_code").alias("providers"),
        F.count_distinct(F.nullif(F.col("region_code"), F.lit(""))).alias("regions"),
        F.count_if((F.col("calls_answered_60s") > answered) | (answered + abandoned > F.col("calls_received"))).alias("impossible_weeks"),
    )
    return days.first().asDict() | weeks.first().asDict()


SUMMARY = (
    "daily_rows long, weekly_rows long, first_date date, last_date date, providers long, regions long, "
    "repeated_lines long, lookup_duplicate_codes long, impossible_weeks long"
)


def load_summary(spark: SparkSession, returns: DataFrame, provider_lookup: DataFrame, root: str) -> DataFrame:
    """One row describing a refresh: model sizes, date range, providers,
    regions and data-quality counters. The lines are read once: repeated ones
    are counted while the daily rows are written under ``root``, and all else
    comes from what was written."""
    repeats = Observation("repeated_lines")
    path = table_folder(root, "daily_rows")
    write_table(daily_model(clean_lines(returns, repeats=repeats)), path)
    daily = read_written(spark, path, TABLE_SCHEMAS["daily_metrics"], TABLE_COLUMNS["daily_metrics"])
    listed = provider_lookup.groupBy("contract_code").agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).alias("lookup_duplicate_codes"))
    found = model_summary(daily, weekly_model(daily)) | listed.first().asDict() | repeats.get
    columns = [f.split()[0] for f in SUMMARY.split(", ")]
    return spark.createDataFrame([tuple(found[c] for c in columns)], SUMMARY)


# --- workbooks ------------------------------------------------------------------

WORKBOOK_DAILY_COLUMNS = list(DAILY_KEYS) + list(CALL_COUNTS) + ["week_ending", "pct_answered_60s", "pct_abandoned", "meets_60s_target"]


def workbook_daily(cells: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The daily provider table from decoded workbooks: observations of all
    four metric sheets summed per day and provider (revised copies of a
    workbook add up), with the week and stored KPIs."""
    return daily_from_observations(workbook_observations(cells, layout))


def daily_from_observations(obs: DataFrame, tasks: int | None = None) -> DataFrame:
    wide = pivot_metrics(obs, tasks=tasks)
    return add_kpis(wide.withColumn("week_ending", week_ending("date"))).select(*WORKBOOK_DAILY_COLUMNS)


def model_from_workbooks(cells: DataFrame, regions: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> Model:
    """The model from decoded workbooks; the outcome columns, which the
    workbooks do not carry, are null."""
    daily = workbook_daily(cells, layout)
    with_outcomes = daily.withColumns(
        {"referred_ambulance": F.lit(None).cast("long"), "recommended_etc": F.lit(None).cast("long")}
    )
    weekly = weekly_model(with_outcomes)
    return Model(
        daily=add_kpis(with_outcomes).select(*DAILY_COLUMNS),
        weekly=weekly,
        national=national_model(with_outcomes),
        providers=provider_dimension(weekly, regions),
        regions=regions.select("region_code", "region_name"),
    )


def refresh_from_workbooks(
    spark: SparkSession,
    cells: DataFrame,
    regions: DataFrame,
    root: str,
    layout: SheetLayout = DEFAULT_LAYOUT,
    report=print,
) -> DataFrame:
    """Full refresh from decoded workbooks: fail when no metric sheet is
    present, replace all five tables under ``root``, report observations per
    sheet and the table sizes, and return the daily table.

    The cells are reshaped once: the observations are written under ``root``
    and feed both the daily table and the per-sheet report;
    the weekly, national and provider tables are derived from the written
    daily table."""
    sheets = list(layout.single_metric_sheets) + [layout.banded_sheet]
    if cells.filter(F.col("sheet").isin(sheets)).limit(1).count() == 0:
        raise FileNotFoundError("no workbook with a metric sheet was found")
    obs = keep(workbook_observations(cells, layout), root, "observations")
    return refresh_from_observations(spark, obs, regions, root, report).select(*WORKBOOK_DAILY_COLUMNS)


def refresh_from_observations(spark: SparkSession, obs: DataFrame, regions: DataFrame, root: str, report=print) -> DataFrame:
    """Replace all five tables under ``root`` by those that the observations
    give, and return the daily table; see ``refresh_from_workbooks``."""
    no_outcomes = {"referred_ambulance": F.lit(None).cast("long"), "recommended_etc": F.lit(None).cast("long")}
    daily = write_model_table(
        spark, root, "daily_metrics", add_kpis(daily_from_observations(obs, task_count(obs)).withColumns(no_outcomes))
    )
    weekly = write_model_table(spark, root, "weekly_metrics", weekly_model(daily))
    national = write_model_table(spark, root, "national_weekly", national_model(weekly))
    providers = write_model_table(spark, root, "providers", provider_dimension(weekly, regions))
    region_table = write_model_table(spark, root, "regions", regions.select("region_code", "region_name"))
    counts = publish_tables(spark, Model(daily, weekly, national, providers, region_table), root, written=True)
    for row in obs.groupBy("sheet").agg(F.count(F.lit(1)).alias("observations")).orderBy("sheet").collect():
        report(f"{row['sheet']}: {row['observations']} observations")
    for row in counts.collect():
        report(f"{row['table_name']}: {row['row_count']} rows")
    found = model_summary(daily, weekly)
    report(f"dates: {found['first_date']} to {found['last_date']}")
    report(f"{found['providers']} providers in {found['regions']} regions, {found['impossible_weeks']} impossible weeks")
    return daily


def refresh_from_workbook_files(
    spark: SparkSession,
    path: str,
    regions: DataFrame,
    root: str,
    layout: SheetLayout = DEFAULT_LAYOUT,
    report=print,
) -> DataFrame:
    """Full refresh straight from .xlsx files under ``path``: only the four
    metric sheets are decoded, on the executors, then refreshed as above."""
    sheets = list(layout.single_metric_sheets) + [layout.banded_sheet]
    cells = keep(scan_workbooks(spark, path, new_folder(root, "workbooks"), sheets), root, "cells")
    return refresh_from_workbooks(spark, cells, regions, root, layout, report)


def load_uploaded_workbooks(
    spark: SparkSession, uploads: DataFrame, regions: DataFrame, root: str, layout: SheetLayout = DEFAULT_LAYOUT, report=print
) -> DataFrame:
    """Refresh the model from uploaded workbooks (``workbook_id``, ``file``,
    ``content``), and return what each upload delivered: whether it could be
    read, observations per metric sheet, providers and dates. Unreadable
    uploads stop nothing; no upload at all is an error."""
    if uploads.isEmpty():
        raise FileNotFoundError("there is no uploaded workbook")
    sheets = list(layout.single_metric_sheets) + [layout.banded_sheet]
    files = uploads.withColumn("upload", F.col("workbook_id").cast("string"))
    pieces = open_workbooks(files, new_folder(root, "workbooks"), sheets)
    # Files are told apart by their upload, whatever their names.
    cells = keep(workbook_cells(pieces).withColumn("file", F.col("upload")).drop("upload"), root, "cells")
    obs = keep(workbook_observations(cells, layout), root, "observations")
    refresh_from_observations(spark, obs, regions, root, report)
    names = {**{code: sheet for sheet, code in layout.single_metric_sheets.items()}, "A03": layout.banded_sheet}
    rows = {"received_rows": "A01", "abandoned_rows": "B02", "triaged_rows": "C01", "answered_rows": "A03"}
    found = obs.groupBy(F.col("file").alias("upload")).agg(
        *[F.count_if(F.col("sheet") == names[code]).alias(name) for name, code in rows.items()],
        F.count_distinct("contract_code").alias("providers"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
    readable = pieces.where("kind in ('readable', 'unreadable')").select("upload", "file", (F.col("kind") == "readable").alias("readable"))
    return readable.join(found, "upload", "left").fillna(0, [*rows, "providers"]).select(
        F.col("upload").cast("long").alias("workbook_id"), "file", "readable", *rows, "providers", "first_date", "last_date"
    )
