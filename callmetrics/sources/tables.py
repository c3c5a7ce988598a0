"""Explicit schemas and readers for the input tables.

Inputs are read with a fixed schema (never inferred) so that a file with a
drifted type fails loudly instead of silently changing results, and so that
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COUNT = T.LongType()

DAILY_RETURNS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("contract_code", T.StringType()),
        T.StructField("contract_name", T.StringType()),
        T.StructField("calls_received", _COUNT),
        T.StructField("calls_answered", _COUNT),
        T.StructField("calls_answered_60s", _COUNT),
        T.StructField("calls_abandoned", _COUNT),
        T.StructField("calls_triaged", _COUNT),
        T.StructField("referred_ambulance", _COUNT),
        T.StructField("recommended_etc", _COUNT),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SHEET_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

PROVIDER_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("contract_code", T.StringType()),
        T.StructField("contract_name", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("region_name", T.StringType()),
    ]
)

REGION_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("region_code", T.StringType()),
        T.StructField("region_name", T.StringType()),
    ]
)

WORKBOOK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "workbook_files": WORKBOOK_FILES_SCHEMA,
    "daily_returns": DAILY_RETURNS_SCHEMA,
    "sheet_cells": SHEET_CELLS_SCHEMA,
    "provider_lookup": PROVIDER_LOOKUP_SCHEMA,
    "region_lookup": REGION_LOOKUP_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table ``<source_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_daily_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "daily_returns")


def read_sheet_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sheet_cells")


def read_region_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "region_lookup")


def read_provider_lookup(spark: SparkSession, source_dir: str, with_position: bool = False) -> DataFrame:
    """The provider reference list. With ``with_position`` a ``lookup_pos``
    column gives each row's position in storage order (file, then row within
    the file), which "the row stored last wins" lookups need; it is derived
    from the file name and the row index Spark's Parquet reader exposes, so
    no data passes through one task."""
    df = read_table(spark, source_dir, "provider_lookup")
    if not with_position:
        return df
    from pyspark.sql import functions as F

    return df.select(
        "*",
        F.col("_metadata.file_path").alias("lookup_file"),
        F.col("_metadata.row_index").alias("lookup_pos"),
    )
