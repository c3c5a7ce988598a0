"""A store of the coarse model tables, built once per version of the input.

Every report that needs only provider weeks or national weeks reads them
from here instead of re-reading and re-aggregating the raw return lines: the
raw pass (de-duplication shuffle and rollups) runs once per input version,
and each report then scans tables that are orders of magnitude smaller.

The version of the input is a fingerprint of its files (path, size and
modification time, combined in Spark without reading file contents), so
replacing or adding a file of returns makes the next job rebuild. A build
writes into its own folder and records itself as complete only after every
table is written; readers use only complete builds, so a build stopped
half-way, or two builds racing, never serve partial tables. Tables are
brought together by week, so Parquet statistics let a week filter skip
files and row groups.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import output_root
from ..sources.tables import read_daily_returns, table_path
from .model import NATIONAL_COLUMNS, WEEKLY_COLUMNS, clean_lines, national_model, weekly_model
from .publish import TABLE_SCHEMAS

#: Raised whenever the rules of the model change, so that tables built by older rules are built anew.
MODEL_RULES = 1

MARKER_SCHEMA = T.StructType([T.StructField("build", T.StringType())])


def input_version(spark: SparkSession, path: str) -> str:
    """Fingerprint of the files under ``path``: their number and an
    order-independent combination of each file's path, size and
    modification time. File contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
    ).first()
    return f"{row['n']}-{(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


class ModelStore:
    """Weekly and national tables of one source folder, kept under the shared
    folder and rebuilt when the return lines change."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.root = output_root(spark, source_dir, "store")
        self._build: str | None = None

    def _folder(self) -> str:
        if self._build is None:
            version = input_version(self.spark, table_path(self.source_dir, "daily_returns"))
            versioned = os.path.join(self.root, f"rules-{MODEL_RULES}", version)
            self._build = self._complete_build(versioned) or self._make(versioned)
        return self._build

    def _complete_build(self, versioned: str) -> str | None:
        marker = os.path.join(versioned, "complete")
        try:
            row = self.spark.read.schema(MARKER_SCHEMA).parquet(marker).first()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
        return os.path.join(versioned, row["build"]) if row else None

    def _make(self, versioned: str) -> str:
        build = uuid.uuid4().hex
        folder = os.path.join(versioned, build)
        lines = clean_lines(read_daily_returns(self.spark, self.source_dir))
        self._write(weekly_model(lines), os.path.join(folder, "weekly_metrics"))
        weekly = self._read(os.path.join(folder, "weekly_metrics"), "weekly_metrics", WEEKLY_COLUMNS)
        self._write(national_model(weekly), os.path.join(folder, "national_weekly"))
        marker = self.spark.createDataFrame([(build,)], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").parquet(os.path.join(versioned, "complete"))
        return folder

    @staticmethod
    def _write(df: DataFrame, path: str) -> None:
        df.hint("rebalance", "week_ending").sortWithinPartitions("week_ending").write.mode(
            "errorifexists"
        ).parquet(path)

    def _read(self, path: str, name: str, columns) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).select(*columns)

    def weekly(self) -> DataFrame:
        return self._read(os.path.join(self._folder(), "weekly_metrics"), "weekly_metrics", WEEKLY_COLUMNS)

    def national(self) -> DataFrame:
        return self._read(os.path.join(self._folder(), "national_weekly"), "national_weekly", NATIONAL_COLUMNS)
