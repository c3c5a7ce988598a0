"""Writing tables: Parquet tables partitioned by week, headed CSV exports and
registration for SQL.

A rewrite replaces a table completely (static overwrite of its folder);
incremental jobs replace only the week partitions they touch (dynamic
partition overwrite). Rows are brought together by week before writing, so a
week lands in few files; adaptive execution splits a large week over tasks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "overwrite",
    replace_partitions_only: bool = False,
    gathered: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``. With ``partition_by`` the rows of
    each partition value are gathered before writing, into several tasks if
    they are many, unless they are ``gathered`` already. With
    ``replace_partitions_only`` an overwrite replaces only the partitions
    present in ``df``."""
    writer_df = df.hint("rebalance", partition_by) if partition_by and not gathered else df
    writer = writer_df.write.mode(mode).option(
        "partitionOverwriteMode", "dynamic" if replace_partitions_only else "static"
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Read a table written by ``write_table`` back with a fixed schema and
    column order (partition columns are otherwise appended last)."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def register(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Make a table queryable by name in SQL for this session."""
    df.createOrReplaceTempView(name)


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV folder: a null is an empty field,
    fields with commas or quotes are quoted, dates are ISO."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder or file with an explicit schema. An empty field
    is null, a quoted empty field an empty string; quoted fields may hold
    commas, doubled quotes and line breaks."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\0")  # stands for a field without quotes or content
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def table_folder(root: str, name: str) -> str:
    return os.path.join(root, name)


def new_folder(root: str, purpose: str) -> str:
    """A folder under ``root`` that no other run uses."""
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def keep(df: DataFrame, root: str, purpose: str) -> DataFrame:
    """``df`` written to a new folder under ``root`` and read back, so that what
    follows neither computes it again nor has to guess its size."""
    path = new_folder(root, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
