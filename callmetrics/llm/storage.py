"""Tables read and written by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from callmetrics.session import shared_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder in the storage that all executors share."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` as a table in shared storage: later steps read the files, so a
    lost executor costs no recomputation of what came before."""
    folder = new_folder(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
