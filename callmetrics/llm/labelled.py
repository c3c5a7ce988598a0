"""Labelled documents for fitting classifiers, and what their scores share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id="doc_id"):
    """True for the fifth of ids whose labels are kept for measuring accuracy."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(5)) == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents
    that are not held out, chosen by a hash of their ids and with repeated
    texts and labels taken once. Null labels and documents without text are
    left out."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    # At most `rows` ids are sent to the tasks, whatever the input's size.
    return (
        docs.select("doc_id", "text").where(F.length("text") > 0)
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "label")
        .dropDuplicates()
    )
