"""Shuffle a corpus into shards with a keyed permutation.

Rows are numbered 0 to n - 1 in key order. A Feistel network over the row
numbers gives each its place in the shuffled corpus; numbers that leave the
range are encrypted again until they fall inside it (cycle walking), so the
result is a permutation of exactly n places. A row's shard and slot follow
from its number, the row count and the seed alone, in both directions, and no
row moves through a sort by random keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmetrics.llm.storage import read_table, written

ROUNDS = 6


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit mix of each value with the key of a Feistel round."""
    x = values + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _round_keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The place of each row number among ``n`` rows, or with ``inverse`` the
    row number at each place."""
    half = np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _round_keys(seed)
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mixed(left, key) & mask), left
            else:
                left, right = right, left ^ (_mixed(right, key) & mask)
        x = (left << half) | right
        out[walking] = x
        walking = walking[x >= np.uint64(n)]
    return out.astype(np.int64)


def place(number: int, n: int, shards: int, seed: int) -> tuple[int, int]:
    """Shard and slot of one row number."""
    at = int(permute(np.array([number]), n, seed)[0])
    return at % shards, at // shards


def row_at(shard: int, slot: int, n: int, shards: int, seed: int) -> int:
    """The row number stored at a shard and slot."""
    return int(permute(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``row_number`` from 0 in the order of the given columns,
    nulls first. Rows equal in all of them may be numbered either way.

    The rows are range-partitioned and sorted, each partition counts its own,
    and the counts before a partition shift its numbers; no task sees more
    than its share. The numbered rows are written once, so that a repeated
    task cannot number them anew."""
    inside = F.monotonically_increasing_id()
    local = written(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumns({"__part": F.shiftright(inside, 33), "__at": inside.bitwiseAND(F.lit((1 << 33) - 1))}),
        "numbered",
    )
    counts = local.groupBy("__part").agg(F.count("*").alias("__rows"))  # one row per partition
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__shift"))
    return (
        local.join(F.broadcast(shifts), "__part")
        .withColumn("row_number", F.col("__shift") + F.col("__at"))
        .drop("__part", "__at", "__shift")
    )


def shuffled_shards(rows: DataFrame, order: list[str], shards: int, seed: int) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` and ``slot``. Shard sizes differ
    by one row at most, and slots count from 0 without gaps. An empty input
    gives an empty result; columns named like the new ones are replaced."""
    rows = numbered(rows.drop("row_number", "shard", "slot"), order)
    n = rows.count()

    @F.pandas_udf("long")
    def position(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, seed))

    return (
        rows.withColumn("__place", position("row_number"))
        .withColumns({
            "shard": F.pmod("__place", F.lit(shards)).cast("int"),
            "slot": F.floor(F.col("__place") / F.lit(shards)).cast("long"),
        })
        .drop("__place")
    )


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 16, seed: int = 20240229) -> DataFrame:
    """Every document's shard and slot, with the size of its text in bytes plus
    one for a separator and the text's checksum. A null text counts as empty.
    Shards hold equal numbers of rows; a changed shard count moves most rows,
    so there is no shard for a grown set."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
    )
    return shuffled_shards(rows, ["doc_id", "text_crc32", "size"], shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )
