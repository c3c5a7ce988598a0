"""Exact nearest vectors by inner product.

Queries are dealt into blocks and rows into shards, both of bounded size, and
every block meets every shard in a task of its own. The task multiplies the
block with tiles of the shard, keeps the best rows of every query from tile to
tile, and sends only those on; the lists of all shards are merged in two levels.
The result is exact: every query meets every row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmetrics.llm.storage import read_table

#: Queries in a block and rows in a shard, about.
BLOCK_QUERIES, SHARD_ROWS = 32_768, 65_536
#: Queries and rows multiplied at once.
TILE_QUERIES, TILE_ROWS = 256, 8192
#: Shards whose lists the first merge level brings together.
MERGE_FAN = 32
#: Marks a query's own row; scores are held above it.
OWN = -(2**63) + 1
LISTS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64()), ("shard", pa.int32())])
LISTS_SQL = "query_id long, vec_id long, score long, shard int"


def _matrices(vectors: pa.Array, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and scaled whole components of the vectors of each length."""
    lengths = np.asarray(vectors.value_lengths()).astype(np.int64)
    values, ends = np.floor(np.asarray(vectors.flatten()).astype(np.float64) * scale), np.cumsum(lengths)
    return {
        int(d): (rows := np.flatnonzero(lengths == d), values[(ends[rows] - d)[:, None] + np.arange(d)])
        for d in np.unique(lengths)
    }


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products. Sums below 2**53 are exact in floating point; larger
    ones are computed in whole numbers and held to the range of 64 bits."""
    reach = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    if reach < 2**53:
        return (queries @ rows.T).astype(np.int64)
    a, b = (np.array([int(v) for v in m.ravel()], dtype=object).reshape(m.shape) for m in (queries, rows))
    return np.clip(a @ b.T, OWN + 1, -OWN).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row with their ids, ties to the smaller id."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    chosen = np.empty((len(scores), k), dtype=np.int64)
    for i, reach in enumerate(scores >= least[:, None]):
        at = np.flatnonzero(reach)
        chosen[i] = at[np.lexsort((ids[i, at], -scores[i, at]))[:k]]
    return np.take_along_axis(scores, chosen, 1), np.take_along_axis(ids, chosen, 1)


def _best_of_shard(rows: pa.Table, block: pa.Table, scale: float, k: int) -> pa.Table:
    """The best rows of one shard for each query of a block."""
    if not len(rows) or not len(block):
        return LISTS.empty_table()
    query_ids = block["query_id"].to_numpy()
    queries = {d: (query_ids[at], m) for d, (at, m) in _matrices(pa.concat_arrays(block["query"].chunks), scale).items()}
    lists: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in rows.select(["vec_id", "embedding"]).to_batches(max_chunksize=TILE_ROWS):
        for d, (places, tile) in _matrices(batch.column(1), scale).items():
            tile_ids = np.asarray(batch.column(0))[places]
            own_ids, vectors = queries.get(d, (tile_ids[:0], tile[:0]))
            for at in range(0, len(own_ids), TILE_QUERIES):
                own = own_ids[at : at + TILE_QUERIES, None]
                scores = np.where(tile_ids == own, OWN, _products(vectors[at : at + TILE_QUERIES], tile))
                ids = np.broadcast_to(tile_ids, scores.shape)
                if before := lists.get((d, at)):
                    scores, ids = np.hstack([before[0], scores]), np.hstack([before[1], ids])
                lists[d, at] = _best(scores, ids, k)
    shard, found = rows["shard"][0].as_py(), []
    for (d, at), (scores, ids) in lists.items():
        own = np.repeat(queries[d][0][at : at + TILE_QUERIES], scores.shape[1])
        keep = scores.ravel() != OWN
        columns = own[keep], ids.ravel()[keep], scores.ravel()[keep], np.full(keep.sum(), shard, dtype=np.int32)
        found.append(pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=LISTS))
    return pa.Table.from_batches(found, schema=LISTS)


def search(
    vectors: DataFrame, is_query, k: int = 10, scale: float = 1024.0,
    block_queries: int = BLOCK_QUERIES, shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The ``k`` best rows for every row of ``vectors`` (``vec_id``,
    ``embedding``) for which ``is_query`` holds: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product of the whole parts of the
    scaled components.

    Ties go to the smaller ``vec_id``; a query never finds its own id. With
    fewer than ``k`` other rows all are returned. Rows without an id or a
    vector, or with a null or non-finite component, take no part, and vectors
    of different lengths do not meet. Rows that repeat an id are found
    separately; as queries they share one list."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & finite).select("vec_id", "embedding")
    sizes = valid.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    blocks, shards = (max(1, -(-n // most)) for n, most in ((sizes["queries"], block_queries), (sizes["rows"], shard_rows)))
    deal = lambda into: F.pmod(F.xxhash64("vec_id"), F.lit(into)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = valid.withColumn("shard", deal(shards)).withColumn("block", each(blocks))
    queries = valid.where(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), deal(blocks).alias("block"), each(shards).alias("shard"),
    )
    found = rows.groupBy("block", "shard").cogroup(queries.groupBy("block", "shard")).applyInArrow(
        lambda shard, block: _best_of_shard(shard, block, scale, k), LISTS_SQL
    )
    order = [F.desc("score"), F.asc("vec_id")]
    near = Window.partitionBy("query_id", F.floor(F.col("shard") / MERGE_FAN)).orderBy(*order)
    whole = Window.partitionBy("query_id").orderBy(*order)
    return (
        found.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k)
        .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth vector."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return search(vectors, F.col("vec_id") % 100 == 0)
