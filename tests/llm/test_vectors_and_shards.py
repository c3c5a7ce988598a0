import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from callmetrics.llm import sharding, vector_search


def test_nearest_vectors_against_all_products(spark):
    pick = random.Random(2)
    vectors = [(i, [pick.choice([-1.0, -0.3, 0.0, 0.25, 1.5]) for _ in range(4)]) for i in range(60)]
    vectors += [(60, None), (61, [1.0, None, 0.0, 0.0]), (62, [math.nan] * 4), (63, [math.inf] * 4), (64, [1e17] * 4), (70, [1.0, 2.0]), (80, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, rank string")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    limit = 2**63 - 1
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-max(-limit + 1, min(limit, sum(a * b for a, b in zip(whole[q], v, strict=True)))), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)}
    for block, shard in ((1000, 1000), (2, 9)):
        got = vector_search.search(df, F.col("vec_id") % 10 == 0, k=7, block_queries=block, shard_rows=shard)
        assert {tuple(r) for r in got.collect()} == expected
    assert vector_search.search(df.where("false"), F.lit(True)).count() == 0


def test_permutation_and_its_inverse():
    for n in (1, 2, 3, 17, 1000):
        places = sharding.permute(np.arange(n), n, seed=5)
        assert sorted(places.tolist()) == list(range(n))
        assert sharding.permute(places, n, seed=5, inverse=True).tolist() == list(range(n))
    shard, slot = sharding.place(12, 1000, 16, seed=5)
    assert sharding.row_at(shard, slot, 1000, 16, seed=5) == 12


def test_shards_are_even_and_slots_gapless(spark, docs, no_docs, texts):
    rows = sharding.shuffled_shards(docs.select("doc_id", "text", "shard"), ["doc_id", "text"], 4, seed=1).collect()
    assert sorted(r.row_number for r in rows) == list(range(len(texts)))
    counts = Counter(r.shard for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert all(sharding.place(r.row_number, len(texts), 4, seed=1) == (r.shard, r.slot) for r in rows)
    assert sharding.shuffled_shards(no_docs, ["doc_id"], 4, seed=1).count() == 0
