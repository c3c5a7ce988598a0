"""Group texts whose sets of word shingles are similar.

All shingles have one global order, from rare to frequent. The order is cut
into fragments, and what two texts share is counted in each fragment by itself
and summed per pair. Only pairs that can be similar are counted:

1. Texts with equal sets form one class. Only classes are compared.
2. Shingles are brought together by hash, so that each learns in how many
   classes it occurs. Those that occur once can't link texts and stay behind;
   a class with more than a fifth of them has no similar class.
3. Two similar classes share one of their rarest shingles (prefix filtering).
   In each group around such a shingle the most typical class is compared with
   all others. That joins large groups of near copies by one link a member.
4. What is left are pairs that share a rare shingle and aren't joined yet. A
   sketch of each set gives a lower bound of the difference of two sets, which
   rules out nearly all pairs that aren't similar, without losing one that is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.components import connected
from callmetrics.llm.shingles import mixed, shingle_sets
from callmetrics.llm.storage import read_table, written

#: Words in a shingle, and the least percentage of shared shingles.
WORDS, PERCENT = 5, 80
#: Shingles that one task brings together.
TASK_SHINGLES = 2_000_000
#: A shingle's place in the order: 15 bits of frequency, then 48 of its hash.
HASH_BITS, MOST = 48, (1 << 15) - 1
SKETCH = 8  # words of 64 bits

PACKED = pa.schema([("part", pa.int32()), ("classes", pa.binary()), ("sizes", pa.binary()), ("counts", pa.binary()), ("grams", pa.binary())])
PACKED_SQL = "part int, classes binary, sizes binary, counts binary, grams binary"


def _pack(part: np.ndarray, owner: np.ndarray, classes: np.ndarray, sizes: np.ndarray, grams: np.ndarray, width: int) -> pa.RecordBatch:
    """Rows for each part: its classes with their sizes, how many shingles each has here, and the shingles."""
    order = np.lexsort((owner, part))
    part, owner, grams = part[order], owner[order], grams[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(part) != 0) | (np.diff(owner) != 0)]) if len(part) else part
    counts = np.diff(np.r_[starts, len(part)]).astype(np.int32)
    cuts = np.flatnonzero(np.r_[True, np.diff(part[starts]) != 0, True]) if len(part) else np.zeros(1, dtype=np.int64)
    as_bytes = grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    ends = np.r_[starts, len(part)]
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        own = owner[starts[a:b]]
        rows.append({
            "part": int(part[starts[a]]), "classes": classes[own].tobytes(), "sizes": sizes[own].tobytes(),
            "counts": counts[a:b].tobytes(), "grams": as_bytes[ends[a] : ends[b]].tobytes(),
        })
    return pa.RecordBatch.from_pylist(rows, schema=PACKED)


def _unpack(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes and sizes without repeats, and for every shingle its class' number."""
    read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)
    classes, first, number = np.unique(read("classes", np.int64), return_index=True, return_inverse=True)
    grams = np.zeros((len(raw := read("grams", np.uint8)) // width, 8), dtype=np.uint8)
    grams[:, :width] = raw.reshape(-1, width)
    return classes, read("sizes", np.int32)[first], np.repeat(number, read("counts", np.int32)), grams.view("<u8").ravel()


def classes_of(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``size`` (distinct shingles) and ``class``, equal for equal
    sets and null for empty ones. Classes are 64-bit hashes: among a billion
    different texts the chance that any two meet is under 3 %."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _class_of(s)) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([c for _, c in found], pa.int64())],
                ["doc_id", "size", "class"],
            )

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, size long, class long")


def _class_of(grams: np.ndarray) -> int | None:
    return int(mixed(grams + np.uint64(len(grams))).sum(dtype=np.uint64).astype(np.int64)) if len(grams) else None


def shared_shingles(docs: DataFrame, words: int, percent: int, shingles: int) -> DataFrame:
    """``class``, ``size``, ``grams`` (its shingles that other classes have
    too, by their place in the global order), the number of ``rarest`` ones
    that a similar class must meet, ``typical`` (their mean frequency) and the
    ``sketch``, for every class that can have a similar one."""
    parts = max(1, -(-shingles // TASK_SHINGLES))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in this task are sent once
        for batch in batches:
            sets = []

            def packed(sets=sets):
                grams = np.concatenate([s for s, _ in sets])
                owner = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
                low = grams & np.uint64((1 << HASH_BITS) - 1)
                part = (low % np.uint64(parts)).astype(np.int64)
                classes = np.array([c for _, c in sets], dtype=np.int64)
                return _pack(part, owner, classes, np.array([len(s) for s, _ in sets], dtype=np.int32), low, 6)

            waiting = 0
            for own in shingle_sets(batch.column(0), words):
                if len(own) and (name := _class_of(own)) not in seen:
                    seen.add(name)
                    sets.append((own, name))
                    waiting += len(own)
                    if waiting >= TASK_SHINGLES // 4:
                        yield packed()
                        sets.clear()
                        waiting = 0
            if sets:
                yield packed()

    def rank(table: pa.Table) -> pa.Table:
        classes, sizes, owner, grams = _unpack(table, 6)
        order = np.lexsort((owner, grams))
        owner, grams = owner[order], grams[order]
        new = np.r_[True, (np.diff(grams) != 0) | (np.diff(owner) != 0)]  # the same class can come from several tasks
        owner, grams = owner[new], grams[new]
        starts = np.flatnonzero(np.r_[True, np.diff(grams) != 0])
        frequency = np.diff(np.r_[starts, len(grams)])
        frequency = np.repeat(frequency, frequency)
        keep = frequency > 1
        places = np.minimum(frequency[keep], MOST).astype(np.uint64) << np.uint64(HASH_BITS) | grams[keep]
        owner = owner[keep]
        return pa.Table.from_batches([_pack((classes[owner] % parts).astype(np.int64), owner, classes, sizes, places, 8)], schema=PACKED)

    def gather(table: pa.Table) -> pa.Table:
        classes, sizes, owner, grams = _unpack(table, 8)
        order = np.lexsort((grams, owner))
        grams = grams[order]
        ends = np.cumsum(np.bincount(owner, minlength=len(classes)))
        rows = []
        for name, size, start, end in zip(classes.tolist(), sizes.tolist(), np.r_[0, ends[:-1]], ends, strict=True):
            own = grams[start:end]
            rarest = size - -(-percent * size // 100) + 1 - (size - len(own))
            if rarest > 0:
                bits = np.bincount((own & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH).astype(np.uint8) & 1
                rows.append({
                    "class": name, "size": size, "grams": own.astype(np.int64), "rarest": rarest,
                    "typical": float((own >> np.uint64(HASH_BITS)).sum() / size),
                    "sketch": np.packbits(bits).view(np.int64).copy(),
                })
        return pa.Table.from_pylist(rows, schema=PROFILE)

    PROFILE = pa.schema([
        ("class", pa.int64()), ("size", pa.int32()), ("grams", pa.list_(pa.int64())), ("rarest", pa.int32()),
        ("typical", pa.float64()), ("sketch", pa.list_(pa.int64())),
    ])
    return (
        docs.select("text").mapInArrow(spread, PACKED_SQL)
        .groupBy("part").applyInArrow(rank, PACKED_SQL)
        .groupBy("part").applyInArrow(gather, "class long, size int, grams array<long>, rarest int, typical double, sketch array<long>")
    )


def similar_pairs(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (classes ``a`` and ``b``) that share enough: the
    overlap is counted fragment by fragment and summed."""
    left, right = (
        segments.select(F.col("class").alias(c), F.col("size").alias(f"{c}_size"), "fragment", F.col("grams").alias(f"{c}_grams"))
        for c in "ab"
    )
    shared = F.sum(F.size(F.array_intersect("a_grams", "b_grams")))
    return (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .groupBy("a", "b").agg(shared.alias("shared"), (F.first("a_size") + F.first("b_size")).alias("sizes"))
        .where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared")))
        .select("a", "b")
    )


def linked_classes(profiles: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of the classes that have a similar one."""
    # Fragments of the global order end where the frequency doubles.
    place = lambda g: F.floor(F.log2(F.shiftright(g, HASH_BITS).cast("double"))).cast("int")
    fragments = F.array_distinct(F.transform("grams", place))
    segments = profiles.select("class", "size", "grams", F.explode(fragments).alias("fragment")).withColumn(
        "grams", F.filter("grams", lambda g: place(g) == F.col("fragment"))
    )
    entries = profiles.select(
        F.explode(F.slice("grams", F.lit(1), F.col("rarest"))).alias("gram"), "class", "size", "typical",
    )
    # Of shingles that occur in the same classes, one is enough.
    groups = (
        entries.groupBy("gram")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("class")).alias("x"), F.sum(F.shiftright(F.xxhash64("class", F.lit(1)), 20)).alias("s"),
             F.max_by("class", F.struct("typical", "class")).alias("center"))
        .where("n > 1").groupBy("n", "x", "s").agg(F.min_by(F.struct("gram", "center"), "gram").alias("kept")).select("kept.*")
    )
    entries = written(entries.join(groups, "gram").select("gram", "class", "center"), "rare-shingles")
    stars = entries.where(F.col("center") != F.col("class")).select(F.col("center").alias("a"), F.col("class").alias("b")).distinct()
    links = written(similar_pairs(stars, segments, percent), "star-links")
    joined = connected(links)

    facts = profiles.select("class", "size", (F.col("size") - F.size("grams")).alias("alone"), *(F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH)))
    left = (
        entries.select("gram", "class").join(facts, "class").join(joined.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    mixed_groups = left.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("gram")
    left = written(left.join(mixed_groups, "gram", "left_semi"), "open-groups")
    a, b = left.alias("a"), left.alias("b")
    sizes = F.col("a.size") + F.col("b.size")
    difference = sum((F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(SKETCH)), F.col("a.alone") + F.col("b.alone"))
    # Sets that share p % of their union differ in at most (100 - p) / (100 + p) of their summed sizes.
    close = (
        (F.col("a.gram") == F.col("b.gram")) & (F.col("a.class") < F.col("b.class")) & (F.col("a.component") != F.col("b.component"))
        & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
        & ((100 + percent) * difference <= (100 - percent) * sizes)
    )
    rest = a.join(b, close).select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()
    return connected(links.unionAll(similar_pairs(rest, segments, percent)))


def similarity_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``class`` and ``group`` for
    every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked when their intersection has at least ``percent`` % of
    their union's shingles; ``component_id`` is the smallest ``doc_id``
    reachable by links. Texts without words are linked with nothing and have
    no class or group. Rows that repeat an id are texts of their own. Other
    columns are ignored."""
    described = written(classes_of(docs, words), "classes")
    shingles = described.agg(F.sum("size")).first()[0] or 0
    profiles = written(shared_shingles(docs, words, percent, shingles), "profiles")
    joined = linked_classes(profiles, percent).withColumnRenamed("node", "class")
    first = described.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("first")).join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    component = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(component, "component").select("class", F.col("component").alias("group"), "component_id")
    return described.join(named, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "class", "group",
    )


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of similar texts: that of the
    smallest ``doc_id``. Texts without words all stay."""
    groups = written(similarity_groups(docs, words, percent), "groups")
    dropped = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    if repeated.isEmpty():
        return docs.join(dropped, "doc_id", "left_anti")

    # An id of several rows doesn't tell which of them to keep; their texts do.
    @F.pandas_udf("long")
    def class_of(texts: pd.Series) -> pd.Series:
        return pd.Series([_class_of(s) for s in shingle_sets(pa.array(texts, pa.string(), from_pandas=True), words)], dtype="Int64")

    again = repeated.select(F.col("doc_id").alias("__id"))
    same_id = F.col("doc_id").eqNullSafe(F.col("__id"))
    single = docs.join(again, same_id, "left_anti").join(dropped, "doc_id", "left_anti")
    several = docs.join(again, same_id, "left_semi").withColumn("__class", class_of("text"))
    kept = groups.select(F.col("class").alias("__class"), F.col("group").alias("__group"), F.col("component_id").alias("__first")).where("__class is not null").distinct()
    chosen = several.join(kept, "__class").where(F.col("doc_id").eqNullSafe(F.col("__first"))).dropDuplicates(["__group"])
    blank = several.where(F.col("__class").isNull())
    return single.unionByName(chosen.select(docs.columns)).unionByName(blank.select(docs.columns))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest id of its group."""
    return similarity_groups(read_table(spark, source_dir, "documents")).drop("class", "group")
