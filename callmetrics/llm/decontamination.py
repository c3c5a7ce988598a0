"""Find documents that contain benchmark items, also in another order.

Documents and items are compared by greedy string tiling. Runs of words that
both share are found by their Karp-Rabin hashes; then the longest match that
overlaps no earlier one is marked, again and again, until none is left. The
share of an item's words that end up marked tells how much of it a document
holds, wherever the parts stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.storage import read_table

#: Words that a match needs, and the share of an item that a document may not reach.
MATCH_WORDS, COVERAGE = 5, 0.8
#: Characters of benchmark text compared in one pass over the documents: this bounds what each task is sent.
BLOCK_CHARACTERS = 16_000_000
KNOWN_WORDS = 250_000
#: Shared runs of words looked at together; a repetitive text shares very many with a repetitive item.
SEEDS = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
SIGNS = re.compile(r"[\W_]+")


class Words(dict):
    """Numbers of the benchmark's words by how a text writes them: lower case
    without signs. Other words are 0, signs alone -1."""

    def __init__(self, numbers: dict[str, int], learn: bool = False):
        super().__init__()
        self.numbers, self.learn = numbers, learn

    def __missing__(self, written: str) -> int:
        word = SIGNS.sub("", written).lower()
        if word and self.learn:
            self.numbers.setdefault(word, len(self.numbers) + 1)
        self[written] = number = self.numbers.get(word, 0) if word else -1
        return number

    def of(self, text: str) -> np.ndarray:
        words = text.split()
        numbers = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        return numbers[numbers >= 0]


def _hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words."""
    out = np.zeros(max(0, len(words) - length + 1), dtype=np.uint64)
    for i in range(length if len(out) else 0):
        out = out * BASE + words[i : i + len(out)].astype(np.uint64)
    return out


def matches(item: np.ndarray, doc_at: np.ndarray, item_at: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Maximal matches from shorter ones: those that go on where another of the
    same item and distance starts, or starts its next word, become one. Columns
    are item, place in the document, place in the item and words."""
    order = np.lexsort((doc_at, doc_at - item_at, item))
    item, doc_at, item_at, words = item[order], doc_at[order], item_at[order], words[order]
    same = (np.diff(item) == 0) & (np.diff(doc_at - item_at) == 0) & (doc_at[1:] <= (doc_at + words)[:-1])
    starts = np.flatnonzero(np.r_[True, ~same])
    last = np.r_[starts[1:], len(doc_at)] - 1
    return np.stack([item[starts], doc_at[starts], item_at[starts], doc_at[last] + words[last] - doc_at[starts]], axis=1)


def tile(doc_at: np.ndarray, item_at: np.ndarray, words: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (place in the document, place in the item, words) from maximal
    matches: the longest first, ties to the earlier place in the item, then in
    the document. What a tile leaves of other matches stays if it has ``least`` words."""
    tiles = []
    while len(doc_at):
        longest = np.flatnonzero(words == words.max())
        best = longest[np.lexsort((doc_at[longest], item_at[longest]))[0]]
        d, i, n = int(doc_at[best]), int(item_at[best]), int(words[best])
        tiles.append((d, i, n))
        # A tile covers up to two stretches of a match: one in the document and one in the item.
        first, second = np.minimum(d - doc_at, i - item_at), np.maximum(d - doc_at, i - item_at)
        starts = np.clip(np.concatenate([np.zeros_like(first), first + n, second + n]), 0, np.tile(words, 3))
        ends = np.clip(np.concatenate([first, second, words]), 0, np.tile(words, 3))
        left = np.flatnonzero(ends - starts >= least)
        whole = left % len(words)
        doc_at, item_at, words = doc_at[whole] + starts[left], item_at[whole] + starts[left], (ends - starts)[left]
    return tiles


@dataclass
class Benchmark:
    """Items with the hashes of their runs of words. Items shorter than a match
    are found as a whole; items without words are never found."""

    ids: list[int | None]
    items: list[np.ndarray]
    numbers: dict[str, int]
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    words: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None]) -> Benchmark:
        numbers: dict[str, int] = {}
        words = Words(numbers, learn=True)
        items = [words.of(t or "") for t in texts]
        runs = {}
        for length in {min(MATCH_WORDS, len(x)) for x in items} - {0}:
            own = [(i, _hashes(x, length)) for i, x in enumerate(items) if min(MATCH_WORDS, len(x)) == length]
            hashes = np.concatenate([h for _, h in own])
            item = np.repeat([i for i, _ in own], [len(h) for _, h in own])
            place = np.concatenate([np.arange(len(h)) for _, h in own])
            order = np.argsort(hashes, kind="stable")
            runs[length] = hashes[order], item[order], place[order]
        starts = np.cumsum([0, *map(len, items)])
        return cls(ids, items, numbers, runs, np.concatenate([*items, np.empty(0, dtype=np.int64)]), starts)

    def matches_in(self, words: np.ndarray, length: int) -> np.ndarray:
        """Maximal matches of ``words`` with all items, found in stretches so that few seeds are held at once."""
        hashes, item, place = self.runs[length]
        unknown = np.r_[0, np.cumsum(words == 0)]
        at = np.flatnonzero(unknown[length:] == unknown[: len(unknown) - length]) if len(words) >= length else words[:0]
        own = _hashes(words, length)[at] if len(at) else np.empty(0, dtype=np.uint64)
        low = np.searchsorted(hashes, own, "left")
        counts = np.searchsorted(hashes, own, "right") - low
        known = counts > 0
        at, low, counts = at[known], low[known], counts[known]
        total = np.cumsum(counts)
        found = [np.empty((0, 4), dtype=np.int64)]
        start = 0
        while start < len(at):
            before = total[start] - counts[start]
            end = max(start + 1, int(np.searchsorted(total, before + SEEDS, "right")))
            some = counts[start:end]
            seed = np.repeat(low[start:end] - (total[start:end] - some - before), some) + np.arange(some.sum())
            doc_at, items, item_at = np.repeat(at[start:end], some), item[seed], place[seed]
            text_at = self.starts[items] + item_at
            same = np.ones(len(seed), dtype=bool)
            for k in range(length):
                same &= words[doc_at + k] == self.words[text_at + k]
            if same.any():
                found.append(matches(items[same], doc_at[same], item_at[same], np.full(same.sum(), length)))
            start = end
        whole = np.concatenate(found)
        return matches(*whole.T) if len(found) > 2 else whole

    def found_in(self, words: np.ndarray, least: float) -> Iterator[tuple[int, float, list[tuple[int, int, int]]]]:
        """Items of which ``words`` hold at least the share ``least``: number, share and tiles."""
        for length in self.runs:
            found = self.matches_in(words, length)
            for group in np.split(found, np.flatnonzero(np.diff(found[:, 0])) + 1) if len(found) else []:
                i, (_, doc_at, item_at, size) = int(group[0, 0]), group.T
                reach = np.zeros(len(self.items[i]) + 1, dtype=np.int64)
                np.add.at(reach, item_at, 1)
                np.add.at(reach, item_at + size, -1)
                if (np.cumsum(reach)[:-1] > 0).sum() < least * len(self.items[i]):
                    continue
                tiles = tile(doc_at, item_at, size, length)
                share = sum(n for _, _, n in tiles) / len(self.items[i])
                if share >= least:
                    yield i, share, tiles


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The items in blocks of bounded text, each fetched when it is needed."""
    items = benchmark.where(F.length("text") > 0).select("item_id", "text")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-characters // BLOCK_CHARACTERS)
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).orderBy("item_id", "text").toArrow()
        yield Benchmark.of(rows["item_id"].to_pylist(), rows["text"].to_pylist())


TILES = "doc_id long, item_id long, coverage double, tiles array<struct<doc_word: int, item_word: int, words: int>>"
TILES_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
    ("tiles", pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())]))),
])


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = COVERAGE) -> DataFrame:
    """A row for each document and benchmark item of which it holds at least
    the share ``least``: ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

    Repeated documents and items give repeated rows. Null and empty texts on
    either side match nothing; an empty table on either side gives no rows.
    Other columns are ignored."""
    spark = docs.sparkSession
    found = spark.createDataFrame([], TILES)
    for block in benchmark_blocks(benchmark):
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = sent.value
            words = Words(items.numbers)
            for batch in batches:
                rows = []
                for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                    for i, share, tiles in items.found_in(words.of(text.as_py() or ""), least):
                        rows.append((doc.as_py(), items.ids[i], share, tiles))
                if len(words) > KNOWN_WORDS:
                    words.clear()
                names = ("doc_word", "item_word", "words")
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": d, "item_id": i, "coverage": s, "tiles": [dict(zip(names, t, strict=True)) for t in tiles]} for d, i, s, tiles in rows],
                    schema=TILES_ARROW,
                )

        found = found.unionAll(docs.select("doc_id", "text").mapInArrow(search, TILES))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` whose text holds less than the share ``least`` of every item."""
    for block in benchmark_blocks(benchmark):
        docs = docs.where(_clean(docs.sparkSession.sparkContext.broadcast(block), least)("text"))
    return docs


def _clean(sent: Broadcast, least: float):
    """A function that tells which texts hold too little of every item."""

    @F.pandas_udf("boolean")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = sent.value
        words = Words(items.numbers)
        for batch in texts:
            yield pd.Series([not any(items.found_in(words.of(t if isinstance(t, str) else ""), least)) for t in batch], dtype=bool)
            if len(words) > KNOWN_WORDS:
                words.clear()

    return clean


def leaked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds most of a benchmark item, with the item and its tiles."""
    return contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
