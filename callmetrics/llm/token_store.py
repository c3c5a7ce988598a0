"""A compressed store of token ids that answers questions without unpacking.

Documents are encoded in id order and written as shards, one Parquet file for
each task's range of ids. A shard holds blocks of about a million ids, each
stored as a wavelet matrix: one plane of bits for every bit of an id, from the
highest down, where each plane lists the ids with a 0 in the plane above
before those with a 1. With the number of ones before every 512 bits stored
beside it, a block gives the id at any place, counts an id in any stretch and
finds its n-th occurrence.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callmetrics.llm.storage import new_folder, read_table

#: Ids in a block (a longer document has a block of its own), bits between stored counts, words that a worker remembers.
BLOCK_IDS, RANK_BITS, KNOWN_WORDS = 1 << 20, 512, 800_000
#: The id after each document.
END = 2
BLOCK = (
    "shard int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)
BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())),
])


class WaveletMatrix:
    """A block of ids; ``planes`` from the highest bit down, with the number of
    zeros of each and the ones before every ``RANK_BITS`` bits."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros, self.planes, self.ranks = n, zeros, planes, ranks

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        for shift in range(bits - 1, -1, -1):
            one = (ids >> shift & 1).astype(bool)
            packed = np.packbits(one)
            padded = np.zeros(-(-len(packed) // (RANK_BITS // 8)) * (RANK_BITS // 8), dtype=np.uint8)
            padded[: len(packed)] = packed
            counts = np.bitwise_count(padded).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.int64)
            ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
            planes.append(packed.tobytes())
            zeros.append(len(ids) - int(counts.sum()))
            ids = np.concatenate([ids[~one], ids[one]])
        return cls(int(ids.size), zeros, planes, ranks)

    def _ones(self, level: int, at: int) -> int:
        """Ones of a plane before a place."""
        block, rest = divmod(at, RANK_BITS)
        ranks = self.ranks[level]
        if block * 4 >= len(ranks):
            block, rest = block - 1, RANK_BITS
            if block < 0:
                return 0
        before = int.from_bytes(ranks[block * 4 : block * 4 + 4], "little")
        bits = self.planes[level][block * RANK_BITS // 8 : (block * RANK_BITS + rest + 7) // 8]
        return before + (int.from_bytes(bits, "big") >> (-rest % 8 if len(bits) * 8 > rest else 0)).bit_count()

    def access(self, at: int) -> int:
        """The id at a place."""
        found = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, at)
            bit = self.planes[level][at // 8] >> (7 - at % 8) & 1
            found = found << 1 | bit
            at = zeros + ones if bit else at - ones
        return found

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id from ``start`` up to ``end``."""
        low, high = self._narrow(token, start, self.n if end is None else end)
        return high - low

    def _narrow(self, token: int, low: int, high: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, low), self._ones(level, high)
            one = token >> (len(self.zeros) - 1 - level) & 1
            low, high = (zeros + a, zeros + b) if one else (low - a, high - b)
        return low, high

    def find(self, token: int, nth: int) -> int | None:
        """The place of an id's n-th occurrence, from 0; null beyond the last."""
        if not 0 <= nth < self.count(token):
            return None
        low, high = 0, self.n
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, 0, middle) > nth else (middle, high)
        return low

    def unpack(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n, dtype=np.uint32 if len(self.zeros) > 16 else np.uint16)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            one = np.unpackbits(np.frombuffer(plane, dtype=np.uint8), count=self.n).astype(bool)
            above = np.empty_like(ids)
            above[~one] = ids[:zeros]
            above[one] = ids[zeros:] | ids.dtype.type(1 << shift)
            ids = above
        return ids


class Numbered(dict):
    """Numbers words in order of first use; ``new`` lists those not encoded yet."""

    def __init__(self):
        super().__init__({"": 0})
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


#: How the tokenizer splits words, and the same for words of ASCII signs and Latin letters in lower case.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^0-9a-zß-öø-ɏ]+")
#: Words of which every letter has one form in lower case and no other way to be composed.
LATIN = re.compile(r"[!-~À-ÖØ-öø-įĲ-ɏ]+")


class Table:
    """Numbered strings and the ids of each."""

    def __init__(self):
        self.known = Numbered()
        self.ids, self.starts = np.empty(0, dtype=np.uint32), np.zeros(2, dtype=np.int64)

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(counts)]
        self.ids = np.r_[self.ids, ids.astype(np.uint32)]

    def get(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these strings in a row, and how many each has."""
        counts = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(counts)
        return self.ids[np.repeat(self.starts[numbers] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)], counts


class WordIds:
    """Ids of texts by the tokenizer, which encodes each distinct stretch
    between spaces and line breaks once. That fits tokenizers that drop white
    space and never join what it parts. If the tokenizer splits words by
    ``SPLIT`` and marks where one ends, their parts are remembered too, so that
    a word and the same word before a comma are encoded once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        described = json.loads(tokenizer)
        mark = described["model"].get("end_of_word_suffix")
        splits = described["pre_tokenizer"].get("pretokenizers", [])
        self.in_parts = bool(mark) and any(x.get("pattern", {}).get("Regex") == SPLIT for x in splits)
        self.ends_part = np.zeros(1 << self.bits, dtype=bool)
        self.ends_part[[i for token, i in self.tokenizer.get_vocab().items() if mark and token.endswith(mark)]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.parts = Table(), Table()
        self.known = self.words.known

    def _encode_parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and how many each has."""
        look_up, numbers, counts = self.parts.known.__getitem__, [], []
        for word in words:
            found = LATIN_SPLIT.findall(word.lower())
            numbers += map(look_up, found)
            counts.append(len(found))
        if new := self.parts.known.new:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, dtype=np.int64)
            ends = np.flatnonzero(self.ends_part[ids]) + 1
            if len(ends) != len(new):
                raise ValueError("the tokenizer splits words in another way")
            new.clear()
            self.parts.add(ids, np.diff(ends, prepend=0))
        ids, sizes = self.parts.get(np.array(numbers, dtype=np.int64))
        return ids, np.bincount(np.repeat(np.arange(len(words)), counts), sizes, len(words)).astype(np.int64)

    def _learn(self) -> None:
        """Encode the words that are new."""
        new = self.known.new[:]
        self.known.new.clear()
        whole = [w for w in new if not self._simple(w)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
        ids = np.fromiter(itertools.chain.from_iterable(found), dtype=np.uint32)
        counts = np.array([len(x) for x in found], dtype=np.int64)
        if len(whole) < len(new):
            simple = np.array([self._simple(w) for w in new])
            more, more_counts = self._encode_parts([w for w, s in zip(new, simple, strict=True) if s])
            own = np.r_[np.flatnonzero(~simple), np.flatnonzero(simple)]
            ids = np.r_[ids, more][np.argsort(np.repeat(own, np.r_[counts, more_counts]), kind="stable")]
            counts = np.r_[counts, more_counts][np.argsort(own)]
        self.words.add(ids, counts)

    def _simple(self, word: str) -> bool:
        return self.in_parts and LATIN.fullmatch(word) is not None and "<|" not in word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, then the end id."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        split = []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            split.append(np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words)))
        if self.known.new:
            self._learn()
        return [np.append(self.words.get(at)[0], np.uint32(END)) for at in split]


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One for each worker process, which keeps its words from task to task."""
    return WordIds(tokenizer)


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, block_ids: int) -> Iterator[pa.RecordBatch]:
    encoder, shard, start = word_ids(tokenizer), TaskContext.get().partitionId(), 0
    docs: list[int | None] = []
    ids: list[np.ndarray] = []

    def block() -> pa.RecordBatch:
        matrix = WaveletMatrix.of(np.concatenate(ids).astype(np.uint16 if encoder.bits <= 16 else np.uint32), encoder.bits)
        row = {
            "shard": shard, "start": start, "n_ids": matrix.n, "doc_ids": docs, "lengths": [len(x) for x in ids],
            "zeros": matrix.zeros, "planes": matrix.planes, "ranks": matrix.ranks,
        }
        return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

    waiting = 0
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            for doc, x in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                docs.append(doc)
                ids.append(x)
                waiting += len(x)
                if waiting >= block_ids:
                    yield block()
                    start, waiting, docs, ids = start + waiting, 0, [], []
    if docs:
        yield block()


def write_shards(docs: DataFrame, folder: str, tokenizer: str, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of all texts (``doc_id``, ``text``) to ``folder``, in
    ascending ``doc_id`` order over shards, blocks and places, nulls first and
    repeated ids side by side. ``tokenizer`` is the content of a tokenizer
    file. A null or empty text has only the end id; an empty input leaves an
    empty folder of the same columns; other columns are ignored."""
    (
        docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(lambda batches: _blocks(batches, tokenizer, block_ids), BLOCK)
        .write.option("compression", "zstd").option("parquet.block.size.row.check.min", "1").parquet(folder)
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as
    32-bit little-endian numbers."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = WaveletMatrix(row["n_ids"], row["zeros"], row["planes"], []).unpack().astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                        pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                    ],
                    ["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCK).parquet(folder)
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))  # one row per shard
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shift"))
    stored = blocks.drop("ranks").mapInArrow(unpack, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return stored.join(F.broadcast(shifts), "shard").select(
        "doc_id", (F.col("start") + F.col("shift")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to shards and read them back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = new_folder(spark, "token-shards")
    write_shards(read_table(spark, source_dir, "documents"), folder, tokenizer)
    return read_documents(spark, folder)
