"""Align the tokens that two tokenizers make of the same text, and count which
ids stand for the same stretch of text across the whole corpus.

Tokens of both sides are cut into groups where both end at the same byte; all
pairs of ids within a group are links. The work takes two passes over the
texts:

1. Every task counts in how many of its documents each pair is linked. The
   distinct pairs of all tasks get a minimal perfect hash function, so that a
   plain vector with one place per pair can hold the counts. Vectors of groups
   of tasks are summed, then those sums, until one is left.
2. The texts are aligned again, and the counts of their links looked up.

Words are aligned once per worker and remembered: neither tokenizer joins what
a single space or line break parts.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.piece_encoding import read_model, text_chunks
from callmetrics.llm.shingles import mixed
from callmetrics.llm.storage import read_table, written

SPACE = "▁"
#: How a byte-level vocabulary splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words a worker remembers, characters aligned at once, links of a group that are listed one by one.
KNOWN_WORDS, TEXT_CHARACTERS, LISTED_LINKS = 400_000, 4_000_000, 4096
#: Pairs are dealt by their first id to so many slices; tables of at most so many pairs are broadcast.
SLICES, TABLE_PAIRS = 64, 4_000_000
#: Partial results that one task sums.
FAN_IN = 32
#: Counts of pairs held by a task before it hands them on.
HELD_PAIRS = 4_000_000


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable
    Latin-1 stands for itself, the others follow from code point 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Words(dict):
    """Numbers words in order of first use. A key is a word as it follows a
    space, one led by a line break, or a space and then any stretch of text."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number


def _stretch(key: str) -> str:
    return key[1:] if key[:1] == " " else key if key[:1] == "\n" else " " + key


def _parted(key: str) -> bool:
    """Whether a word of a text split at single spaces and line breaks has
    text at both ends, so that no white space reaches over the cut."""
    inner = key[1:] if key[:1] == "\n" else key
    return bool(inner) and not inner[0].isspace() and not inner[-1].isspace()


class Aligner:
    """Aligns a byte-level vocabulary (the content of its JSON file) with a
    SentencePiece model that has byte fallback."""

    def __init__(self, vocabulary: str, model: bytes):
        described = json.loads(vocabulary)
        special = {t["content"] for t in described["added_tokens"]}
        letters = byte_alphabet()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_b = self.b.vocab_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.n_b)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.a_size[i] = len(token)
        self.b_size = np.array([len(b) for b in self.b_bytes])
        most = max(len(self.a_size), self.n_b)
        # An id as text, followed by what comes after it: more of its side, the other side, the next group.
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], dtype=object)
        self.most = most
        self.cut = re.compile(r"(?<=\S)(?=[ \n]\S)").split
        self.forget()

    def forget(self) -> None:
        self.words = Words()
        self.parted = np.zeros(0, dtype=bool)
        self.usable = np.zeros(0, dtype=bool)
        #: For each word: tokens of both sides, groups and links.
        self.sizes = np.zeros((4, 0), dtype=np.int64)
        self.groups: list[str] = []
        self.pair_ends = np.zeros(1, dtype=np.int64)
        self.pairs, self.times = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        #: For each word, once counts are known: links that are the best of their first id, and the links' counts.
        self.sums = np.zeros((2, 0), dtype=np.int64)

    def numbers(self, texts: list[str], with_groups: bool) -> list[np.ndarray]:
        """The numbers of each text's words; none if the text can't be aligned."""
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        look_up = self.words.__getitem__
        found = []
        for text in texts:
            words = text.replace("\n", " \n").split(" ") if text else []
            found.append(np.fromiter(map(look_up, words), dtype=np.int64, count=len(words)))
        self._learn(with_groups)
        for i, text in enumerate(texts):
            if len(found[i]) and not self.parted[found[i]].all():
                keys = [s[1:] if s[0] == " " and len(s) > 1 and not s[1].isspace() else s if s[0] == "\n" else " " + s for s in self.cut(" " + text)]
                found[i] = np.fromiter(map(look_up, keys), dtype=np.int64, count=len(keys))
        self._learn(with_groups)
        return [x if self.usable[x].all() else x[:0] for x in found]

    def _learn(self, with_groups: bool) -> None:
        if not self.words.new:
            return
        keys = self.words.new[:]
        self.words.new.clear()
        stretches = [_stretch(k) for k in keys]
        # A piece shows spaces by a sign of their own; a text that holds the sign doesn't come back.
        # A space alone is only met where a text has to be cut with more care.
        usable = np.array([SPACE not in s and s != " " for s in stretches])
        chosen = [s for s, u in zip(stretches, usable, strict=True) if u]
        sizes = np.zeros((4, len(keys)), dtype=np.int64)
        groups, counts = [""] * len(keys), np.zeros(len(keys), dtype=np.int64)
        pairs = times = np.zeros(0, dtype=np.int64)
        if chosen:
            own, texts, pairs, times, per_word = self._align(chosen, with_groups)
            sizes[:, usable], counts[usable] = own, per_word
            for i, text in zip(np.flatnonzero(usable).tolist(), texts):
                groups[i] = text
        self.parted = np.r_[self.parted, np.array([_parted(k) for k in keys])]
        self.usable = np.r_[self.usable, usable]
        self.sizes = np.c_[self.sizes, sizes]
        self.groups += groups
        self.pair_ends = np.r_[self.pair_ends, self.pair_ends[-1] + np.cumsum(counts)]
        self.pairs, self.times = np.r_[self.pairs, pairs], np.r_[self.times, times]

    def _align(self, stretches: list[str], with_groups: bool):
        """Sizes, groups as text, and the linked pairs with how often each occurs."""
        raw = [s.encode() for s in stretches]
        ends = np.cumsum([len(r) for r in raw])
        # White space at a stretch's end would join with what follows.
        a_parts, start = [], 0
        for end in [*(i + 1 for i, s in enumerate(stretches) if s[-1].isspace()), len(stretches)]:
            if end > start:
                a_parts.append(self.a.encode_ordinary("".join(stretches[start:end])))
                start = end
        a = np.fromiter(itertools.chain.from_iterable(a_parts), dtype=np.int64)
        # The model puts a space before each text; before a line break it is a piece of its own, and left out.
        b_parts = self.b.encode([s[1:] if s[0] == " " else s for s in stretches], num_threads=1)
        b_parts = [x if s[0] == " " else x[1:] for x, s in zip(b_parts, stretches, strict=True)]
        b = np.fromiter(itertools.chain.from_iterable(b_parts), dtype=np.int64)
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != b"".join(raw):
            raise ValueError("the model's pieces don't give back the text")
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        a_to, b_to = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_from, b_from = np.r_[0, a_to[:-1]], np.r_[0, b_to[:-1]]
        n_a, n_b = a_to - a_from, b_to - b_from
        word = np.searchsorted(ends, a_ends[a_last])  # of each group
        total = lambda x: np.bincount(word, x, len(stretches)).astype(np.int64)
        sizes = np.stack([total(n_a), total(n_b), total(np.ones(len(word))), total(n_a * n_b)])

        listed = np.where(n_a * n_b <= LISTED_LINKS, n_a * n_b, 0)
        group = np.repeat(np.arange(len(listed)), listed)
        place = np.arange(len(group)) - np.repeat(np.cumsum(listed) - listed, listed)
        pairs = a[a_from[group] + place // n_b[group]] * self.n_b + b[b_from[group] + place % n_b[group]]
        times, owner = np.ones(len(pairs), dtype=np.int64), word[group]
        for g in np.flatnonzero(listed == 0).tolist():  # in a long group each pair of different ids once
            x, x_times = np.unique(a[a_from[g] : a_to[g]], return_counts=True)
            y, y_times = np.unique(b[b_from[g] : b_to[g]], return_counts=True)
            pairs = np.r_[pairs, (x[:, None] * self.n_b + y).ravel()]
            times = np.r_[times, (x_times[:, None] * y_times).ravel()]
            owner = np.r_[owner, np.full(len(x) * len(y), word[g])]
        order = np.argsort(owner, kind="stable")
        texts = []
        if with_groups:
            marks = np.r_[np.where(a_last, 1, 0), np.where(b_last, 2, 0)]
            sides = np.r_[2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1]
            names = self.names[(np.r_[a, b] + marks * self.most)[np.argsort(sides, kind="stable")]].tolist()
            to = np.cumsum(sizes[0] + sizes[1]).tolist()
            texts = ["".join(names[i:j])[:-1] for i, j in zip([0, *to[:-1]], to, strict=True)]
        return sizes, texts, pairs[order], times[order], np.bincount(owner, minlength=len(stretches))

    def pairs_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``pairs`` of all words' pairs, and whose they are."""
        counts = self.pair_ends[words + 1] - self.pair_ends[words]
        owner = np.repeat(np.arange(len(words)), counts)
        return np.arange(len(owner)) + np.repeat(self.pair_ends[words] - np.cumsum(counts) + counts, counts), owner


    def weigh(self, table: PairTable | None) -> None:
        """Look up the links of the words that are new."""
        new = np.arange(self.sums.shape[1], len(self.pair_ends) - 1)
        at, owner = self.pairs_of(new)
        if table:
            found = np.stack(table.look_up(self.pairs[at])[::-1]) * self.times[at]
            self.sums = np.c_[self.sums, np.stack([np.bincount(owner, x, len(new)) for x in found]).astype(np.int64)]


@functools.lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes, purpose: str) -> Aligner:
    """One for each worker process and purpose; it keeps its words from task to task."""
    return Aligner(vocabulary, model)


class PerfectHash:
    """Gives each of n different keys a place of its own from 0 to n - 1. Keys
    that meet no other at their place of a level's bits stay there; the others
    go on to the next level."""

    def __init__(self, levels: list[bytes]):
        self.levels, before = [], 0
        for raw in levels:
            bits = np.frombuffer(raw, dtype="<u8")
            ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((bits, np.r_[0, ones[:-1]] + before))
            before += int(ones[-1])

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> list[bytes]:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = cls.place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").tobytes())
            keys = keys[~alone[at]]
        return levels

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place. Other keys get any place, or -1."""
        found, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            at = self.place(keys[left], level, 64 * len(bits))
            block, bit = at >> 6, (at & 63).astype(np.uint64)
            here = (bits[block] >> bit & np.uint64(1)).astype(bool)
            below = bits[block] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (before[block] + np.bitwise_count(below))[here]
            left = left[~here]
        return found


class PairTable:
    """Counts of pairs by the places that their slice's hash function gives
    them; the keys beside them tell a pair of the table from any other."""

    def __init__(self, n_b: int, slices: dict[int, tuple[list[bytes], bytes]]):
        self.n_b = n_b
        self.slices = {s: (levels, np.frombuffer(keys, dtype=np.int64)) for s, (levels, keys) in slices.items()}
        self.counts = {s: np.zeros(len(keys), dtype=np.int64) for s, (_, keys) in self.slices.items()}
        self.best = {s: np.zeros(len(keys), dtype=bool) for s, (_, keys) in self.slices.items()}

    @functools.cached_property
    def hashes(self) -> dict[int, PerfectHash]:
        return {s: PerfectHash(levels) for s, (levels, _) in self.slices.items()}

    def places(self, s: int, pairs: np.ndarray) -> np.ndarray:
        """Places of pairs of one slice, -1 for those that it doesn't have."""
        at, keys = self.hashes[s].find(pairs), self.slices[s][1]
        return np.where(keys[at] == pairs, at, -1)

    def fill(self, s: int, counts: np.ndarray) -> None:
        """Take the counts of a slice, and mark the pairs whose count no other
        pair of the same first id exceeds."""
        first = self.slices[s][1] // self.n_b
        most = np.zeros(int(first.max(initial=0)) + 1, dtype=np.int64)
        np.maximum.at(most, first, counts)
        self.counts[s], self.best[s] = counts, counts == most[first]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether it is the highest of its first id."""
        counts, best = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=bool)
        own = pairs // self.n_b % SLICES
        for s in np.unique(own).tolist():
            if s in self.slices:
                here = np.flatnonzero(own == s)
                at = self.places(s, pairs[here])
                here, at = here[at >= 0], at[at >= 0]
                counts[here], best[here] = self.counts[s][at], self.best[s][at]
        return counts, best

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "hashes"}


PARTIAL = "branch int, slice int, pairs binary, counts binary"


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def linked_pairs(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """In how many documents of a task each pair is linked, by slice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, branch = aligner(vocabulary, model, "count"), TaskContext.get().partitionId()
        pairs, counts, held = [], [], 0

        def rows() -> pa.RecordBatch:
            found, times = _summed(pairs, counts)
            slices = found // own.n_b % SLICES
            table = [{"branch": branch, "slice": s, "pairs": found[slices == s].tobytes(), "counts": times[slices == s].tobytes()} for s in np.unique(slices).tolist()]
            return pa.RecordBatch.from_pylist(table, schema=pa.schema([("branch", pa.int32()), ("slice", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())]))

        for batch in batches:
            for _, texts in text_chunks(batch.column(0), TEXT_CHARACTERS):
                words = own.numbers(texts, with_groups=False)
                doc = np.repeat(np.arange(len(words)), [len(w) for w in words])
                known = np.unique(doc << 32 | np.concatenate(words))  # each word of a document once
                at, owner = own.pairs_of(known & 0xFFFFFFFF)
                keys, place = np.unique(own.pairs[at], return_inverse=True)
                once = np.unique((known >> 32)[owner] << 32 | place)
                pairs.append(keys)
                counts.append(np.bincount(once & 0xFFFFFFFF, minlength=len(keys)))
                held += len(keys)
                if held > HELD_PAIRS:
                    merged = _summed(pairs, counts)
                    if len(merged[0]) > HELD_PAIRS // 2:
                        yield rows()
                        pairs, counts, held = [], [], 0
                    else:
                        pairs, counts, held = [merged[0]], [merged[1]], len(merged[0])
        if held:
            yield rows()

    return docs.select("text").mapInArrow(count, PARTIAL)


def _tree(parts: DataFrame, merge, schema: str, branches: int) -> DataFrame:
    """One row for each slice, merged from at most ``FAN_IN`` branches at a time."""
    while True:
        branches = -(-branches // FAN_IN)
        parts = parts.withColumn("branch", F.floor(F.col("branch") / FAN_IN).cast("int")).groupBy("slice", "branch").applyInArrow(merge, schema)
        if branches <= 1:
            return parts


def pair_tables(spark: SparkSession, partials: DataFrame, n_b: int, table_pairs: int = TABLE_PAIRS) -> Iterator[PairTable]:
    """The counts of all pairs in tables of about ``table_pairs`` (a slice of
    the first ids stays together)."""
    branches = (partials.agg(F.max("branch")).first()[0] or 0) + 1

    def union(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.unique(np.concatenate([found, *(np.frombuffer(x.as_py(), dtype=np.int64) for x in batch["pairs"])]))
        yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int32()), "branch": pa.array([key[1].as_py()], pa.int32()), "pairs": pa.array([found.tobytes()], pa.binary())})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s, raw in zip(batch["slice"].to_pylist(), batch["pairs"].to_pylist(), strict=True):
                keys = np.frombuffer(raw, dtype=np.int64)
                levels = PerfectHash.build(keys)
                placed = np.empty_like(keys)
                placed[PerfectHash(levels).find(keys)] = keys
                yield pa.RecordBatch.from_pydict({"slice": pa.array([s], pa.int32()), "n": pa.array([len(keys)], pa.int64()), "levels": pa.array([levels], pa.list_(pa.binary())), "pairs": pa.array([placed.tobytes()], pa.binary())})

    distinct = _tree(partials.select("slice", "branch", "pairs"), union, "slice int, branch int, pairs binary", branches)
    hashes = written(distinct.select("slice", "pairs").mapInArrow(hashed, "slice int, n long, levels array<binary>, pairs binary"), "pair-places")
    groups: list[list[int]] = []
    room = 0
    for s, n in sorted(hashes.select("slice", "n").collect()):  # at most SLICES rows
        if n > room:
            groups.append([])
            room = table_pairs
        groups[-1].append(s)
        room -= n
    for group in groups:
        rows = hashes.where(F.col("slice").isin(group)).collect()
        table = PairTable(n_b, {r["slice"]: ([bytes(x) for x in r["levels"]], bytes(r["pairs"])) for r in rows})
        sent = spark.sparkContext.broadcast(table)

        def place(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            s, own = key[0].as_py(), sent.value
            total = np.zeros(len(own.slices[s][1]), dtype=np.int64)
            for batch in batches:
                for pairs, counts in zip(batch["pairs"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                    counts = np.frombuffer(counts, dtype=np.int64)
                    if pairs is None:  # a vector of another task
                        total += counts
                    else:
                        total[own.places(s, np.frombuffer(pairs, dtype=np.int64))] += counts
            yield pa.RecordBatch.from_pydict({"branch": pa.array([key[1].as_py()], pa.int32()), "slice": pa.array([s], pa.int32()), "pairs": pa.array([None], pa.binary()), "counts": pa.array([total.tobytes()], pa.binary())})

        for row in _tree(partials.where(F.col("slice").isin(group)), place, PARTIAL, branches).collect():
            table.fill(row["slice"], np.frombuffer(row["counts"], dtype=np.int64))
        sent.unpersist()
        yield table


SIZES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _described(docs: DataFrame, keys: str, vocabulary: str, model: bytes, table: PairTable | None, digests: bool) -> DataFrame:
    """``docs`` (its first column under the name and type in ``keys``, then
    ``text``) with the sizes of each alignment, and the alignment itself."""
    sent, purpose = docs.sparkSession.sparkContext.broadcast(table), uuid.uuid4().hex
    last = "groups_sha256" if digests else "groups"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(vocabulary, model, purpose)
        for batch in batches:
            for start, texts in text_chunks(batch.column(1), TEXT_CHARACTERS):
                words = own.numbers(texts, with_groups=True)
                own.weigh(sent.value)
                ends = np.cumsum([len(w) for w in words])
                flat = np.concatenate(words)
                columns = []
                for values in (*own.sizes, *own.sums):
                    before = np.r_[0, np.cumsum(values[flat])]
                    columns.append(pa.array(before[ends] - before[np.r_[0, ends[:-1]]], pa.int64()))
                groups = [";".join(map(own.groups.__getitem__, w.tolist())) for w in words]
                if digests:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *columns, pa.array(groups, pa.string())], [keys.split()[0], *SIZES, last])

    return docs.mapInArrow(describe, f"{keys}, {', '.join(f'{c} long' for c in SIZES)}, {last} string")


def aligned_tokens(docs: DataFrame, vocabulary: str, model: bytes, digests: bool = False, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the number of tokens of
    both sides, of groups and of links; ``n_best``, the links whose pair is
    found in more documents than any other of its first id (or as many), and
    ``count_sum``, the documents of each link's pair, summed; and the ``groups``
    as text: ``a1,a2|b1;a3|b2,b3``. With ``digests`` their SHA-256 digest.

    ``vocabulary`` is the content of a byte-level vocabulary's JSON file, whose
    side sees a space before the text, as the ``model`` adds one by itself.
    Texts that are null or empty, or that the model's pieces don't give back,
    have no tokens: zeros and ''. Rows that repeat an id or a text count as
    documents of their own; other columns are ignored. An empty table gives an
    empty result.

    If the corpus links more than ``table_pairs`` pairs, counts are looked up
    table by table, each in a pass of its own."""
    partials = written(linked_pairs(docs, vocabulary, model), "linked-pairs")
    n_b = sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()
    tables = pair_tables(docs.sparkSession, partials, n_b, table_pairs)
    table, more = next(tables, None), next(tables, None)
    if more is None:
        return _described(docs.select("doc_id", "text"), "doc_id long", vocabulary, model, table, digests)
    rows = written(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered-texts")
    result = None
    for table in itertools.chain([table, more], tables):
        part = written(_described(rows.select("row", "text"), "row long", vocabulary, model, table, digests), "alignments")
        found = part.select("row", F.col("n_best").alias("more_best"), F.col("count_sum").alias("more_sum"))
        result = part if result is None else result.join(found, "row").withColumns(
            {"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_sum")}
        ).select(part.columns)
    return rows.select("row", "doc_id").join(result, "row").drop("row")


def aligned_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of all documents in a byte-level and a piece vocabulary."""
    vocabulary = read_model(tokenizer_dir, "byte_bpe_50k.json").decode()
    return aligned_tokens(read_table(spark, source_dir, "documents"), vocabulary, read_model(tokenizer_dir), digests=True)
