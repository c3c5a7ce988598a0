"""Remove passages that an earlier document has already.

A passage is found by its windows of 13 words. Each window has an anchor, the
least hash among the stretches of seven words in it, so equal windows meet under
one anchor wherever they stand. The work is cut down step by step:

1. Each document's anchors are brought together by hash. What no other document
   has stays out of all that follows.
2. Neighbouring windows with one anchor form a stretch of text. The different
   stretches are dealt to shards by anchor, copies merged before they are sent.
3. Each shard has a compressed index of its stretches: the Burrows-Wheeler
   transform in a wavelet matrix. Searching backwards from the end of a window
   narrows the places where its words occur; a search ends as soon as only the
   window itself is left. Windows that match to their full length learn the
   first document that has them.
4. Documents look up their stretches and drop the words of windows whose first
   document comes before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.piece_encoding import text_chunks
from callmetrics.llm.shingles import SPACES, WORD_FACTOR, _powers, mixed
from callmetrics.llm.storage import read_table, written

#: Words of a window, and of the stretches of which one is its anchor.
WINDOW, ANCHOR = 13, 7
#: Bytes of text whose anchors, and whose stretches, one task brings together.
ANCHOR_BYTES, STRETCH_BYTES = 32_000_000, 8_000_000
#: Characters hashed at once, and words gathered before they are sent.
TEXT_CHARACTERS, BLOCK_WORDS = 2_000_000, 6_000_000
#: The place of documents without an id: after all others.
LAST = (1 << 63) - 1


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (what ASCII white space parts), and the number
    of words up to the end of each text."""
    raw = [t.encode() for t in texts]
    letters = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    edges = np.diff(SPACES[letters].view(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    powers, inverses = _powers(1 << max(21, len(letters).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers[: len(letters)], dtype=np.uint64)]
    return mixed((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raw]))


def _long(names: np.ndarray, size: int, join) -> np.ndarray:
    """For each place, ``join`` over ``size`` neighbours."""
    length = 1
    while length < size:
        step = min(length, size - length)
        names, length = join(names[:-step], names[step:]), length + step
    return names


class Stretches:
    """Runs of windows with one anchor: ``starts`` and ``ends`` (in words of all
    texts), the ``anchors``, and the ``texts`` they belong to."""

    def __init__(self, words: np.ndarray, text_ends: np.ndarray, window: int):
        self.words, self.window = words, window
        pairs = lambda a, b: mixed(a * np.uint64(0x9E3779B97F4A7C15) + b)
        text_starts = np.r_[0, text_ends[:-1]]
        self.text_starts = text_starts
        if len(words) < window:
            anchor, text = words[:0], text_ends[:0]
            at = text
        else:
            least = _long(_long(words, ANCHOR, pairs), window - ANCHOR + 1, np.minimum)
            text = np.repeat(np.arange(len(text_ends)), text_ends - text_starts)[: len(least)]
            at = np.flatnonzero(np.arange(len(least)) + window <= text_ends[text])
            anchor, text = least[at], text[at]
        new = np.r_[True, (np.diff(anchor) != 0) | (np.diff(text) != 0)][: len(at)]
        first = np.flatnonzero(new)
        self.starts, self.anchors, self.texts = at[first], anchor[first], text[first]
        self.ends = at[np.r_[first[1:], len(at)][: len(first)] - 1] + window

    def take(self, chosen: np.ndarray) -> Stretches:
        self.starts, self.ends, self.anchors, self.texts = (x[chosen] for x in (self.starts, self.ends, self.anchors, self.texts))
        return self

    def names(self) -> np.ndarray:
        """A hash of each stretch's words."""
        powers, inverses = _powers(1 << max(21, len(self.words).bit_length()))
        sums = np.r_[np.uint64(0), np.cumsum(self.words * powers[: len(self.words)], dtype=np.uint64)]
        return mixed((sums[self.ends] - sums[self.starts]) * inverses[self.starts] + (self.ends - self.starts).astype(np.uint64))


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(int(lengths.sum())) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _batch(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), [f.split()[0] for f in schema.split(", ")])


def _short(hashes: np.ndarray) -> bytes:
    """The lower 48 bits of each hash."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_short(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


ANCHORS = "part int, anchors binary, known binary, places binary, rows binary"
SHARED = "row long, anchor long"


def shared_anchors(docs: DataFrame, parts: int, window: int) -> DataFrame:
    """``row`` and the ``anchors`` of it that other rows have too."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> pa.RecordBatch:
            anchors, rows = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.lexsort((rows, anchors))
            anchors, rows = anchors[order], rows[order]
            new = np.r_[True, (np.diff(anchors) != 0) | (np.diff(rows) != 0)][: len(rows)]
            anchors, rows = anchors[new], rows[new]
            first = np.r_[True, np.diff(anchors) != 0][: len(rows)]
            known = ~(first & np.r_[first[1:], True])
            # One row speaks for all that share an anchor here; the others only wait for their own results.
            part = np.where(first, anchors % np.uint64(parts), mixed(rows.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0, True]) if len(part) else np.zeros(1, dtype=np.int64)
            cells = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            own, places = zip(*(np.unique(rows[c], return_inverse=True) for c in cells), strict=True) if cells else ((), ())
            columns = [anchors[c] for c in cells], [known[c] for c in cells], [x.astype("<u4") for x in places], own
            return _batch(ANCHORS, pa.array([part[c[0]] for c in cells], pa.int32()), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in columns))

        for batch in batches:
            rows = batch.column(0).to_numpy()
            for start, texts in text_chunks(batch.column(1), TEXT_CHARACTERS):
                found = Stretches(*hashed_words(texts), window)
                held.append((found.anchors, rows[start + found.texts]))
                size += len(found.words)
                if size >= BLOCK_WORDS:
                    yield sent()
                    held, size = [], 0
        if held:
            yield sent()

    def meet(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = []
        for batch in batches:
            for _, anchors, known, places, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = np.frombuffer(rows, dtype="<i8")[np.frombuffer(places, dtype="<u4")]
                cells.append((np.frombuffer(anchors, dtype="<u8"), rows, np.frombuffer(known, dtype="?")))
        anchors, rows, known = (np.concatenate(x) for x in zip(*cells, strict=True))
        order = np.argsort(anchors, kind="stable")
        anchors, rows, known = anchors[order], rows[order], known[order]
        same = np.diff(anchors) == 0
        shared = known | np.r_[False, same] | np.r_[same, False]
        yield _batch(SHARED, pa.array(rows[shared], pa.int64()), pa.array(anchors[shared].view(np.int64), pa.int64()))

    found = docs.select("row", "text").mapInArrow(spread, ANCHORS).groupBy("part").applyInArrow(meet, SHARED)
    return found.groupBy("row").agg(F.collect_list("anchor").alias("shared"))


class PassageIndex:
    """A compressed full-text index. ``text`` has symbols from 1 on, and a 0
    after each of its parts. Suffixes are in the order of their first ``depth``
    symbols, which is enough to search for as many."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text, n = text, len(text)
        padded = np.r_[text, np.zeros(depth, dtype=text.dtype)].astype(np.int64)
        rank = lambda a, b: np.unique(a << 32 | b, return_inverse=True)[1]
        self.places = np.argsort(_long(padded, depth, rank)[:n], kind="stable")
        last = text[self.places - 1]  # the symbol before each suffix
        symbols = int(text.max(initial=0)) + 1
        self.levels = []
        every = np.arange(symbols)
        starts = np.zeros(symbols, dtype=np.int64)
        for shift in range(max(1, (symbols - 1).bit_length()) - 1, -1, -1):
            one = (last >> shift & 1).astype(bool)
            bits = np.zeros((n // 64 + 1) * 8, dtype=np.uint8)
            packed = np.packbits(one, bitorder="little")
            bits[: len(packed)] = packed
            bits = bits.view("<u8")
            counts = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            level = (shift, n - int(counts[-1]), bits, np.r_[0, counts[:-1]])
            self.levels.append(level)
            starts = self._down(level, every, starts)
            last = np.concatenate([last[~one], last[one]])
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        self.shift = self.before[:-1] - starts

    @staticmethod
    def _down(level, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        shift, zeros, bits, before = level
        block = at >> 6
        ones = before[block] + np.bitwise_count(bits[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
        return np.where(symbols >> shift & 1, zeros + ones, at - ones)

    def shared(self, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the stretches of ``length`` symbols before ``ends`` occur
        again, and from where to where their occurrences lie in the order."""
        asked = np.arange(len(ends))
        symbol = self.text[ends - 1]
        low, high = self.before[symbol], self.before[symbol + 1]
        for back in range(2, length + 1):
            open_ = high - low > 1
            asked, low, high = asked[open_], low[open_], high[open_]
            symbol = self.text[ends[asked] - back]
            both, at = np.r_[symbol, symbol], np.r_[low, high]
            for level in self.levels:
                at = self._down(level, both, at)
            at += self.shift[both]
            low, high = at[: len(asked)], at[len(asked) :]
        open_ = high - low > 1
        return asked[open_], low[open_], high[open_]


CELLS = "part int, names binary, anchors binary, lengths binary, first binary, last binary, words binary, known_words binary"
FOUND = "name long, firsts array<long>"


def first_documents(texts: DataFrame, parts: int, window: int) -> DataFrame:
    """``name`` of each stretch that holds words of an earlier document, and
    for each of its windows the ``firsts``: the first document that has it."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> pa.RecordBatch:
            names, anchors, lengths, order_of, words = (np.concatenate(x) for x in zip(*held, strict=True))
            starts = np.cumsum(lengths) - lengths
            kept, at, owner = np.unique(names, return_index=True, return_inverse=True)
            first, last = np.full(len(kept), LAST), np.full(len(kept), -LAST - 1)
            np.minimum.at(first, owner, order_of)
            np.maximum.at(last, owner, order_of)
            part = (anchors[at] % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0, True]) if len(part) else np.zeros(1, dtype=np.int64)
            rows = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                cell = order[a:b]
                known, codes = np.unique(words[_places(starts[at[cell]], lengths[at[cell]])], return_inverse=True)
                codes = codes.astype("<u4" if len(known) > 65536 else "<u2")
                cells = kept[cell], anchors[at[cell]].astype("<u4"), lengths[at[cell]].astype("<i4"), first[cell], last[cell], codes
                rows.append((part[cell[0]], *(x.tobytes() for x in cells), _short(known)))
            columns = list(zip(*rows, strict=True)) or [()] * 8
            return _batch(CELLS, pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:]))

        for batch in batches:
            order_of = batch.column(0).to_numpy()
            for start, chunk in text_chunks(batch.column(1), TEXT_CHARACTERS):
                found = _shared_stretches(chunk, batch.column(2).slice(start, len(chunk)), window)
                lengths = found.ends - found.starts
                held.append((found.names(), found.anchors, lengths, order_of[start + found.texts], found.words[_places(found.starts, lengths)]))
                size += int(lengths.sum())
                if size >= BLOCK_WORDS:
                    yield sent()
                    held, size = [], 0
        if held:
            yield sent()

    def search(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = []
        for batch in batches:
            for _, names, anchors, lengths, first, last, codes, known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                known = _from_short(known)
                codes = np.frombuffer(codes, dtype="<u4" if len(known) > 65536 else "<u2")
                cells.append((np.frombuffer(names, dtype="<u8"), np.frombuffer(anchors, dtype="<u4"), np.frombuffer(lengths, dtype="<i4").astype(np.int64), np.frombuffer(first, dtype="<i8"), np.frombuffer(last, dtype="<i8"), known[codes]))
        names, anchors, lengths, first_of, last_of, words = (np.concatenate(x) for x in zip(*cells, strict=True))
        del cells
        starts = np.cumsum(lengths) - lengths
        names, at, owner = np.unique(names, return_index=True, return_inverse=True)
        first, last = np.full(len(names), LAST), np.full(len(names), -LAST - 1)
        np.minimum.at(first, owner, first_of)
        np.maximum.at(last, owner, last_of)
        # A stretch can match if it is in two documents, or another one has its anchor.
        group = np.unique(anchors[at], return_inverse=True)[1]
        chosen = np.flatnonzero((np.bincount(group)[group] > 1) | (first != last))
        names, first, last, starts, lengths = names[chosen], first[chosen], last[chosen], starts[at[chosen]], lengths[at[chosen]]
        codes = np.unique(words[_places(starts, lengths)], return_inverse=True)[1] + 1
        to = np.cumsum(lengths)
        text = np.insert(codes, to, 0)  # a 0 after each stretch
        begins = to - lengths + np.arange(len(to))
        index = PassageIndex(text, window)
        counts = lengths - window + 1
        owner = np.repeat(np.arange(len(lengths)), counts)
        ends = _places(begins + window, counts)
        earliest = first[owner]
        asked, low, high = index.shared(ends, window)
        if len(asked):
            ranges, at = np.unique(low, return_index=True)
            in_order = np.r_[first[np.minimum(np.searchsorted(to + np.arange(len(to)), index.places), len(to) - 1)], LAST]
            least = np.minimum.reduceat(in_order, np.c_[ranges, high[at]].ravel())[::2]
            earliest[asked] = least[np.searchsorted(ranges, low)]
        found = np.flatnonzero(np.bincount(owner, earliest < last[owner], len(lengths)) > 0)
        cuts = np.r_[0, np.cumsum(counts[found])].astype(np.int32)
        values = earliest[_places((np.cumsum(counts) - counts)[found], counts[found])]
        yield _batch(FOUND, pa.array(names[found].view(np.int64), pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), pa.array(values, pa.int64())))

    return texts.select("place", "text", "shared").mapInArrow(spread, CELLS).groupBy("part").applyInArrow(search, FOUND)


def _shared_stretches(texts: list[str], shared: pa.Array, window: int) -> Stretches:
    """The stretches whose anchor other documents have."""
    found = Stretches(*hashed_words(texts), window)
    owner = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
    mark = lambda anchors, text: mixed(anchors + text.astype(np.uint64))
    return found.take(np.isin(mark(found.anchors, found.texts), mark(shared.flatten().to_numpy().view(np.uint64), owner)))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``n_words``, how many
    of them are removed (``n_removed``), and the text that is ``kept``, its
    words joined by single spaces.

    Removed are all words of a window of ``window`` words (7 or more) that also
    stands in a document with a smaller id; windows are taken from the texts as
    given. Words are what ASCII white space parts, case and signs included, and
    are compared by hashes of 48 bits each. A null, empty or blank text has no words.
    Documents without an id come after all others. Rows with one id remove
    nothing from each other. Other columns are ignored."""
    if window < ANCHOR:
        raise ValueError(f"windows need {ANCHOR} words")
    place = F.coalesce("doc_id", F.lit(LAST))
    docs = docs.select("doc_id", "text", place.alias("place"), F.xxhash64("doc_id", "text").alias("row"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = shared_anchors(docs, -(-size // ANCHOR_BYTES) or 1, window)
    texts = written(docs.join(shared, "row", "left"), "texts-and-anchors", "zstd")
    open_texts = texts.where("shared is not null")
    size = open_texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    firsts = first_documents(open_texts, -(-size // STRETCH_BYTES) or 1, window)

    uses = "row long, place long, name long, start int"

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunk in text_chunks(batch.column(2), TEXT_CHARACTERS):
                found = _shared_stretches(chunk, batch.column(3).slice(start, len(chunk)), window)
                at = pa.array(start + found.texts)
                yield _batch(uses, batch.column(0).take(at), batch.column(1).take(at), pa.array(found.names().view(np.int64)), pa.array((found.starts - found.text_starts[found.texts]).astype(np.int32)))

    stretches = open_texts.select("row", "place", "text", "shared").mapInArrow(used, uses)
    repeated = F.filter(F.transform("firsts", lambda first, i: F.when(first < F.col("place"), F.col("start") + i)), lambda x: x.isNotNull())
    windows = stretches.join(firsts, "name").select("row", repeated.alias("windows")).where(F.size("windows") > 0)
    windows = windows.groupBy("row").agg(F.flatten(F.collect_set("windows")).alias("windows"))

    result = "doc_id long, n_words long, n_removed long, kept string"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunk in text_chunks(batch.column(1), TEXT_CHARACTERS):
                counts, removed, kept = [], [], []
                for text, windows in zip(chunk, batch.column(2).slice(start, len(chunk)), strict=True):
                    words = text.encode().split()
                    counts.append(len(words))
                    if windows.is_valid:
                        at = windows.values.to_numpy()
                        steps = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(steps)[:-1] == 0).tolist()]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield _batch(result, batch.column(0).slice(start, len(chunk)), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()))

    # Texts without a shared anchor stay where they are.
    rest = texts.where("shared is null").select("doc_id", "text", F.lit(None).cast("array<int>").alias("windows"))
    changed = open_texts.join(windows, "row", "left").select("doc_id", "text", "windows")
    return rest.unionAll(changed).mapInArrow(remove, result)


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    kept = without_repeated_passages(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
