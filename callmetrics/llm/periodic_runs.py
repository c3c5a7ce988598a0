"""Find passages in which the same words come again and again, and keep their
first round.

A run of period q that is at least three periods long matches itself, moved by
q words, over two periods or more. So stretches of k words that a document
repeats at most k words later mark every run whose period is between k/2 and
k; the shortest k is what the shortest run is sure to match. Each such pair of
places lies on a diagonal, its lag. The pair is extended in both directions,
and a table of how far each lag is covered keeps later pairs of the same run
from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmetrics.llm.shingles import mixed

#: A run has so many words and so many periods at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Distinct words that a worker numbers before it starts anew.
KNOWN_WORDS = 1_000_000
#: Documents are handed on in stretches of about so many characters.
TEXT_CHARACTERS = 4_000_000

RUN = "struct<start: long, length: long, period: long>"


class Numbers(dict):
    """Gives each word a number at first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _doubled(names: np.ndarray, step: int) -> np.ndarray:
    """Names of stretches made of two named ones, the second ``step`` later."""
    return mixed(names[:-step] * np.uint64(0x9E3779B97F4A7C15) + names[step:])


def _matching(words: np.ndarray, at: int, lag: int) -> int:
    """Where the words from ``at`` on stop to equal those ``lag`` later."""
    size, last = 64, len(words) - lag
    while at < last:
        end = min(at + size, last)
        other = np.flatnonzero(words[at:end] != words[at + lag : end + lag])
        if len(other):
            return at + int(other[0])
        at, size = end, size * 4
    return last


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and smallest ``period`` of all runs that can't be
    made longer, in ascending order. ``words`` are numbers, equal for equal
    words; ``least_periods`` is 3 or more."""
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods can't be found by their repeated stretches")
    n, runs = len(words), []
    if n < max(least_words, least_periods):
        return runs
    backwards = words[::-1]
    k = max(1, -(-least_words * (least_periods - 1) // least_periods))
    names, length = mixed(words.astype(np.uint64)), 1
    while length < k:
        step = min(length, k - length)
        names, length = _doubled(names, step), length + step
    shortest = 0  # lags up to here are done
    while shortest * least_periods < n and len(names) > 1:
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        if not again.any():
            break
        first, lags = order[:-1][again], np.diff(order)[again]
        near = (lags > shortest) & (lags <= k)
        by_place = np.argsort(first[near], kind="stable")
        covered: dict[int, int] = {}
        for at, lag in zip(first[near][by_place].tolist(), lags[near][by_place].tolist(), strict=True):
            if at < covered.get(lag, 0):
                continue
            end = covered[lag] = _matching(words, at, lag)
            start = n - lag - _matching(backwards, n - lag - at, lag)
            if end + lag - start >= max(least_words, least_periods * lag):
                runs.append((start, end + lag - start, lag))
        if len(names) <= k:
            break
        names, shortest, k = _doubled(names, k), k, 2 * k
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``n_words``; all
    ``runs`` by start and period (starts are word numbers from 0); the
    ``strongest``, with the most periods (of equal ones the first, then that of
    the shortest period; null without runs); and the ``collapsed`` text, in
    which each run keeps its first period, with words joined by single spaces.

    Words are what ASCII white space parts. A null, empty or blank text has no
    words and becomes ''. Each row is judged by itself, so repeated rows and
    ids give repeated results; other columns are ignored. A document is held by
    one task as a whole."""
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Numbers()
        ids, counts, found, strongest, kept, size = [], [], [], [], [], 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(found, pa.list_(kind)), pa.array(strongest, kind), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "runs", "strongest", "collapsed"],
            )

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                words = (text.as_py() or "").encode().split()
                if len(numbers) > KNOWN_WORDS:
                    numbers.clear()
                runs = find_runs(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)), least_words, least_periods)
                if runs:
                    keep = np.ones(len(words), dtype=bool)
                    for start, length, period in runs:
                        keep[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                named = [{"start": s, "length": m, "period": p} for s, m, p in runs]
                ids.append(doc.as_py())
                counts.append(len(keep) if runs else len(words))
                found.append(named)
                strongest.append(max(named, key=lambda r: Fraction(r["length"], r["period"]), default=None))
                kept.append(b" ".join(words).decode())
                size += len(kept[-1])
                if size >= TEXT_CHARACTERS:
                    yield rows()
                    ids, counts, found, strongest, kept, size = [], [], [], [], [], 0
        if ids:
            yield rows()

    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id long, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest run of every document, with digests of the list of its
    runs (a line ``start,length,period`` each) and of the collapsed text."""
    line = lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n"))
    return collapsed_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.call_function("div", F.lit(1000) * F.col("strongest.length"), F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
