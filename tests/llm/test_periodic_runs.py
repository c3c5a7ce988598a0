import hashlib
import random

import numpy as np
import pytest

from callmetrics.llm import periodic_runs


def plain_runs(words, least_words=24, least_periods=3):
    """Every run, found by trying each period."""
    runs = []
    for q in range(1, len(words) // least_periods + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(least_words, least_periods * q):
                smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, q))
                if not smaller:
                    runs.append((start, length, q))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_words(pick):
    """Invented word numbers: noise with stretches that repeat, and repeat inside what repeats."""
    words = []
    while len(words) < 150:
        unit = [pick.randrange(pick.choice([2, 3, 50])) for _ in range(pick.choice([1, 2, 5, 8, 9, 16, 17, 20, 33]))]
        words += pick.choice([unit, unit * 3, unit * 4 + unit[: len(unit) // 2], (unit + unit + [7]) * 3, [pick.randrange(99) for _ in range(9)]])
    return words


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (10, 4), (1, 3)])
def test_runs_equal_a_plain_search(least_words, least_periods):
    pick = random.Random(least_words)
    for _ in range(250):
        words = made_words(pick)
        assert periodic_runs.find_runs(np.array(words), least_words, least_periods) == plain_runs(words, least_words, least_periods)


def test_many_equal_words_take_one_extension():
    assert periodic_runs.find_runs(np.zeros(300_000, dtype=np.int64)) == [(0, 300_000, 1)]


def test_odd_rows(spark, docs, no_docs, texts):
    rows = periodic_runs.collapsed_runs(docs).collect()
    assert sorted(r.n_words for r in rows) == sorted(len((t or "").encode().split()) for _, t in texts)
    assert all(not r.runs and r.strongest is None for r in rows)
    assert next(r for r in rows if r.doc_id == 8).collapsed == "two words"
    assert periodic_runs.run_digests(no_docs).count() == 0


def test_first_round_stays(spark):
    text = "so " + "it goes  on\n" * 10 + "until " + "no " * 30 + "end"  # made up
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 32, 30, 1, 30_000)
    assert row.runs_sha256 == hashlib.sha256(b"1,30,3\n32,30,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"so it goes on until no end").hexdigest()
