import random

import numpy as np
import pytest

from callmetrics.llm import repeated_passages


def plain_removal(rows, window):
    """What each row keeps, from a table of the first id that has each window."""
    split = [(float("inf") if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            name = tuple(words[k : k + window])
            first[name] = min(first.get(name, i), i)
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i for j in range(window)}
        out.append((len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


def made_rows():
    """Invented texts that share passages of all lengths, among them copies, repeated ids and nulls."""
    pick = random.Random(23)
    word = lambda: pick.choice(["a", "b", "c"]) if pick.random() < 0.2 else f"w{pick.randrange(3000)}"
    passages = [[word() for _ in range(pick.choice([5, 12, 13, 14, 30, 80]))] for _ in range(30)]
    rows = []
    for i in range(400):
        words = []
        for _ in range(pick.randrange(8)):
            words += pick.choice(passages) if pick.random() < 0.4 else [word() for _ in range(pick.randrange(40))]
        rows.append((pick.choice([i, i, i, i // 2, None]), pick.choice([" ", "\n", " \t"]).join(words)))
    return rows + rows[:20] + [(9, None), (10, ""), (11, " \n"), (12, "no " * 5000), (7, "no " * 40), (500, "b " * 12)]


@pytest.mark.parametrize("window", [13, 7])
def test_removal_equals_a_plain_one(spark, monkeypatch, window):
    monkeypatch.setattr(repeated_passages, "ANCHOR_BYTES", 20_000)
    monkeypatch.setattr(repeated_passages, "STRETCH_BYTES", 20_000)
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, n, "x") for n, (i, t) in enumerate(rows)], "doc_id long, text string, place long, kept string")
    found = repeated_passages.without_repeated_passages(docs.repartition(6), window).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted((tuple(r) for r in found), key=key) == sorted(((i, *x) for (i, _), x in zip(rows, plain_removal(rows, window), strict=True)), key=key)


def test_odd_rows(spark, docs, no_docs, texts):
    found = repeated_passages.without_repeated_passages(docs).collect()
    assert sorted((r.n_words, r.n_removed, r.kept) for r in found) == sorted(plain_removal(texts, 13))
    assert repeated_passages.without_repeated_passages(no_docs).count() == 0


def test_index_finds_what_occurs_again():
    text = np.array([*np.random.default_rng(2).integers(1, 5, 3000), 0])
    index = repeated_passages.PassageIndex(text, 6)
    ends = np.arange(6, 3001)
    asked, low, high = index.shared(ends, 6)
    windows = [tuple(text[e - 6 : e]) for e in ends]
    count = {w: windows.count(w) for w in set(windows)}
    assert asked.tolist() == [i for i, w in enumerate(windows) if count[w] > 1]
    assert (high - low).tolist() == [count[windows[i]] for i in asked]
    assert all(sorted(index.places[a:b]) == [e - 6 for e, w in zip(ends, windows) if w == windows[i]] for i, a, b in zip(asked[:50], low, high))
