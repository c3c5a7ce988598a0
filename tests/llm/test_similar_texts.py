import random
import re

from callmetrics.llm import similar_texts
from callmetrics.llm.components import connected


def grouped(texts, percent=80):
    """Every document's set size and smallest linked id, by comparing all pairs."""
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((d for (d, _), h in zip(texts, group, strict=True) if h == g and d is not None), default=None) for g in group}
    return sorted((d or 0, len(s), first[g] or 0) for (d, _), s, g in zip(texts, sets, group, strict=True))


def found(df):
    return sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in df.collect())


def test_odd_rows(docs, no_docs, texts):
    assert found(similar_texts.similarity_groups(docs)) == grouped(texts)
    assert similar_texts.similarity_groups(no_docs).count() == 0


def test_large_group_of_near_copies(spark):
    """Copies of one made-up text with a few changed words, which differ from one another more than from the text."""
    pick = random.Random(5)
    base = [f"word{i}" for i in range(120)]
    texts = []
    for i in range(150):
        words = list(base) if i % 3 else [f"other{i}x{k}" for k in range(40)] + base[:30]
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(len(words))] = f"new{pick.randrange(40)}"
        texts.append((i + 1, " ".join(words)))
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert found(similar_texts.similarity_groups(df)) == grouped(texts)


def test_one_row_of_each_group_stays(docs, texts):
    kept = similar_texts.one_of_each_group(docs)
    assert kept.columns == docs.columns
    left = [(r.doc_id, r.text) for r in kept.collect()]
    blank = [(i, t) for i, t in texts if not (t or "").strip()]
    assert len(left) == len({group for _, size, group in grouped(texts) if size}) + len(blank)
    assert (1, texts[0][1]) in left and (2, texts[1][1]) not in left
    assert set(blank) <= set(left)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}
