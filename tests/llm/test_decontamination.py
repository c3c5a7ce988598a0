import random
import tracemalloc

import numpy as np
import pytest

from callmetrics.llm import decontamination

ITEM = "one two three four five six seven eight nine ten eleven twelve"


def cases(spark):
    docs = [
        (1, f"before {ITEM} after"), (2, "Seven, eight nine TEN eleven twelve! And then: one two three four five six."),  # reordered
        (3, "one two three four five six and nothing else"), (4, None), (5, ""), (6, "short item"), (7, "word " * 20_000 + ITEM), (1, ITEM),
    ]
    items = [(10, ITEM), (11, "short item"), (12, None), (13, "..."), (10, ITEM)]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


def test_contaminated_documents(spark):
    docs, items = cases(spark)
    rows = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == sorted([(d, 10) for d in (1, 1, 2, 7)] * 2 + [(6, 11)])
    assert {len(r.tiles) for r in rows if r.doc_id == 2} == {2}
    assert all(r.coverage == 1 for r in rows)
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, items).collect()) == [3, 4, 5]


def test_empty_tables(spark):
    docs, items = cases(spark)
    assert decontamination.contaminated(docs, items.where("false")).count() == 0
    assert decontamination.contaminated(docs.where("false"), items).count() == 0
    assert decontamination.without_benchmark(docs, items.where("false")).count() == docs.count()


def plain_tiles(doc: list[int], item: list[int], least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling by trying all pairs of places."""
    free_doc, free_item, tiles = [True] * len(doc), [True] * len(item), []
    while True:
        found = []
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n] and free_doc[d + n] and free_item[i + n]:
                    n += 1
                found.append((-n, i, d))
        n, i, d = min(found, default=(0, 0, 0))
        if -n < least:
            return tiles
        tiles.append((d, i, -n))
        free_doc[d : d - n], free_item[i : i - n] = [False] * -n, [False] * -n


@pytest.mark.parametrize("seeds", [decontamination.SEEDS, 3])
def test_tiles_against_all_pairs_of_places(monkeypatch, seeds):
    monkeypatch.setattr(decontamination, "SEEDS", seeds)
    pick = random.Random(5)
    for _ in range(150):
        kinds = pick.choice([1, 2, 3, 8])
        doc, *items = ([pick.randrange(kinds) for _ in range(pick.randrange(size))] for size in (50, 25, 25, 6))
        benchmark = decontamination.Benchmark.of([0, 1, 2], [" ".join(f"w{x}" for x in item) for item in items])
        words = decontamination.Words(benchmark.numbers).of(" ".join(f"w{x}" for x in doc))
        found = {i: (share, tiles) for i, share, tiles in benchmark.found_in(words, 1e-9)}
        for i, item in enumerate(items):
            tiles = plain_tiles(doc, item, min(len(item), decontamination.MATCH_WORDS)) if item else []
            assert found.get(i, (0, []))[1] == tiles
            assert found.get(i, (0, []))[0] * len(item) == pytest.approx(sum(n for _, _, n in tiles))


def test_repetitive_texts_stay_small():
    benchmark = decontamination.Benchmark.of([1], ["again " * 100])
    words = decontamination.Words(benchmark.numbers).of("again " * 200_000)
    tracemalloc.start()
    found = list(benchmark.found_in(words, 0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 1.0, [(0, 0, 100)])]
    assert peak < 300e6
