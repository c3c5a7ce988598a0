import random

import pytest

from callmetrics.llm import quality, toxicity
from callmetrics.llm.storage import read_table


@pytest.mark.parametrize(("job", "label", "least"), [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    source = f"{data_root}/sf0.01"
    scored = job(spark, source)
    documents = read_table(spark, source, "documents")
    assert scored.count() == documents.count()
    held = scored.where("held_out").join(read_table(spark, source, "labels"), "doc_id")
    assert held.selectExpr(f"avg(int(predicted = {label}))").first()[0] >= least
    assert scored.where("score < 0 or score > 1 or score is null").isEmpty()


@pytest.mark.parametrize("module", [quality, toxicity])
def test_odd_rows_and_no_labels(spark, docs, no_docs, texts, module):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (3, None, None), (99, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    fit, score = (quality.fit_quality, quality.score_quality) if module is quality else (toxicity.fit_toxicity, toxicity.score_toxicity)
    column = "quality_score" if module is quality else "toxicity_score"
    for some in (labels, labels.where("false")):
        model = fit(docs, some)
        rows = score(docs, model).collect()
        assert len(rows) == len(texts) and all(0 <= r[column] <= 1 for r in rows)
        empty = {r[column] for r in rows if not r.text}
        assert len(empty) == 1
        assert score(no_docs, model).count() == 0


def test_quality_tells_language_from_random_letters(spark):
    # Both kinds are made up for the test, with the same capitals, word lengths and full stops.
    rng = random.Random(7)
    words = "the river runs past an old mill where people once ground their corn and sold bread to every village nearby".split()
    letters = "abcdefghijklmnopqrstuvwxyz"

    def sentence(noise: bool) -> str:
        chosen = rng.choices(words, k=40)
        return " ".join("".join(rng.choices(letters, k=len(w))) if noise else w for w in chosen).capitalize() + "."

    rows = [(i, sentence(noise=i % 2 == 1)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 100").selectExpr("doc_id", "int(doc_id % 2 = 0) as quality")
    scored = quality.score_quality(docs.where("doc_id >= 100"), quality.fit_quality(docs, labels)).collect()
    assert len(scored) == 100
    assert all((r.quality_score > 0.5) == (r.doc_id % 2 == 0) for r in scored)
