import os
import sys

import pytest

# Tasks import the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])
sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: ordinary, repeated, null, empty, blank, very long, and with repeated and null ids."""
    a = "the quick brown fox jumps over the lazy dog while seven old owls watch from a tall tree"
    return [
        (1, a), (2, a.upper()), (3, a + " tonight"), (4, None), (5, ""), (6, " \n\t "), (7, "two words"), (8, "two  words"),
        (9, " ".join(f"w{i}" for i in range(30_000))), (10, "x" * 50_000), (None, "no id here at all"), (7, a), (11, "İ é 梦 \U0001F600 ▁ \x00 Σ"),
    ]


@pytest.fixture()
def docs(spark, texts):
    rows = [(i, t, "source", 0.5, "x") for i, t in texts]  # further columns, named like results
    return spark.createDataFrame(rows, "doc_id long, text string, class string, score double, shard string")


@pytest.fixture()
def no_docs(docs):
    return docs.where("false")
