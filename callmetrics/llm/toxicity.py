"""Score the toxicity of texts by how well toxic text predicts their words.

Two zstandard dictionaries are made from labelled documents: one holds the
words of ordinary text, the other also those typical of toxic text. Each word
of a document is a window that is compressed with both. Where the toxic
dictionary saves bytes, the word, or most of it, is typical of toxic text; where
it also needs no more bytes than for its own words, it holds the whole word. The
shares of a document's words that save at least one, two and more bytes, and of
those held whole, are turned into a score by thresholds calibrated on the
labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.labelled import held_out, labelled_sample
from callmetrics.llm.storage import read_table

#: Labelled documents used, at most; their words are counted by Spark, only the typical ones are collected.
LABELLED = 20_000
#: Bytes of ordinary words in the dictionaries, and typical toxic words, at most.
ORDINARY_BYTES, TOXIC_WORDS = 16_384, 1_000
#: Documents that must hold a toxic word, and how far above chance, in standard deviations.
LEAST_DOCUMENTS, LEAST_DEVIATIONS = 5, 6.0
#: Lower levels miss words that begin like many others, higher ones are tuned for long texts.
LEVEL, GAINS, KNOWN_WORDS = 9, 6, 250_000
#: Ordinary text after each word: a compressor finds no match in a window's last bytes.
CARRIER = 24
TOXIC = 0.5
WORD = re.compile(r"\w+")


@dataclass
class Dictionaries:
    """Ordinary and toxic words, and the calibrated weights of a document's gains."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        # Both dictionaries have one length, so that equal matches cost the same in either.
        out = []
        for more in (b" " * len(self.toxic), self.toxic):
            content = zstandard.ZstdCompressionDict(more + self.ordinary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False))
        return out


class Gains(dict):
    """Bytes that the toxic dictionary saves on each word, computed once; for
    words that it holds whole, ``GAINS`` more."""

    def __init__(self, model: Dictionaries):
        super().__init__()
        self.ordinary, self.toxic = (c.compress for c in model.compressors())
        self.carrier = model.ordinary[-CARRIER:]
        self.whole = min((len(self.toxic(self.window(w))) for w in model.toxic.decode().split()), default=0)

    def window(self, word: str) -> bytes:
        return f" {' '.join(WORD.findall(word.lower()))} ".encode() + self.carrier

    def __missing__(self, word: str) -> int:
        window = self.window(word)
        size = len(self.toxic(window))
        gain = min(GAINS, max(0, len(self.ordinary(window)) - size))
        self[word] = gain = gain + GAINS if gain and size <= self.whole else gain
        return gain


def gain_shares(texts: list[str | None], gains: Gains) -> np.ndarray:
    """For each text the square roots of the shares of words that save at least
    1 to ``GAINS`` bytes, and of words that the toxic dictionary holds whole."""
    if len(gains) > KNOWN_WORDS:
        gains.clear()
    out = np.zeros((len(texts), GAINS + 1))
    for row, text in zip(out, texts, strict=True):
        if text:
            words = text.replace("\n", " ").split(" ")
            found = np.bincount(np.fromiter(map(gains.__getitem__, words), dtype=np.int64, count=len(words)), minlength=2 * GAINS + 1)[1:]
            parts, whole = found[:GAINS], found[GAINS:]
            row += np.sqrt(np.r_[np.cumsum((parts + whole)[::-1])[::-1], whole.sum()] / (len(words) + 1))
    return out


def logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the constant first, by Newton's method with a small ridge."""
    x = np.c_[np.ones(len(features)), features]
    ridge = np.diag([1e-6] + [1e-3] * features.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def typical_words(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Frequent words of ordinary documents and words typical of toxic ones, the strongest last."""
    spoken = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))).alias("word"))
    counts = spoken.where("word != ''").groupBy("word").agg(F.sum("label").alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary"))
    totals = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    toxic, everything = totals["toxic"] or 0, totals["all"]
    ordinary = counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(ORDINARY_BYTES // 4)
    share = (F.col("toxic") + F.col("ordinary")) / F.lit(max(1, everything))
    chance = F.sqrt(toxic * share * (1 - share) * F.lit((everything - toxic) / max(1, everything)))
    typical = (
        counts.where(F.col("toxic") >= LEAST_DOCUMENTS)
        .withColumn("deviations", F.when(chance > 0, (F.col("toxic") - toxic * share) / chance))
        .where(F.col("deviations") >= LEAST_DEVIATIONS)
        .orderBy(F.desc("deviations"), "word").limit(TOXIC_WORDS)
    )
    return [r["word"] for r in ordinary.collect()][::-1], [r["word"] for r in typical.collect()][::-1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = LABELLED) -> Dictionaries:
    """Dictionaries and thresholds from at most ``rows`` labelled documents.
    Without documents of both labels every text scores the mean label, or 0.5."""
    sample = labelled_sample(docs, labels, label, rows).persist()
    ordinary, toxic = typical_words(sample)
    model = Dictionaries(f" {' '.join(ordinary)} ".encode()[-ORDINARY_BYTES:], f" {' '.join(toxic)} ".encode())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = Gains(model)
        for batch in batches:
            shares = gain_shares(batch.column(0).to_pylist(), gains)
            yield pa.RecordBatch.from_arrays([pa.array(list(shares), pa.list_(pa.float64())), batch.column(1)], ["shares", "label"])

    found = sample.mapInArrow(measure, "shares array<double>, label int").toPandas()
    sample.unpersist()
    if found["label"].nunique() == 2:
        model.weights = logistic(np.array(found["shares"].tolist()), found["label"].to_numpy())
    else:
        mean = float(np.clip(found["label"].mean() if len(found) else 0.5, 1e-6, 1 - 1e-6))
        model.weights = np.array([np.log(mean / (1 - mean))] + [0.0] * (GAINS + 1))
    return model


def score_toxicity(docs: DataFrame, model: Dictionaries) -> DataFrame:
    """``docs`` with ``toxicity_score``, from 0 to 1; a column of that name is
    replaced. Only the text counts: repeated texts score the same, null as an
    empty text."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = Gains(model)
        for batch in texts:
            shares = gain_shares([t if isinstance(t, str) else None for t in batch], gains)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.weights[0] + shares @ model.weights[1:], -30, 30))))

    return docs.withColumn("toxicity_score", score("text"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= TOXIC).cast("int").alias("predicted"),
    )
