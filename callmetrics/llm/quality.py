"""Score the quality of texts by their labelled neighbours.

A text is described by its character trigrams, which tell language from random
letters, signs and capitals, and by how frequently a word repeats the one before
it. Latent-semantic analysis of labelled documents reduces these counts to a
short vector. The labelled vectors go to all tasks; each document is compared
with every one of them, in blocks, and their labels are averaged with weights
that grow with the similarity.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.labelled import held_out, labelled_sample
from callmetrics.llm.storage import read_table

#: Labelled documents used, at most: 8,192 vectors of 32 numbers are a megabyte.
LABELLED = 8192
#: Trigrams are counted by a hash of as many bits; the last term counts repeated words.
TERM_BITS, DIMENSIONS = 11, 32
TERMS = 1 << TERM_BITS
#: A repeated word counts as much as so many trigrams.
REPEATED_WEIGHT = 3
#: How fast a neighbour's weight falls behind that of the nearest, and the weight of the mean label.
SHARPNESS, PRIOR = 80.0, 1e-3
#: Documents compared with all neighbours at once, and characters counted at once.
BLOCK, PIECE = 256, 1_000_000
KEEP = 0.3


def trigram_terms(text: str) -> np.ndarray:
    """The term of every three consecutive characters."""
    a = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    mixed = a[:-2] * np.uint32(0x9E3779B1) + a[1:-1] * np.uint32(0x85EBCA77) + a[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return mixed * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TERM_BITS)


def term_counts(texts: list[str | None]) -> np.ndarray:
    """A row of term counts for each text; null is empty."""
    out = np.zeros((len(texts), TERMS), dtype=np.float32)
    for row, text in zip(out, texts, strict=True):
        if text:
            spaced = f" {text} "
            for at in range(0, len(text), PIECE):
                row += np.bincount(trigram_terms(spaced[at : at + PIECE + 2]), minlength=TERMS)
            words = text.split()
            row[-1] = REPEATED_WEIGHT * sum(map(operator.eq, words, islice(words, 1, None)))
    return out


def shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of the terms' shares, so that frequent ones don't hide the others."""
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


@dataclass
class Neighbours:
    """Labelled vectors with the projection that made them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Neighbours:
        weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.3).astype(np.float32)
        weighted = shares(counts) * weights
        _, directions = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
        projection = (weights[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
        model = cls(projection, np.empty((0, DIMENSIONS)), labels.astype(np.float32))
        model.vectors = model.embed(counts)
        return model

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors; zero for an empty text."""
        vectors = shares(counts) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The weighted mean label of all neighbours: 0.5 without any, and their plain mean for an empty text."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.embed(counts) @ self.vectors.T
        weights = np.exp(SHARPNESS * (cosines - cosines.max(axis=1, keepdims=True)))
        return (weights @ self.labels + PRIOR * self.labels.mean()) / (weights.sum(axis=1) + PRIOR)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = LABELLED) -> Neighbours:
    """Neighbours from at most ``rows`` labelled documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = term_counts(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in counts], pa.binary()), batch.column(1)], ["counts", "label"])

    found = labelled_sample(docs, labels, label, rows).mapInArrow(count, "counts binary, label int").toArrow().sort_by("counts")
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), dtype=np.float32).reshape(-1, TERMS)
    return Neighbours.fit(counts, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1; a column of that name is
    replaced. Only the text counts: repeated texts score the same, null as an
    empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = [t if isinstance(t, str) else None for t in batch]
            parts = [sent.value.scores(term_counts(values[i : i + BLOCK])) for i in range(0, len(values), BLOCK)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn("quality_score", F.least(F.greatest(score("text"), F.lit(0.0)), F.lit(1.0)))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, and whether it reaches the limit for keeping it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, source_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP).cast("int").alias("predicted"),
    )
