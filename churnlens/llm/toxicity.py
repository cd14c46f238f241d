"""Toxicity scores by logistic regression, trained with FTRL-proximal.

Features are hashed words, neighbouring pairs and skip-grams. Every feature has its own learning
rate, and L1 keeps the weight of most at exactly 0, so the model that each task gets is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import bounded_sample
from churnlens.llm.features import DIMENSIONS, word_features


@dataclass
class FtrlProximal:
    """Online logistic regression over binary features (McMahan et al., 2013)."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.0
    z: np.ndarray = field(default_factory=lambda: np.zeros(DIMENSIONS))
    n: np.ndarray = field(default_factory=lambda: np.zeros(DIMENSIONS))
    bias: float = 0.0
    bias_n: float = 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, label: int) -> None:
        own = self.weights(features)
        slope = probability(own.sum() + self.bias) - label
        n = self.n[features]
        self.z[features] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * own
        self.n[features] = n + slope * slope
        self.bias_n += slope * slope
        self.bias -= self.alpha * slope / (self.beta + self.bias_n ** 0.5)


def probability(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -35, 35))))


def train_toxicity(labelled: DataFrame, max_documents: int = 16_000, passes: int = 5, least_documents: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Features with a weight, their weights, and the bias, from ``doc_id``, ``text``, ``toxic``.

    Learns from at most about ``max_documents`` rows, chosen by a hash of the id, in one task:
    the method takes one example at a time. Features that fewer than ``least_documents`` of them
    have are left out, since they only help to learn examples by heart. Rows without a label are left out. Without rows the
    model is empty and every score is one half."""
    rows = labelled.where("toxic is not null").select("doc_id", F.col("text").cast("binary").alias("text"), "toxic")
    order = F.xxhash64("doc_id", F.lit("order"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [(word_features(text), label) for batch in batches for text, label in zip(batch["text"], batch["toxic"])]
        seen = np.zeros(DIMENSIONS, np.int32)
        for features, _ in examples:
            seen[features] += 1
        examples = [(features[seen[features] >= least_documents], label) for features, label in examples]
        model = FtrlProximal()
        for _ in range(passes):
            for features, label in examples:
                model.learn(features, int(label))
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"feature": [-1, *kept], "weight": [model.bias, *weights[kept]]})

    found = (bounded_sample(rows, "doc_id", max_documents).repartition(1).sortWithinPartitions(order)
             .select("text", "toxic").mapInPandas(fit, "feature long, weight double").toPandas())
    bias = float(found.loc[found["feature"] == -1, "weight"].sum())
    found = found[found["feature"] >= 0].sort_values("feature")
    return found["feature"].to_numpy(), found["weight"].to_numpy(), bias


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of one half), one row per
    row of ``docs``. Reads only ``text``, in full; null and empty texts get the bias's score."""
    features, weights, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(DIMENSIONS)
        table[features] = weights
        for batch in batches:
            scores = np.array([probability(table[word_features(text.as_py())].sum() + bias) for text in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, score double, predicted int")
