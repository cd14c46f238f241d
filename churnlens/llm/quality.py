"""Quality grades by ordinal regression (the cumulative-link or proportional-odds model).

One weight per hashed feature moves a text along a single scale, and ordered thresholds cut the
scale into grades. That gives the expected grade and the probability of at least each grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import bounded_sample
from churnlens.llm.features import DIMENSIONS, hashed, word_hashes

MARKS = np.frombuffer(bytes(range(256)), np.uint8)
NOT_LETTER = ((MARKS < 65) | (MARKS > 90)) & ((MARKS < 97) | (MARKS > 122)) & (MARKS < 128)


def quality_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and their values, of length 1 together: hashed words, and the endings of words
    from the last letter on, which show marks, tables and other debris. A text's length matters
    little, since values are shares of its words."""
    words = text.lower().split() if text else []
    tails = [word[-3:] for word in words if NOT_LETTER[word[-1]]]
    found = np.concatenate([hashed(word_hashes(text), 11), hashed(word_hashes(b" ".join(tails)), 12),
                            np.full(len(tails), 1), np.full(len(words) - len(tails), 2)]).astype(np.int64)
    features, counts = np.unique(found, return_counts=True)
    values = np.sqrt(counts)
    return features, values / max(1e-12, np.sqrt((values ** 2).sum()))


def at_least(score: np.ndarray | float, thresholds: np.ndarray) -> np.ndarray:
    """Probability of a grade above each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds - np.asarray(score)[..., None], -35, 35)))


def fit_ordinal(examples: list, grades: int, passes: int = 8, rate: float = 0.5, l2: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by AdaGrad on the likelihood of the grades 0 to ``grades`` - 1."""
    weights, squares = np.zeros(DIMENSIONS), np.full(DIMENSIONS, 1e-3)
    share = np.bincount([g for *_, g in examples], minlength=grades) + 1
    above = 1 - np.cumsum(share)[:-1] / share.sum()
    thresholds, own = np.log((1 - above) / above), np.full(grades - 1, 1.0)
    for _ in range(passes):
        for features, values, grade in examples:
            tail = np.concatenate([[1.0], at_least(weights[features] @ values, thresholds), [0.0]])
            slope = tail * (1 - tail)
            chance = max(1e-9, tail[grade] - tail[grade + 1])
            g = -(slope[grade] - slope[grade + 1]) / chance * values + l2 * weights[features]
            squares[features] += g * g
            weights[features] -= rate * g / np.sqrt(squares[features])
            step = np.zeros(grades + 1)
            step[grade] += slope[grade] / chance
            step[grade + 1] -= slope[grade + 1] / chance
            own += step[1:-1] ** 2
            thresholds = np.maximum.accumulate(thresholds - 0.1 * step[1:-1] / np.sqrt(own))
    return weights, thresholds


def train_quality(rated: DataFrame, max_documents: int = 16_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with a weight, their weights, and the thresholds, from ``doc_id``, ``text`` and
    ``grade`` (whole numbers from 0).

    Learns from at most about ``max_documents`` rows, chosen by a hash of the id, in one task.
    Rows without a grade are left out. At least two grades count, rated or not."""
    rows = rated.where("grade >= 0").select("doc_id", F.col("text").cast("binary").alias("text"), F.col("grade").cast("int").alias("grade"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [(*quality_features(text), grade) for batch in batches for text, grade in zip(batch["text"], batch["grade"])]
        weights, thresholds = fit_ordinal(examples, max([1, *(g for *_, g in examples)]) + 1)
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"feature": [*range(-len(thresholds), 0), *kept], "weight": [*thresholds, *weights[kept]]})

    found = (bounded_sample(rows, "doc_id", max_documents).repartition(1)
             .sortWithinPartitions(F.xxhash64("doc_id", F.lit("order"))).select("text", "grade")
             .mapInPandas(fit, "feature long, weight double").toPandas().sort_values("feature"))
    low = found["feature"] < 0
    return found.loc[~low, "feature"].to_numpy(), found.loc[~low, "weight"].to_numpy(), found.loc[low, "weight"].to_numpy()


def grade_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``at_least`` (the probabilities of grade 1 or more, 2 or
    more and so on), one row per row of ``docs``. Reads only ``text``, in full. Null and empty
    texts hold nothing to judge and get grade 0 for certain."""
    features, weights, thresholds = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(DIMENSIONS)
        table[features] = weights
        for batch in batches:
            tails = []
            for text in batch.column(1):
                own, values = quality_features(text.as_py())
                tails.append(at_least(table[own] @ values, thresholds) if len(own) else np.zeros(len(thresholds)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([float(t.sum()) for t in tails], pa.float64()),
                                              pa.array([t.tolist() for t in tails], pa.list_(pa.float64()))],
                                             ["doc_id", "expected_grade", "at_least"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, expected_grade double, at_least array<double>")
