"""Text quality by ordinal regression on graded ratings.

One weight vector over hashed byte triplets and repeated words is shared by all grades; ordered
thresholds cut its score into grades (a cumulative-link model with a logistic link). The model
gives the expected grade and the probability of reaching a grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.trigrams import triplet_counts
from tablelearn.llm.words import hash_words, row_blocks

BITS = 11
FEATURES = (1 << BITS) + 2  # triplet bins, share of repeated words, constant length term


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: damped triplet frequencies of unit length, the share of words that repeat
    the word before them, and a length term."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    hashes, bounds, _, _ = hash_words(texts)
    for i, text in enumerate(texts):
        damped = np.sqrt(triplet_counts(text, BITS))
        out[i, : 1 << BITS] = damped / max(1.0, float(np.sqrt(damped @ damped)))
        own = hashes[bounds[i] : bounds[i + 1]]
        out[i, -2] = np.count_nonzero(own[1:] == own[:-1]) / max(1, len(own))
        out[i, -1] = np.log1p(len(own)) / 10
    return out


@dataclass(frozen=True)
class OrdinalModel:
    grades: np.ndarray  # ascending rating values
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Probability of each grade above the lowest or a higher one, by row."""
        return _logistic((features @ self.weights)[:, None] - self.thresholds[None, :])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(
    features: np.ndarray, ratings: np.ndarray, *, rounds: int = 400, rate: float = 0.2, decay: float = 1e-5
) -> OrdinalModel:
    """Maximum likelihood by Adam steps over all rows. Thresholds are a first value plus positive
    gaps, so they stay ordered."""
    grades, level = np.unique(ratings, return_inverse=True)
    cuts = len(grades) - 1
    if cuts < 1:
        return OrdinalModel(grades, np.zeros(features.shape[1]), np.empty(0))
    above = 1 - np.cumsum(np.bincount(level))[:-1] / len(level)
    start = -np.log(above / (1 - above))
    params = np.concatenate([np.zeros(features.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    size, rows = features.shape[1], np.arange(len(level))
    for step in range(1, rounds + 1):
        gaps = np.exp(params[size + 1 :])
        thresholds = params[size] + np.concatenate([[0], np.cumsum(gaps)])
        tails = np.ones((len(level), cuts + 2))
        tails[:, 1:-1] = _logistic((features @ params[:size].astype(np.float32))[:, None] - thresholds)
        tails[:, -1] = 0
        slopes = tails * (1 - tails)
        chance = np.maximum(tails[rows, level] - tails[rows, level + 1], 1e-12)
        pull = (slopes[rows, level] - slopes[rows, level + 1]) / chance / len(level)
        by_cut = np.zeros(cuts + 2)
        np.add.at(by_cut, level, -slopes[rows, level] / chance / len(level))
        np.add.at(by_cut, level + 1, slopes[rows, level + 1] / chance / len(level))
        by_cut = by_cut[1:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        uphill = np.concatenate([pull.astype(np.float32) @ features - decay * params[:size], [later[0]], later[1:] * gaps])
        first, second = 0.9 * first + 0.1 * uphill, 0.99 * second + 0.01 * uphill**2
        params += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8) / np.sqrt(1 + step / 50)
    thresholds = params[size] + np.concatenate([[0], np.cumsum(np.exp(params[size + 1 :]))])
    return OrdinalModel(grades, params[:size], thresholds)


def fit_quality(examples: DataFrame) -> OrdinalModel:
    """Fit on `examples` (id, label = rating, text as bytes), a sample of bounded size: its
    features are gathered as one matrix of fixed width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                rows = text_features(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
                    ["id", "label", "features"])

    kinds = {f.name: f.dataType.simpleString() for f in examples.schema}
    found = examples.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, features binary").toArrow()
    found = found.sort_by("id")
    features = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float32)
    return fit_ordinal(features.reshape(-1, FEATURES), found.column("label").to_numpy())


def grade_documents(
    docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text", *, reach: float
) -> DataFrame:
    """(id, expected_grade, tail_probability) of every document.

    `tail_probability` is the chance of a grade of at least `reach`. Null and empty texts have the
    features of an empty text. With a single grade in the ratings, every text gets it.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    grades = model.grades.astype(float)
    cut = int(np.searchsorted(grades, reach))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(batch.column(1)):
                part = batch.slice(a, b - a)
                tails = model.tails(text_features(part.column(1).to_pylist()).astype(float))
                expected = grades[0] + tails @ np.diff(grades) if len(grades) else np.zeros(b - a)
                chance = np.ones(b - a) if cut == 0 else np.zeros(b - a) if cut > tails.shape[1] else tails[:, cut - 1]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(expected), pa.array(chance)], ["id", "expected_grade", "tail_probability"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    graded = rows.mapInArrow(run, f"id {kind}, expected_grade double, tail_probability double")
    return graded.withColumnRenamed("id", id_col)
