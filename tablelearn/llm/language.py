"""Language identification for texts that may mix several languages.

A text is modelled as a mixture of languages, each with its own distribution of byte triplets.
Expectation-maximisation estimates the proportion of every language. The set of languages is then
grown from the largest proportion on, for as long as another language raises the log-likelihood by
more than its penalty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.trigrams import triplet_counts
from tablelearn.llm.words import row_blocks

BITS = 14
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    shares: np.ndarray  # [triplet bin, language]: probability of the bin in the language


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Triplet distribution of each language in `examples` (id, label, text as bytes).

    The result has one row per language and bin, whatever the number of examples. Rows without a
    label are ignored, and so are null texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1)):
                counts = triplet_counts(text.as_py(), BITS)
                held[label.as_py()] = held.get(label.as_py(), 0) + counts
        for label, counts in held.items():
            bins = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(bins), pa.string()), pa.array(bins), pa.array(counts[bins])],
                ["label", "bin", "n"])

    rows = examples.where("label IS NOT NULL AND text IS NOT NULL").select(
        F.col("label").cast("string").alias("label"), "text")
    counts = rows.mapInArrow(run, "label string, bin bigint, n bigint")
    table = counts.groupBy("label", "bin").agg(F.sum("n").alias("n")).toArrow()
    names, row = np.unique(table.column("label").to_numpy(), return_inverse=True)
    shares = np.full((1 << BITS, len(names)), 0.5)
    shares[table.column("bin").to_numpy(), row] += table.column("n").to_numpy()
    return LanguageModel(names.tolist(), shares / shares.sum(axis=0))


def language_mixture(
    counts: np.ndarray, shares: np.ndarray, *, rounds: int = 12, penalty: float = 0.01
) -> np.ndarray:
    """Proportions of the languages in a text with these triplet counts, zero for those left out.

    Adding a language costs half the logarithm of the text length, as in the Bayesian information
    criterion, and `penalty` per triplet, since neighbouring triplets aren't independent.
    """
    bins = np.flatnonzero(counts)
    seen, likely = counts[bins].astype(float), shares[bins]
    total = seen.sum()

    def climb(columns: np.ndarray) -> tuple[np.ndarray, float]:
        part = np.ascontiguousarray(likely[:, columns])
        mixture = np.full(len(columns), 1 / len(columns))
        for _ in range(rounds if len(columns) > 1 else 0):
            mixture = mixture * ((seen / (part @ mixture)) @ part) / total
        return mixture, float(seen @ np.log(part @ mixture))

    everything, _ = climb(np.arange(shares.shape[1]))
    order = np.argsort(-everything, kind="stable")
    best, fit = climb(order[:1])
    cost = 0.5 * math.log(total) + penalty * total
    for size in range(2, len(order) + 1):
        wider, wider_fit = climb(order[:size])
        if wider_fit - fit <= cost:
            break
        best, fit = wider, wider_fit
    out = np.zeros(shares.shape[1])
    out[order[: len(best)]] = best
    return out


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, lang_pred, score, languages) of every document.

    `languages` lists (lang, share) of the languages found in the whole text, largest first;
    `lang_pred` is the first of them and `score` its share. A text that is null, has no letter, or
    meets a model without languages is `und` with score 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found_type = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(batch.column(1)):
                part = batch.slice(a, b - a)
                found: list[list[dict]] = []
                for text, has_letter in zip(part.column(1), part.column(2)):
                    data = text.as_py()
                    if data and len(data) < 3:
                        data = b" %b " % data  # as a word between spaces, it has a triplet
                    counts = triplet_counts(data, BITS) if has_letter.as_py() else np.zeros(1)
                    if not model.languages or not counts.any():
                        found.append([])
                        continue
                    mixture = language_mixture(counts, model.shares)
                    order = [i for i in np.argsort(-mixture, kind="stable") if mixture[i] > 0]
                    found.append([{"lang": model.languages[i], "share": min(1.0, float(mixture[i]))} for i in order])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, found_type)], ["id", "languages"])

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("binary").alias("text"),
        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
    )
    found = rows.mapInArrow(run, f"id {kind}, languages array<struct<lang:string,share:double>>")
    first = F.get("languages", F.lit(0))
    return found.select(
        F.col("id").alias(id_col),
        F.coalesce(first["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(first["share"], F.lit(0.0)).alias("score"),
        "languages",
    )
