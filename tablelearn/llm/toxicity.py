"""Toxicity scores from the nearest labelled examples.

Labelled documents and documents to score are TF-IDF vectors over the cue words: the words and word
beginnings whose presence raises the share of toxic examples significantly. The nearest examples by cosine are
found exactly with a block-max inverted index: postings are kept in blocks of example numbers, and
a block is read only if the sum of its terms' largest weights can still reach the k-th best
similarity. The neighbours' labels, weighted by similarity and pulled towards the base rate, give
the score; the neighbours are returned as evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.words import PUNCTUATION, hash_words, row_blocks
from tablelearn.session import delete_stage, write_stage

BLOCK = 64  # examples per index block
STEM_BYTES = 5


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index over unit vectors, with the largest weight of each term in each block."""

    ids: np.ndarray
    labels: np.ndarray
    pointers: np.ndarray  # [term, block] -> first posting; one more column than blocks
    examples: np.ndarray  # postings, by term and then by example number
    weights: np.ndarray
    largest: np.ndarray  # [term, block]

    @staticmethod
    def build(ids, labels, rows, terms, weights, n_terms: int) -> BlockMaxIndex:
        """Postings (row, term, weight); rows number the examples from 0."""
        n = len(ids)
        norm = np.sqrt(np.bincount(rows, weights**2, minlength=n))
        weights = weights / norm[rows]
        blocks = max(1, -(-n // BLOCK))
        order = np.lexsort((rows, terms))
        rows, terms, weights = rows[order], terms[order], weights[order]
        cell = terms * blocks + rows // BLOCK
        counts = np.bincount(cell, minlength=n_terms * blocks)
        starts = np.concatenate([[0], np.cumsum(counts)])
        largest = np.zeros(n_terms * blocks)
        np.maximum.at(largest, cell, weights)
        pointers = np.empty((n_terms, blocks + 1), np.int64)
        pointers[:, :-1] = starts[:-1].reshape(n_terms, blocks)
        pointers[:, -1] = starts[blocks::blocks]
        return BlockMaxIndex(
            np.asarray(ids), np.asarray(labels), pointers, rows, weights, largest.reshape(n_terms, blocks)
        )

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(example numbers, cosines) of the k nearest examples with a positive cosine, nearest
        first; ties go to the smaller number."""
        query = weights / math.sqrt(float(weights @ weights))
        bounds = query @ self.largest[terms]
        found = np.empty(0, np.int64)
        scores = np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            limit = scores[k - 1] if len(scores) >= k else 0.0
            if bounds[block] <= 0 or bounds[block] * (1 + 1e-9) < limit:
                break
            held = np.zeros(BLOCK)
            for term, weight in zip(terms, query):
                a, b = self.pointers[term, block], self.pointers[term, block + 1]
                held[self.examples[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hit = np.flatnonzero(held)
            found = np.concatenate([found, hit + block * BLOCK])
            scores = np.concatenate([scores, held[hit]])
            best = np.lexsort((found, -scores.round(12)))[:k]
            found, scores = found[best], scores[best]
        return found, scores


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray  # sorted word hashes
    idf: np.ndarray
    index: BlockMaxIndex
    base_rate: float  # share of toxic examples
    silent_rate: float  # the same among examples without any cue word

    def vectors(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, term, TF-IDF weight) of every cue word in the texts, by row and term."""
        rows, terms, counts = _cue_counts(texts, self.vocabulary)
        return rows, terms, (1 + np.log(counts)) * self.idf[terms]


def _cue_counts(texts, vocabulary):
    hashes, bounds, _, _ = hash_words(texts, PUNCTUATION, STEM_BYTES)
    if not len(vocabulary) or not len(hashes):
        return (np.empty(0, np.int64),) * 3
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[at] == hashes)
    row = np.searchsorted(bounds, hit, "right") - 1
    cells, counts = np.unique(row * len(vocabulary) + at[hit], return_counts=True)
    return cells // len(vocabulary), cells % len(vocabulary), counts


def _bags(examples: DataFrame) -> DataFrame:
    """(id, label, mark, terms): the distinct word hashes of each example."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                hashes, bounds, _, _ = hash_words(part.column("text").to_pylist(), PUNCTUATION, STEM_BYTES)
                bags = [np.unique(hashes[i:j]).view(np.int64) for i, j in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), part.column("mark"),
                     pa.array(bags, pa.list_(pa.int64()))], ["id", "label", "mark", "terms"])

    marked = examples.select("id", F.col("label").cast("int").alias("label"),
                             F.xxhash64("text").alias("mark"), "text")
    kind = marked.schema["id"].dataType.simpleString()
    return marked.mapInArrow(run, f"id {kind}, label int, mark bigint, terms array<bigint>")


def _cue_words(bags: DataFrame, false_share: float, lift: float) -> tuple[np.ndarray, int, int]:
    """Words significantly more frequent in toxic examples, by likelihood ratio at a false
    discovery rate of `false_share`; also the numbers of examples and of toxic ones."""
    total, toxic = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not toxic or toxic == total:
        return np.empty(0, np.uint64), total, toxic
    words = bags.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
    base = toxic / total
    raised = words.where((F.col("k") >= 3) & (F.col("k") > F.col("n") * min(0.5, lift * base)))
    table = raised.toArrow()
    tested = words.where("n >= 3").count()  # rarer words can't reach significance
    n, k = (table.column(c).to_numpy().astype(float) for c in ("n", "k"))
    term = table.column("term").to_numpy().view(np.uint64)

    def part(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-300) / expected), 0.0)

    g = 2 * (part(k, n * base) + part(n - k, n * (1 - base)) + part(toxic - k, (total - n) * base + 1e-12)
             + part(total - n - toxic + k, (total - n) * (1 - base) + 1e-12))
    p = np.array([math.erfc(math.sqrt(max(x, 0) / 2)) for x in g])
    order = np.argsort(p, kind="stable")
    passed = np.flatnonzero(p[order] <= false_share * np.arange(1, len(p) + 1) / max(tested, 1))
    kept = order[: passed[-1] + 1] if len(passed) else order[:0]
    return np.sort(term[kept]), total, toxic


def _document_frequencies(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each cue word occurs, and the number of documents."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(size, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for a, b in row_blocks(batch.column(0)):
                _, terms, _ = _cue_counts(batch.column(0).slice(a, b - a).to_pylist(), vocabulary)
                held += np.bincount(terms, minlength=size)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *seen.tolist()], pa.int64()), pa.array([n, *held[seen].tolist()], pa.int64())],
            ["term", "n"])

    counts = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, "term bigint, n bigint")
    table = counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(size + 1, np.int64)
    found[table.column("term").to_numpy()] = table.column("n").to_numpy()
    return found[:-1], int(found[-1])


def _example_vectors(examples: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """(id, label, mark, terms, counts) of the examples that hold a cue word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                rows, terms, counts = _cue_counts(part.column("text").to_pylist(), vocabulary)
                held, first = np.unique(rows, return_index=True)
                cut = [*first.tolist(), len(rows)]
                own = part.select(["id", "label", "mark"]).take(pa.array(held))
                lists = [pa.array([x[i:j] for i, j in zip(cut, cut[1:])], pa.list_(pa.int64()))
                         for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays([*own.columns, *lists],
                                                 ["id", "label", "mark", "terms", "counts"])

    kind = examples.schema["id"].dataType.simpleString()
    found = examples.mapInArrow(
        run, f"id {kind}, label int, mark bigint, terms array<bigint>, counts array<bigint>")
    return found.toArrow()


def fit_toxicity(
    docs: DataFrame,
    examples: DataFrame,
    text_col: str = "text",
    *,
    false_share: float = 0.05,
    lift: float = 3.0,
) -> ToxicityModel:
    """Build the example index from `examples` (id, label 0 or 1, text as bytes).

    The examples must be a sample of bounded size (see `labelled_sample`); equal texts count once,
    as toxic if any of them is. Document frequencies are counted over all of `docs`. Without both
    toxic and clean examples there are no cue words, and every text gets the base rate.
    """
    marked = examples.select("id", F.col("label").cast("int").alias("label"),
                             F.xxhash64("text").alias("mark"), "text")
    marked, path = write_stage(marked)
    bags = _bags(marked).groupBy("mark").agg(F.max("label").alias("label"), F.first("terms").alias("terms"))
    bags, bag_path = write_stage(bags)
    vocabulary, total, toxic = _cue_words(bags, false_share, lift)
    frequency, n_docs = _document_frequencies(docs, text_col, vocabulary)
    idf = np.log((1 + n_docs) / (1 + frequency)) + 1
    table = _example_vectors(marked, vocabulary)
    for stage in (path, bag_path):
        delete_stage(docs.sparkSession, stage)

    first: dict[int, dict] = {}
    for row in sorted(table.to_pylist(), key=lambda r: (-r["label"], r["id"])):
        first.setdefault(row["mark"], row)
    # Examples with the same strongest cue lie together, which makes the block maxima tight.
    held = sorted(first.values(), key=lambda r: (max(r["terms"], key=lambda t: idf[t]), r["id"]))
    sizes = [len(r["terms"]) for r in held]
    terms = np.array([t for r in held for t in r["terms"]], np.int64)
    counts = np.array([c for r in held for c in r["counts"]], np.float64)
    labels = np.array([r["label"] for r in held], np.int64)
    index = BlockMaxIndex.build([r["id"] for r in held], labels, np.repeat(np.arange(len(held)), sizes),
                                terms, (1 + np.log(counts)) * idf[terms], len(vocabulary))
    return ToxicityModel(vocabulary, idf, index, (toxic + 1) / (total + 2),
                         (toxic - int(labels.sum()) + 1) / (total - len(held) + 2))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    neighbours: int = 10,
) -> DataFrame:
    """(id, score, neighbours): share of toxic votes among the nearest examples of each document.

    Votes weigh their squared cosine, and half a vote at the base rate is added, so that one distant
    neighbour decides little. A text without any cue word, null and empty ones included, gets the
    toxic share of such examples and no neighbours. `neighbours` lists (id, cosine, label).
    """
    kind = docs.schema[id_col].dataType.simpleString()
    if len(model.index.ids) == 0:
        empty = F.array().cast(f"array<struct<id:{kind},cosine:double,label:int>>")
        return docs.select(id_col, F.lit(model.base_rate).alias("score"), empty.alias("neighbours"))
    id_type = pa.int64() if kind == "bigint" else None
    evidence = pa.list_(pa.struct([("id", id_type or pa.string()), ("cosine", pa.float64()), ("label", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = model.index
        for batch in batches:
            for a, b in row_blocks(batch.column(1)):
                part = batch.slice(a, b - a)
                scores = np.full(b - a, model.silent_rate)
                near: list[list[dict]] = [[] for _ in range(b - a)]
                rows, terms, weights = model.vectors(part.column(1).to_pylist())
                held, first = np.unique(rows, return_index=True)
                for row, i, j in zip(held, first, [*first[1:], len(rows)]):
                    found, cosines = index.nearest(terms[i:j], weights[i:j], neighbours)
                    votes = cosines**2
                    toxic = float(votes @ index.labels[found])
                    scores[row] = (toxic + 0.5 * model.base_rate) / (float(votes.sum()) + 0.5)
                    near[row] = [{"id": index.ids[f].item(), "cosine": min(1.0, c), "label": int(index.labels[f])}
                                 for f, c in zip(found, cosines.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(scores), pa.array(near, evidence)], ["id", "score", "neighbours"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    scored = rows.mapInArrow(
        run, f"id {kind}, score double, neighbours array<struct<id:{kind},cosine:double,label:int>>")
    return scored.withColumnRenamed("id", id_col)
