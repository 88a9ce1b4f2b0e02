"""Benchmark items that leaked into training documents.

Documents are aligned with items by the Smith-Waterman algorithm, which scores edited and
paraphrased copies as well as exact ones. Most pairs needn't be aligned: a copy that scores enough
must hold a certain number of the item's words close together, so even of its rarest words it holds
some. How often each word occurs is counted over the whole corpus, and only places with enough of
an item's rare words are aligned. No copy that scores enough is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.words import PUNCTUATION, hash_words, row_blocks

MIN_WORDS = 3
ITEMS_PER_PASS = 20_000  # items held in memory at once; more items take more passes
MATCH, MISMATCH, GAP = 2, -1, -1
_FILTER_BITS = 20
_HITS = 1 << 20  # word hits looked at together
_CELLS = 1 << 17  # words of text aligned together


@dataclass(frozen=True)
class Seeds:
    values: np.ndarray  # sorted distinct word hashes
    starts: np.ndarray  # postings of each word, one more than values
    items: np.ndarray
    seen: np.ndarray  # flags by the leading bits of a hash, to pass over most words quickly

    @staticmethod
    def build(hashes: np.ndarray, items: np.ndarray) -> Seeds:
        order = np.lexsort((items, hashes))
        hashes, items = hashes[order], items[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (items[1:] != items[:-1])
        hashes, items = hashes[new], items[new]
        distinct, starts = np.unique(hashes, return_index=True)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[distinct >> np.uint64(64 - _FILTER_BITS)] = True
        return Seeds(distinct, np.append(starts, len(hashes)), items, seen)

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, seed number) of every seed in a run of word hashes."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        found = np.minimum(np.searchsorted(self.values, hashes[at]), max(0, len(self.values) - 1))
        exact = self.values[found] == hashes[at] if len(self.values) else np.zeros(0, bool)
        return at[exact], found[exact]


def align(items: list[np.ndarray], runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(points, last word) of the best local alignment of each item with its run of words; an item
    that occurs unchanged has MATCH points a word."""
    each = np.arange(len(runs))
    wanted = np.ones((len(items), max(map(len, items))), np.uint64)  # the paddings, 1 and 0, never match
    words = np.zeros((len(runs), max(map(len, runs))), np.uint64)
    for k in each:
        wanted[k, : len(items[k])] = items[k]
        words[k, : len(runs[k])] = runs[k]
    steps = np.arange(words.shape[1] + 1, dtype=np.int32) * np.int32(-GAP)
    row = np.zeros((len(runs), len(steps)), np.int32)
    best, end = np.zeros(len(runs), np.int32), np.zeros(len(runs), np.int64)
    for word in wanted.T:
        new = np.zeros_like(row)
        gain = np.where(words == word[:, None], np.int32(MATCH), np.int32(MISMATCH))
        np.maximum(row[:, :-1] + gain, row[:, 1:] + np.int32(GAP), out=new[:, 1:])
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + steps, axis=1) - steps
        top = row.argmax(axis=1)
        better = row[each, top] > best
        best[better], end[better] = row[each, top][better], top[better]
    return best, end - 1


def _word_counts(texts: DataFrame, seeds: Seeds) -> np.ndarray:
    """How often each seed occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(seeds.values), np.int64)
        for batch in batches:
            for a, b in row_blocks(batch.column("text")):
                hashes, _, _, _ = hash_words(batch.column("text").slice(a, b - a).to_pylist(), PUNCTUATION)
                held += np.bincount(seeds.hits(hashes)[1], minlength=len(held))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["seed", "n"])

    counts = texts.mapInArrow(run, "seed bigint, n bigint").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(seeds.values), np.int64)
    out[counts.column("seed").to_numpy()] = counts.column("n").to_numpy()
    return out


@dataclass(frozen=True)
class Search:
    """What to look for: a copy of item i with goal[i] points spans at most span[i] words of a text,
    and at least least[i] of them are seeds of the item."""

    words: list[np.ndarray]
    seeds: Seeds
    goal: np.ndarray
    span: np.ndarray
    least: np.ndarray

    @staticmethod
    def plan(texts: DataFrame, hashes: np.ndarray, bounds: np.ndarray, min_score: float) -> Search:
        size = np.diff(bounds)
        owner = np.repeat(np.arange(len(size)), size)
        # Two words in a row are no copy, however short the item.
        goal = np.maximum(np.ceil(MATCH * min_score * size - 1e-9).astype(np.int64), MATCH * MIN_WORDS - 1)
        # With m matches and e edits, MATCH * m - e points reach the goal. So m is at least `need`,
        # at most size - need words of the item are unmatched, and m + e <= (MATCH + 1) * m - goal.
        need = -(-goal // MATCH)
        least = np.maximum(1, need // 3)
        span = (MATCH + 1) * size - goal
        every = Seeds.build(hashes, owner)
        common = _word_counts(texts, every)[np.searchsorted(every.values, hashes)] if len(hashes) else hashes
        rank = np.empty(len(hashes), np.int64)
        order = np.lexsort((common, owner))
        rank[order] = np.arange(len(hashes)) - bounds[owner]
        rare = (rank < (size - need + least)[owner]) & (size >= MIN_WORDS)[owner]
        words = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        return Search(words, Seeds.build(hashes[rare], owner[rare]), goal, span, least)

    def windows(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(text, item, start, stop): word ranges that hold every copy, for some texts at a time."""
        at, seed = self.seeds.hits(hashes)
        row = np.searchsorted(bounds, at, "right") - 1
        counts = self.seeds.starts[seed + 1] - self.seeds.starts[seed]
        total = np.concatenate([[0], np.cumsum(counts)])
        ends = total[np.searchsorted(row, np.arange(len(bounds) - 1), "right")]  # hits up to each text's end
        parts = np.flatnonzero(np.diff(ends // _HITS, append=-1)) + 1
        for low, high in zip(np.searchsorted(row, np.append(0, parts[:-1])), np.searchsorted(row, parts)):
            n = counts[low:high]
            posting = np.arange(n.sum()) + np.repeat(self.seeds.starts[seed[low:high]] - (total[low:high] - total[low]), n)
            item = self.seeds.items[posting]
            place, text = np.repeat(at[low:high], n), np.repeat(row[low:high], n)
            order = np.argsort(text * len(self.words) + item, kind="stable")
            item, place, text = item[order], place[order], text[order]
            # Enough seeds within the span, from the first to the last of them.
            last = np.arange(len(item)) + self.least[item] - 1
            first = np.flatnonzero(last < len(item))
            last = last[first]
            near = (item[first] == item[last]) & (text[first] == text[last]) & (place[last] - place[first] < self.span[item[first]])
            first, last = first[near], last[near]
            item, text, start, stop = item[first], text[first], place[last], place[first]
            start, stop = start - self.span[item] + 1, stop + self.span[item]
            apart = np.ones(len(item), bool)
            apart[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (start[1:] > stop[:-1])
            opens = np.flatnonzero(apart)
            closes = np.append(opens[1:], len(item))[: len(opens)] - 1
            item, text = item[opens], text[opens]
            yield text, item, np.maximum(start[opens], bounds[text]), np.minimum(stop[closes], bounds[text + 1])

    def copies(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """(points, last word) of the best copy by text and item."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, start, stop in self.windows(hashes, bounds):
            order = np.argsort(stop - start, kind="stable")
            batch = np.cumsum((stop - start)[order]) // _CELLS
            for some in np.split(order, np.flatnonzero(np.diff(batch)) + 1):
                held = []
                for k in some.tolist():
                    present = set(hashes[start[k] : stop[k]].tolist())
                    if MATCH * sum(w in present for w in self.words[item[k]].tolist()) >= self.goal[item[k]]:
                        held.append(k)
                if not held:
                    continue
                points, end = align([self.words[item[k]] for k in held], [hashes[start[k] : stop[k]] for k in held])
                for k, value, last in zip(held, points.tolist(), end.tolist()):
                    if value >= self.goal[item[k]]:
                        key = int(text[k]), int(item[k])
                        best[key] = max(best.get(key, (0, 0)), (value, int(start[k]) + last))
        return best


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """(id, item_id, score, excerpt): documents that hold at least half of a benchmark item, and more
    than two of its words.

    `benchmark` has item_id and text. One row per document and item, with the best alignment score
    (1: the whole item, unchanged) and the last words of the match. Items of fewer than three
    words, null ones included, are too short to search for. The benchmark is read in passes of at
    most ITEMS_PER_PASS items, so tasks hold a bounded part of it at a time.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        rows = _search(texts, part.orderBy("item_id", "text").toArrow(), min_score)
        found = rows if found is None else found.union(rows)
    return found.groupBy("id", "item_id").agg(
        F.max("score").alias("score"), F.max_by("excerpt", "score").alias("excerpt")).withColumnRenamed("id", id_col)


def _search(texts: DataFrame, items: pa.Table, min_score: float) -> DataFrame:
    hashes, bounds, _, _ = hash_words(items.column("text").to_pylist(), PUNCTUATION)
    search = Search.plan(texts, hashes, bounds, min_score)
    ids = items.column("item_id")
    schema = pa.schema([("id", pa.int64()), ("item_id", ids.type), ("score", pa.float64()), ("excerpt", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                data = part.column("text").to_pylist()
                hashes, bounds, starts, ends = hash_words(data, PUNCTUATION)
                copies = search.copies(hashes, bounds)
                joined = b"\n".join(t or b"" for t in data) if copies else b""
                out = []
                for (row, item), (points, last) in copies.items():
                    size = len(search.words[item])
                    first = max(bounds[row], last - size + 1)
                    out.append({"id": part.column("id")[row].as_py(), "item_id": ids[item].as_py(),
                                "score": points / (MATCH * size), "excerpt": joined[starts[first] : ends[last]].decode()})
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)

    id_kind = texts.schema["id"].dataType.simpleString()
    if id_kind == "string":
        schema = schema.set(0, pa.field("id", pa.string()))
    item_kind = "string" if pa.types.is_string(ids.type) or pa.types.is_large_string(ids.type) else "bigint"
    return texts.mapInArrow(run, f"id {id_kind}, item_id {item_kind}, score double, excerpt string")
