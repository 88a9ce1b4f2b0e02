"""Passages that repeat across documents.

Equal passages are found by anchors: of every few neighbouring word sequences, the one with the
smallest hash. Passages of enough words that occur in two documents have an anchor in common,
wherever they stand. Around anchors that occur more than once, every sequence of the shortest length
that counts as a passage is looked up among all others, so a phrase that also stands elsewhere on
its own hides no longer passage. Sequences that occur earlier are joined into runs.

Similar paragraphs (lines) are found by MinHash: those that collide in a band of hash minima are
verified by the exact Jaccard similarity of their five-word shingles. Connected paragraphs form a
class, of which the first occurrence stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.words import PUNCTUATION, hash_words, mix, row_blocks, shingle_hashes
from tablelearn.operators.joins import join_small
from tablelearn.session import delete_stage, write_stage

SHINGLE_WORDS = 5
CELL = 2048  # paragraphs compared in one place; larger buckets are split into pairs of blocks


def tune_bands(similarity: float, recall: float, max_bands: int = 4) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find pairs of this similarity with at least
    this probability."""
    best = None
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands > max_bands:
            break
        best = (bands, rows)
    if best is None:
        raise ValueError("no number of bands within the limit reaches this recall")
    return best


def _smallest(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, at, row): of the `size` neighbouring sequences of `size` words from each word `first` on, the
    smallest hash is at word `at`; `row` is the text. Places with too few words after them are left out."""
    grams = shingle_hashes(hashes, size)
    if len(grams) < size:
        return (np.empty(0, np.int64),) * 3
    lowest = np.lib.stride_tricks.sliding_window_view(grams, size).argmin(axis=1)
    first = np.arange(len(lowest))
    row = np.searchsorted(bounds, first, "right") - 1
    inside = first + 2 * size - 1 <= bounds[row + 1]
    return first[inside], (first + lowest)[inside], row[inside]


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    """(id, at, key): word position and hash of the smallest of every `size` neighbouring sequences
    of `size` words. Equal passages of 2 * size - 1 words share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(batch.column(1)):
                hashes, bounds, _, _ = hash_words(batch.column(1).slice(a, b - a).to_pylist(), PUNCTUATION)
                _, at, row = _smallest(hashes, bounds, size)
                new = np.diff(at, prepend=-1) != 0
                at, row = at[new], row[new]
                keys = shingle_hashes(hashes, size)[at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(row)), pa.array((at - bounds[row]).astype(np.int32)),
                     pa.array(keys.view(np.int64))], ["id", "at", "key"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, at int, key bigint")


def _sequences(docs: DataFrame, anchors: DataFrame, size: int, words: int) -> DataFrame:
    """(id, at, own, key): every sequence of `words` words around the given anchors (id, spans: their
    positions), with its hash. `own` is where the text has that sequence first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(batch.column(1)):
                part = batch.slice(a, b - a)
                hashes, bounds, _, _ = hash_words(part.column(1).to_pylist(), PUNCTUATION)
                first, at, row = _smallest(hashes, bounds, size)
                held = pc.list_flatten(part.column(2)).to_numpy()
                texts = np.repeat(np.arange(b - a), pc.list_value_length(part.column(2)).to_numpy())
                marked = np.zeros(len(hashes), bool)
                marked[held + bounds[texts]] = True
                wanted = marked[at] & (first + words <= bounds[row + 1])
                first, row = first[wanted], row[wanted]
                keys = shingle_hashes(hashes, words)[first]
                order = np.lexsort((first, keys, row))
                new = (np.diff(keys[order], prepend=0) != 0) | (np.diff(row[order], prepend=-1) != 0)
                own = np.empty_like(first)
                own[order] = first[order][np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), *(pa.array((x - bounds[row]).astype(np.int32)) for x in (first, own)),
                     pa.array(keys.view(np.int64))], ["id", "at", "own", "key"])

    kind = docs.schema["id"].dataType.simpleString()
    return _with_texts(docs, anchors).mapInArrow(run, f"id {kind}, at int, own int, key bigint")


def _equal_runs(docs: DataFrame, words: int) -> DataFrame:
    """(id, low, high, source, shift): words low to high of a text are those of an earlier place, `shift`
    words further on there. Together these are all words in sequences of `words` that occur earlier."""
    size = (words + 1) // 2
    anchors, path = write_stage(_anchors(docs, size))
    # Tables of keys are written before they are joined, so that Spark can split a frequent key over tasks.
    repeated, repeated_path = write_stage(anchors.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    held = anchors.join(repeated, "key", "left_semi").groupBy("id").agg(F.collect_list("at").alias("spans"))
    held, held_path = write_stage(held)
    sequences, sequence_path = write_stage(_sequences(docs, held, size, words))
    for done in (path, repeated_path, held_path):
        delete_stage(docs.sparkSession, done)
    first = sequences.groupBy("key").agg(
        F.min("id").alias("source"), F.min_by("own", "id").alias("from"), F.count(F.lit(1)).alias("n"))
    first, first_path = write_stage(first.where("n > 1").drop("n"))
    later = sequences.join(first, "key").where((F.col("id") > F.col("source")) | (F.col("at") > F.col("from")))
    later = later.select("id", "at", "source", (F.col("from") - F.col("at")).alias("shift"))
    by_place = Window.partitionBy("id").orderBy("at")
    joins = ((F.lag("source").over(by_place) == F.col("source")) & (F.lag("shift").over(by_place) == F.col("shift"))
             & (F.col("at") - F.lag("at").over(by_place) <= words))
    opens = later.withColumn("opens", (~F.coalesce(joins, F.lit(False))).cast("int"))
    runs = opens.withColumn("run", F.sum("opens").over(by_place)).groupBy("id", "run").agg(
        F.min("at").alias("low"), (F.max("at") + words).alias("high"), F.first("source").alias("source"), F.first("shift").alias("shift"))
    found, _ = write_stage(runs.drop("run"))
    for done in (sequence_path, first_path):
        delete_stage(docs.sparkSession, done)
    return found


def _with_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(id, text, spans). There is one row an id on either side, so none is hot; spans may be long,
    so they aren't broadcast by their number."""
    return docs.join(spans, "id").select("id", "text", "spans")


def _join_lists(docs: DataFrame, lists: DataFrame, id_col: str, list_col: str, how: str = "inner") -> DataFrame:
    """Join a written table of one list an id, broadcast only if all entries together are few."""
    entries = lists.agg(F.coalesce(F.sum(F.size(list_col)), F.lit(0))).first()[0]
    return join_small(docs, lists, id_col, how, rows=entries, row_bytes=100)


def _shingles(hashes: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each paragraph, one after another, and where each paragraph's begin.
    A paragraph shorter than a shingle has one: all its words."""
    all_shingles = np.append(shingle_hashes(hashes, SHINGLE_WORDS), np.zeros(SHINGLE_WORDS, np.uint64))
    counts = np.maximum(stop - first - SHINGLE_WORDS + 1, 1)
    begins = np.concatenate([[0], np.cumsum(counts)])
    index = np.arange(begins[-1]) - np.repeat(begins[:-1] - first, counts)
    values = all_shingles[index]
    for k in np.flatnonzero(stop - first < SHINGLE_WORDS):
        short = hashes[first[k] : stop[k]]
        values[begins[k]] = mix(np.add.reduce(mix(short + np.arange(1, len(short) + 1, dtype=np.uint64)), keepdims=True))[0]
    return values, begins


def _paragraphs(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """(id, start, stop, words, content, band_0 ...): paragraphs with their byte range, a hash of
    their words in order, and a hash of each band of minima."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64) << np.uint64(32)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(batch.column(1)):
                texts = batch.column(1).slice(a, b - a).to_pylist()
                hashes, bounds, starts, _ = hash_words(texts, PUNCTUATION)
                if not len(hashes):
                    continue
                breaks = np.flatnonzero(np.frombuffer(b"\n".join(t or b"" for t in texts), np.uint8) == 10)
                first = np.flatnonzero(np.diff(np.searchsorted(breaks, starts), prepend=-1))
                stop = np.append(first[1:], len(hashes))
                row = np.searchsorted(bounds, first, "right") - 1
                offsets = np.concatenate([[0], np.cumsum([len(t or b"") + 1 for t in texts])])
                edge = stop == bounds[row + 1]
                ends = np.where(edge, offsets[row + 1] - 1, starts[np.minimum(stop, len(starts) - 1)])
                rank = np.arange(len(hashes)) - np.repeat(first, stop - first)
                content = mix(np.add.reduceat(mix(hashes + mix(rank.astype(np.uint64) + np.uint64(1))), first))
                values, begins = _shingles(hashes, first, stop)
                keys = []
                for band in range(bands):
                    key = np.full(len(first), band + 1, np.uint64)
                    for seed in seeds[band * rows : (band + 1) * rows]:
                        scrambled = values * seed
                        scrambled ^= scrambled >> np.uint64(29)
                        key = mix(key + np.minimum.reduceat(scrambled * seed, begins[:-1]))
                    keys.append(pa.array(key.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(row)), pa.array(starts[first] - offsets[row]),
                     pa.array(ends - offsets[row]), pa.array((stop - first).astype(np.int32)),
                     pa.array(content.view(np.int64)), *keys], names)

    names = ["id", "start", "stop", "words", "content", *(f"band_{k}" for k in range(bands))]
    kind = docs.schema["id"].dataType.simpleString()
    keys = "".join(f", band_{k} bigint" for k in range(bands))
    return docs.mapInArrow(run, f"id {kind}, start bigint, stop bigint, words int, content bigint{keys}")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(content, shingles) of the paragraphs `wanted` (content, id, start, stop)."""
    spans = wanted.groupBy("id").agg(F.collect_list(F.struct("content", "start", "stop")).alias("spans"))
    spans, path = write_stage(spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, spans in zip(batch.column(0), batch.column(1)):
                text, spans = text.as_py(), spans.as_py()
                hashes, bounds, _, _ = hash_words([text[s["start"] : s["stop"]] for s in spans], PUNCTUATION)
                values, begins = _shingles(hashes, bounds[:-1], bounds[1:])
                sets = [np.unique(values[i:j]).view(np.int64) for i, j in zip(begins, begins[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s["content"] for s in spans], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                    ["content", "shingles"])

    held = _join_lists(docs, spans, "id", "spans").select("text", "spans")
    sets, _ = write_stage(held.mapInArrow(run, "content bigint, shingles array<bigint>"))
    delete_stage(docs.sparkSession, path)
    return sets


def _similar(groups: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the paragraphs of each cell with at least this Jaccard similarity.
    A cell's members are visited from neighbour to neighbour, so the links are fewer than they."""

    def linked(names: list[int], sets: list[set[int]]) -> Iterator[tuple[int, int]]:
        waiting = list(range(len(names)))
        while waiting:
            visit = [waiting.pop()]
            while visit and waiting:
                here = visit.pop()
                rest = []
                for other in waiting:
                    shared = len(sets[here] & sets[other])
                    if shared >= similarity * (len(sets[here]) + len(sets[other]) - shared):
                        visit.append(other)
                        yield names[here], names[other]
                    else:
                        rest.append(other)
                waiting = rest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, names, sets = None, [], []
        out: list[tuple[int, int]] = []
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(5)]
            for key, low, high, content, shingles in zip(*columns):
                if (key, low, high) != cell:
                    out.extend(linked(names, sets))
                    cell, names, sets = (key, low, high), [], []
                names.append(content)
                sets.append(set(shingles))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])
            out = []
        out.extend(linked(names, sets))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    cells = ["key", "low", "high"]
    dealt = groups.select(*cells, "content", "shingles").repartition(*cells).sortWithinPartitions(*cells)
    return dealt.mapInArrow(run, "a bigint, b bigint").distinct()


def _near_classes(docs: DataFrame, units: DataFrame, bands: int, similarity: float) -> DataFrame:
    """(content, class) for paragraphs that are similar to others without being equal."""
    keyed = units.select("content", F.explode(F.array(*[f"band_{k}" for k in range(bands)])).alias("key"))
    live = keyed.groupBy("key").agg(F.min("content").alias("a"), F.max("content").alias("b"))
    live, live_path = write_stage(live.where("a < b").select("key"))
    members, member_path = write_stage(join_small(keyed, live, "key", row_bytes=32).distinct())
    names, name_path = write_stage(members.select("content").distinct())
    wanted = join_small(units, names, "content", row_bytes=32).groupBy("content").agg(
        F.min(F.struct("id", "start", "stop")).alias("at"))
    sets = _shingle_sets(docs, wanted.select("content", "at.*"))
    blocks = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("blocks"))
    own = F.pmod(F.xxhash64("content"), F.col("blocks"))
    cells = members.join(blocks, "key").select(
        "key", "content", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cells = cells.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "content")
    links, _ = write_stage(_similar(cells.join(sets, "content"), similarity))
    for path in (live_path, member_path, name_path):
        delete_stage(docs.sparkSession, path)
    return connected_components(links).toDF("content", "class")


def _similar_lines(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(id, low, high, source): byte ranges of paragraphs that are similar to an earlier one."""
    bands, rows = tune_bands(similarity, recall)
    units, path = write_stage(_paragraphs(docs, bands, rows))
    near, _ = write_stage(_near_classes(docs, units, bands, similarity))
    placed = join_small(units.select("id", "start", "stop", "content"), near, "content", row_bytes=48)
    placed, placed_path = write_stage(placed.drop("content"))
    first, _ = write_stage(placed.groupBy("class").agg(F.min(F.struct("id", "start")).alias("first")))
    later = join_small(placed, first, "class", row_bytes=48).where(F.struct("id", "start") > F.col("first"))
    found, _ = write_stage(later.select("id", F.col("start").alias("low"), F.col("stop").alias("high"), F.col("first.id").alias("source")))
    for done in (path, placed_path):
        delete_stage(docs.sparkSession, done)
    return found


def _extent(starts: np.ndarray, span: dict) -> tuple[int, int]:
    """First and last word (exclusive) of an equal run, or of a similar line, which has no shift."""
    if span["shift"] is None:
        return int(np.searchsorted(starts, span["low"])), int(np.searchsorted(starts, span["high"]))
    return span["low"], span["high"]


def repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    similarity: float = 0.8,
    recall: float = 0.94,
    min_words: int = 16,
) -> DataFrame:
    """(id, start, stop, words, kept_in): passages that an earlier document already has.

    These are all runs of at least `min_words` words that occur earlier, and paragraphs (lines) with
    at least this Jaccard similarity to an earlier one, found with a chance of `recall` or more. Equal
    runs of one source with few other words between them, by `similarity`, are one passage.

    start and stop are byte offsets in the UTF-8 text; `kept_in` is the document with the first
    occurrence (smallest id, then position). Runs of fewer than `min_words` repeated words are left
    alone, such as stock phrases. A document that repeats itself is reported too. Null, empty and
    wordless texts have no passages, and rows without an id are left out. Equal ids are told apart by position only, so ids should be
    unique.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    equal = _equal_runs(texts, min_words)
    spans = equal.unionByName(_similar_lines(texts, similarity, recall), allowMissingColumns=True)
    spans, path = write_stage(spans.groupBy("id").agg(
        F.collect_list(F.struct("low", "high", "source", "shift")).alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch.column(0), batch.column(1), batch.column(2)):
                doc_id, text = doc_id.as_py(), text.as_py()
                starts = np.append(hash_words([text], PUNCTUATION)[2], len(text))
                merged: list[list] = []
                for low, high, span in sorted(((*_extent(starts, s), s) for s in spans.as_py()), key=lambda x: x[:2]):
                    if merged:
                        last = merged[-1]
                        few = (1 - similarity) * min(last[1] - last[0], high - low)
                        moved = abs((span["shift"] or 0) - (last[3] or 0))
                        if low <= last[1] or (span["source"] == last[2] and low - last[1] <= few and moved <= few):
                            if high > last[1]:
                                last[1:] = high, last[2], span["shift"]
                            continue
                    merged.append([low, high, span["source"], span["shift"]])
                out += [(doc_id, int(starts[a]), int(starts[b]), b - a, source) for a, b, source, _ in merged if b - a >= min_words]
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), batch.schema.field(0).type]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)], names)

    names = ["id", "start", "stop", "words", "kept_in"]
    kind = texts.schema["id"].dataType.simpleString()
    found, _ = write_stage(_with_texts(texts, spans).mapInArrow(run, f"id {kind}, start bigint, stop bigint, words bigint, kept_in {kind}"))
    delete_stage(docs.sparkSession, path)
    return found.withColumnRenamed("id", id_col)


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the given byte ranges (id, start, stop); texts without any are unchanged."""
    cuts = passages.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_cuts"))
    cuts, _ = write_stage(cuts)
    marked = _join_lists(docs, cuts, id_col, "_cuts", "left")
    data = F.col(text_col).cast("binary")
    ends = F.concat(F.col("_cuts.start"), F.array(F.length(data).cast("long")))
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("_cuts.stop"))
    pieces = F.transform(F.arrays_zip(begins.alias("b"), ends.alias("e")), lambda p: F.substring(
        data, (p["b"] + 1).cast("int"), (p["e"] - p["b"]).cast("int")).cast("string"))
    text = F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(F.array_join(pieces, ""))
    return marked.withColumn(text_col, text).select(docs.columns)
