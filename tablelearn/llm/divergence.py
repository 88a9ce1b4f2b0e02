"""How much the word use of sources differs within each language.

Sources are compared by their smoothed term rates (integers, in parts per billion) over the terms that
enough documents of the language hold. The difference of two sources is the sum of |a - b| over all kept
terms, those that only one of them has, or neither, included.

Term counts form a sparse matrix of sources by terms, kept term by term: the index. Each source's row is
compared with all others at once, as in Gustavson's algorithm: it walks its own terms through the index
and adds what each holder of the term differs by into one dense array with a place for every peer. No
pair of holders is ever written out. Such a walk only meets terms that both sources have, so the array
starts from baselines for absent terms, which are corrected wherever a source does have the term.

The index is split into blocks of terms that are worked on apart and whose arrays add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import write_stage

SCALE = 1_000_000_000  # rates are in parts per billion
PRIOR = 5  # added to every count
MIN_DOCUMENTS = 30  # documents of a language that must hold a term
TOP_TERMS = 50
BLOCK_COUNTS = 50_000  # counts of a block of the index
HELD_TERMS = 500_000  # different terms that a task counts before it hands them on

# Terms are runs of ASCII letters and characters beyond ASCII; A-Z read as a-z.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each term in the texts of each group and the
    number of texts that hold it. Every group has a row with an empty term, also without any term.

    Tasks count first; their counts are added up where all of a term's counts in the language meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, documents) in held.items():
                terms = list(n)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                    "term": pa.array(terms, pa.binary()).cast(pa.string()), "n": pa.array(n.values(), pa.int64()),
                    "documents": pa.array([documents[t] for t in terms], pa.int64())})
            held.clear()

        size = 0
        for batch in batches:
            langs, sources = (batch.column(i).to_pylist() for i in (0, 1))
            for i, group in enumerate(zip(langs, sources)):
                n, documents = held.setdefault(group, (Counter({b"": 0}), Counter()))
                before = len(n)
                found = Counter((batch.column(2)[i].as_py() or b"").translate(_TERM_BYTES).split())
                n.update(found)
                documents.update(found.keys())
                size += len(n) - before
                if size > HELD_TERMS:
                    yield from hand_on()
                    size = 0
        yield from hand_on()

    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.col("text").cast("binary").alias("text"))
    schema = "lang string, source string, term string, n bigint, documents bigint"
    return rows.mapInArrow(run, schema).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _rate(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * terms)), exactly, for any 64-bit counts."""
    wide = lambda c: c.cast("decimal(28,0)")
    top, bottom = F.lit(SCALE).cast("decimal(10,0)") * wide(count + PRIOR), wide(total) + PRIOR * wide(terms)
    return F.when(terms > 0, F.call_function("div", top, bottom) + 1).otherwise(F.lit(0).cast("long"))


def _spread(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The sum of |value - point| over all values, for each point."""
    values = np.sort(values)
    sums = np.concatenate([[0], np.cumsum(values)])
    below = np.searchsorted(values, points)
    return points * (2 * below - len(values)) + sums[-1] - 2 * sums[below]


def peer_differences(source: np.ndarray, term: np.ndarray, rate: np.ndarray, absent: np.ndarray) -> Iterator[np.ndarray]:
    """For each source, an array with a value for every peer; the two values that a pair of sources has
    for each other add up to its difference.

    The counts of a block are given as source number, term number (0 to the highest) and rate. `absent`
    is the rate that each source has for a term without occurrences.
    """
    by_term, by_source = np.lexsort((source, term)), np.lexsort((term, source))
    terms = int(term.max()) + 1 if len(term) else 0
    first = np.searchsorted(term[by_term], np.arange(terms + 1))
    rows = np.searchsorted(source[by_source], np.arange(len(absent) + 1))
    holders, holder_rates = source[by_term], rate[by_term]
    for own in range(len(absent)):
        row = by_source[rows[own] : rows[own + 1]]
        mine, baseline = rate[row], np.abs(absent[own] - absent)
        # Absent on both sides; then this source's terms against peers without them.
        total = np.where(np.arange(len(absent)) > own, terms * baseline, 0)
        total += _spread(mine, absent) - len(row) * baseline
        # Peers that hold the term too, each pair once: those that come later.
        begin, end = first[term[row]], first[term[row] + 1]
        counts = end - begin
        at = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        mine = np.repeat(mine, counts)
        later = holders[at] > own
        at, mine = at[later], mine[later]
        peer, theirs = holders[at], holder_rates[at]
        both = np.abs(mine - theirs) - np.abs(mine - absent[peer]) - np.abs(theirs - absent[own]) + baseline[peer]
        np.add.at(total, peer, both)
        yield total


def _pairs(rates: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the difference of every two sources of a language."""
    blocks = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", "absent")
    indexed = rates.select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "source", "term", "rate")

    def compare(known: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("source", ignore_index=True)
        names = known["source"].to_numpy()
        number = pd.Series(np.arange(len(names)), names)
        term = pd.factorize(counts["term"])[0]
        rows = peer_differences(
            number.reindex(counts["source"]).to_numpy(np.int64), term, counts["rate"].to_numpy(np.int64), known["absent"].to_numpy(np.int64))
        lang = known["lang"].iloc[0]
        return pd.concat([pd.DataFrame({"lang": lang, "source": names[i], "item": names, "value": row}) for i, row in enumerate(rows)])

    keys = ["lang", "block"]
    halves = blocks.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInPandas(compare, "lang string, source string, item string, value bigint")
    halves = halves.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return halves.select("lang", F.explode(both).alias("way"), "value").groupBy("lang", "way.source", "way.item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of documents with one language and source.

    Part `pair` lists the other sources of the language by how much they differ, most first. Part `term`
    lists up to `top_terms` terms that the group uses more than its language does, by the excess. Ties go
    to the item that sorts first. Terms held by fewer than `min_documents` documents of the language are
    left out. Null languages, sources and texts read as empty; other columns aren't read. A language
    without kept terms has differences of 0.

    Texts are counted in one pass, within each task first, so a group with most of the documents isn't
    gathered anywhere. A block of the index holds about BLOCK_COUNTS counts and the array one number per
    source of the language.
    """
    of_term = Window.partitionBy("lang", "term")
    counted = term_counts(docs).select(
        "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("documents").over(of_term).alias("documents"))
    counted, _ = write_stage(counted.where((F.col("documents") >= min_documents) | (F.col("term") == "")).drop("documents"))
    matrix = counted.where("term != ''")
    langs = matrix.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"), F.ceil(F.count("*") / BLOCK_COUNTS).alias("blocks"))
    totals = matrix.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    known = counted.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    known = known.select("lang", "source", *[
        F.coalesce(c, F.lit(least).cast("long")).alias(c) for c, least in (("total", 0), ("lang_total", 0), ("terms", 0), ("blocks", 1))])
    groups, _ = write_stage(known.withColumn("absent", _rate(F.lit(0), F.col("total"), F.col("terms"))))

    rates = matrix.join(groups, ["lang", "source"]).withColumn("rate", _rate(F.col("n"), F.col("total"), F.col("terms")))
    excess = F.col("rate") - _rate(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = rates.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))
    terms = terms.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    pairs = _pairs(rates, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)
