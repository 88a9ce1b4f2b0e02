"""Latent Dirichlet allocation fitted by expectation-maximisation, for many corpora at once.

This is the EM scheme of Asuncion et al. (2009) that Spark's EM optimizer uses, written so that one
plan fits a single large corpus or thousands of small ones (one per count-matrix file) together. The
corpus is a table of edges (group, doc, term, n) with n > 0. Every round gives each edge topic shares

    gamma_c  ~  (N_term,c + eta - 1) * (N_doc,c + alpha - 1) / (N_c + W (eta - 1))

normalized over the k topics and scaled by n; new document and term counts are the sums of the
scaled gammas over each document's and each term's edges. The start gives every edge uniform
random topic shares (from a hash, so it does not depend on partitioning).

Where there are many groups, those of up to BLOCK_EDGES edges are dealt over the tasks, and each runs all its
rounds in one task. A single corpus and larger groups are spread over all tasks, as follows.

Edges are the large table, so they stay where they are. They are laid out once as a grid of blocks,
each with the edges between some of the documents and some of the terms, packed into one row and kept for all
rounds. A round sends every block the counts of its documents and terms, computes all of its shares in one go,
and adds up the partial sums of all blocks. A document with a huge vocabulary and a term found
everywhere are both spread over many blocks.

A row of the grid holds neighbouring documents of a group, and a term's counts go only to the rows that
have the term. Groups thus share few rows, and what a round sends grows no faster than the edges. The
grid has more columns of terms the more terms a group has for each document, which keeps the counts
that are sent few.

Each round's counts are written under `state_dir/round-NNNN`. A fit started again with the same
state_dir and input resumes after the last completed round, and the files also cut the plan's lineage
every round. Every run works on its own copy: it deletes no round of another and needs none once it
has started, so several may fit the same input at the same time.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tablelearn.functions.vectors import unit_random
from tablelearn.operators.joins import join_small
from tablelearn.operators.numbering import number_rows
from tablelearn.session import checkpoint_root, cut_lineage, delete_stage, write_stage_at

MAX_ITER = 20  # EM rounds per fit
TOPIC_CONCENTRATION = 1.1  # eta, the prior on topic-term distributions
BLOCK_EDGES = 500_000  # edges of a block, at most about
SMALL_BLOCK = 50_000  # edges that are worth a block of their own while tasks are idle
ID_BITS = 40  # a document's or term's key is its group's number, then its id in so many bits


def default_doc_concentration(k: int) -> float:
    """alpha = 50 / k + 1, the EM default."""
    return 50.0 / k + 1.0


@dataclass
class TopicModel:
    """Fitted counts: terms (group..., term, t0..t{k-1}), docs likewise, totals per group."""

    k: int
    group_cols: list[str]
    terms: DataFrame
    docs: DataFrame
    totals: DataFrame

    def topic_cols(self) -> list[str]:
        return [f"t{c}" for c in range(self.k)]

    def term_mass(self) -> DataFrame:
        """(group..., term, topic, mass): expected count of each term in each topic."""
        z = F.posexplode(F.array(*[F.col(c) for c in self.topic_cols()])).alias("topic", "mass")
        return self.terms.select(*self.group_cols, "term", z).withColumn(
            "topic", F.col("topic").cast("int")
        )

    def term_weights(self) -> DataFrame:
        """(group..., topic, term, weight): each topic's distribution over terms, mass / N_topic."""
        totals = self.totals.select(
            *self.group_cols, F.array(*[F.col(c) for c in self.topic_cols()]).alias("_n")
        )
        mass = self.term_mass().join(totals, self.group_cols)
        return mass.select(
            *self.group_cols,
            "topic",
            "term",
            (F.col("mass") / F.col("_n")[F.col("topic")]).alias("weight"),
        )


def _last_round(spark: SparkSession, state_dir: str, limit: int) -> tuple[int, str | None]:
    """The highest round up to `limit` that was written in full, and its folder."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(state_dir)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    done = []
    for entry in fs.listStatus(root) if fs.exists(root) else []:
        name = entry.getPath().getName()
        if name.startswith("round-") and fs.exists(hadoop.Path(entry.getPath(), "_SUCCESS")):
            done.append((int(name.split("-")[1]), entry.getPath().toString()))
    return max((d for d in done if d[0] <= limit), default=(0, None))


def _input_mark(edges: DataFrame, sizes: DataFrame, *settings) -> str:
    """A name for the input and settings of a fit, equal whenever both are."""
    def content(df: DataFrame) -> str:
        row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        return f"{row[0]}:{row[1]}"

    return hashlib.sha256(repr((content(edges), content(sizes), *settings)).encode()).hexdigest()[:32]


def _key(group: Column, item: str) -> Column:
    return F.shiftleft(group, ID_BITS) + F.col(item)


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _grid(edges: int, docs: int, terms: int, groups: int, partitions: int) -> tuple[int, int]:
    """(rows of documents, columns of terms) of the grid. Each document's counts are sent once per column
    and each term's once per row of its group; with a given number of blocks, this shape sends the fewest."""
    blocks = max(math.ceil(edges / BLOCK_EDGES), min(2 * partitions, math.ceil(edges / SMALL_BLOCK)))
    of_group = max(1, blocks // max(groups, 1))
    columns = min(of_group, max(1, round(math.sqrt(of_group * terms / max(docs, 1)))))
    return math.ceil(blocks / columns), columns


def lay_out(edges: DataFrame, grid: tuple[int, int]) -> DataFrame:
    """Edges (doc, term, n) with keys as ids, placed by block of the grid. Rows are ranges of documents with
    about as many edges each; they are written, since the ranges may differ if they are drawn again."""
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = edges.select("doc", "term", "n").repartitionByRange(grid[0], "doc", "term")
    row = F.spark_partition_id() if grid[0] > 1 else F.lit(0)
    placed = cut_lineage(ranged.select(row.alias("row"), _block("term", grid[1]).alias("column"), "doc", "term", "n"))
    return placed.repartition(n, "row", "column").sortWithinPartitions("row", "column")


def rows_of(placed: DataFrame) -> DataFrame:
    """(kind, key, row): the rows of the grid that have each document and each term."""
    n = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key")) for kind, key in (("docs", "doc"), ("terms", "term"))])
    return placed.select(F.col("row").alias("at"), F.explode(ends).alias("end")).select("end.kind", "end.key", F.col("at").alias("row")).distinct().repartition(n, "kind", "key")


def _pack(edges: pa.Table) -> pa.Table:
    """One row for the edges of a block: its documents and terms, and for each edge their places and n."""
    (docs, doc), (terms, term) = (np.unique(edges[c].to_numpy(), return_inverse=True) for c in ("doc", "term"))
    arrays = {"docs": docs, "doc": doc.astype(np.int32), "terms": terms, "term": term.astype(np.int32), "n": edges["n"].to_numpy()}
    place = {c: edges[c].slice(0, 1) for c in ("row", "column")}
    return pa.table({**place, **{c: pa.array([a.tobytes()], pa.binary()) for c, a in arrays.items()}})


def packed_blocks(placed: DataFrame) -> DataFrame:
    """The blocks of `placed`, a row each. Rounds read them much faster than single edges."""
    n = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = placed.groupBy("row", "column").applyInArrow(
        _pack, "row int, column int, docs binary, doc binary, terms binary, term binary, n binary")
    return packed.repartition(n, "row", "column").sortWithinPartitions("row", "column")


def _share_out(edges: pa.Table, counts: pa.Table) -> pa.Table:
    """New partial counts of a block's documents, terms and groups. `edges` are its edges or their packed row."""
    topics = [c for c in counts.column_names if c.startswith("t")]
    if not edges.num_rows:
        return counts.select(["kind", "key", *topics]).slice(0, 0)
    block = edges if "docs" in edges.column_names else _pack(edges)
    docs, doc, terms, term, n = (
        np.frombuffer(block[c][0].as_buffer(), kind)
        for c, kind in (("docs", np.int64), ("doc", np.int32), ("terms", np.int64), ("term", np.int32), ("n", np.float64)))

    def weights(kind: str, known: np.ndarray) -> np.ndarray:
        """A row for each topic."""
        mine = counts.filter(pc.equal(counts["kind"], kind))
        keys = mine["key"].to_numpy()
        order = np.argsort(keys)
        at = order[np.searchsorted(keys, known, sorter=order)]
        return np.stack([mine[t].to_numpy()[at] for t in topics])

    shares = [d[doc] * t[term] for d, t in zip(weights("docs", docs), weights("terms", terms))]
    scale = n / sum(shares)
    groups, group = np.unique(terms >> ID_BITS, return_inverse=True)
    sums = []
    for share in shares:
        share *= scale
        of_terms = np.bincount(term, share, len(terms))
        sums.append(np.concatenate([np.bincount(doc, share, len(docs)), of_terms, np.bincount(group, of_terms, len(groups))]))
    kinds = np.repeat(["docs", "terms", "totals"], [len(docs), len(terms), len(groups)])
    return pa.table([pa.array(kinds, pa.string()), pa.array(np.concatenate([docs, terms, groups])), *map(pa.array, sums)], ["kind", "key", *topics])


def next_counts(
    placed: DataFrame, grid: tuple[int, int], docs: DataFrame, terms: DataFrame, k: int,
    rows: DataFrame | None = None, blocks: DataFrame | None = None,
) -> DataFrame:
    """(kind, key, t0..): the counts that follow from the weights `docs` and `terms` (key, t0..). `rows` is
    `rows_of(placed)` and `blocks` is `packed_blocks(placed)`, for those who keep them over several rounds."""
    topics = [f"t{c}" for c in range(k)]
    weights = docs.select(F.lit("docs").alias("kind"), "key", *topics).unionByName(
        terms.select(F.lit("terms").alias("kind"), "key", *topics))
    columns = F.when(F.col("kind") == "docs", F.sequence(F.lit(0), F.lit(grid[1] - 1))).otherwise(F.array(_block("key", grid[1])))
    if grid[0] > 1:
        weights = weights.join(rows_of(placed) if rows is None else rows, ["kind", "key"])
    else:
        weights = weights.withColumn("row", F.lit(0))  # a small corpus has one row, which needs every count
    sent = weights.select("row", F.explode(columns).alias("column"), "kind", "key", *topics)
    block = ["row", "column"]
    parts = (placed if blocks is None else blocks).groupBy(*block).cogroup(sent.groupBy(*block)).applyInArrow(
        _share_out, f"kind string, key bigint, {', '.join(f'{t} double' for t in topics)}")
    return parts.groupBy("kind", "key").agg(*[F.sum(t).alias(t) for t in topics])


def start_shares(k: int, seed: int) -> list[Column]:
    """t0..t{k-1}: the random topic shares that an edge starts with."""
    random = [unit_random(F.col("doc"), F.col("term"), F.lit(c), seed=seed) for c in range(k)]
    total = sum(random[1:], random[0])
    return [(F.col("n") * r / total).alias(f"t{c}") for c, r in enumerate(random)]


def fit_small_groups(edges: DataFrame, k: int, rounds: int, alpha: float, eta: float, seed: int) -> DataFrame:
    """(kind, key, t0..): the counts after `rounds` rounds over edges (_g, W, doc, term, n), a group at a time."""
    topics = [f"t{c}" for c in range(k)]

    def run(group: pa.Table) -> pa.Table:
        n, width = group["n"].to_numpy(), group["W"][0].as_py()
        (docs, doc), (terms, term) = (np.unique(group[c].to_numpy(), return_inverse=True) for c in ("doc", "term"))
        shares = [group[t].to_numpy() for t in topics]

        def sums(at: np.ndarray, known: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(at, share, len(known)) for share in shares], axis=1)

        for _ in range(rounds):
            of_terms = sums(term, terms)
            weights = (of_terms + eta - 1) / (of_terms.sum(axis=0) + width * (eta - 1))
            new = (sums(doc, docs) + alpha - 1)[doc] * weights[term]
            shares = list((new * (n / new.sum(axis=1))[:, None]).T)
        of_terms = sums(term, terms)
        counts = np.concatenate([sums(doc, docs), of_terms, of_terms.sum(axis=0, keepdims=True)])
        kinds = np.repeat(["docs", "terms", "totals"], [len(docs), len(terms), 1])
        keys = np.concatenate([docs, terms, terms[:1] >> ID_BITS])
        return pa.table([pa.array(kinds, pa.string()), pa.array(keys), *map(pa.array, counts.T)], ["kind", "key", *topics])

    dealt = edges.repartition("_g").select("_g", "W", "doc", "term", "n", *start_shares(k, seed))
    return dealt.groupBy("_g").applyInArrow(run, f"kind string, key bigint, {', '.join(f'{t} double' for t in topics)}")


def _adopt(spark: SparkSession, state_dir: str, limit: int, schema: str) -> tuple[int, str | None]:
    """The last complete round and a copy of it that belongs to this run."""
    for _ in range(5):
        done, found = _last_round(spark, state_dir, limit)
        if found is None:
            break
        try:
            return done, write_stage_at(spark.read.schema(schema).parquet(found), f"{state_dir}/round-{done:04d}", ("kind",))
        except (AnalysisException, Py4JJavaError):
            # Its run may have finished another round since and deleted this one.
            if _last_round(spark, state_dir, limit)[1] == found:
                raise
    return 0, None


def fit_em(
    edges: DataFrame,
    vocab_sizes: DataFrame,
    k: int,
    group_cols: list[str],
    *,
    max_iter: int = MAX_ITER,
    doc_concentration: float | None = None,
    topic_concentration: float = TOPIC_CONCENTRATION,
    seed: int = 42,
    state_dir: str | None = None,
) -> TopicModel:
    """Fit k topics per group.

    `edges`: (group..., doc, term, n) with n > 0, one row per (group, doc, term).
    `vocab_sizes`: (group..., W), the vocabulary size of each group.

    Ids are integers from 0 to 2**40 - 1. Each round's counts are written below `state_dir` (by
    default in the session's checkpoint folder), in a folder named for the input and settings. A
    stopped fit of the same input resumes after its last complete round, with all small groups fitted if they
    were; a half-written round is ignored, and other input starts anew. A round is deleted once the next one is complete.
    """
    spark = edges.sparkSession
    alpha = doc_concentration if doc_concentration is not None else default_doc_concentration(k)
    eta = topic_concentration
    topics = [f"t{c}" for c in range(k)]
    schema = f"key bigint, {', '.join(f'{t} double' for t in topics)}, kind string"
    # The corpus is computed once (tokenizing, counting, joining ids) and read from the table.
    edges = cut_lineage(edges.select(*group_cols, "doc", "term", F.col("n").cast("double")))
    consts = cut_lineage(vocab_sizes.select(*group_cols, F.col("W").cast("double").alias("W")))
    n_groups = consts.count()
    root = state_dir or f"{checkpoint_root(spark).rstrip('/')}/tablelearn/lda"
    state_dir = f"{root.rstrip('/')}/{_input_mark(edges, consts, k, alpha, eta, seed)}"
    numbered = cut_lineage(number_rows(consts, group_cols, "_g")) if n_groups > 1 else consts.withColumn("_g", F.lit(0).cast("long"))
    edges = join_small(edges, numbered.drop("W"), group_cols, rows=n_groups).select(
        "_g", _key(F.col("_g"), "doc").alias("doc"), _key(F.col("_g"), "term").alias("term"), "n")

    small = None
    if n_groups > 1:
        members = cut_lineage(edges.groupBy("_g").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") <= BLOCK_EDGES))
        members = members.join(numbered.select("_g", "W"), "_g").select("_g", "W")
        done, small = _adopt(spark, f"{state_dir}/small", max_iter, schema)
        if done < max_iter or small is None:
            found = fit_small_groups(join_small(edges, members, "_g", rows=n_groups), k, max_iter, alpha, eta, seed)
            small = write_stage_at(found, f"{state_dir}/small/round-{max_iter:04d}", ("kind",))
        edges = join_small(edges, members, "_g", "left_anti", rows=n_groups)

    start, held = _adopt(spark, state_dir, max_iter, schema)
    n_edges, n_docs, n_terms = edges.agg(F.count(F.lit(1)), F.approx_count_distinct("doc"), F.approx_count_distinct("term")).first()
    rounds = range(start + 1, max_iter + 1) if n_edges else range(0)
    kept = []
    if rounds:
        grid = _grid(n_edges, n_docs, n_terms, n_groups, int(spark.conf.get("spark.sql.shuffle.partitions")))
        edges = lay_out(edges, grid).persist(StorageLevel.MEMORY_AND_DISK)
        rows = rows_of(edges).persist(StorageLevel.MEMORY_AND_DISK)
        blocks = packed_blocks(edges).persist(StorageLevel.MEMORY_AND_DISK)
        kept = [rows, blocks, edges]

    def counts(kind: str, *more: str) -> DataFrame:
        read = [spark.read.schema(schema).parquet(folder).where(F.col("kind") == kind).drop("kind") for folder in (held, *more)]
        return reduce(DataFrame.unionByName, read)

    try:
        if held is None:
            ends = {"docs": F.col("doc"), "terms": F.col("term"), "totals": F.shiftright("doc", ID_BITS)}
            ends = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in ends.items()])
            first = edges.select(F.explode(ends).alias("end"), *start_shares(k, seed))
            first = first.groupBy("end.kind", "end.key").agg(*[F.sum(t).alias(t) for t in topics])
            held = write_stage_at(first, f"{state_dir}/round-0000", ("kind",))
        if rounds:
            rows.count(), blocks.count()  # from here on, rounds need no single edges
            edges.unpersist()
        for r in rounds:
            per_group = counts("totals").withColumnRenamed("key", "_g").join(numbered.select("_g", "W"), "_g").select(
                "_g", F.array(*[F.col(t) + F.col("W") * F.lit(eta - 1.0) for t in topics]).alias("_all"))
            docs = counts("docs").select("key", *[(F.col(t) + F.lit(alpha - 1.0)).alias(t) for t in topics])
            terms = counts("terms").withColumn("_g", F.shiftright("key", ID_BITS))
            terms = join_small(terms, per_group, "_g", rows=n_groups, row_bytes=48 + 8 * k).select(
                "key", *[((F.col(t) + F.lit(eta - 1.0)) / F.col("_all")[c]).alias(t) for c, t in enumerate(topics)])
            new = write_stage_at(next_counts(edges, grid, docs, terms, k, rows, blocks), f"{state_dir}/round-{r:04d}", ("kind",))
            delete_stage(spark, held)
            held = new
    finally:
        for table in kept:
            table.unpersist()

    def fitted(kind: str, item: str | None) -> DataFrame:
        found = counts(kind, *([small] if small else [])).withColumn("_g", F.shiftright("key", ID_BITS) if item else F.col("key"))
        columns = [F.col("key").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias(item)] if item else []
        return join_small(found, numbered.drop("W"), "_g", rows=n_groups).select(*group_cols, *columns, *topics)

    return TopicModel(k, group_cols, fitted("terms", "term"), fitted("docs", "doc"), fitted("totals", None))
