"""From tokens to a topic-model corpus: vocabulary, document ids, term ids and count vectors.

The vocabulary is one distributed table (term, term_id, n) used in both directions: joining on
term encodes, joining on term_id decodes. Ids follow ascending code-point order, so they do not
depend on partitioning or task timing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.operators.numbering import number_rows
from tablelearn.operators.text import STOP_WORDS, prune_top_words


def build_vocabulary(counts: DataFrame, max_terms: int | None = None) -> DataFrame:
    """(term, term_id, n) from word counts; ids 0..V-1 in ascending term order.

    With `max_terms`, only the `max_terms` most frequent terms (ties to the smaller term) are
    kept before numbering; without it there is no cap.
    """
    kept = counts
    if max_terms is not None:
        kept = counts.orderBy(F.desc("n"), F.asc("term")).limit(int(max_terms))
    return number_rows(kept, ["term"], "term_id").select("term", "term_id", "n")


def build_pruned_vocabulary(counts: DataFrame, stop_words: int = STOP_WORDS) -> DataFrame:
    """Vocabulary after removing the `stop_words` most frequent terms; empty when no more terms
    than that exist."""
    return build_vocabulary(prune_top_words(counts, stop_words))


def index_documents(docs: DataFrame, key: str = "path", id_col: str = "doc_id") -> DataFrame:
    """(doc_id, key): ids 0..N-1 in ascending order of the distinct `key` values."""
    distinct = docs.select(key).distinct()
    return number_rows(distinct, [key], id_col).select(id_col, key)


def encode_terms(
    tokens: DataFrame, vocabulary: DataFrame, token_col: str = "token"
) -> DataFrame:
    """Replace each token by its term_id; tokens outside the vocabulary are dropped.

    A plain equi-join: Spark broadcasts the vocabulary when its measured size allows and uses a
    shuffle join otherwise, so no vocabulary-sized map is ever forced onto every task.
    """
    vocab = vocabulary.select(F.col("term").alias(token_col), "term_id")
    return tokens.join(vocab, token_col, "inner").drop(token_col)


def decode_terms(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Attach `term` to rows holding term_id."""
    return rows.join(vocabulary.select("term_id", "term"), "term_id", "inner")


def doc_term_counts(encoded: DataFrame, skip_first: bool = False) -> DataFrame:
    """(doc_id, term_id, n): occurrences of each term in each document.

    `skip_first=True` gives the legacy counting, one less than the true
    count (a term seen once keeps a row with n = 0).
    """
    counts = encoded.groupBy("doc_id", "term_id").agg(F.count(F.lit(1)).alias("n"))
    if skip_first:
        counts = counts.withColumn("n", F.col("n") - F.lit(1))
    return counts


def doc_term_vectors(
    documents: DataFrame, counts: DataFrame, vocab_size: DataFrame
) -> DataFrame:
    """(doc_id, size, term_ids, term_counts): one sparse count vector per document.

    `documents` holds every doc_id, so a document without kept words gets empty arrays.
    `vocab_size` is a one-row table with column `size`. term_ids ascend strictly and term_counts
    are aligned with them.
    """
    packed = counts.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("term_id", "n"))).alias("cells")
    )
    empty_ints = F.array().cast("array<int>")
    empty_doubles = F.array().cast("array<double>")
    vectors = documents.select("doc_id").join(packed, "doc_id", "left")
    size = vocab_size.select(F.col("size").cast("int").alias("size"), F.lit(1).alias("_one"))
    vectors = vectors.withColumn("_one", F.lit(1)).join(F.broadcast(size), "_one").drop("_one")
    return vectors.select(
        "doc_id",
        "size",
        F.coalesce(F.col("cells.term_id").cast("array<int>"), empty_ints).alias("term_ids"),
        F.coalesce(F.col("cells.n").cast("array<double>"), empty_doubles).alias("term_counts"),
    )


def distinctive_terms(counts: DataFrame, n_documents: int, how_many: int, key: str = "path") -> DataFrame:
    """(key, rank, term, n, n_docs, score): the terms that most set each document apart.

    `counts` has (key, term, n), one row per document and term. The score is
    n * ln((n_documents + 1) / (n_docs + 1)), n_docs being the documents that hold the term, so a
    term found everywhere scores 0 and is left out. Equal scores rank by term. Spark keeps the best
    `how_many` rows of each task before the shuffle, so a document with a huge vocabulary is never
    sorted in one place.
    """
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    scored = counts.join(spread, "term").withColumn(
        "score", F.col("n") * F.log(F.lit(n_documents + 1.0) / (F.col("n_docs") + 1)))
    best_first = Window.partitionBy(key).orderBy(F.desc("score"), F.asc("term"))
    ranked = scored.where("score > 0").withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= how_many).select(key, "rank", "term", "n", "n_docs", "score")
