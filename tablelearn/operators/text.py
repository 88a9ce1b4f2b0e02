"""Tokenizing, filtering and counting words of text lines.

Tokens follow the ASCII word rule: a piece is a maximal run of [A-Za-z0-9_]; everything else is a
separator. Case is kept and there is no stemming or stop list. Accented or apostrophe words are cut
into pieces ("café" gives "caf"), which is the intended behaviour, not a bug.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.text import is_kept_word, kept_word_pieces, word_pieces
from tablelearn.operators.numbering import number_rows

WORD_COUNT_MIN_LEN = 4  # the word-frequency job keeps words of at least four letters
TOPIC_MIN_LEN = 5  # the topic jobs keep words of at least five letters
STOP_WORDS = 10  # how many of the most frequent words are pruned as stop words


def distinct_lines(lines: DataFrame, keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per line key. Repeated landings of a line are copies, so any one is kept."""
    return lines.dropDuplicates(list(keys))


def tokenize(lines: DataFrame, text_col: str = "text", keys=("path", "line_no")) -> DataFrame:
    """One row per word piece: the line keys, pos (0-based piece index) and token."""
    return lines.select(
        *keys, F.posexplode(word_pieces(F.col(text_col))).alias("pos", "token")
    )


def keep_tokens(tokens: DataFrame, min_len: int, token_col: str = "token") -> DataFrame:
    """Keep pieces of ASCII letters only, at least `min_len` long; positions are unchanged."""
    return tokens.where(is_kept_word(F.col(token_col), min_len))


def kept_terms(lines: DataFrame, min_len: int, text_col: str = "text") -> DataFrame:
    """Kept words of every line as a single `term` column, without positions.

    Tokenizing and filtering are fused in one expression, so no row is made for a dropped piece.
    """
    return lines.select(F.explode(kept_word_pieces(F.col(text_col), min_len)).alias("term"))


def word_counts(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """(term, n): occurrences of each term. Partial counts are combined before the shuffle."""
    return terms.groupBy(F.col(term_col).alias("term")).agg(F.count(F.lit(1)).alias("n"))


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Add position 1..W by ascending n, then ascending term, without a one-task window."""
    numbered = number_rows(counts, ["n", "term"], "position", start=1)
    return numbered.select(F.col("position").cast("int"), "term", "n")


def _ranked_head(counts: DataFrame, how_many: int) -> DataFrame:
    """The `how_many` + 1 most frequent words with rank (1 = highest n, ties to the larger term)
    and the number of rows in the head. `orderBy().limit()` becomes a per-task top-k plus one
    merge of at most how_many + 1 rows, so the window below sees only those rows."""
    head = counts.orderBy(F.desc("n"), F.desc("term")).limit(how_many + 1)
    order = Window.orderBy(F.desc("n"), F.desc("term"))
    return head.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "term",
        "n",
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_head"),
    )


def top_words(counts: DataFrame, how_many: int = STOP_WORDS) -> DataFrame:
    """The `how_many` most frequent words: rank 1 = highest n, ties to the larger term.

    When there are no more than `how_many` words nothing is returned, since pruning them would
    leave no vocabulary.
    """
    head = _ranked_head(counts, how_many)
    return head.where((F.col("rank") <= how_many) & (F.col("_head") > how_many)).drop("_head")


def prune_top_words(counts: DataFrame, how_many: int = STOP_WORDS) -> DataFrame:
    """Counts without the `how_many` most frequent words; no rows when that is all of them."""
    head = _ranked_head(counts, how_many)
    top = head.where(F.col("rank") <= how_many).select("term")
    # One row exactly when there are more than `how_many` words.
    enough = head.where(F.col("rank") == how_many + 1).select(F.lit(True).alias("_enough"))
    kept = counts.join(F.broadcast(top), "term", "left_anti").withColumn("_enough", F.lit(True))
    return kept.join(F.broadcast(enough), "_enough", "left_semi").drop("_enough")
