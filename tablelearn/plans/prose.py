"""Jobs over the prose corpus (`prose_lines`: path, line_no, text).

A line is one (path, line_no); repeated landings of a line are copies and count once. Mirror
copies of a file under another path are separate files and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import corpus, text
from tablelearn.session import cut_lineage, read_table
from tablelearn.sources.lines import scan_files, scan_lines

KEYWORDS = 10  # keywords listed for each document
VOCABULARY_CAP = 5000  # the capped vocabulary for topic fits at scale keeps this many terms


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_lines(read_table(spark, data_dir, "prose_lines"))


def prose_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file line (path, line_no, text); blank lines kept, repeats removed."""
    return _lines(spark, data_dir)


def prose_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file (path, n_lines, body) with the whole content joined by line feeds."""
    return scan_files(read_table(spark, data_dir, "prose_lines"))


def prose_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word piece of every line with its 0-based position; case kept."""
    tokens = text.tokenize(_lines(spark, data_dir))
    return tokens.select("path", "line_no", F.col("pos").cast("int"), "token")


def prose_kept_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pieces for both minimum lengths: min_len 4 (word count) and 5 (topics).

    One tokenizing pass: a piece of five letters or more yields a row for each run, a piece of
    exactly four letters only the min_len 4 row.
    """
    tokens = text.keep_tokens(text.tokenize(_lines(spark, data_dir)), text.WORD_COUNT_MIN_LEN)
    runs = F.when(
        F.length("token") >= text.TOPIC_MIN_LEN,
        F.array(F.lit(text.WORD_COUNT_MIN_LEN), F.lit(text.TOPIC_MIN_LEN)),
    ).otherwise(F.array(F.lit(text.WORD_COUNT_MIN_LEN)))
    return tokens.select(
        F.explode(runs).alias("min_len"), "path", "line_no", F.col("pos").cast("int"), "token"
    )


def word_counts(spark: SparkSession, data_dir: str, min_len: int) -> DataFrame:
    """(term, n) over every distinct line, for kept words of at least `min_len` letters."""
    return text.word_counts(text.kept_terms(_lines(spark, data_dir), min_len))


def word_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept word (at least 4 letters) with its count, by ascending count then term."""
    counts = word_counts(spark, data_dir, text.WORD_COUNT_MIN_LEN)
    return text.rank_by_frequency(counts).orderBy("position")


def prose_word_count_len5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words of at least 5 letters, the counts behind the topic vocabulary."""
    return word_counts(spark, data_dir, text.TOPIC_MIN_LEN)


def prose_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent kept words, the stop words of the word count."""
    return text.top_words(word_counts(spark, data_dir, text.WORD_COUNT_MIN_LEN))


def prose_pruned_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts without the ten most frequent words."""
    return text.prune_top_words(word_counts(spark, data_dir, text.WORD_COUNT_MIN_LEN))


def prose_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, term_id, n) for every topic word; ids in ascending term order; no cap."""
    return corpus.build_vocabulary(word_counts(spark, data_dir, text.TOPIC_MIN_LEN))


def prose_vocabulary_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary capped to the 5000 most frequent topic words."""
    counts = word_counts(spark, data_dir, text.TOPIC_MIN_LEN)
    return corpus.build_vocabulary(counts, max_terms=VOCABULARY_CAP)


def prose_pruned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic vocabulary without its ten most frequent words."""
    return corpus.build_pruned_vocabulary(word_counts(spark, data_dir, text.TOPIC_MIN_LEN))


def prose_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, path): one document per file, numbered in ascending path order."""
    return corpus.index_documents(read_table(spark, data_dir, "prose_lines"))


def topic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, pos, token) for every kept topic-length word."""
    tokens = text.tokenize(_lines(spark, data_dir))
    return text.keep_tokens(tokens, text.TOPIC_MIN_LEN)


def prose_term_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, line_no, pos, term_id) for every topic word occurrence."""
    docs = prose_document_index(spark, data_dir)
    vocab = prose_vocabulary(spark, data_dir)
    tokens = topic_tokens(spark, data_dir).join(docs, "path")
    encoded = corpus.encode_terms(tokens, vocab)
    return encoded.select("doc_id", "line_no", F.col("pos").cast("int"), "term_id")


def path_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, term, n): occurrences of each topic-length word in each file."""
    words = F.explode(text.kept_word_pieces(F.col("text"), text.TOPIC_MIN_LEN)).alias("term")
    per_line = _lines(spark, data_dir).select("path", words)
    return per_line.groupBy("path", "term").agg(F.count(F.lit(1)).alias("n"))


def document_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, rank, term, n, n_docs, score): the ten words that most set each file apart from the
    rest of the corpus. Files whose words all occur everywhere have no rows."""
    n_documents = read_table(spark, data_dir, "prose_lines").select("path").distinct().count()
    return corpus.distinctive_terms(path_term_counts(spark, data_dir), n_documents, KEYWORDS)


def counted_vocabulary(
    spark: SparkSession, data_dir: str, max_terms: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """(counts per file and word, vocabulary) from a single pass over the lines."""
    per_doc = cut_lineage(path_term_counts(spark, data_dir))
    totals = per_doc.groupBy("term").agg(F.sum("n").alias("n"))
    return per_doc, corpus.build_vocabulary(totals, max_terms=max_terms)


def doc_term_counts(
    spark: SparkSession, data_dir: str, per_doc: DataFrame, vocab: DataFrame, skip_first: bool = False
) -> DataFrame:
    """(doc_id, term_id, n): ids attached to the counts per file and word."""
    docs = prose_document_index(spark, data_dir)
    ids = per_doc.join(docs, "path").join(vocab.select("term", "term_id"), "term")
    counts = ids.select("doc_id", "term_id", "n")
    if skip_first:
        counts = counts.withColumn("n", F.col("n") - F.lit(1))
    return counts


def prose_doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, term_id, n): true count of each vocabulary term in each document."""
    return doc_term_counts(spark, data_dir, *counted_vocabulary(spark, data_dir))


def prose_doc_term_counts_skip_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-term counts one too low, in the legacy counting."""
    return doc_term_counts(spark, data_dir, *counted_vocabulary(spark, data_dir), skip_first=True)


def prose_doc_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, size, term_ids, term_counts): sparse count vectors over the full vocabulary for
    every document, empty documents included."""
    per_doc, vocab = counted_vocabulary(spark, data_dir)
    counts = doc_term_counts(spark, data_dir, per_doc, vocab)
    size = vocab.agg(F.count(F.lit(1)).alias("size"))
    return corpus.doc_term_vectors(prose_document_index(spark, data_dir), counts, size)
