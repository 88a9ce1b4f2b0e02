"""Corpus preparation jobs over a folder of tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm import (
    contamination,
    curriculum,
    digests,
    divergence,
    language,
    passages,
    quality,
    samples,
    simhash,
    token_totals,
    toxicity,
    warc,
    word_pairs,
)
from tablelearn.session import new_work_dir, read_table, write_stage

TOXICITY_EXAMPLES = 20_000
QUALITY_EXAMPLES = 8_000
LANGUAGE_EXAMPLES = 20_000
TOKENIZERS = ("byte_bpe_50k", "byte_bpe_multi_50k")


def _id_fold(folds: int) -> Column:
    """Which of `folds` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out: their labels are never read."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_id_fold(5) != 0)
    examples = samples.labelled_sample(docs, labels, "toxic", TOXICITY_EXAMPLES)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, examples))
    return scored.select(
        "doc_id",
        (_id_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "neighbours",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprints linked at two or fewer bits."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=2)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 for poor text, 1 for good but toxic, 2 for good text.
    `selected` marks those more likely good than poor."""
    docs = read_table(spark, data_dir, "documents")
    grade = F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))
    labels = read_table(spark, data_dir, "labels").withColumn("grade", grade)
    model = quality.fit_quality(samples.labelled_sample(docs, labels, "grade", QUALITY_EXAMPLES))
    graded = quality.grade_documents(docs, model, reach=1)
    return graded.withColumn("selected", F.col("tail_probability") >= 0.5)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they are."""
    return digests.edit_resilience(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document. A third of the ids is held out: their languages are never read."""
    docs = read_table(spark, data_dir, "documents")
    known = docs.where(_id_fold(3) != 1).select("doc_id", "lang")
    model = language.fit_languages(samples.labelled_sample(docs, known, "lang", LANGUAGE_EXAMPLES))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_id_fold(3) == 1).alias("held_out"), "lang_pred", "score", "languages")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that an earlier document already has, by document and byte range."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold exact, edited or paraphrased benchmark items."""
    return contamination.leaked_items(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights of the sources: 3, 1, 2, repeating in order of name, null last. The heavy sources
    lead early in training and the light ones late."""
    order = Window.orderBy("key")
    names = docs.select(curriculum.source_key(F.col("source")).alias("key")).distinct()
    place = (F.row_number().over(order) - 1) % 3
    ramps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))])
    return names.withColumn("ramp", F.get(ramps, place)).select(
        "key", F.col("ramp.a").alias("start_weight"), F.col("ramp.b").alias("end_weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the weighted mix takes, and when in training: documents in the order of their
    first use, unused ones last."""
    docs = read_table(spark, data_dir, "documents")
    plan, _ = write_stage(curriculum.plan_mix(docs, source_weights(docs), share=1.5, max_passes=2))
    return plan.orderBy(F.get("passes", F.lit(0))["position"].asc_nulls_last(), "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    records = warc.archive_pages(read_table(spark, data_dir, "pages"))
    page = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens of the corpus by source, language and tokenizer version. The rank files
    are those in the folder that the environment variable TOKENIZER_DIR names."""
    docs = read_table(spark, data_dir, "documents")
    folder = os.environ["TOKENIZER_DIR"]
    totals = token_totals.token_totals(spark, new_work_dir(spark, "token-totals"))
    for batch, tokenizer in enumerate(TOKENIZERS):
        counts = token_totals.count_tokens(docs, os.path.join(folder, f"{tokenizer}.tiktoken"), tokenizer)
        totals.commit(batch, token_totals.count_changes(None, counts))
    return totals.read()


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the terms that each overuses."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def word_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document. A seventh of the ids is held out: their texts aren't learned from."""
    docs = read_table(spark, data_dir, "documents")
    scores = word_pairs.score_documents(docs, word_pairs.fit_word_pairs(docs, _id_fold(7) != 2))
    return scores.select("doc_id", (_id_fold(7) == 2).alias("held_out"), *scores.columns[1:])
