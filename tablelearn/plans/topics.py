"""Topic jobs: LDA over the prose corpus (one corpus) and over each count-matrix file.

Both fit by EM with fixed settings: k = 4 topics for prose, k = 3 per count-matrix
file, 20 rounds, document concentration 50/k + 1, topic concentration 1.1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import lda
from tablelearn.operators.numbering import number_within_groups
from tablelearn.operators.parsing import number_documents, parse_count_lines
from tablelearn.plans import prose
from tablelearn.session import read_table

TEXT_TOPICS = 4  # topics of the prose topic job
COUNT_TOPICS = 3  # topics per count-matrix file
CORPUS = "corpus"  # group column of the single prose corpus


def _text_model(
    spark: SparkSession, data_dir: str, max_terms: int | None = None
) -> tuple[lda.TopicModel, DataFrame]:
    """The fitted topics of the prose corpus and the vocabulary they are over."""
    per_doc, vocab = prose.counted_vocabulary(spark, data_dir, max_terms)
    counts = prose.doc_term_counts(spark, data_dir, per_doc, vocab)
    edges = counts.select(
        F.lit(0).alias(CORPUS), F.col("doc_id").alias("doc"), F.col("term_id").alias("term"), "n"
    )
    sizes = vocab.agg(F.count(F.lit(1)).alias("W")).select(F.lit(0).alias(CORPUS), "W")
    return lda.fit_em(edges, sizes, TEXT_TOPICS, [CORPUS]), vocab


def _decoded_mass(model: lda.TopicModel, vocab: DataFrame) -> DataFrame:
    mass = model.term_mass().join(vocab.select(F.col("term_id").alias("term"), F.col("term").alias("word")), "term")
    return mass.select(F.col("word").alias("term"), "topic", "mass")


def text_topic_term_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, topic, mass): expected count of every vocabulary term in each of 4 topics."""
    return _decoded_mass(*_text_model(spark, data_dir))


def text_topic_term_mass_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """As `text_topic_term_mass`, over the vocabulary capped to the 5000 most frequent terms."""
    return _decoded_mass(*_text_model(spark, data_dir, prose.VOCABULARY_CAP))


def _ranked_words(model: lda.TopicModel, vocab: DataFrame) -> DataFrame:
    weights = model.term_weights().join(
        vocab.select(F.col("term_id").alias("term"), F.col("term").alias("word")), "term"
    ).select("topic", F.col("word").alias("term"), "weight")
    ranked = number_within_groups(weights, ["topic"], [F.desc("weight"), F.asc("term")], "rank", start=1)
    return ranked.select("topic", F.col("rank").cast("int"), "term", "weight")


def text_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, rank, term, weight): every topic's words, heaviest first, decoded from ids."""
    return _ranked_words(*_text_model(spark, data_dir))


def text_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, rank, term, weight): all words of each of the 4 prose topics, from the raw lines to
    the printed order: by topic, heaviest word first."""
    return text_topic_words(spark, data_dir).orderBy("topic", "rank")


def document_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, topic, n_tokens, mass, share, is_main): how much of each file belongs to each of the
    4 prose topics. mass is the expected number of the file's words that come from the topic. A
    file without topic words keeps its 4 rows, with mass 0 and no share or main topic."""
    model, _ = _text_model(spark, data_dir)
    masses = F.array(*[F.coalesce(c, F.lit(0.0)) for c in model.topic_cols()])
    fitted = model.docs.select(F.col("doc").alias("doc_id"), *model.topic_cols())
    per_doc = prose.prose_document_index(spark, data_dir).join(fitted, "doc_id", "left").select(
        "path", masses.alias("masses"))
    total = F.aggregate("masses", F.lit(0.0), lambda a, b: a + b)
    per_doc = per_doc.withColumn("n_tokens", F.round(total).cast("long")).withColumn(
        "main", F.array_position("masses", F.array_max("masses")) - 1)  # ties: the lowest topic
    return per_doc.select("path", "n_tokens", "main", F.posexplode("masses").alias("topic", "mass")).select(
        "path", "topic", "n_tokens", "mass", F.try_divide("mass", "n_tokens").alias("share"),
        ((F.col("n_tokens") > 0) & (F.col("topic") == F.col("main"))).alias("is_main"))


def _count_model(spark: SparkSession, data_dir: str) -> tuple[lda.TopicModel, DataFrame]:
    parsed = number_documents(parse_count_lines(read_table(spark, data_dir, "count_lines")).valid)
    edges = parsed.select(
        "path", F.col("doc_id").alias("doc"), F.posexplode("counts").alias("term", "n")
    ).where(F.col("n") > 0)
    sizes = parsed.groupBy("path").agg(F.max(F.size("counts")).alias("W"))
    model = lda.fit_em(edges, sizes, COUNT_TOPICS, ["path"])
    return model, sizes


def count_matrix_topic_term_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, term_index, topic, mass) for every term index 0..width-1 of every count file."""
    model, sizes = _count_model(spark, data_dir)
    cells = sizes.select(
        "path",
        F.explode(F.sequence(F.lit(0), F.col("W") - 1)).alias("term"),
    ).select("path", "term", F.explode(F.sequence(F.lit(0), F.lit(COUNT_TOPICS - 1))).alias("topic"))
    mass = cells.join(model.term_mass(), ["path", "term", "topic"], "left")
    return mass.select(
        "path",
        F.col("term").cast("int").alias("term_index"),
        F.col("topic").cast("int"),
        F.coalesce("mass", F.lit(0.0)).alias("mass"),
    )


def count_matrix_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, topic, rank, term_index, weight): each file's topics over term indices, heaviest
    first."""
    model, _ = _count_model(spark, data_dir)
    weights = model.term_weights()
    ranked = number_within_groups(
        weights, ["path", "topic"], [F.desc("weight"), F.asc("term")], "rank", start=1
    )
    return ranked.select(
        "path", "topic", F.col("rank").cast("int"), F.col("term").cast("int").alias("term_index"), "weight"
    )
