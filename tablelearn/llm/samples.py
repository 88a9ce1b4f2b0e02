"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id"
) -> DataFrame:
    """(id, label, text as bytes) of at most `max_rows` labelled documents.

    Rows without id or label are left out; of several labels for an id the highest counts. When
    there are more labelled ids than `max_rows`, those with the smallest hash are taken, so reruns
    agree. The sampled ids are broadcast: their number has a fixed bound.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    known = known.where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(
        F.max("label").alias("label")
    )
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col("text").cast("binary").alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
