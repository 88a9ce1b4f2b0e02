"""Saving and loading fitted linear models as a table (group keys, weights, intercept)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_models(models: DataFrame, path: str) -> None:
    """Write the model table to a new folder. An existing folder is refused and left untouched."""
    models.write.mode("errorifexists").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a model table written by `save_models`."""
    return spark.read.parquet(path)
