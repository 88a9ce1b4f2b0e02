"""One-centre fits per group: the mean point, its cost, and the full population covariance.

A one-centre k-means is the mean, and a one-component Gaussian mixture is the mean with the
population covariance, so these are plain grouped aggregates. Spark's `var_pop` and `covar_pop`
merge partial moments (Chan et al.), so they stay exact to rounding at any scale and a hot group
is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tablelearn.functions.vectors import outer
from tablelearn.operators.joins import join_small
from tablelearn.session import cut_lineage


def _long(points: DataFrame, group_cols: list[str], features: str) -> DataFrame:
    return points.select(*group_cols, F.posexplode(features).alias("dim", "x"))


def group_centroid(points: DataFrame, group_cols: list[str], features: str = "features") -> DataFrame:
    """(group..., n_points, center, cost) with cost = sum of squared distances to the centre.

    cost = n * sum over dimensions of the population variance, computed in one pass.
    """
    per_dim = _long(points, group_cols, features).groupBy(*group_cols, "dim").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("var")
    )
    per_group = per_dim.groupBy(*group_cols).agg(
        F.max("n").alias("n_points"),
        F.array_sort(F.collect_list(F.struct("dim", "mean"))).alias("_c"),
        F.sum(F.col("var") * F.col("n")).alias("cost"),
    )
    return per_group.select(
        *group_cols, "n_points", F.col("_c.mean").alias("center"), "cost"
    )


def group_gaussian(points: DataFrame, group_cols: list[str], features: str = "features") -> DataFrame:
    """(group..., n_points, mean, cov): mean vector and d x d population covariance.

    One pass takes the means, a second one averages each point's products around them, so large
    coordinates lose no digits. A point stays one row in both.
    """
    points = points.select(*group_cols, F.col(features).alias("x")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        means = cut_lineage(points.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("n_points"), vector_to_array(Summarizer.mean(array_to_vector("x"))).alias("mean")))
        bounds = means.agg(F.count(F.lit(1)).alias("groups"), F.max(F.size("mean")).alias("width")).first()
        around = join_small(
            points, means, group_cols, rows=bounds["groups"], row_bytes=64 + 8 * (bounds["width"] or 0)
        ).select(*group_cols, F.zip_with("x", "mean", lambda x, m: x - m).alias("dx"))
        products = around.groupBy(*group_cols).agg(
            vector_to_array(Summarizer.mean(array_to_vector(outer(F.col("dx"))))).alias("c"))
        d = F.size("mean")
        rows = F.transform(F.sequence(F.lit(0), d - 1), lambda i: F.slice("c", i * d + 1, d))
        return cut_lineage(means.join(products, group_cols).select(*group_cols, "n_points", "mean", rows.alias("cov")))
    finally:
        points.unpersist()


def group_centroid_xy(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group..., n_points, center_x, center_y, cost) for two-value points in columns x, y."""
    return points.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("x").alias("center_x"),
        F.avg("y").alias("center_y"),
        ((F.var_pop("x") + F.var_pop("y")) * F.count(F.lit(1))).alias("cost"),
    )


def group_gaussian_xy(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group..., n_points, mean_x, mean_y, cov_xx, cov_xy, cov_yy) for points in x, y."""
    return points.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.var_pop("x").alias("cov_xx"),
        F.covar_pop("x", "y").alias("cov_xy"),
        F.var_pop("y").alias("cov_yy"),
    )
