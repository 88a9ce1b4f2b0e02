"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.session import delete_stage, write_stage


def _stars(links: DataFrame) -> DataFrame:
    """One round: every neighbour moves to the smallest node around, first among the larger
    neighbours of each node, then among the smaller ones. Links keep pointing downwards."""
    both = links.union(links.select(F.col("parent"), F.col("node"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    larger = (
        both.join(least, "node")
        .where("near > node")
        .select(F.col("near").alias("node"), F.least("node", "least").alias("parent"))
        .distinct()
    )
    lowest = larger.groupBy("node").agg(F.min("parent").alias("least"))
    smaller = larger.join(lowest, "node").where("parent > least")
    return (
        smaller.select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        .union(lowest.select("node", F.col("least").alias("parent")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (two columns of one orderable type).

    The component is its smallest node. Rounds of large-star and small-star regrouping run until
    the links no longer change; each round is written to the shared checkpoint folder and the one
    before it is deleted. Self-links keep a node in the result; null ends are ignored. An empty
    table gives an empty result.
    """
    spark = links.sparkSession
    a, b = links.columns
    ends = links.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    current, path = write_stage(
        ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    )
    alone = current.where("node = parent").select("node")
    edges = current.where("node > parent")
    first_path, path = path, None
    before = None
    while True:
        edges, new_path = write_stage(_stars(edges))
        if path:
            delete_stage(spark, path)
        path = new_path
        mark = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))
        ).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    members = edges.select("node", F.col("parent").alias("component"))
    singles = alone.select("node", F.col("node").alias("component"))
    found, _ = write_stage(
        members.union(roots).union(singles).groupBy("node").agg(F.min("component").alias("component"))
    )
    delete_stage(spark, path)
    delete_stage(spark, first_path)
    return found
