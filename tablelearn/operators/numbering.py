"""Dense row numbers in a sort order, computed without moving all rows into one task.

A window `row_number() OVER (ORDER BY ...)` with no partition sends every row to one task. Here
rows are range-partitioned on the sort key and sorted inside each partition; each row's number is
its partition's offset (the row count of all earlier partitions) plus its index inside the
partition. The table is materialized once in the checkpoint folder, so the sampled range
boundaries, and with them every number, stay fixed even if a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.operators.joins import join_small
from tablelearn.session import cut_lineage

_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_rows(
    df: DataFrame,
    order_by: list[Column | str],
    id_col: str,
    *,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `id_col` = start, start+1, ... following `order_by` (ascending unless the column
    expressions say otherwise). The order must be total (unique keys) for the ids to be
    reproducible."""
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _INDEX_BITS))
    # One row per partition: a bounded table, so the running sum over it is cheap.
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    joined = join_small(tagged, offsets, "_pid", rows=n, row_bytes=16)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return joined.withColumn(id_col, F.col("_off") + local + F.lit(start)).drop("_mid", "_pid", "_off")


def number_within_groups(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    id_col: str,
    *,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... inside each group, following `order_by`.

    Rows are numbered once globally in (group, order) order; each group's first number is then
    subtracted. A group with a third of all rows is spread over many range partitions instead of
    sitting in one window task.
    """
    numbered = number_rows(
        df, [*group_by, *order_by], "_gid", num_partitions=num_partitions
    )
    firsts = cut_lineage(numbered.groupBy(*group_by).agg(F.min("_gid").alias("_first")))
    joined = join_small(numbered, firsts, group_by, row_bytes=64)
    return joined.withColumn(id_col, F.col("_gid") - F.col("_first") + F.lit(start)).drop(
        "_gid", "_first"
    )
