"""Mixing sources to target weights that change over training.

Each source has a weight that runs linearly from a start to an end value while training proceeds.
The integral of the weights fixes how many words each source contributes in all, up to a number of
passes over it. A source's documents are laid end to end in a random but fixed order; inverting the
source's cumulative demand tells at which point of training each document's words are due. Sorting
by that position gives the training order, without one task ever holding a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.operators.joins import join_small
from tablelearn.session import write_stage

WORD = r"[^\x20\x09-\x0D]+"
_STRIPE_BITS = 10  # a source is summed in 1024 stripes of its order


def source_key(source: Column) -> Column:
    """A text that sorts sources by code point, with null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def source_targets(sizes: DataFrame, *, share: float, max_passes: float) -> DataFrame:
    """(key, source_size, target) from (key, source_size, start_weight, end_weight).

    The sources share `share` times all words in proportion to their mean weight. A source can't
    give more than `max_passes` times its size; the excess goes to the others by weight, until
    none is above. There is one row per source, so the running sums are over a small table.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    limits = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_passes)
    fullness = F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(F.lit(float("inf")))
    everyone = Window.orderBy("fullness", "key")
    upto = everyone.rowsBetween(Window.unboundedPreceding, -1)
    onward = everyone.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = everyone.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        limits.withColumn("fullness", fullness)
        .withColumn("left", F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(upto), F.lit(0.0)))
        .withColumn("level", F.try_divide(F.col("left"), F.sum("weight").over(onward)))
        # The first source below its limit sets the level for itself and all after it.
        .withColumn("open", F.col("level") < F.col("fullness"))
        .withColumn("shared", F.min_by(F.col("level"), F.when(F.col("open"), F.struct("fullness", "key"))).over(whole))
    )
    target = F.when(F.col("weight") > 0, F.least(F.col("most"), F.coalesce("shared", F.lit(float("inf"))) * F.col("weight")))
    return ranked.select("key", "source_size", "start_weight", "end_weight", F.coalesce(target, F.lit(0.0)).alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    *,
    share: float = 1.5,
    max_passes: int = 2,
) -> DataFrame:
    """(id, size, source_size, target, taken, passes): what the mix takes of every document.

    `weights` has key (see `source_key`), start_weight and end_weight, both zero or more; a source
    without a row gets none. size is the number of words, 0 for null texts; taken counts the words
    used, repeats included. `passes` lists (position, words) for each time the document is used:
    position, from 0 to 1, is when in training it is due, and words how many of its first words
    are taken. Only the document at which a source reaches its target is cut. Reruns agree; ids
    should be unique.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized, _ = write_stage(docs.select(
        F.col(id_col).alias("id"), source_key(F.col(source_col)).alias("key"), size.alias("size"),
        F.xxhash64(F.col(id_col), F.lit("order")).alias("draw")))
    stripe = F.shiftrightunsigned("draw", 64 - _STRIPE_BITS)
    stripes, _ = write_stage(sized.groupBy("key", stripe.alias("stripe")).agg(F.sum("size").alias("size")))
    earlier = Window.partitionBy("key").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stripes.select("key", "stripe", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    sizes = stripes.groupBy("key").agg(F.sum("size").alias("source_size"))
    zero = F.lit(0.0)
    weighted = sizes.join(weights.select("key", "start_weight", "end_weight"), "key", "left").fillna(0.0, ["start_weight", "end_weight"])
    targets = source_targets(weighted, share=share, max_passes=max_passes)
    known, _ = write_stage(offsets.join(targets, "key"))

    inside = Window.partitionBy("key", "stripe").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    laid = join_small(sized.withColumn("stripe", stripe), known, ["key", "stripe"], row_bytes=96).withColumn(
        "begin", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))

    def use(k: Column) -> Column:
        begin = k * F.col("source_size") + F.col("begin")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - begin))
        done = F.least(F.lit(1.0), F.coalesce(F.try_divide(begin, F.col("target")), zero))
        first, last = F.col("start_weight"), F.col("end_weight")
        # Solves: words due by position t, the integral of the weight up to t, equal those done.
        root = F.sqrt(first * first + (last * last - first * first) * done)
        position = F.coalesce(F.try_divide((first + last) * done, first + root), zero)
        return F.struct(position.alias("position"), words.cast("long").alias("words"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), use), lambda p: p["words"] > 0)
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    planned = laid.withColumn("passes", passes).withColumn("taken", taken)
    return planned.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "passes")


def training_order(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """`docs` in training order, once for each pass, with position and words_taken.

    Rows are range-partitioned and sorted by position, so written files follow the curriculum.
    """
    due = plan.select(id_col, F.explode("passes").alias("_pass"))
    placed = docs.join(due, id_col).select(
        *[docs[c] for c in docs.columns if c not in ("position", "words_taken")],
        F.col("_pass.position").alias("position"), F.col("_pass.words").alias("words_taken"))
    return placed.repartitionByRange("position", id_col).sortWithinPartitions("position", id_col)
