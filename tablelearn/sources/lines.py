"""Line-oriented sources: one row per file line, or one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators.joins import join_small
from tablelearn.operators.text import distinct_lines
from tablelearn.session import cut_lineage

# Lines of one file are first joined in blocks of this many consecutive line numbers, in
# parallel; only the block strings of a file are then put together. A file holding a large share
# of the corpus is thus not sorted line by line in one task.
LINES_PER_BLOCK = 4096


def scan_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, text): one row per distinct (path, line_no), text unchanged.

    Blank lines, white space, tabs and carriage returns are kept; a null text stays null.
    Repeated landings of the same line are copies and collapse to one row.
    """
    return distinct_lines(lines.select("path", "line_no", "text"))


def scan_files(lines: DataFrame) -> DataFrame:
    """(path, n_lines, body): one row per file, its distinct lines joined by line feeds in
    ascending line_no, with no final line feed. A null line counts as an empty line."""
    distinct = scan_lines(lines).withColumn("text", F.coalesce("text", F.lit("")))
    block = F.floor(F.col("line_no") / F.lit(LINES_PER_BLOCK))
    blocks = distinct.groupBy("path", block.alias("block")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
    )
    blocks = blocks.select(
        "path", "block", "n", F.array_join(F.col("parts.text"), "\n").alias("body")
    )
    files = blocks.groupBy("path").agg(
        F.sum("n").alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("block", "body"))).alias("parts"),
    )
    return files.select(
        "path", "n_lines", F.array_join(F.col("parts.body"), "\n").alias("body")
    )


def read_text_files(spark: SparkSession, glob: str) -> DataFrame:
    """(path, line_no, text) from text files on disk matching `glob`, numbered from 1 in each file.

    A line ends at a line feed, a carriage return, or both together; the last one needs no end.
    Blank lines are kept and a file without a byte gives no rows. Large files are read in splits by
    many tasks: each line is numbered within its split, and the lines of the splits before it are
    added. The lines are written once to the checkpoint folder, so their numbers can't change if
    the files are split differently when a task runs again. Spark puts few small files in a split, so one
    task takes many splits; otherwise starting tasks and writing their files would cost as much as reading.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = cut_lineage(spark.read.text(glob).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),  # rises along the lines of a split
        F.col("value").alias("text"),
    ).coalesce(tasks))
    splits = lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    offsets = cut_lineage(splits.select("path", "split", offset.alias("offset")))
    return join_small(lines, offsets, ["path", "split"], row_bytes=256).select(
        "path", (F.col("place") + F.col("offset")).alias("line_no"), "text")
