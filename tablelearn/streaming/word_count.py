"""Running word counts over prose lines read as a stream.

Lines are deduplicated on (path, line_no) in the stream's state, so a line landing again, however
late, counts once. Each micro-batch adds its counts to a table of running totals. Restarting from
the checkpoint replays at most the unfinished batch, which the totals skip if they have it, so
nothing is counted twice and the final table does not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.text import kept_word_pieces
from tablelearn.operators.text import WORD_COUNT_MIN_LEN
from tablelearn.operators.totals import RunningTotals
from tablelearn.streaming.common import run_to_end, table_stream

PROSE_SCHEMA = "path string, line_no bigint, text string"


def _totals(spark: SparkSession, out_dir: str) -> RunningTotals:
    return RunningTotals(spark, f"{out_dir}/counts", "term string, n bigint", ["term"])


def start_word_count(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    *,
    table: str = "prose_lines",
    max_files: int | None = None,
    min_len: int = WORD_COUNT_MIN_LEN,
) -> None:
    """Process every line available in `source_dir` and return; call again to resume."""
    lines = table_stream(spark, source_dir, table, PROSE_SCHEMA, max_files)
    distinct = lines.dropDuplicates(["path", "line_no"])
    terms = distinct.select(F.explode(kept_word_pieces(F.col("text"), min_len)).alias("term"))

    totals = _totals(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        totals.commit(batch_id, counts)

    run_to_end(terms.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")


def running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(term, n): counts so far."""
    return _totals(spark, out_dir).read()
