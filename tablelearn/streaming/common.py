"""Helpers shared by the streaming jobs: table streams and idempotent per-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(
    spark: SparkSession, folder: str, table: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the table `<table>.parquet` of a folder, be it a file, several files
    `<table>*.parquet` or a folder of part files; `schema` is a DDL string.

    New files landing in the folder are picked up by later batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def batch_folder(table_dir: str, batch_id: int) -> str:
    """The folder of one micro-batch's output. Rewriting it on a replay keeps output exact."""
    return f"{table_dir.rstrip('/')}/batch={int(batch_id)}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write (or, when a batch is replayed after a failure, rewrite) one batch's rows."""
    df.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over everything available now and wait for it; resumes from `checkpoint`."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
