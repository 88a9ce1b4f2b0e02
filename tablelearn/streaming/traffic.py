"""Traffic of the relay feed by hour, channel and client, kept up to date as messages arrive.

Two streaming queries read the feed. One adds every micro-batch's rows, rejects and delays to a
table of running figures. The other counts message ids: its streaming state lets each id of an
hour, channel and client pass once, however late a copy arrives. Both tables skip replayed
batches, so a restart neither loses nor double counts, and reading them doesn't depend on how many
batches came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.totals import RunningTotals
from tablelearn.streaming.common import run_to_end, table_stream
from tablelearn.streaming.relay import RELAY_SCHEMA, parse_messages

KEYS = ["hour_start", "channel", "client_no"]
_KEY_SCHEMA = "hour_start timestamp, channel string, client_no int"
_HOUR = 3_600_000_000  # microseconds


def _row_totals(spark: SparkSession, out_dir: str) -> RunningTotals:
    # Delays are whole microseconds; their sum may outgrow 64 bits.
    schema = f"{_KEY_SCHEMA}, n_rows bigint, n_rejected bigint, delay_us decimal(38,0), max_delay_us bigint"
    return RunningTotals(spark, f"{out_dir}/rows", schema, KEYS, largest=("max_delay_us",))


def _message_totals(spark: SparkSession, out_dir: str) -> RunningTotals:
    return RunningTotals(spark, f"{out_dir}/messages", f"{_KEY_SCHEMA}, n_messages bigint", KEYS)


def start_traffic(
    spark: SparkSession, source_dir: str, out_dir: str, *, table: str = "relay_messages", max_files: int | None = None
) -> None:
    """Count every message available in `source_dir` and return; call again to resume."""
    sent, received = F.unix_micros("sent_at"), F.unix_micros("received_at")
    rows = parse_messages(table_stream(spark, source_dir, table, RELAY_SCHEMA, max_files)).select(
        F.timestamp_micros(sent - F.pmod(sent, F.lit(_HOUR))).alias("hour_start"), "channel", "client_no",
        "msg_id", F.col("reason").isNotNull().cast("long").alias("rejected"), (received - sent).alias("delay"))
    row_totals, message_totals = _row_totals(spark, out_dir), _message_totals(spark, out_dir)

    def add_rows(batch: DataFrame, batch_id: int) -> None:
        row_totals.commit(batch_id, batch.groupBy(*KEYS).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("rejected").alias("n_rejected"),
            F.sum(F.col("delay").cast("decimal(20,0)")).cast("decimal(38,0)").alias("delay_us"),
            F.max("delay").alias("max_delay_us")))

    def add_messages(batch: DataFrame, batch_id: int) -> None:
        message_totals.commit(batch_id, batch.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_messages")))

    run_to_end(rows.writeStream.foreachBatch(add_rows), f"{out_dir}/_checkpoint_rows")
    messages = rows.select(*KEYS, "msg_id").dropDuplicates([*KEYS, "msg_id"])
    run_to_end(messages.writeStream.foreachBatch(add_messages), f"{out_dir}/_checkpoint_messages")


def traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """(hour_start, channel, client_no, n_rows, n_messages, n_rejected, mean_delay_s, max_delay_s):
    figures so far."""
    both = _row_totals(spark, out_dir).read().join(_message_totals(spark, out_dir).read(), KEYS)
    return both.select(
        *KEYS, "n_rows", "n_messages", "n_rejected",
        (F.col("delay_us").cast("double") / F.col("n_rows") / 1e6).alias("mean_delay_s"),
        (F.col("max_delay_us") / 1e6).alias("max_delay_s"))
