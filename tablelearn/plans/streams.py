"""Streaming jobs run over a folder of tables until everything available is processed.

Each call writes to a fresh folder under the session's checkpoint folder and returns the
resulting table. To keep a job running on new data, call the `start_*` functions of
`tablelearn.streaming` with your own output folder; calling them again resumes from the
checkpoint kept there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.session import new_work_dir
from tablelearn.streaming import relay, traffic, word_count


def prose_stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, n): running word counts of the prose lines read as a stream, at the end."""
    out = new_work_dir(spark, "prose-word-count-stream")
    word_count.start_word_count(spark, data_dir, out)
    return word_count.running_counts(spark, out)


def relay_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, channel, label, x1, x2, x3, sent_at, received_at): parsed relay messages, one
    per message id, appended by a streaming job."""
    out = new_work_dir(spark, "relay-ingest")
    relay.start_ingest(spark, data_dir, out)
    return relay.ingested(spark, out)


def relay_stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test messages of the relay feed with their nearest streaming k-means centre."""
    out = new_work_dir(spark, "relay-kmeans")
    relay.start_stream_kmeans(spark, data_dir, out)
    return relay.assignments(spark, out)


def relay_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, messages, rejects and delays of the relay feed by hour, channel and client."""
    out = new_work_dir(spark, "relay-traffic")
    traffic.start_traffic(spark, data_dir, out)
    return traffic.traffic(spark, out)
