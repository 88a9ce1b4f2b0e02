"""Streaming jobs: equal to the batch answer, and unchanged by batch boundaries or restarts."""

import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from tablelearn.plans import prose, streams
from tablelearn.plans.reference_sql import reference_sql
from tablelearn.streaming import relay, traffic, word_count

from .conftest import duckdb_raw_rows, sf_dir


def _split_table(spark, src, table, dest, parts, order_col):
    """Write a table as several files, in order, so a stream sees several batches."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    os.makedirs(dest, exist_ok=True)
    rows = df.orderBy(order_col).collect()
    step = max(1, len(rows) // parts + 1)
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            tmp = f"{dest}/_tmp_{i}"
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(tmp)
            (name,) = [n for n in os.listdir(tmp) if n.endswith(".parquet")]
            shutil.copy(f"{tmp}/{name}", f"{dest}/{table}-{i:03d}.parquet")


def test_word_count_stream_equals_batch(spark, tmp_path):
    d = sf_dir("odd")
    got = streams.prose_stream_word_count(spark, d)
    expected = prose.word_counts(spark, d, 4)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_word_count_stream_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    _split_table(spark, sf_dir("odd"), "prose_lines", src, 4, "line_no")
    # First run sees only two of four files; the second resumes from the checkpoint.
    first = sorted(os.listdir(src))
    hidden = str(tmp_path / "hidden")
    os.makedirs(hidden)
    for name in first[2:]:
        shutil.move(f"{src}/{name}", f"{hidden}/{name}")
    word_count.start_word_count(spark, src, out, max_files=1)
    for name in first[2:]:
        shutil.move(f"{hidden}/{name}", f"{src}/{name}")
    word_count.start_word_count(spark, src, out, max_files=1)
    got = word_count.running_counts(spark, out)
    expected = prose.word_counts(spark, sf_dir("odd"), 4)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_relay_ingest_matches_sql(spark):
    d = sf_dir("odd")
    got = streams.relay_feed_ingest(spark, d)
    cols, expected = duckdb_raw_rows(reference_sql("relay_feed_ingest"), d, ["relay_messages"])
    assert got.columns == cols
    got = got.withColumn("sent_at", F.col("sent_at").cast("string")).withColumn(
        "received_at", F.col("received_at").cast("string"))
    exp = [tuple(str(v)[:26] if i in (6, 7) else v for i, v in enumerate(r)) for r in expected]
    stamp = lambda v: str(v)[:19]
    seen = lambda rows: sorted((*r[:6], stamp(r[6]), stamp(r[7])) for r in rows)
    assert seen(map(tuple, got.collect())) == seen(exp)


def test_relay_ingest_restart_no_loss_no_duplicates(spark, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    _split_table(spark, sf_dir("odd"), "relay_messages", src, 5, "received_at")
    # The first run sees three of five files; the second resumes and sees the rest, so resent
    # copies of a message fall on both sides of the restart.
    names = sorted(n for n in os.listdir(src) if n.endswith(".parquet"))
    hidden = str(tmp_path / "hidden")
    os.makedirs(hidden)
    for name in names[3:]:
        shutil.move(f"{src}/{name}", f"{hidden}/{name}")
    relay.start_ingest(spark, src, out, max_files=2)
    for name in names[3:]:
        shutil.move(f"{hidden}/{name}", f"{src}/{name}")
    relay.start_ingest(spark, src, out, max_files=2)
    got = relay.ingested(spark, out)
    assert got.count() == got.select("msg_id").distinct().count()
    whole = streams.relay_feed_ingest(spark, sf_dir("odd"))
    assert sorted(map(tuple, got.select("msg_id", "channel", "label", "x1", "x2", "x3").collect())) == \
        sorted(map(tuple, whole.select("msg_id", "channel", "label", "x1", "x2", "x3").collect()))


def test_relay_stream_kmeans_assigns_every_test_message(spark, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    _split_table(spark, sf_dir("odd"), "relay_messages", src, 3, "received_at")
    relay.start_stream_kmeans(spark, src, out, max_files=1)
    got = relay.assignments(spark, out)
    tests = streams.relay_feed_ingest(spark, sf_dir("odd")).where("channel = 'test'")
    assert sorted(r.msg_id for r in got.collect()) == sorted(r.msg_id for r in tests.collect())
    assert set(r.cluster for r in got.collect()) <= {0, 1, 2}


def _land(spark, folder, name, rows):
    """Write made-up relay messages (id, channel, minute received, payload) as one file."""
    at = lambda minute: datetime(2026, 3, 1, 10, minute)
    data = [(i, channel, 0, at(0), at(minute), payload) for i, channel, minute, payload in rows]
    spark.createDataFrame(data, relay.RELAY_SCHEMA).coalesce(1).write.parquet(f"{folder}/relay_messages-{name}.parquet")


def test_relay_copies_across_batches(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _land(spark, src, "a", [(1, "training", 5, "1,2,3"), (2, "training", 9, "4,5,6")])
    relay.start_ingest(spark, src, out)
    _land(spark, src, "b", [(1, "training", 7, "1,2,3")])  # a resent copy alone
    relay.start_ingest(spark, src, out)
    _land(spark, src, "c", [(2, "training", 1, "4,5,6")])  # an earlier copy that comes late
    relay.start_ingest(spark, src, out)
    got = {r.msg_id: r.received_at.minute for r in relay.ingested(spark, out).collect()}
    assert got == {1: 5, 2: 1}
    assert relay.ingested(spark, out).count() == 2


def test_ties_between_copies_do_not_depend_on_row_order(spark, tmp_path):
    # Made-up copies of two messages, received and sent at the same time.
    rows = [(1, "test", 5, "1,5,5,5"), (1, "test", 5, "0,9,9,9"), (1, "training", 5, "0,0,0"),
            (2, "training", 5, "7,7,7"), (2, "test", 5, "1,2,3,4")]
    found = []
    for i, batches in enumerate(([rows], [rows[::-1]], [[r] for r in rows], [[r] for r in rows[::-1]])):
        for k, batch in enumerate(batches):
            _land(spark, str(tmp_path / f"in{i}"), str(k), batch)
        relay.start_ingest(spark, str(tmp_path / f"in{i}"), str(tmp_path / f"out{i}"), max_files=1)
        found.append(sorted((r.msg_id, r.channel, r.label, r.x1) for r in relay.ingested(spark, str(tmp_path / f"out{i}")).collect()))
    assert found == [[(1, "test", 0, 9), (2, "test", 1, 2)]] * 4


def test_feed_without_training_messages_gives_no_assignments(spark, tmp_path):
    _land(spark, str(tmp_path / "in"), "a", [(1, "test", 5, "1,5,5,5")])
    none = streams.relay_stream_kmeans(spark, str(tmp_path / "in"))
    assert none.count() == 0
    _land(spark, str(tmp_path / "in"), "b", [(2, "training", 6, "5,5,5")])
    one = streams.relay_stream_kmeans(spark, str(tmp_path / "in"))
    assert one.dtypes == none.dtypes and one.count() == 1


def test_early_test_messages_wait_for_centres(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _land(spark, src, "a", [(7, "test", 1, "1,0,0,1")])
    relay.start_stream_kmeans(spark, src, out)
    _land(spark, src, "b", [(i, "training", 2, f"{i},0,0") for i in (1, 50, 100)])
    relay.start_stream_kmeans(spark, src, out)
    rows = relay.assignments(spark, out).collect()
    assert [(r.msg_id, round(r.distance, 6)) for r in rows] == [(7, round(2**0.5, 6))]


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    spark.read.parquet(f"{sf_dir('odd')}/prose_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/prose_lines.parquet")
    whole = streams.prose_stream_word_count(spark, sf_dir("odd"))
    parts = streams.prose_stream_word_count(spark, str(tmp_path))
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))


def test_relay_traffic_matches_sql_after_a_restart(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _split_table(spark, sf_dir("odd"), "relay_messages", src, 4, "payload")
    late = sorted(os.listdir(src))[2:]
    os.makedirs(tmp_path / "late")
    for name in late:
        shutil.move(f"{src}/{name}", tmp_path / "late" / name)
    traffic.start_traffic(spark, src, out, max_files=1)
    for name in late:
        shutil.move(tmp_path / "late" / name, f"{src}/{name}")
    traffic.start_traffic(spark, src, out, max_files=1)
    got = traffic.traffic(spark, out)
    cols, expected = duckdb_raw_rows(reference_sql("relay_traffic_report"), sf_dir("odd"), ["relay_messages"])
    assert got.columns == cols
    plain = lambda rows: sorted((str(r[0])[:19], *r[1:6], round(r[6], 6), round(r[7], 6)) for r in rows)
    assert plain(got.collect()) == plain(expected)
