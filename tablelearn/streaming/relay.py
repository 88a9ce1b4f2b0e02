"""The relay feed: parse training and test messages from a stream, drop resent copies, append
them to a table, and keep streaming k-means centres that classify the test messages.

Payloads are comma-separated base-10 integers (white space around fields ignored, 64-bit range):
`x1,x2,x3` on the training channel and `label,x1,x2,x3` on the test channel. Anything else is
quarantined with msg_id and reason. Resent copies share the message id and payload; the copy with
the earliest received_at is kept. The ingest keeps each id's earliest copy in streaming state. A
message is written by the micro-batch that first sees its id, and once more if an earlier copy
arrives later; readers take the earliest. Every micro-batch writes under its own batch folder, so a
restart from the checkpoint neither loses nor duplicates messages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.numbers import parse_int64
from tablelearn.functions.vectors import nearest
from tablelearn.operators import kmeans
from tablelearn.streaming.common import batch_folder, run_to_end, table_stream, write_batch

RELAY_SCHEMA = (
    "msg_id bigint, channel string, client_no int, sent_at timestamp, "
    "received_at timestamp, payload string"
)
FIELDS = {"training": 3, "test": 4}  # payload fields per channel

NULL_PAYLOAD = "null payload"
UNKNOWN_CHANNEL = "unknown channel"
FIELD_COUNT = "wrong number of fields"
BAD_FIELD = "field is not a 64-bit integer"

STREAM_K = 3  # centres of the streaming k-means
ASSIGNMENT_SCHEMA = (
    "msg_id bigint, label bigint, x1 bigint, x2 bigint, x3 bigint, cluster int, distance double, batch_id int, batch int"
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with label, x1, x2, x3 parsed and `reason` set for rejected ones."""
    fields = F.split(F.col("payload"), ",", -1)
    values = F.transform(fields, lambda f: parse_int64(f))
    expected = F.when(F.col("channel") == "training", F.lit(FIELDS["training"])).when(
        F.col("channel") == "test", F.lit(FIELDS["test"])
    )
    reason = (
        F.when(F.col("payload").isNull(), F.lit(NULL_PAYLOAD))
        .when(expected.isNull(), F.lit(UNKNOWN_CHANNEL))
        .when(F.size(fields) != expected, F.lit(FIELD_COUNT))
        .when(F.exists(values, lambda v: v.isNull()), F.lit(BAD_FIELD))
    )
    is_test = F.col("channel") == "test"

    def at(i_training: int, i_test: int) -> Column:
        return F.when(is_test, F.get(values, i_test)).otherwise(F.get(values, i_training))

    return messages.select(
        "msg_id",
        "channel",
        "client_no",
        F.when(is_test, F.get(values, 0)).alias("label"),
        at(0, 1).alias("x1"),
        at(1, 2).alias("x2"),
        at(2, 3).alias("x3"),
        "sent_at",
        "received_at",
        "payload",
        reason.alias("reason"),
    )


MESSAGE_COLS = ["msg_id", "channel", "label", "x1", "x2", "x3", "sent_at", "received_at"]
COPY_ORDER = ["received_at", "sent_at", "channel", "payload"]  # of a message's copies, the first counts


def _earliest_copies(parsed: DataFrame) -> DataFrame:
    """Streaming state per message id: its earliest copy, and the times of the micro-batches that
    first saw the id, last saw it, and brought the earliest copy.

    current_timestamp() is the micro-batch's timestamp, fixed per batch in the offset log.
    """
    earliest = F.struct(*COPY_ORDER, "_batch_ts")
    stamped = parsed.where(F.col("reason").isNull()).withColumn("_batch_ts", F.current_timestamp())
    return stamped.groupBy("msg_id").agg(
        F.min_by(F.struct(*MESSAGE_COLS, "payload"), earliest).alias("m"),
        F.min_by("_batch_ts", earliest).alias("kept_from"),
        F.min("_batch_ts").alias("first_seen"),
        F.max("_batch_ts").alias("last_seen"),
    )


def new_messages(batch: DataFrame) -> DataFrame:
    """The messages whose id first arrived in this micro-batch.

    In update mode the state hands over just the ids that the batch touched, so last_seen is the
    batch's own time. A replayed batch keeps its time and selects the same rows again.
    """
    return batch.where("first_seen = last_seen").select("m.*")


def _append_messages(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write the ids whose earliest copy came with this micro-batch: new ones, and ones whose
    copy so far turned out to be a later one."""
    write_batch(batch.where("kept_from = last_seen").select("m.*"), f"{out_dir}/messages", batch_id)


def start_ingest(
    spark: SparkSession, source_dir: str, out_dir: str, *, table: str = "relay_messages", max_files: int | None = None
) -> None:
    """Ingest every message available in `source_dir` and return; call again to resume.

    Two streaming queries read the feed: one quarantines rejected messages, the other keeps, in
    its state, each message id's earliest copy and appends it when it arrives. Lookups
    touch only the ids of the current batch, however long the feed has run.
    """
    schema = RELAY_SCHEMA
    parsed = parse_messages(table_stream(spark, source_dir, table, schema, max_files))
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "msg_id", "channel", "payload", "received_at", "reason"
    )
    run_to_end(
        rejected.writeStream.foreachBatch(lambda df, i: write_batch(df, f"{out_dir}/rejects", i)),
        f"{out_dir}/_checkpoint_rejects",
    )
    run_to_end(
        _earliest_copies(parsed).writeStream.outputMode("update").foreachBatch(lambda df, i: _append_messages(df, i, out_dir)),
        f"{out_dir}/_checkpoint",
    )


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The message table (msg_id, channel, label, x1, x2, x3, sent_at, received_at): of each id
    the copy received first."""
    copies = spark.read.parquet(f"{out_dir}/messages").groupBy("msg_id").agg(
        F.min_by(F.struct(*MESSAGE_COLS), F.struct(*COPY_ORDER)).alias("m")
    )
    return copies.select("m.*")


def _latest_centers(spark: SparkSession, centers_dir: str, batch_id: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(centers_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    ids = [
        int(s.getPath().getName().split("=", 1)[1])
        for s in fs.listStatus(root)
        if s.getPath().getName().startswith("batch=")
    ]
    ids = [i for i in ids if i < batch_id]
    if not ids:
        return None
    return spark.read.parquet(batch_folder(centers_dir, max(ids)))


def kmeans_batch(batch: DataFrame, batch_id: int, out_dir: str, k: int = STREAM_K, seed: int = 42) -> None:
    """Update the centres with one micro-batch of new training points, then classify its new
    test messages by the updated centres. `batch` is the state of `_earliest_copies`. Test messages
    that come before any training point wait for the first centres.

    The update is the running mean (streaming k-means without forgetting): each centre moves to
    the weighted mean of its previous position (weight = points absorbed so far) and the batch's
    points nearest to it. The first batch with training points starts the centres with k-means.
    """
    spark = batch.sparkSession
    fresh = new_messages(batch)
    fresh = fresh.withColumn("features", F.array(*[F.col(c).cast("double") for c in ("x1", "x2", "x3")]))
    fresh = fresh.withColumn("_g", F.lit(0)).persist()
    try:
        train = fresh.where(F.col("channel") == "training")
        fresh_tests = fresh.where(F.col("channel") == "test")
        old = _latest_centers(spark, f"{out_dir}/centers", batch_id)
        if old is None:
            waiting = f"{out_dir}/waiting"
            write_batch(fresh.where(F.col("channel") == "test"), waiting, batch_id)
            if train.limit(1).count() == 0:
                return
            fresh_tests = spark.read.parquet(waiting).where(F.col("batch") <= batch_id).drop("batch")
            start = kmeans.fit(train, ["_g"], "msg_id", k, seed=seed)
            old = start.select("cluster", "center", F.lit(0).cast("long").alias("weight"))
        per_group = old.groupBy().agg(F.collect_list(F.struct("cluster", "center")).alias("centers"))
        # One row of at most k centres, so broadcasting it is bounded by k.
        assigned = train.join(F.broadcast(per_group.withColumn("_g", F.lit(0))), "_g")
        assigned = assigned.select(
            nearest(F.col("features"), F.col("centers"))["cluster"].alias("cluster"),
            F.posexplode("features").alias("dim", "x"),
        )
        sums = assigned.groupBy("cluster", "dim").agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("m"))
        moved = old.select("cluster", "weight", F.posexplode("center").alias("dim", "c")).join(
            sums, ["cluster", "dim"], "left"
        )
        moved = moved.select(
            "cluster",
            "dim",
            (F.col("weight") + F.coalesce("m", F.lit(0))).alias("weight"),
            F.when(
                F.col("m").isNull(), F.col("c")
            ).otherwise((F.col("c") * F.col("weight") + F.col("s")) / (F.col("weight") + F.col("m"))).alias("c"),
        )
        new = moved.groupBy("cluster").agg(
            F.max("weight").alias("weight"),
            F.array_sort(F.collect_list(F.struct("dim", "c"))).alias("_c"),
        ).select("cluster", F.col("_c.c").alias("center"), "weight")
        write_batch(new, f"{out_dir}/centers", batch_id)
        current = spark.read.parquet(batch_folder(f"{out_dir}/centers", batch_id))
        per_group = current.groupBy().agg(F.collect_list(F.struct("cluster", "center")).alias("centers"))
        test = fresh_tests.join(
            F.broadcast(per_group.withColumn("_g", F.lit(0))), "_g"
        )
        near = nearest(F.col("features"), F.col("centers"))
        out = test.select(
            "msg_id", "label", "x1", "x2", "x3", near["cluster"].alias("cluster"),
            F.sqrt(near["d"]).alias("distance"), F.lit(int(batch_id)).alias("batch_id"),
        )
        write_batch(out, f"{out_dir}/assignments", batch_id)
    finally:
        fresh.unpersist()


def start_stream_kmeans(
    spark: SparkSession, source_dir: str, out_dir: str, *, table: str = "relay_messages", max_files: int | None = None
) -> None:
    """Run the streaming k-means over every message available now; call again to resume."""
    stream = table_stream(spark, source_dir, table, RELAY_SCHEMA, max_files)
    first = _earliest_copies(parse_messages(stream))
    run_to_end(
        first.writeStream.outputMode("update").foreachBatch(lambda df, i: kmeans_batch(df, i, out_dir)),
        f"{out_dir}/_checkpoint",
    )


def assignments(spark: SparkSession, out_dir: str) -> DataFrame:
    """(msg_id, label, x1, x2, x3, cluster, distance, batch_id) for every test message. There are none as
    long as no training message has come."""
    try:
        return spark.read.parquet(f"{out_dir}/assignments")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ASSIGNMENT_SCHEMA)
