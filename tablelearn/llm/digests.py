"""Text fingerprints that stay alike when a text is edited.

A digest counts hashed byte triplets in 128 buckets, and keeps for each bucket only the quarter of
the ranking it falls in, together with the text's length on a logarithmic scale. Digests are
compared by a bounded difference score, without the texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.trigrams import triplet_counts
from tablelearn.session import write_stage

BITS = 7
BUCKETS = 1 << BITS
FAR = 1.25 * BUCKETS  # mean bucket difference of unrelated texts; no difference counts beyond it


def digest(text: bytes | None) -> str:
    """66 hex digits: a length byte, then two bits for each bucket's quarter."""
    text = text or b""
    counts = triplet_counts(text, BITS)
    ranked = np.sort(counts)
    quarters = sum((counts > ranked[BUCKETS * k // 4 - 1]).astype(np.uint8) for k in (1, 2, 3))
    packed = quarters[0::4] << 6 | quarters[1::4] << 4 | quarters[2::4] << 2 | quarters[3::4]
    length = min(255, round(math.log1p(len(text)) * 12))
    return bytes([length]).hex() + packed.astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling to 0 with the difference of their buckets and lengths."""
    x, y = (np.frombuffer(bytes.fromhex(v), np.uint8) for v in (a, b))
    gap = sum(np.abs((x[1:] >> s & 3).astype(int) - (y[1:] >> s & 3).astype(int)).sum() for s in (0, 2, 4, 6))
    stretch = max(0, abs(int(x[0]) - int(y[0])) - 2)
    return max(0.0, 1.0 - min(FAR, float(gap) + stretch) / FAR)


def _compare(doc_id, text: str, following: str) -> dict:
    """The result row of a document and the text of the one after it."""
    cut = len(text) // 3
    edited = (text[: len(text) - cut] + following[:cut]).encode()
    own, new, other = digest(text.encode()), digest(edited), digest(following.encode())
    return {
        "id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited).hexdigest(),
        "fingerprint": own, "edited_fingerprint": new, "near_edited": likeness(own, new), "near_next": likeness(own, other),
    }


def edit_resilience(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each document's fingerprint compares with that of an edited copy and of another text.

    The edited copy replaces the last third of the characters by the beginning of the next document
    in descending order of id (after the last comes the first). Returns (id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next). Null texts count as empty; a single
    document is its own next.

    Documents are range-partitioned by id and streamed in order. Only the first and last document
    of each partition have their neighbour elsewhere: these are paired up in a second, small step.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    fields = ("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, out, first = None, [], True
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = text.as_py() or ""
                if held is not None:
                    out.append(_compare(held[0], held[1], value) | {"edge": first, "text": held[1] if first else None})
                    first = False
                held = (doc_id, value)
                if len(out) >= 256:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        if held is not None:
            out.append({"id": held[0], "edge": True, "text": held[1]})
            yield pa.RecordBatch.from_pylist(out, schema)

    id_arrow = docs.select(F.col(id_col).alias("id")).limit(0).toArrow().schema.field("id").type
    schema = pa.schema([("id", id_arrow), ("n_chars", pa.int64()), *[(n, pa.string()) for n in names[2:5]],
                        ("near_edited", pa.float64()), ("near_next", pa.float64()), ("edge", pa.bool_()), ("text", pa.string())])
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = [F.col("id").desc(), F.xxhash64("text")]
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    streamed, _ = write_stage(ranged.mapInArrow(run, f"id {kind}, {fields}, edge boolean, text string"))

    edges = streamed.where("edge").select("id", "fingerprint", "text")
    # At most two ids per partition: their order is a small table.
    ids = [(r.id, r.fingerprint is None) for r in edges.select("id", "fingerprint").orderBy(F.desc("id"), F.col("fingerprint").isNull()).collect()]
    pairs = [(i, ids[(k + 1) % len(ids)][0]) for k, (i, last) in enumerate(ids) if last]
    pair_rows = docs.sparkSession.createDataFrame(pairs, f"id {kind}, next_id {kind}")
    texts = edges.groupBy("id").agg(F.first("text").alias("text"))
    open_rows = pair_rows.join(texts, "id").join(texts.toDF("next_id", "following"), "next_id").select("id", "text", "following")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = pa.schema([f for f in schema if f.name not in ("edge", "text")])
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_compare(*row.values()) for row in batch.to_pylist()], short)

    closed = open_rows.mapInArrow(close, f"id {kind}, {fields}")
    return streamed.where("fingerprint IS NOT NULL").select(names).union(closed.select(names)).withColumnRenamed("id", id_col)
