"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints are linked when
they differ in at most `max_bits` (0 to 2) bits. To find such pairs without comparing all of them,
a fingerprint is cut into three segments of 22, 21 and 21 bits. With at most two errors in three
segments, at least one segment is free of errors and the next one has at most two. That next
segment is read as a word of the perfect (23, 12) Golay code: the codewords within distance 4 of
it (one, or six) always include one that is also within distance 4 of any word two bits away. The
error-free segment and the codeword index together form a key of over 30 bits; fingerprints that
share a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.words import row_blocks
from tablelearn.session import delete_stage, write_stage

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (lowest bit, width)
GOLAY_POLYNOMIAL = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
PAIRWISE_BUCKET = 64  # larger buckets are linked through shared midpoints instead of pairs
_CHUNK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a text, repeats included; zero if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    n = len(words) - span + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        stop = min(n, at + _CHUNK)
        pairs = zip(starts[at:stop].tolist(), ends[at + span - 1 : stop + span - 1].tolist())
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in pairs), np.uint64, stop - at)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


@lru_cache(maxsize=1)
def _corrections() -> np.ndarray:
    """Error pattern of up to three bits for each of the 2048 syndromes of the Golay code."""
    one = 1 << np.arange(23, dtype=np.int64)
    none = np.zeros(1, np.int64)
    two = (one[:, None] | one[None, :]).ravel()
    three = (two[:, None] | one[None, :]).ravel()
    errors = np.unique(np.concatenate([none, two, three]))
    table = np.zeros(2048, np.int64)
    table[_syndrome(errors)] = errors
    return table


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words after division by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return rest


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, codeword index) for each Golay codeword within distance 4 of each 23-bit word."""
    flips = np.concatenate([[0], 1 << np.arange(23, dtype=np.int64)])
    around = words.astype(np.int64)[:, None] ^ flips[None, :]
    index = np.sort((around ^ _corrections()[_syndrome(around)]) >> 11, axis=1)
    new = np.ones(index.shape, bool)
    new[:, 1:] = index[:, 1:] != index[:, :-1]
    return np.nonzero(new)[0], index[new]


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: any two fingerprints within two bits share at least one key."""
    values = prints.astype(np.uint64)
    parts = [
        ((values >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)
        for low, width in SEGMENTS
    ]
    rows, keys = [], []
    for k, exact in enumerate(parts):
        row, code = nearby_codewords(parts[(k + 1) % 3])
        rows.append(row)
        keys.append((np.int64(k) << 40) | (exact[row] << 12) | code)
    return np.concatenate(rows), np.concatenate(keys)


def add_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint as a 64-bit integer) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_blocks(batch.column(1)):
                texts = batch.column(1).slice(a, b - a)
                marks = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(marks.view(np.int64))], ["id", "print"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, print bigint")


def _keyed(prints: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            row, key = fuzzy_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[row])], ["key", "print"])

    return prints.mapInArrow(run, "key bigint, print bigint")


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most `max_bits` bits.

    `prints` has one column of distinct 64-bit integers. Buckets of up to PAIRWISE_BUCKET
    fingerprints are compared pair by pair. In larger ones each fingerprint names the values at
    most one bit away; those that share such a midpoint are within two bits, and each is linked
    to the smallest of them, so the links grow with the bucket and not with its square. With
    max_bits = 1 a fingerprint is linked to those of the values around it that exist.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints are linked at 0, 1 or 2 differing bits")
    spark = prints.sparkSession
    buckets, path = write_stage(
        _keyed(prints).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    keyed = _keyed(prints).join(buckets, "key")
    small = keyed.where(F.col("n") <= PAIRWISE_BUCKET).groupBy("key").agg(F.collect_list("print").alias("all"))
    pairs = (
        small.select("all", F.explode("all").alias("a"))
        .select("a", F.explode(F.filter("all", lambda b: (b > F.col("a")) & (
            F.bit_count(F.col("a").bitwiseXOR(b)) <= max_bits))).alias("b"))
    )
    large = keyed.where(F.col("n") > PAIRWISE_BUCKET).select("print").distinct()
    one_bit = [F.lit(1 << k if k < 63 else -(1 << 63)).cast("long") for k in range(64)]
    flips = F.array(F.lit(0).cast("long"), *one_bit)
    around = large.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("midpoint")
    )
    if max_bits == 2:
        least = around.groupBy("midpoint").agg(F.min("print").alias("a"), F.max("print").alias("z"))
        least = least.where("a < z").select("midpoint", "a")
    else:
        least = large.select(F.col("print").alias("midpoint"), F.col("print").alias("a"))
    stars = around.join(least, "midpoint").where("print > a" if max_bits else "false")
    links, _ = write_stage(
        pairs.select("a", "b").union(stars.select("a", F.col("print").alias("b"))).distinct()
    )
    delete_stage(spark, path)
    return links


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """(id, fingerprint, component_id): near-duplicate group of every document.

    `fingerprint` has 16 lower-case hex digits; `component_id` is the smallest id that can be
    reached over links, the document's own id included. Null and blank texts have fingerprint
    zero and are linked like any other. Copies share a fingerprint, so they are grouped without
    being paired. Rows that repeat an id stay separate rows; other columns are not read.
    """
    spark = docs.sparkSession
    marked, _ = write_stage(add_fingerprints(docs, id_col, text_col, shingle_words))
    smallest, small_path = write_stage(marked.groupBy("print").agg(F.min("id").alias("first_id")))
    links = link_fingerprints(smallest.select("print"), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "print")
    placed = smallest.join(groups, "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    reach = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes, _ = write_stage(placed.join(reach, "component").select("print", "component_id"))
    delete_stage(spark, small_path)
    return marked.join(classes, "print").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )
