"""Joins against small per-group tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in estimated bytes, that is shipped to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# What a row costs in the hash table besides its own data: a place in a half-empty index, the row's
# header, and the collected and packed copies that the driver holds while it builds the table.
HASH_ENTRY_BYTES = 128

# Parts into which each key's rows are dealt when the small side is too large to ship.
SALTS = 16


def join_skewed(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a table whose keys may be very uneven with one that has few rows per key.

    Rows of `big` are dealt over SALTS parts of their key by a hash of their content, and `small`
    is repeated for each part. A group-by on the key that follows then adds up partial results
    from all parts, so no task ever holds a whole hot key. For inner, left, left_semi and
    left_anti joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dealt = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(SALTS)))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
    return dealt.join(small.withColumn("_salt", parts), [*keys, "_salt"], how).drop("_salt")


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    *,
    rows: int | None = None,
    row_bytes: int = 64,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join `big` with a table that is usually small (one row per group, per partition, ...).

    `rows` is the known row count of `small`; when not given it is counted, so pass a
    materialized table. The small side is broadcast only when its hash table, row_bytes and
    HASH_ENTRY_BYTES for each row, fits `max_bytes`; otherwise both sides are shuffled, with hot keys split (`join_skewed`).
    """
    n = small.count() if rows is None else rows
    if n * (row_bytes + HASH_ENTRY_BYTES) <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return join_skewed(big, small, on, how)
