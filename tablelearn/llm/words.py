"""Vectorized word hashing for tasks that see every word of a corpus.

A word is a run of bytes other than ASCII white space (space, tab, LF, VT, FF, CR). Work goes
block by block, so a task's memory follows BLOCK_BYTES and its longest single text, not the size
of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        step = np.full(max(n, _SLICE), base, np.uint64)
        step[0] = 1
        have = np.multiply.accumulate(step)
        if n <= _SLICE:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a binary column with about `max_bytes` of data each."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def hash_words(
    texts: list[bytes | None], separators: np.ndarray = SPACE, stem: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, bounds, starts, ends) of the words of all texts, A-Z read as a-z.

    `separators` flags the byte values between words: SPACE or PUNCTUATION. With `stem`, the hash
    of each word is followed by that of its first `stem` bytes (by 0 if the word is no longer), and
    bounds count both.

    Words bounds[i]:bounds[i+1] are those of text i; starts and ends are byte offsets within the
    texts joined by line feeds. A null text has no words.
    """
    data = np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)
    lengths = np.array([len(t or b"") + 1 for t in texts], np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    space = separators[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(data) and not space[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[0::2], edge[1::2]
    hashes = np.zeros((len(starts), 2 if stem else 1), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, begin + _SLICE, "right")))
        piece = _LOWER[data[begin : ends[stop - 1]]].astype(np.uint64) + np.uint64(1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _power(_BASE, len(piece)), out=total[1:])
        s, e = starts[at:stop] - begin, ends[at:stop] - begin
        back = _power(_INVERSE, len(piece) + 1)[s]
        hashes[at:stop, 0] = mix((total[e] - total[s]) * back)
        if stem:
            long = e - s > stem
            hashes[at:stop, 1][long] = mix((total[s[long] + stem] - total[s[long]]) * back[long] + np.uint64(1))
        at = stop
    bounds = np.searchsorted(starts, offsets) * hashes.shape[1]
    return hashes.ravel(), bounds, starts, ends


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each position on; the last size-1 positions are left out."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)
