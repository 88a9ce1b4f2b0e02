"""Hashed byte triplets of texts, the features of the fingerprints and text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_CHUNK = 1 << 18


def triplet_bins(text: bytes, bits: int) -> Iterator[np.ndarray]:
    """The bin (0 to 2**bits - 1) of every run of three bytes, in chunks that bound memory."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - 2, _CHUNK):
        piece = data[at : at + _CHUNK + 2].astype(np.uint32)
        value = (piece[:-2] << np.uint32(16)) | (piece[1:-1] << np.uint32(8)) | piece[2:]
        yield (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def triplet_counts(text: bytes | None, bits: int) -> np.ndarray:
    """How often each of the 2**bits bins occurs in the text."""
    counts = np.zeros(1 << bits, np.int64)
    for bins in triplet_bins(text or b"", bits):
        counts += np.bincount(bins, minlength=1 << bits)
    return counts
