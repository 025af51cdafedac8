"""Hashed character n-grams of a text as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in pieces of this many characters, so memory does not grow with their length.
PIECE = 1 << 20


def pieces(text: str, overlap: int) -> Iterator[np.ndarray]:
    """Code points of consecutive pieces; each reaches ``overlap`` characters into the next one,
    so every n-gram of up to ``overlap + 1`` characters lies in one piece."""
    for at in range(0, len(text), PIECE):
        yield np.frombuffer(text[at : at + PIECE + overlap].encode("utf-32-le", "replace"), dtype="<u4")


def hashed(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Bucket, below ``2**bits``, of the n-gram that starts at each of the first PIECE places."""
    count = min(len(codes) - n + 1, PIECE)
    if count <= 0:
        return np.empty(0, dtype="u4")
    out = codes[:count] + np.uint32(n)
    for k in range(1, n):
        out = out * np.uint32(0x01000193) + codes[k : count + k]
    out ^= out >> np.uint32(15)
    return (out * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
