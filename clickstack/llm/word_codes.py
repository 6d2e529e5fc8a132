"""64-bit codes of words and of word windows, computed with numpy."""

from __future__ import annotations

import numpy as np

def as_bytes(codes):
    """The 8 bytes of every code, lowest first."""
    return codes.astype("<u8").view("u1").reshape(-1, 8)


def mix(a, b, seed: int = 0):
    """A code of the ordered pair (a, b) of code arrays."""
    h = (a ^ np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h = (h + b) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def window_codes(codes, length: int, seed: int = 0):
    """A code for each window of ``length`` consecutive codes, built from those of half the length; empty if there are fewer."""
    if length == 1:
        return codes
    count, half = max(0, len(codes) - length + 1), length // 2
    halves = window_codes(codes, half, seed)
    whole = mix(halves[:count], halves[half : half + count], seed)
    return mix(whole, codes[length - 1 : length - 1 + count], seed) if length % 2 else whole


#: An odd factor and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C13
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_CODES = mix(np.arange(256, dtype="u8"), np.arange(256, dtype="u8") + np.uint64(0x632BE59BD9B4E019))
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def coded_words(text: bytes):
    """Where each word of a UTF-8 text starts, and its 64-bit code, without a step per word.

    A word's code is a polynomial of its bytes' codes; the polynomials of all words
    are differences of one running sum.
    """
    data = np.frombuffer(text, "u1")
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum(BYTE_CODES[data] * np.cumprod(np.full(len(data), FACTOR, "u8")), out=sums[1:])
    scale = np.cumprod(np.full(len(data), INVERSE, "u8"))[starts]
    return starts, mix((sums[ends] - sums[starts]) * scale, (ends - starts).astype("u8"))
