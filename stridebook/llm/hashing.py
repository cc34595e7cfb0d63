"""Word and n-gram hashing, and content-defined position sampling with minimisers."""

from collections.abc import Sequence

import numpy as np
import xxhash

# An odd multiplier (2^64 divided by the golden ratio) and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def digest(words: Sequence[bytes]) -> bytes:
    """Return a 128-bit hash of a word sequence, independent of the original whitespace."""
    return xxhash.xxh3_128_digest(b" ".join(words))


def hash_ngrams(words: Sequence[bytes], n: int) -> np.ndarray:
    """Return a 64-bit rolling hash of each word n-gram, in order. The cost is independent of `n`."""
    ngram_count = len(words) - n + 1
    if ngram_count < 1:
        return np.empty(0, np.uint64)
    word_hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8")
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(word_hashes * _powers(_BASE, len(words)), out=prefix_sums[1:])
    return (prefix_sums[n:] - prefix_sums[:ngram_count]) * _powers(
        _INVERSE, ngram_count
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit rolling hash of each byte slice `data[start:end]`. The cost is independent of slice length."""
    powers = _powers(_BASE, len(data))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, powers, out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[::-1][starts]
        * np.uint64(pow(_INVERSE, len(data), 2**64))
    )


def find_minimisers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing the upper 32 bits (leftmost on ties).

    Selection depends only on the window's content, so duplicate passages select the same relative position.
    """
    sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        span += step
    return (sort_keys & 0xFFFFFFFF).astype(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
