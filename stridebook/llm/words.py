"""Tokenize a batch of texts into offsets in a single buffer, to avoid allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridebook.llm.batches import iter_values
from stridebook.llm.hashing import hash_slices


class TokenizedTexts:
    """Binary texts split on whitespace like `bytes.split`, with words indexed from 0 across the whole batch.

    Attributes:
        firsts: starting word index of each text, i.e. the number of words before it.
        owners: index of the text that contains each word.
    """

    def __init__(self, texts: pa.Array) -> None:
        buffer = np.frombuffer(
            bytearray(b" ").join([*iter_values(texts), b""]), np.uint8
        )
        keep_mask = (buffer != 0x20) & ((buffer < 0x09) | (buffer > 0x0D))
        word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        # Collapse whitespace to a single space after each word.
        buffer[word_ends], keep_mask[word_ends] = 0x20, True
        self._spaced = buffer[keep_mask]
        self._offsets = np.append(0, np.flatnonzero(self._spaced == 0x20) + 1)

        text_sizes = pc.binary_length(texts).to_numpy() + 1
        self.firsts = np.searchsorted(word_ends, np.cumsum(text_sizes) - text_sizes)
        self.owners = np.repeat(
            np.arange(len(texts)), np.diff(self.firsts, append=len(word_ends))
        )

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a 64-bit hash of each word n-gram in order, ignoring spacing. Includes n-grams that span texts."""
        return hash_slices(
            self._spaced, self._offsets[:-ngram_size], self._offsets[ngram_size:]
        )

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each range [start, end), joined by spaces. Ranges must be non-empty."""
        buffer = self._spaced.tobytes()
        byte_ranges = zip(
            self._offsets[starts].tolist(), (self._offsets[ends] - 1).tolist()
        )
        return pa.array([buffer[start:end] for start, end in byte_ranges], pa.binary())
