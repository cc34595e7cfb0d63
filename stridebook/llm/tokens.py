"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from stridebook.errors import ConfigurationError
from stridebook.llm.batches import (
    iter_values,
    to_record_batch,
    iter_weighted_slices,
    to_spark_type,
    iter_text_slices,
)
from stridebook.llm.documents import text_or_empty

# Token ids are stored as little-endian uint32, the format that trainers memory-map.
TOKEN_DTYPE = np.dtype("<u4")
_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})
_TEXT_BYTES_PER_BATCH = 16_000_000
_MAX_CACHE_BYTES = 36_000_000
_WORD_BYTES_PER_CALL = 1_000
_PIECES_PER_BATCH = 512


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, name)


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row's full text, append `end_id`, and split the result into pieces of at most `max_tokens` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `token_ids` (see
    `TOKEN_DTYPE`). `tokenizer_path` is a local `tokenizers` library file, which is broadcast to the executors. If the
    tokenizer discards whitespace and no token spans whitespace, `by_word` produces the same ids several times faster
    by caching each word's encoding.

    A null or empty text produces one piece containing only `end_id`. Invalid UTF-8 is replaced with U+FFFD. Document
    ids may be null or duplicated: every row is encoded, which preserves repeated documents in a data mix. Other columns
    are ignored. Empty input produces empty output.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    tokenize = partial(
        _tokenize_batches,
        shared=tokenizer_broadcast,
        end_id=end_id,
        max_tokens=max_tokens,
        by_word=by_word,
    )
    texts_df = docs_df.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(tokenize, to_spark_type(_PIECE_TYPE))


class TextEncoder:
    """Encodes texts without special tokens, padding or truncation."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return an iterator with one array of token ids per text."""
        return map(self._ids, iter_values(texts))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )


class CachedWordEncoder(TextEncoder):
    """Encodes texts by concatenating cached per-word token ids. The cache is cleared when it exceeds its size limit."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        # Words are encoded in batches. They never contain a newline, so a newline token is a safe delimiter.
        self._tokenizer.add_special_tokens(["\n"])
        self._word_end = self._tokenizer.token_to_id("\n")
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words_per_text = pc.ascii_split_whitespace(texts)
        words = words_per_text.flatten().dictionary_encode()
        token_ids = self._recalled(words.dictionary)
        for start, end in pairwise(words_per_text.offsets.to_pylist()):
            yield token_ids.take(words.indices[start:end]).values.to_numpy()

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(words, self._known["word"])
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        cache_misses = words.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(self._known) + np.arange(
                len(cache_misses)
            )
            self._known = pa.concat_batches(
                [
                    self._known,
                    pa.record_batch(
                        [cache_misses, self._ids_per_word(cache_misses)],
                        _WORD_CACHE_SCHEMA,
                    ),
                ]
            )
        return self._known["ids"].take(cache_indices)

    def _forget(self) -> None:
        self._known = pa.RecordBatch.from_pylist([], _WORD_CACHE_SCHEMA)

    def _ids_per_word(self, words: pa.Array) -> pa.ListArray:
        chunks = iter_weighted_slices(
            words, pc.binary_length(words).to_numpy(), _WORD_BYTES_PER_CALL
        )
        token_ids = np.concatenate(
            [
                self._ids("\n".join(chunk.to_numpy(zero_copy_only=False)) + "\n")
                for chunk in chunks
            ]
        )
        word_ends = np.flatnonzero(token_ids == self._word_end)
        return pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(token_ids, word_ends),
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    end_id: int,
    max_tokens: int,
    by_word: bool,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = (CachedWordEncoder if by_word else TextEncoder)(
            shared.value["definition"]
        )
    encoder = shared.value["encoder"]

    def iter_piece_rows(docs: pa.StructArray) -> Iterator[tuple]:
        for doc_id, text_token_ids in zip(
            iter_values(docs.field("doc_id")), encoder.encode(docs.field("text"))
        ):
            token_ids = np.append(text_token_ids, end_id).astype(TOKEN_DTYPE)
            for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
                piece_token_ids = token_ids[start : start + max_tokens]
                yield doc_id, piece_index, start, len(
                    piece_token_ids
                ), piece_token_ids.tobytes()

    for docs in iter_text_slices(batches, _TEXT_BYTES_PER_BATCH):
        piece_rows = iter_piece_rows(docs)
        while batch_rows := list(islice(piece_rows, _PIECES_PER_BATCH)):
            yield to_record_batch(batch_rows, _PIECE_TYPE)
    # Release unused memory, which Arrow's pool would otherwise hold while the worker is idle.
    pa.default_memory_pool().release_unused()
