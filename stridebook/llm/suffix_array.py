"""Remove repeated passages using a sparse, word-level suffix array.

The result matches a full suffix array (Lee et al., "Deduplicating Training Data Makes Language Models Better",
ACL 2022), using about one suffix in eighteen (Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers").

1. Each sliding window of `min_words` words selects its minimiser (the `anchor_words`-gram with the smallest hash) as
   its *anchor*. Identical windows select the same anchor, so only suffixes at anchors that occur more than once are
   needed.
2. Those suffixes are shuffled into buckets by anchor, each with the words of the windows that selected it.
3. Each task sorts its suffixes and compares neighbours word by word to extend matches to the right. It does the same
   with the words before the anchor, in reverse order, to extend them to the left. Suffixes that match far enough in
   both directions contain the same window. Longer passages are detected as the union of their windows.

Skewed buckets of frequent anchors are split into shards. Each shard finds its local duplicates and emits one digest
per distinct window, which is used to find duplicates across shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    pmod,
    struct,
    xxhash64,
)

from stridebook.llm.batches import iter_weighted_slices, to_spark_type, iter_text_slices
from stridebook.llm.documents import get_distinct_texts, document_key, text_bytes
from stridebook.llm.hashing import digest, find_minimisers
from stridebook.llm.repeats import explode_repeated
from stridebook.llm.spans import (
    UNRESOLVED_MARKS_SCHEMA,
    remove_marked_spans,
    rank_documents,
    resolve_marks,
)
from stridebook.llm.staging import stage, stage_briefly
from stridebook.llm.words import TokenizedTexts
from stridebook.operators.lookup import lookup_join

ANCHOR_WORDS = 16
BUCKET_ROWS = 2_048
_SUFFIX_TYPE = pa.struct(
    {
        "anchor": pa.int64(),
        "shards": pa.int64(),
        "start": pa.int32(),
        "lead": pa.int32(),
        "words": pa.binary(),
    }
)
_TEXT_BYTES_PER_BATCH = 1_000_000
_SUFFIXES_PER_BATCH = 8_192


def remove_repeated_passages(
    docs_df: DataFrame,
    min_words: int = 50,
    anchor_words: int = ANCHOR_WORDS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove every window of `min_words` words that occurs earlier in the same document or in one with a smaller id.

    Words are compared exactly, ignoring the whitespace between them. Returns one row per document with the columns of
    `spans.remove_marked_spans`. `anchor_words` and `bucket_rows` affect performance only, not the result.

    Null, empty and short texts are returned unchanged, and a fully duplicated text becomes empty. Input texts are
    never truncated. See `documents` for the handling of null and duplicate ids. Empty input produces empty output.
    """
    # This is a single query plan, so both uses of the distinct texts reuse the same shuffle.
    return remove_marked_spans(
        get_distinct_texts(docs_df),
        mark_repeated_passages(docs_df, min_words, anchor_words, bucket_rows),
    )


def mark_repeated_passages(
    docs_df: DataFrame,
    min_words: int,
    anchor_words: int = ANCHOR_WORDS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return marks (see `spans`) covering all occurrences of every repeated window of `min_words` words."""
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    texts_df = get_distinct_texts(docs_df)
    candidates_df = texts_df.join(
        _find_shared_anchors(docs_df, min_words, anchor_words, bucket_rows), "doc"
    )
    length_kwargs = {"min_words": min_words, "anchor_words": anchor_words}
    suffixes_df = candidates_df.withColumn("text", text_bytes()).mapInArrow(
        partial(_extract_suffixes, **length_kwargs),
        to_spark_type(_SUFFIX_TYPE).add(texts_df.schema["doc"]),
    )
    shard = pmod(xxhash64("doc", "start"), col("shards"))
    suffix = struct("doc", "start", "lead", "words", (col("shards") > 1).alias("split"))
    buckets_df = suffixes_df.groupBy("anchor", shard).agg(
        collect_list(suffix).alias("suffixes")
    )
    marks_df = buckets_df.select("suffixes").mapInArrow(
        partial(_mark_buckets, **length_kwargs), UNRESOLVED_MARKS_SCHEMA
    )
    return resolve_marks(marks_df)


def _select_anchors(
    words: TokenizedTexts, min_words: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash and position, the first window that selects it, and the number of windows that do."""
    hashes = words.run_hashes(anchor_words)
    minimisers = find_minimisers(hashes, min_words - anchor_words + 1)
    # Exclude windows that cross a document boundary.
    window_starts = np.flatnonzero(
        words.owners[: len(minimisers)] == words.owners[min_words - 1 :]
    )
    boundaries = np.flatnonzero(np.diff(minimisers[window_starts], prepend=-1))
    positions = minimisers[window_starts[boundaries]]
    return (
        hashes[positions].view(np.int64),
        positions,
        window_starts[boundaries],
        np.diff(boundaries, append=len(window_starts)),
    )


def _find_shared_anchors(
    docs_df: DataFrame, min_words: int, anchor_words: int, bucket_rows: int
) -> DataFrame:
    """Return one row per `doc` with repeated anchors, listing each anchor and its bucket's shard count in `shared`."""

    def extract_anchors(words: TokenizedTexts) -> pa.ListArray:
        anchors, positions, _, _ = _select_anchors(words, min_words, anchor_words)
        return pa.ListArray.from_arrays(
            np.append(np.searchsorted(positions, words.firsts), len(positions)), anchors
        )

    @arrow_udf("array<long>")
    def anchors_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_weighted_slices(
            texts, pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH
        )
        return pa.chunked_array(
            [extract_anchors(TokenizedTexts(chunk)) for chunk in chunks],
            pa.list_(pa.int64()),
        ).combine_chunks()

    with stage_briefly(
        docs_df.select(document_key(), anchors_udf(text_bytes()).alias("anchors"))
    ) as anchors_df:
        repeated_df = stage(explode_repeated(anchors_df, "anchors", "anchor"))
    buckets_df = repeated_df.groupBy("anchor").agg(
        ceil(count("*") / bucket_rows).alias("shards")
    )
    joined_df = lookup_join(
        repeated_df,
        stage(buckets_df.filter(col("shards") > 1)),
        "anchor",
        spread_by="doc",
    ).fillna({"shards": 1})
    return stage(
        joined_df.groupBy("doc").agg(
            collect_set(struct("anchor", "shards")).alias("shared")
        )
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes at shared anchors. `words` begins at word offset `start`, `lead` words before the anchor."""
    for docs in iter_text_slices(batches, _TEXT_BYTES_PER_BATCH):
        words = TokenizedTexts(docs.field("text"))
        shared_anchors = docs.field("shared").flatten()
        selection = _select_anchors(words, min_words, anchor_words)
        shared_indices = pc.index_in(selection[0], shared_anchors.field("anchor"))
        anchors, positions, starts, window_counts = np.array(selection)[
            :, shared_indices.is_valid().to_numpy(zero_copy_only=False)
        ]
        doc_indices = words.owners[starts]
        yield pa.record_batch(
            {
                "anchor": anchors,
                "shards": shared_anchors.field("shards").take(
                    shared_indices.drop_null()
                ),
                "start": pa.array(starts - words.firsts[doc_indices], pa.int32()),
                "lead": pa.array(positions - starts, pa.int32()),
                "words": words.joined(starts, starts + window_counts - 1 + min_words),
                "doc": docs.field("doc").take(doc_indices),
            }
        )


def _mark_buckets(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["suffixes"]
        for chunk in iter_weighted_slices(
            buckets, buckets.value_lengths().to_numpy(), _SUFFIXES_PER_BATCH
        ):
            suffixes = chunk.flatten()
            order = np.lexsort(
                [
                    suffixes.field("start").to_numpy(),
                    rank_documents(suffixes.field("doc")),
                ]
            )
            yield from _mark_suffixes(
                suffixes.take(order), min_words, min_words - anchor_words
            )


def _mark_suffixes(
    suffixes: pa.StructArray, min_words: int, max_lead: int
) -> Iterator[pa.RecordBatch]:
    """Yield marks for suffixes sorted by (`doc`, `start`). Windows start at most `max_lead` words before the anchor."""
    start = suffixes.field("start").to_numpy()
    lead = suffixes.field("lead").to_numpy()
    word_ids = _dictionary_encode_words(suffixes.field("words"))
    is_repeated, is_later, is_first = _compare_runs(
        _align_on_anchors(word_ids, max_lead - lead, max_lead + min_words),
        min_words,
        max_lead,
    )
    base_offsets = start + lead - max_lead

    def build_marks(
        rows: np.ndarray,
        first_cols: np.ndarray,
        last_cols: np.ndarray,
        is_removed: bool,
        digests: list,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc": suffixes.field("doc").take(rows),
                "start": pa.array(base_offsets[rows] + first_cols, pa.int32()),
                "end": pa.array(base_offsets[rows] + last_cols + min_words, pa.int32()),
                "removed": np.full(len(rows), is_removed),
                "digest": pa.array(digests, pa.binary()),
            }
        )

    # Every window of a suffix contains its anchor, so any subset of them covers one contiguous span.
    for mask, is_removed in ((is_later, True), (is_repeated & is_first, False)):
        rows = np.flatnonzero(mask.any(axis=1))
        yield build_marks(
            rows,
            mask[rows].argmax(axis=1),
            max_lead - mask[rows, ::-1].argmax(axis=1),
            is_removed,
            [None] * len(rows),
        )

    is_unresolved = (
        is_first & suffixes.field("split").to_numpy(zero_copy_only=False)[:, None]
    )
    digests = []
    for row in np.flatnonzero(is_unresolved.any(axis=1)):
        words = suffixes.field("words")[row].as_py().split()
        digests += [
            digest(words[offset : offset + min_words])
            for offset in np.flatnonzero(is_unresolved[row]) - (max_lead - lead[row])
        ]
    rows, columns = np.nonzero(is_unresolved)
    yield build_marks(rows, columns, columns, False, digests)


def _dictionary_encode_words(contexts: pa.Array) -> pa.ListArray:
    """Dictionary-encode the words of each context as integer ids, splitting each distinct context only once."""
    encoded = contexts.dictionary_encode()
    words = pc.split_pattern(encoded.dictionary, b" ")
    return pa.ListArray.from_arrays(
        words.offsets, words.flatten().dictionary_encode().indices
    ).take(encoded.indices)


def _align_on_anchors(
    word_ids: pa.ListArray, left_padding: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix with one row of word ids per suffix, zero-padded so that the anchors align."""
    columns = np.arange(width) - left_padding[:, None]
    matrix = np.zeros((len(word_ids), width), np.int32)
    shifted_ids = word_ids.flatten().to_numpy() + 1
    matrix[
        (columns >= 0) & (columns < word_ids.value_lengths().to_numpy()[:, None])
    ] = shifted_ids
    return matrix


def _compare_runs(
    matrix: np.ndarray, min_words: int, max_lead: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks, by suffix and start column, of repeated windows, later occurrences and first occurrences."""
    forward = _SuffixArray(matrix[:, max_lead:])
    backward = _SuffixArray(matrix[:, max_lead::-1])
    has_window = (matrix[:, : max_lead + 1] > 0) & (matrix[:, min_words - 1 :] > 0)
    is_repeated = np.zeros_like(has_window)
    is_first = np.zeros_like(has_window)
    for column in range(max_lead + 1):
        rows = np.flatnonzero(has_window[:, column])
        lead = max_lead - column
        window_keys = forward.interval(rows, min_words - lead) * len(
            matrix
        ) + backward.interval(rows, lead + 1)
        _, first_indices, inverse, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_repeated[rows, column] = counts[inverse] > 1
        is_first[rows[first_indices], column] = True
    return is_repeated, has_window & ~is_first, is_first


class _SuffixArray:
    """A suffix array over the rows of a matrix, with the longest common prefix (LCP) lengths of adjacent entries."""

    def __init__(self, matrix: np.ndarray) -> None:
        rows = np.ascontiguousarray(matrix)
        order = np.argsort(rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel())
        rows = rows[order]
        self._rank = np.argsort(order)
        self._common = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(
            axis=1
        )

    def interval(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return LCP interval ids for `rows`. Two ids are equal if and only if the first `prefix_length` words match."""
        return np.concatenate([[0], np.cumsum(self._common < prefix_length)])[
            self._rank[rows]
        ]
