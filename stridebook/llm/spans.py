"""Deduplicate text spans by choosing which occurrence to keep and removing the rest.

Operators that detect duplicates report them as *marks*: rows of `doc`, `start`, `end` (zero-based word offsets, end
exclusive) and `removed`, which is false for the retained occurrence. Marks may overlap.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lead,
    rank,
    struct,
    when,
    xxhash64,
)

from stridebook.llm.batches import to_spark_type
from stridebook.llm.documents import KEY_TYPE, text_bytes

# Input schema for `resolve_marks`.
UNRESOLVED_MARKS_SCHEMA = (
    f"doc {KEY_TYPE}, start int, end int, removed boolean, digest binary"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "repeated_words": pa.int64(),
        "removed_words": pa.int64(),
        "removed_spans": _SPANS_TYPE,
    }
)


def resolve_marks(marks_df: DataFrame) -> DataFrame:
    """Resolve marks that a task could not resolve locally because other tasks may have seen the same words.

    Unresolved marks carry a `digest` of their words; resolved marks have a null digest. For each digest, the first
    occurrence is kept and the rest are flagged for removal. Marks with a unique digest are not duplicates and are
    dropped. A task leaves only its own first occurrence unresolved, which limits skew: even the most frequent passage
    contributes one row per batch rather than one per document.
    """
    is_resolved = col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", when(is_resolved, xxhash64("doc"))
    ).orderBy("doc", "start")
    position = struct("doc", "start")
    # Compare positions instead of counting rows, so a document ingested twice is not a duplicate of itself.
    flagged_df = marks_df.withColumns(
        {
            "later": rank().over(digest_window) > 1,
            "followed": lead(position).over(digest_window) != position,
        }
    )
    is_removed = (
        when(is_resolved, col("removed")).otherwise(col("later")).alias("removed")
    )
    return flagged_df.filter(is_resolved | col("later") | col("followed")).select(
        "doc", "start", "end", is_removed
    )


def remove_marked_spans(texts_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Remove the spans flagged as `removed` in `marks_df` from `texts_df` (`doc`, `text`).

    Returns one row per document with `doc_id`, the remaining `text`, `repeated_words` (words covered by any mark,
    including retained occurrences), `removed_words` and `removed_spans`. Text outside the removed spans is preserved
    byte for byte, except for one run of whitespace adjacent to each span. Null texts remain null.
    """

    @arrow_udf(to_spark_type(_REMOVAL_RESULT_TYPE))
    def apply_marks_udf(marked_texts: pa.Array, marks_per_text: pa.Array) -> pa.Array:
        return _apply_marks(marked_texts, marks_per_text)

    doc_marks_df = marks_df.groupBy("doc").agg(
        collect_set(struct("start", "end", "removed")).alias("marks")
    )
    text_if_marked = when(col("marks").isNotNull(), text_bytes())
    return (
        texts_df.join(doc_marks_df, "doc", "left")
        .withColumn("cut", apply_marks_udf(text_if_marked, "marks"))
        .select(
            "doc.doc_id",
            coalesce(col("cut.text").cast("string"), "text").alias("text"),
            "cut.repeated_words",
            "cut.removed_words",
            "cut.removed_spans",
        )
    )


def rank_documents(keys: pa.StructArray) -> np.ndarray:
    """Return task-local dense ranks of the given `doc` keys, preserving their equality and order."""
    fields = np.column_stack(
        [field.cast(pa.int64()).fill_null(0).to_numpy() for field in keys.flatten()]
    )
    return np.unique(fields, axis=0, return_inverse=True)[1].ravel()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    after_gap = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return np.append(starts[:1], starts[after_gap]), np.append(
        ends[after_gap - 1], ends[-1:]
    )


def find_word_offsets(text: bytes) -> np.ndarray:
    """Return the start and exclusive end byte offsets of each word."""
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    return np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2)


def _apply_marks(texts: pa.Array, marks: pa.ListArray) -> pa.StructArray:
    # Pack the text index into the upper 32 bits of each position to merge the marks of all texts in one pass.
    base_offsets = np.arange(len(texts) + 1) << 32
    starts, ends, is_removed = (
        column.to_numpy(zero_copy_only=False) for column in marks.flatten().flatten()
    )
    starts, ends = np.array([starts, ends]) + np.repeat(
        base_offsets[:-1], marks.value_lengths().fill_null(0).to_numpy()
    )
    repeated = np.array(merge_spans(starts, ends))
    removed = np.array(merge_spans(starts[is_removed], ends[is_removed]))

    def count_covered_words(spans: np.ndarray) -> np.ndarray:
        return np.bincount(spans[0] >> 32, spans[1] - spans[0], len(texts)).astype(
            np.int64
        )

    offsets = np.searchsorted(removed[0], base_offsets)
    bounds = (removed & 0xFFFFFFFF).astype(np.int32)
    word_ranges = list(zip(*bounds.tolist()))
    cleaned_texts = [
        (
            _remove_spans(texts[row].as_py(), word_ranges[start:end])
            if start < end
            else None
        )
        for row, (start, end) in enumerate(pairwise(offsets.tolist()))
    ]
    spans = pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(list(bounds), fields=list(_SPANS_TYPE.value_type)),
    )
    columns = [
        pa.array(cleaned_texts, pa.binary()),
        count_covered_words(repeated),
        count_covered_words(removed),
        spans,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_REMOVAL_RESULT_TYPE))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span along with its trailing whitespace.

    The leading whitespace is removed instead if that preserves a line break or the span ends the text.
    """
    word_offsets = find_word_offsets(text)
    kept_segments, cursor = [], 0
    for start, end in spans:
        start_byte = word_offsets[start, 0]
        end_byte = word_offsets[end - 1, 1]
        next_start = word_offsets[end, 0] if end < len(word_offsets) else len(text)
        prev_end = word_offsets[start - 1, 1] if start else start_byte
        if start and (
            end == len(word_offsets)
            or text.count(b"\n", end_byte, next_start)
            > text.count(b"\n", prev_end, start_byte)
        ):
            start_byte = prev_end
        else:
            end_byte = next_start
        kept_segments.append(text[cursor:start_byte])
        cursor = end_byte
    return b"".join([*kept_segments, text[cursor:]])
