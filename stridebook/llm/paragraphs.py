"""Remove exact and near-duplicate paragraphs across the corpus.

A paragraph is a line of text. Identical paragraphs are deduplicated first. The distinct ones are bucketed by MinHash
LSH, and collisions are verified by exact Jaccard similarity (see `minhash`); text is fetched only for paragraphs that
collide. Only the first occurrence in each connected component is kept. Similarity is defined on shingles, so every
paragraph with at least one shingle is considered.

Paragraph similarity misses a passage that is embedded in a longer paragraph or spans two, so exactly repeated passages
are removed as well. They are matched at content-defined anchors, and each match is extended in both directions to
cover the whole repeat (see `suffix_array`).
"""

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    inline,
    split,
    struct,
    transform,
)

from stridebook.llm.batches import iter_values, iter_weighted_slices, to_spark_type
from stridebook.llm.documents import get_distinct_texts, document_key, text_bytes
from stridebook.llm.graph import with_representatives
from stridebook.llm.hashing import digest
from stridebook.llm.minhash import (
    MinHashConfig,
    find_bucket_collisions,
    find_similar_components,
)
from stridebook.llm.spans import remove_marked_spans
from stridebook.llm.staging import stage, stage_briefly
from stridebook.llm.suffix_array import ANCHOR_WORDS, mark_repeated_passages
from stridebook.operators.keyed import union_all
from stridebook.operators.lookup import lookup_join

_POSITION_FIELDS = {"line": pa.int32(), "start": pa.int32(), "end": pa.int32()}
_PARAGRAPHS_TYPE = pa.list_(
    pa.struct(_POSITION_FIELDS | {"node": pa.binary(), "buckets": pa.list_(pa.int64())})
)
# Small enough for a batch's shingles to stay in the CPU cache while all hash functions are applied.
_TEXT_BYTES_PER_BATCH = 100_000


def remove_repeated_paragraphs(
    docs: DataFrame,
    banding: MinHashConfig = MinHashConfig(),
    *,
    passage_words: int | None = 40,
) -> DataFrame:
    """Remove all but the first occurrence of similar paragraphs and of repeated passages within paragraphs.

    Occurrences are ordered by document id, then by position. Repeated passages of at least `passage_words` words are
    removed in full; pass None to remove whole paragraphs only. This minimum length does not apply to paragraphs.
    Returns the columns of `spans.remove_marked_spans`, one row per document.

    Null texts and texts shorter than a shingle are returned unchanged. Texts and paragraphs are read in full regardless
    of length. See `documents` for how null and duplicate ids are handled. Empty input produces empty output.
    """
    marks = []
    if passage_words:
        if passage_words < banding.shingle_words:
            raise ValueError("passage_words must be at least the length of a shingle")
        marks.append(
            stage(
                mark_repeated_passages(
                    docs, passage_words, min(ANCHOR_WORDS, passage_words)
                )
            )
        )
    return remove_marked_spans(
        get_distinct_texts(docs),
        union_all([*marks, mark_similar_paragraphs(docs, banding)]),
    )


def mark_similar_paragraphs(docs: DataFrame, banding: MinHashConfig) -> DataFrame:
    """Return one marked span (see `spans`) for each paragraph that has an exact or near duplicate."""
    with ExitStack() as staging_stack:
        # Release the per-occurrence signatures before banding, the step with the highest disk usage.
        with stage_briefly(_extract_paragraphs(docs, banding)) as paragraphs:
            by_digest = paragraphs.groupBy(
                "node", (col("place.end") - col("place.start")).alias("words")
            )
            distinct_paragraphs = by_digest.agg(
                F.min("place").alias("place"),
                first("buckets").alias("buckets"),
                count("*").alias("copies"),
            )
            first_occurrences = staging_stack.enter_context(
                stage_briefly(distinct_paragraphs)
            )
            duplicate_counts = stage(
                first_occurrences.filter(col("copies") > 1).select("node", "copies")
            )
            with_counts = lookup_join(
                paragraphs.select("node", "place"),
                duplicate_counts,
                "node",
                spread_by="place",
                counts="copies",
            )
            exact_duplicates = stage(
                with_counts.filter(col("copies").isNotNull()).select("node", "place")
            )
        candidates = stage(
            find_bucket_collisions(first_occurrences, banding).join(
                first_occurrences.select("node", "place"), "node"
            )
        )

    components = find_similar_components(stage(_with_text(candidates, docs)), banding)
    # A paragraph with no exact duplicate and no bucket collision belongs to no group.
    occurrences = stage(
        exact_duplicates.union(candidates.select("node", "place")).distinct()
    )
    grouped = with_representatives(occurrences, components, "place")
    is_removed = (col("place") != col("leader")).alias("removed")
    return grouped.filter(col("group_size") > 1).select(
        "place.doc", "place.start", "place.end", is_removed
    )


def _with_text(paragraphs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each paragraph's `node` and `shared` columns, with its `text` looked up by position (`place`)."""

    def add_text_field(paragraph: Column) -> Column:
        return paragraph.withField(
            "text", get("lines", paragraph["line"]).cast("binary")
        )

    requested_lines = collect_list(struct("place.line", "node", "shared")).alias(
        "wanted"
    )
    # Exploding a single-element array makes Spark split each text once, rather than once per requested line.
    lines = explode(array(split("text", "\n"))).alias("lines")
    doc_lines = (
        get_distinct_texts(docs)
        .join(paragraphs.groupBy("place.doc").agg(requested_lines), "doc")
        .select("wanted", lines)
    )
    return doc_lines.select(inline(transform("wanted", add_text_field))).drop("line")


def _extract_paragraphs(docs: DataFrame, banding: MinHashConfig) -> DataFrame:
    """Return the position (`place`), digest (`node`) and MinHash `buckets` of each paragraph that has a shingle."""

    @arrow_udf(to_spark_type(_PARAGRAPHS_TYPE))
    def compute_signatures(texts: pa.Array) -> pa.Array:
        chunks = iter_weighted_slices(
            texts, pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH
        )
        return pa.chunked_array(
            [_compute_paragraph_signatures(chunk, banding) for chunk in chunks],
            _PARAGRAPHS_TYPE,
        ).combine_chunks()

    paragraphs = docs.select(document_key(), "text").select(
        "doc", inline(compute_signatures(text_bytes()))
    )
    return paragraphs.select(
        struct("doc", "line", "start", "end").alias("place"), "node", "buckets"
    )


def _compute_paragraph_signatures(
    texts: pa.Array, banding: MinHashConfig
) -> pa.ListArray:
    """Compute the paragraph signatures of all texts in one batch, which is cheaper than hashing each text alone."""
    positions, nodes, words, offsets = [], [], [], [0]
    for text in iter_values(texts):
        text_start = len(words)
        for line_number, line_words in enumerate(map(bytes.split, text.split(b"\n"))):
            if len(line_words) >= banding.shingle_words:
                positions.append(
                    (line_number, len(words), len(words) + len(line_words), text_start)
                )
                nodes.append(digest(line_words))
            words += line_words
        offsets.append(len(positions))
    if not positions:
        return pa.array([[]] * len(texts), _PARAGRAPHS_TYPE)

    line_numbers, starts, ends, text_start = np.array(positions, np.int32).T
    bucket_matrix = banding.span_buckets(
        words, [(start, end) for _, start, end, _ in positions]
    )
    buckets = pa.ListArray.from_arrays(
        np.arange(len(bucket_matrix) + 1) * bucket_matrix.shape[1],
        bucket_matrix.ravel(),
    )
    columns = [
        line_numbers,
        starts - text_start,
        ends - text_start,
        pa.array(nodes, pa.binary()),
        buckets,
    ]
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(columns, fields=list(_PARAGRAPHS_TYPE.value_type)),
    )
