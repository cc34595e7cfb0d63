"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Each text is split into chunks at boundaries determined by its words. Each distinct chunk gets an ID verified against
its bytes, and a document is represented by its ordered list of chunk IDs (the `recipe` column). Two texts are equal if
and only if these lists are equal; hash collisions cannot cause false matches.

Text is chunked and shuffled once, for verification. Chunks are bounded in size and deduplicated within each task
before the shuffle. Later stages shuffle only the chunk ID lists, which are about 1% of the size of the text.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from stridebook.llm.documents import document_key, filter_kept_documents, text_or_empty
from stridebook.llm.staging import stage
from stridebook.operators.lookup import lookup_join

# Matches any whitespace run except a single space. Skipping single spaces avoids nearly all replacements.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<! ))"


def group_exact_duplicates(
    docs: DataFrame,
    chunk_words: int = 128,
    max_chunk_bytes: int = 16_384,
    identifier_bits: int = 64,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to a single space.

    For each document, returns `doc_id`, `keep_id` (the group's smallest ID), `group_size` (its document count),
    `kept`, `text_sha256` (of the normalised text) and the key `doc`. The three tuning parameters affect performance
    only, never the result.

    Null text is treated as empty; whitespace-only text becomes one space and so differs from empty text. Texts are
    never truncated, and invalid UTF-8 bytes are read as U+FFFD. See `documents` for null and duplicate ID handling.
    Empty input produces empty output.
    """
    chunk_docs = partial(
        content_defined_chunks, chunk_words=chunk_words, max_chunk_bytes=max_chunk_bytes
    )
    chunk_ids_df = _build_verified_chunk_ids(
        docs, chunk_docs, identifier_bits
    ).withColumn("recipe_hash", xxhash64("recipe"))
    groups_df = chunk_ids_df.groupBy("recipe_hash", "recipe").agg(
        F.min("doc").alias("leader"), count("*").alias("group_size")
    )
    duplicate_groups_df = stage(groups_df.filter(col("group_size") > 1))
    representative = coalesce("leader", "doc")
    return lookup_join(
        chunk_ids_df,
        duplicate_groups_df,
        "recipe_hash",
        spread_by="doc",
        and_on=["recipe"],
    ).select(
        "doc.doc_id",
        representative["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("doc") == representative).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
        "doc",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping one unmodified row with all its columns per `group_exact_duplicates` group."""
    return filter_kept_documents(docs, group_exact_duplicates(docs))


def content_defined_chunks(
    docs: DataFrame, chunk_words: int, max_chunk_bytes: int
) -> DataFrame:
    """Return each row's `doc` key, the `sha256` of its normalised text, and that text split into binary `chunks`.

    A chunk ends where the hash of the last two words is divisible by `chunk_words`, unless the previous candidate
    boundary is too close, so an edit only shifts nearby boundaries. Chunks over `max_chunk_bytes` are split further.
    Concatenating the chunks gives the normalised text plus a trailing space.
    """
    words = col("words")
    candidates = col("marks")
    boundaries = col("cuts")

    def get_previous(positions: Column, index: Column) -> Column:
        return coalesce(get(positions, index - 1), lit(0))

    def is_candidate(position: Column) -> Column:
        return (
            xxhash64(get(words, position - 2), get(words, position - 1)) % chunk_words
            == 0
        )

    def is_boundary(position: Column, index: Column) -> Column:
        return (position - get_previous(candidates, index) >= chunk_words // 8) & (
            position < size(words)
        )

    def build_chunk(position: Column, index: Column) -> Column:
        word_slice = F.slice(
            words,
            get_previous(boundaries, index) + 1,
            position - get_previous(boundaries, index),
        )
        return concat(array_join(word_slice, " "), lit(" ")).cast("binary")

    def split_oversized(chunk: Column) -> Column:
        starts = sequence(lit(1), length(chunk), lit(max_chunk_bytes))
        return transform(starts, lambda start: substring(chunk, start, max_chunk_bytes))

    # Build each array in a separate projection so that it is evaluated only once per text.
    return (
        docs.select(
            document_key(),
            regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ").alias("text"),
        )
        .select(
            "doc",
            unhex(sha2("text", 256)).alias("sha256"),
            split("text", " ").alias("words"),
        )
        .withColumn("marks", F.filter(sequence(lit(1), size(words)), is_candidate))
        .withColumn(
            "cuts", concat(F.filter(candidates, is_boundary), array(size(words)))
        )
        .select(
            "doc",
            "sha256",
            flatten(
                transform(transform(boundaries, build_chunk), split_oversized)
            ).alias("chunks"),
        )
    )


def _build_verified_chunk_ids(
    docs: DataFrame, chunk_docs: Callable[[DataFrame], DataFrame], hash_bits: int
) -> DataFrame:
    """Return `doc`, `sha256` and the ordered chunk IDs (`recipe`) for each document.

    A chunk's ID is its hash, provided no other chunk in the corpus collides with it. For the few chunks that do
    collide, the raw bytes are stored alongside the hash. Only the affected documents are rechunked to do this.
    """

    def hash_chunk(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - hash_bits)

    # Append a null sentinel whose row carries the document's hash list, so one pass yields both chunks and hash lists.
    document = struct(
        "doc", "sha256", transform("chunks", hash_chunk).alias("hashes")
    ).alias("document")
    exploded_df = (
        chunk_docs(docs)
        .select(document, "chunks")
        .select("document", explode_outer(array_append("chunks", None)).alias("chunk"))
    )
    chunk = col("chunk")
    distinct_df = exploded_df.select(
        chunk, when(chunk.isNull(), col("document")).alias("document")
    ).distinct()
    entries_df = stage(
        distinct_df.select(
            when(chunk.isNotNull(), hash_chunk(chunk)).alias("hash"), "document"
        )
    )
    doc_hashes_df = entries_df.filter(col("hash").isNull()).select("document.*")
    collisions_df = stage(
        entries_df.select("hash")
        .dropna()
        .groupBy("hash")
        .count()
        .filter(col("count") > 1)
    )
    if collisions_df.isEmpty():
        return doc_hashes_df.withColumnRenamed("hashes", "recipe")

    affected_docs_df = doc_hashes_df.select(
        "doc", explode("hashes").alias("hash")
    ).join(collisions_df, "hash", "left_semi")
    texts_df = docs.select(document_key(), "doc_id", "text").join(
        stage(affected_docs_df.select("doc").distinct()), "doc"
    )
    chunks_df = chunk_docs(texts_df).select(
        "doc", posexplode_outer("chunks").alias("position", "chunk")
    )
    colliding_chunks_df = (
        chunks_df.withColumn("hash", hash_chunk(chunk))
        .join(collisions_df, "hash", "left_semi")
        .distinct()
    )
    raw_chunks_df = colliding_chunks_df.groupBy("doc").agg(
        sort_array(collect_list(struct("position", "chunk"))).alias("spelled")
    )
    return stage(
        doc_hashes_df.join(raw_chunks_df, "doc", "left").select(
            "doc", "sha256", struct("hashes", "spelled").alias("recipe")
        )
    )
