"""Queries that run each operator with production settings on a full table in a corpus folder.

The folder contains `documents`, `labels`, `embeddings` and `pages`, each stored as `<name>.parquet`. Queries that can
be expressed in SQL are followed by a DuckDB reference query, and the tests compare the two results.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    sha1,
    struct,
)

from stridebook.errors import InputError
from stridebook.llm import warc
from stridebook.llm.embeddings import group_similar_embeddings
from stridebook.llm.exact import group_exact_duplicates
from stridebook.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources
from stridebook.llm.packing import pack_pieces
from stridebook.llm.paragraphs import remove_repeated_paragraphs
from stridebook.llm.quality import score_documents
from stridebook.llm.simhash import group_by_simhash
from stridebook.llm.staging import stage
from stridebook.llm.suffix_array import remove_repeated_passages
from stridebook.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from stridebook.llm.url_filter import ALLOW, BLOCK, classify_pages
from stridebook.operators.lookup import lookup_join
from stridebook.session import create_scratch_folder

SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_DISTANCE = 4
MIN_COSINE = 0.93
MIN_QUALITY = 0.5
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
SOURCE_MIX = MixConfig(share=1.0, max_epochs=3.0)
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096
PACKED_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Pages have no capture timestamp; a fixed one keeps the records reproducible.
CAPTURED_AT = datetime(2026, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    return group_by_simhash(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE).drop(
        "doc"
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's count of similar embeddings with the same label, and its near-duplicate group."""
    return group_similar_embeddings(read_table(spark, folder, "embeddings"), MIN_COSINE)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalisation."""
    return group_exact_duplicates(read_table(spark, folder, "documents")).drop("doc")


EQUAL_TEXT_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 50 or more words from the documents, keeping the first occurrence."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), SOURCE_MIX
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near-duplicate paragraphs and repeated passages, keeping the first occurrence."""
    return remove_repeated_paragraphs(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed, based on URL rules or host reputation."""
    rules = spark.range(1).select(
        inline(array(*[struct(*map(lit, rule)) for rule in URL_RULES]))
    )
    return classify_pages(
        read_table(spark, folder, "pages"), rules.toDF("host", "path", "verdict")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third of the labels."""
    scored_docs = score_documents(
        read_table(spark, folder, "documents"), training_labels(spark, folder)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels in the training split. The rest are held out for evaluation."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    pieces = training_pieces(read_table(spark, folder, "documents")).drop("token_ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(*PACKED_COLUMNS)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Run `tokenize_into_pieces` with the production tokenizer and add `ids_crc32`, a checksum of the token ids."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER), EOS_TOKEN_ID, SEQUENCE_TOKENS, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through seekable WARC archives and return each page's payload size, digest and record type."""
    scratch_folder = create_scratch_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, folder, "pages"), f"{scratch_folder}/streams", CAPTURED_AT
    )
    report = warc.normalise_archives(
        spark, f"{scratch_folder}/streams", f"{scratch_folder}/seekable"
    )
    if corrupt_archive := report.filter(col("error").isNotNull()).first():
        raise InputError(
            f"archive '{corrupt_archive.source}' is damaged: {corrupt_archive.error}"
        )

    index = warc.read_index(spark, f"{scratch_folder}/seekable").filter(
        col("record_type").isin("response", "revisit")
    )
    payload_stats = struct(
        "page_id",
        length("payload").cast("long").alias("bytes"),
        sha1("payload").alias("digest"),
    )
    records = stage(
        warc.read_records(index).select(
            "record_id", "record_type", "refers_to", payload_stats.alias("own")
        )
    )
    # A revisit record takes its payload size and digest from the response it refers to.
    originals = records.select(
        col("record_id").alias("refers_to"), col("own").alias("original")
    )
    originals = stage(
        originals.join(
            records.select("refers_to").distinct(), "refers_to", "left_semi"
        ).distinct()
    )
    resolved_stats = coalesce("original", "own")
    return lookup_join(records, originals, "refers_to", spread_by="record_id").select(
        "own.page_id",
        resolved_stats["bytes"].alias("payload_bytes"),
        resolved_stats["digest"].alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
    FROM pages
), stored AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 AND page_id < newest THEN newest END AS refers_to FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM stored
"""


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
