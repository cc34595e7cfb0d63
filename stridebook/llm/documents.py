"""Document identity and word tokenisation rules shared by the text operators.

Operators read the `doc_id` and `text` columns and ignore all others, regardless of name. Deduplication operators
identify a document by ID *and* text, so they all handle edge cases consistently:

- Rows with the same ID and text are duplicate records of one document, which is reported once.
- Rows with the same ID and different texts are different documents.
- Null IDs are allowed and sort last when choosing which document to keep.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, to_json, xxhash64

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Build the non-null document key `doc`. Among duplicates, the document with the lowest key is kept."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(col("text").cast("string"))
    key = struct(doc_id.isNull(), doc_id, text_hash)
    # Match the key's exact type when read from Parquet, so joins need no cast and preserve partitioning.
    return key.cast(KEY_TYPE).alias("doc")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty. Binary passes even malformed text to Python intact."""
    return text_or_empty().cast("binary")


def get_distinct_texts(docs: DataFrame) -> DataFrame:
    """Return `doc` and `text`, deduplicated and partitioned by `doc` so joins on that key do not reshuffle text."""
    return docs.select(document_key(), col("text").cast("string")).dropDuplicates(
        ["doc"]
    )


def filter_kept_documents(docs: DataFrame, dedup_results_df: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, for each `doc` flagged as `kept` in `dedup_results_df`."""
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    distinct_df = keyed_df.groupBy("doc").agg(
        min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    )
    return distinct_df.join(
        dedup_results_df.filter(~col("kept")), "doc", "left_anti"
    ).select("row.*")
