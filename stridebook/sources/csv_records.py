"""Split CSV files of any size into records, supporting LF or CRLF line endings and multiline quoted fields.

A small file is split by the task that reads it. A large file is read in parallel, in chunks of lines. A chunk alone
does not show whether it starts inside a quoted field, so it is parsed for both cases and the quote state is propagated
from the start of the file (Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from stridebook.functions import csv_text
from stridebook.session import materialize

# Files up to this size are read as a single string by one task, which avoids all shuffles.
WHOLE_FILE_BYTES = 64_000_000
LINES_PER_CHUNK = 4_096


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return `source_file`, zero-based `row_no` and raw `record` text, in order per file and skipping empty lines.

    A trailing LF is added to files that lack one.
    """
    file = struct("_metadata.file_path", "_metadata.file_name").alias("file")
    is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES
    small_files_df = spark.read.text(folder, wholetext=True).filter(is_small)
    text = concat("value", when(col("value").endswith("\n"), "").otherwise("\n"))
    records_df = small_files_df.select(
        file, posexplode(csv_text.records(text)).alias("row_no", "record")
    )

    lines_df = (
        spark.read.text(folder, lineSep="\n")
        .filter(~is_small)
        .select(file, "_metadata.file_block_start", "value")
    )
    if not lines_df.isEmpty():
        records_df = records_df.union(
            _assemble_records(materialize(_group_lines_into_chunks(lines_df)))
        )
    return records_df.select(
        col("file.file_name").alias("source_file"), "row_no", "record"
    )


def _group_lines_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Concatenate consecutive lines into `text`, with a `chunk` key that sorts by position in the file."""
    indexed_df = lines_df.withColumn("place", monotonically_increasing_id())
    chunk_key = struct("file_block_start", floor(col("place") / LINES_PER_CHUNK)).alias(
        "chunk"
    )
    return indexed_df.groupBy("file", chunk_key).agg(
        _concat_ordered(concat("value", lit("\n")), "place").alias("text")
    )


def _assemble_records(chunks_df: DataFrame) -> DataFrame:
    """Split each chunk using its starting quote state and reassemble records that span chunks."""
    starts_in_quotes = col("quoted")
    position = col("place")
    fragment = col("part")
    fragments_df = chunks_df.join(
        materialize(_compute_chunk_start_states(chunks_df)), ["file", "chunk"]
    ).select(
        "file",
        "chunk",
        "quoted",
        "records_before",
        posexplode(_split_chunk(starts_in_quotes)).alias("place", "part"),
    )
    numbered_df = fragments_df.select(
        "file",
        (col("records_before") + position - starts_in_quotes).alias("row_no"),
        "chunk",
        when(position < starts_in_quotes, substr(fragment, lit(2)))
        .otherwise(fragment)
        .alias("part"),
    )
    record_keys = ["file", "row_no"]
    records_df = (
        numbered_df.repartitionByRange(*record_keys)
        .groupBy(*record_keys)
        .agg(_concat_ordered(fragment, "chunk").alias("record"))
    )
    return records_df.sortWithinPartitions(*record_keys)


def _compute_chunk_start_states(chunks_df: DataFrame) -> DataFrame:
    """Return each chunk's `quoted` (1 if it starts in quotes, else 0) and `records_before` (records started earlier)."""

    def summarize_parse(records: Column, starts_in_quotes: Column) -> Column:
        ends_in_quotes = coalesce(
            csv_text.has_unclosed_quote(try_element_at(records, lit(-1))), lit(False)
        )
        return struct(
            ends_in_quotes.cast("int").alias("open"),
            (size(records) - starts_in_quotes).alias("begun"),
        )

    speculative_results = transform(
        array(_split_chunk(lit(0)), _split_chunk(lit(1))), summarize_parse
    )
    file_window = Window.partitionBy("file").orderBy("chunk")
    # A chunk preserves the quote state, flips it, or resets it (both parses end alike, regardless of earlier chunks).
    end_if_unquoted, end_if_quoted = (
        col("outcomes")[start_state]["open"] for start_state in (0, 1)
    )
    last_reset_offset = last(
        when(end_if_unquoted == end_if_quoted, end_if_unquoted + col("turns")),
        ignorenulls=True,
    )
    records_started = col("outcomes")[col("quoted")]["begun"]
    return (
        chunks_df.select("file", "chunk", speculative_results.alias("outcomes"))
        .withColumn(
            "turns", count_if(end_if_unquoted > end_if_quoted).over(file_window)
        )
        .withColumn(
            "open",
            (
                (coalesce(last_reset_offset.over(file_window), lit(0)) + col("turns"))
                % 2
            ).cast("int"),
        )
        .withColumn("quoted", lag("open", default=0).over(file_window))
        .select(
            "file",
            "chunk",
            "quoted",
            (F.sum(records_started).over(file_window) - records_started).alias(
                "records_before"
            ),
        )
    )


def _split_chunk(starts_in_quotes: Column) -> Column:
    """Split a chunk into records, prepending an opening quote if it starts inside a quoted field."""
    return csv_text.records(
        concat(when(starts_in_quotes == 1, '"').otherwise("\n"), "text")
    )


def _concat_ordered(text: Column, order: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order, text.alias("text"))))["text"], ""
    )
