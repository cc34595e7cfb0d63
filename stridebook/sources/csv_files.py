"""Read source CSV folders losslessly as strings, and write CSV exports for spreadsheet and BI tools."""

from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    convert_timezone,
    explode,
    format_string,
    get,
    lit,
    make_valid_utf8,
    nullif,
    raise_error,
    size,
    split_part,
    struct,
    to_csv,
    transform,
    when,
)
from pyspark.sql.types import StructType

from stridebook.errors import InputError
from stridebook.functions import csv_text
from stridebook.functions.text import BYTE_ORDER_MARK, strip
from stridebook.operators.ordering import number_rows
from stridebook.sources import files
from stridebook.sources.csv_records import read_records

# RFC 4180: quotes are escaped by doubling, fields may span lines, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_EXPORT_PART_GLOB = "part-" + "[0-9]" * 6 + ".csv"


def read_text_columns(
    spark: SparkSession, folder: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read a folder of CSV files with the same header as string columns, adding the file name as `source_file`.

    `headers` maps each output column to its source header. The column name itself is also accepted, and whitespace
    around headers is ignored. Missing columns and empty fields become null. Each record may end in LF or CRLF;
    Spark's built-in reader cannot accept both without altering line breaks inside fields.

    To avoid shifting or dropping fields, the read fails on mismatched headers, an unclosed quote, or a record with
    more fields than the header. Use `read_sheet_files` for folders with mixed schemas.
    """
    _require_folder(spark, folder)
    records_df = read_records(spark, folder).withColumn(
        "cells", explode(array(csv_text.parse_cells(col("record"))))
    )
    is_header = col("row_no") == 0
    header_row = (
        records_df.filter(is_header)
        .select(transform("cells", strip).alias("names"))
        .first()
    )
    if header_row is None:
        raise InputError(f"folder '{folder}' holds no CSV file with a header")

    def raise_record_error(reason: str) -> Column:
        return raise_error(
            format_string(f"record %d of '%s' {reason}", "row_no", "source_file")
        )

    def extract_field(aliases: tuple[str, str]) -> Column:
        indices = [
            index for index, header in enumerate(header_row.names) if header in aliases
        ]
        return (
            nullif(get("cells", indices[0]), lit(""))
            if indices
            else lit(None).cast("string")
        )

    is_data = (
        when(
            csv_text.has_unclosed_quote(col("record")),
            raise_record_error("has a quote that is never closed"),
        )
        .when(
            is_header & (transform("cells", strip) != lit(header_row.names)),
            raise_record_error("is a different header"),
        )
        .when(
            size("cells") > len(header_row.names),
            raise_record_error("has more cells than the header"),
        )
        .otherwise(~is_header)
    )
    return records_df.filter(is_data).select(
        *[extract_field(aliases).alias(aliases[0]) for aliases in headers.items()],
        "source_file",
    )


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in `<folder>/<sheet kind>/` as `sheet_files` rows, numbered by modification time."""
    _require_folder(spark, folder)

    def load_files(pattern: str) -> DataFrame:
        return spark.read.load(
            folder,
            format="binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter=pattern,
        )

    if workbook := load_files("*.{xls,xlsx}").select("path").first():
        raise InputError(
            f"'{workbook.path}' is a workbook; have each of its sheets saved as CSV"
        )
    contents_df = load_files("*.csv").select(
        "path", make_valid_utf8(col("content").cast("string")).alias("csv_text")
    )
    listing_df = load_files("*.csv").select("modificationTime", "path")
    numbered_files_df = number_rows(listing_df, listing_df.columns, "file_id")
    return numbered_files_df.join(contents_df, "path").select(
        "file_id",
        split_part("path", lit("/"), lit(-1)).alias("file_name"),
        split_part("path", lit("/"), lit(-2)).alias("sheet_kind"),
        "csv_text",
        convert_timezone(None, lit("UTC"), "modificationTime").alias("received_at"),
    )


def write_export(df: DataFrame, folder: str) -> str:
    """Write `df` to `<folder>/part-000000.csv` and so on, overwriting the previous export, and return the folder.

    Each file starts with a byte-order mark, so spreadsheet programs detect UTF-8, and a header. Files are written
    in parallel; reading them in name order preserves the sort order of `df`. A rerun reuses the same file names and
    deletes nothing: stale part files are truncated to just the header, and other files are left untouched.
    """
    spark = df.sparkSession
    folder = files.qualify_path(spark, folder)
    header = (BYTE_ORDER_MARK + ",".join(df.columns) + "\n").encode()

    # Spark's writer generates new file names on every run. These functions are nested so they are pickled by value.
    def open_part_file(path: str) -> pa.NativeFile:
        fs, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
        part_file = fs.open_output_stream(fs_path)
        part_file.write(header)
        return part_file

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        with open_part_file(f"{folder}/part-{partition_id:06d}.csv") as part_file:
            for batch in batches:
                part_file.write(b"".join(batch["line"].to_numpy(zero_copy_only=False)))
        yield pa.record_batch({"number": [partition_id]})

    files.make_folder(spark, folder)
    lines_df = df.select(
        concat(to_csv(struct("*"), CSV_OPTIONS), lit("\n")).cast("binary").alias("line")
    )
    num_partitions = len(lines_df.mapInArrow(write_partition, "number long").collect())
    for stale_path in (
        files.glob_paths(spark, f"{folder}/{_EXPORT_PART_GLOB}")
        or [f"{folder}/part-000000.csv"]
    )[num_partitions:]:
        open_part_file(stale_path).close()
    return folder


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the CSV export in `folder` with the given schema."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, pathGlobFilter=_EXPORT_PART_GLOB)
        .csv(folder)
    )


def _require_folder(spark: SparkSession, folder: str) -> None:
    if not files.exists(spark, folder):
        raise InputError(f"folder '{folder}' does not exist")
