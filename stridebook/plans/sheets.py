"""Parse site spreadsheets, received as CSV text with columns that vary by site."""

import unicodedata
from collections.abc import Callable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    forall,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    reverse,
    shiftleft,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from stridebook.functions import csv_text
from stridebook.functions.numbers import integer_divide
from stridebook.functions.text import recode, strip
from stridebook.functions.times import timestamp_literal
from stridebook.operators.ordering import number_rows
from stridebook.session import materialize
from stridebook.sources.schemas import HR_HEADERS, SPORT_HEADERS

SHEET_HEADERS = HR_HEADERS | SPORT_HEADERS

# Required columns per sheet type, and their accepted header names in priority order.
REQUIRED_COLUMNS = {
    "rh": ("id_salarie", "nom", "prenom"),
    "sport": ("id_salarie", "sport_type"),
}
CANDIDATE_NAMES = {
    "id_salarie": ("ID salarié", "matricule"),
    "nom": ("Nom", "name", "last_name"),
    "prenom": ("Prénom", "first_name"),
    "sport_type": ("Pratique d'un sport", "sport_type", "sport"),
}

_RECORDS_PER_RUN = 2000
_ROW_NO_BITS = 31
_FIRST_ASSIGNED_ID = 1 << 62


def parse_sheet_records(sheet_files: DataFrame) -> DataFrame:
    """Return one row per CSV data record, with file metadata, a 1-based `row_no` and the `SHEET_HEADERS` columns.

    A trimmed header must equal a column's name or label; the leftmost match is used. Cell values are kept as raw
    strings. Empty cells, missing cells and missing columns become null.

    Files are split into records within their input partition. The records are then repartitioned in chunks, so the
    more expensive cell parsing for a very large file is distributed across many tasks.
    """
    file_columns = [name for name in sheet_files.columns if name != "csv_text"]
    positions = array(
        *[
            _first_header_position(col("headers"), name, label)
            for name, label in SHEET_HEADERS.items()
        ]
    )
    records = (
        sheet_files.withColumn("headers", _parse_headers(col("csv_text")))
        .withColumn("places", positions)
        .select(
            *file_columns,
            "places",
            posexplode(csv_text.records(col("csv_text"))).alias("row_no", "record")
        )
        .filter(col("row_no") > 0)
        .repartition("file_id", integer_divide(col("row_no"), _RECORDS_PER_RUN))
        .withColumn("cells", csv_text.parse_cells(col("record")))
    )
    cells = [
        try_element_at("cells", col("places")[index])
        for index in range(len(SHEET_HEADERS))
    ]
    value_columns = [
        when(cell != "", cell).alias(name) for name, cell in zip(SHEET_HEADERS, cells)
    ]
    return records.select(*file_columns, "row_no", *value_columns)


def with_load_order(sheet_files: DataFrame) -> DataFrame:
    """Add `first_id`, such that `first_id + row_no` orders all records by file, then by row."""
    ranks = materialize(
        number_rows(sheet_files.select("file_id"), ["file_id"], "first_id")
    )
    return sheet_files.join(ranks, "file_id").withColumn(
        "first_id", shiftleft("first_id", _ROW_NO_BITS)
    )


def build_raw_rows(ordered_files: DataFrame) -> DataFrame:
    """Parse the output of `with_load_order` into raw table rows with an ID and load metadata."""
    metadata_renames = {"received_at": "inserted_at", "file_name": "source_file"}
    records = parse_sheet_records(ordered_files).withColumnsRenamed(metadata_renames)
    return records.withColumn("id", col("first_id") + col("row_no")).drop("first_id")


def with_load_metadata(raw_rows: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load time to all-string rows and cast `id` to bigint, generating missing IDs in read order."""
    row_id = coalesce(
        strip(col("id")).cast("bigint"),
        monotonically_increasing_id() + _FIRST_ASSIGNED_ID,
    )
    return raw_rows.withColumns(
        {"id": row_id, "inserted_at": timestamp_literal(load_time)}
    )


def resolve_headers(sheet_files: DataFrame) -> DataFrame:
    """Return the matching header and its 1-based position per file and required column, or nulls if unmatched.

    Matching ignores accents, case and punctuation. The highest-priority matching candidate is used, with ties going
    to the rightmost header. `names_expected` and `headers_found` tell the site what to correct.
    """
    normalise = _make_name_normaliser()

    @arrow_udf("array<string>")
    def normalise_headers(headers: pa.Array) -> pa.Array:
        encoded = headers.values.dictionary_encode()
        normalised = pa.array(
            [normalise(name) for name in encoded.dictionary.to_pylist()], pa.string()
        )
        return pa.ListArray.from_arrays(
            headers.offsets, normalised.take(encoded.indices)
        )

    def resolve_column(column: str) -> Column:
        candidates = CANDIDATE_NAMES[column]
        reverse_position = coalesce(
            *[_place(col("folded_from_right"), normalise(name)) for name in candidates]
        )
        return struct(
            lit(column).alias("logical_column"),
            (size("headers_found") + 1 - reverse_position).alias("column_no"),
            lit(list(candidates)).alias("names_expected"),
        )

    columns_by_kind = {
        kind: array(*map(resolve_column, columns))
        for kind, columns in REQUIRED_COLUMNS.items()
    }
    return (
        sheet_files.filter(col("sheet_kind").isin(*REQUIRED_COLUMNS))
        .withColumn("headers_found", coalesce(_parse_headers(col("csv_text")), array()))
        .withColumn("folded_from_right", normalise_headers(reverse("headers_found")))
        .withColumn("columns", recode(col("sheet_kind"), columns_by_kind))
        .withColumn(
            "file_ok", forall("columns", lambda column: column.column_no.isNotNull())
        )
        .select(
            "file_id", "file_name", "headers_found", "file_ok", inline_outer("columns")
        )
        .withColumn("header_text", try_element_at("headers_found", "column_no"))
    )


def _make_name_normaliser() -> Callable[[str], str]:
    """Return a function that lowercases a name and removes accents and non-alphanumeric characters.

    Spark has no Unicode normalisation. The function is nested so that it is pickled by value for the executors.
    """

    def normalise(name: str) -> str:
        return "".join(filter(str.isalnum, unicodedata.normalize("NFKD", name).lower()))

    return normalise


def _parse_headers(text: Column) -> Column:
    return transform(csv_text.parse_cells(csv_text.extract_header_record(text)), strip)


def _first_header_position(headers: Column, name: str, label: str) -> Column:
    return least(_place(headers, name), _place(headers, label))


def _place(headers: Column, name: str) -> Column:
    return nullif(array_position(headers, name), lit(0)).cast("int")
