"""Parse CSV text stored in a column into records and cells (RFC 4180, with LF or CRLF line endings).

Spark's CSV reader requires files with the same schema, and `from_csv` parses one record at a time, so neither
handles sheets stored as column values, each with its own header. All quantifiers are possessive, so the patterns
run in linear time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

from stridebook.functions.text import BYTE_ORDER_MARK

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_NON_EMPTY_RECORD = rf"(?!\r?\n|\z){_CELL}(?:,{_CELL})*+"


def records(text: Column) -> Column:
    """Split CSV text into an array of records, skipping empty lines and preserving line breaks inside quotes."""
    return regexp_extract_all(_strip_byte_order_mark(text), lit(_NON_EMPTY_RECORD), 0)


def extract_header_record(text: Column) -> Column:
    """Extract the header record of a file; null if the file is empty."""
    return regexp_substr(_strip_byte_order_mark(text), lit(_NON_EMPTY_RECORD))


def parse_cells(record: Column) -> Column:
    """Split a record into an array of unquoted, unescaped cell values."""
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def has_unclosed_quote(record: Column) -> Column:
    """Return whether the last cell of a record begins with a quote that is never closed."""
    return record.rlike(rf'\A(?:{_CELL},)*+"{_QUOTED_CONTENT}\z')


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, rf'\A"({_QUOTED_CONTENT})"?+', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def _strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
