"""String helpers for trimming, null handling, small lookups and templating."""

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    regexp_extract,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_PADDING = r"\p{IsWhite_Space}*+"
BYTE_ORDER_MARK = "\ufeff"

# Lowercase placeholders that spreadsheet exports write for empty cells.
NULL_TOKENS = ("", "nan", "none")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` only removes plain spaces."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches a regex, ignoring surrounding whitespace. Cheaper than stripping first."""
    return text.rlike(rf"\A{_PADDING}(?:{pattern}){_PADDING}\z")


def has_value(text: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Check that `text` is not null, blank or a null token. Never returns null."""
    return text.isNotNull() & ~matches(text, f"(?i){'|'.join(null_tokens)}")


def trim_to_null(text: Column) -> Column:
    """Return the trimmed text, or null if it is blank or a null token."""
    return when(has_value(text), strip(text))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def case_when(cases: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Return the value paired with the first true condition, or `default` if none is true."""
    case_expr = when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def recode(
    key: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up `key` in a small literal mapping, returning `default` for null or unmapped keys."""
    return case_when(
        [(key == map_key, value) for map_key, value in mapping.items()], default
    )


def literal_map(mapping: Mapping[str, object]) -> Column:
    """Build a lookup map column; missing keys return null. Unlike `recode`, its generated code has a constant size."""
    return create_map(*[lit(part) for entry in mapping.items() for part in entry])


def fill_template(template: str, **fields: Column) -> Column:
    """Substitute `{name}` placeholders. Braces inside values are preserved; any null value makes the result null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(fields[name].cast("string"))
    return concat(*parts)
