"""Strict, type-aware access to the top-level fields of JSON objects sent by other programs.

`from_json` alone is too permissive for validation: it ignores trailing content, cannot distinguish the
number 0 from the string "0", and rewrites numbers (12677.50 becomes 12677.5). `parse_json_fields` therefore returns
each value as a *token*: a string's content prefixed with one double quote, or the raw JSON text for any other type.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)

from stridebook.functions.numbers import INTEGER_PATTERN, parse_double
from stridebook.functions.text import matches

_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of tokens; null unless the text is exactly one well-formed object."""
    key_pattern = rf'("(?:{"|".join(field_names)})"\s*:\s*)'
    strings_marked = regexp_replace(text, f'{key_pattern}"', r'$1"\\"')
    numbers_quoted = regexp_replace(
        strings_marked, f"{key_pattern}({_JSON_NUMBER})", '$1"$2"'
    )
    # The parser only reaches the "complete" sentinel if there is no trailing content after the object.
    envelope = concat(lit('{"objects":['), numbers_quoted, lit('],"complete":true}'))
    fields_ddl = ", ".join(f"{name} string" for name in field_names)
    parsed = from_json(
        envelope,
        f"objects array<struct<{fields_ddl}>>, complete boolean, malformed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(result: Column) -> Column:
        return when(
            result.malformed.isNull() & result.complete & (size(result.objects) == 1),
            get(result.objects, 0),
        )

    # Wrap the value in a one-element array so it is parsed only once, however often it is referenced.
    return transform(array(parsed), extract_single_object)[0]


def token_text(token: Column) -> Column:
    """Return any token as text: a string's content, or a number as originally written."""
    return coalesce(token_string(token), token)


def token_string(token: Column) -> Column:
    """Return the content of a JSON string; null for other types."""
    return when(token.startswith('"'), substr(token, lit(2)))


def token_double(token: Column) -> Column:
    """Parse a JSON number as a double; null for other types, including numeric strings."""
    return parse_double(token)


def token_whole(token: Column, integer_type: str = "bigint") -> Column:
    """Parse a JSON integer (no fraction or exponent); null for other values or on overflow."""
    return when(matches(token, INTEGER_PATTERN), token.try_cast(integer_type))


def token_equals_boolean(token: Column, expected: bool) -> Column:
    """Return whether the token is the JSON boolean `expected`. Never null."""
    return token.eqNullSafe("true" if expected else "false")
