"""Fuzz cleaning and request validation against pure-Python references, using randomly mutated values."""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql.functions import struct

from stridebook.functions import cleaning
from stridebook.functions.json_fields import parse_json_fields, token_text
from tests.support import apply_column_function


def mutate_samples(
    samples: Sequence[str], alphabet: str, count: int = 50_000
) -> list[str]:
    """Return distinct variants of the samples with up to three characters inserted, deleted or replaced."""
    rng, variants = random.Random(9), set()
    for _ in range(count):
        chars = list(rng.choice(samples))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        variants.add("".join(chars))
    return sorted(variants)


def parse_decimal(text: str) -> Decimal | None:
    try:
        return Decimal(text) if set(text) <= set("0123456789+-.eE") else None
    except InvalidOperation:
        return None


def staff_number(text: str) -> str | None:
    value = parse_decimal(text)
    if value is not None and value.copy_abs() < 10**15:
        return str(int(value))
    return None if text.lower() in ("", "nan", "none") else text


def salary(text: str) -> Decimal | None:
    value = parse_decimal(text)
    in_range = value is not None and value.copy_abs() < Decimal("9999999999.995")
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None


def day(text: str) -> date | None:
    if 1000 < (parse_decimal(text) or 0) < 100_000:
        return date(1899, 12, 30) + timedelta(int(parse_decimal(text)))
    for date_format in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y"):
        try:
            if text.count(" ") == date_format.count(" ") and "\xa0" not in text:
                return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


NUMBERS = [
    "12677.0",
    "0012677",
    "1.2677E+04",
    "-30940.555",
    "999999999999999.5",
    "9999999999.99",
    "5e-3",
    "nan",
]
DATES = [
    "1990-07-06 23:59:59",
    "2000-2-29",
    "31/12/1999",
    "02/28/2001",
    "33060.5",
    "99999",
    "1001",
]


@pytest.mark.parametrize(
    "clean, by_hand, samples",
    [
        (cleaning.clean_staff_number, staff_number, NUMBERS),
        (cleaning.clean_salary, salary, NUMBERS),
        (cleaning.clean_date, day, DATES),
    ],
)
def test_cleaning_matches_python_reference(spark, clean, by_hand, samples):
    values = mutate_samples(samples, "0011239965+-./:eE, \xa0d")
    assert dict(zip(values, apply_column_function(spark, clean, values))) == {
        value: by_hand(value.strip()) for value in values
    }


def test_json_parsing_matches_strict_parser(spark):
    def parse_with_python(body: str) -> tuple[bool, str | None]:
        try:
            parsed = json.loads(body, parse_int=str, parse_float=str)
        except ValueError:
            return False, None
        return (True, parsed.get("a")) if isinstance(parsed, dict) else (False, None)

    def parse_with_spark(body):
        fields = parse_json_fields(body, ["a", "b"])
        return struct(fields.isNotNull(), token_text(fields["a"]))

    samples = [
        '{"a": -10.50e1, "b": "x"}',
        r'{"b":1,"a":"\"a\": 2"}',
        '{"c": {"a": 1}, "d": [null], "a": 0}',
        "{}",
    ]
    bodies = mutate_samples(samples, '{}[]":,\\ 01.e-a\n')
    assert dict(
        zip(bodies, apply_column_function(spark, parse_with_spark, bodies))
    ) == {body: parse_with_python(body) for body in bodies}
