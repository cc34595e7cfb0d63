"""Test column functions on individual values. All dirty input values are synthetic."""

import math
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, struct

from stridebook import Parameters
from stridebook.errors import ConfigurationError
from stridebook.functions import cleaning, display
from stridebook.functions.benefits import compute_bonus, is_bonus_eligible
from stridebook.functions.json_fields import (
    parse_json_fields,
    token_double,
    token_equals_boolean,
    token_string,
    token_text,
    token_whole,
)
from stridebook.functions.numbers import rounded_mean, rounded_sum
from stridebook.functions.text import fill_template, strip
from tests.support import collect_by_key, apply_column_function


def assert_maps(
    spark, column_func, cases: dict, input_type: pa.DataType = pa.string()
) -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, column_func, list(cases), input_type),
            )
        )
        == cases
    )


STAFF_NUMBER_CASES = {
    **dict.fromkeys(
        [
            "12677",
            "12677.0",
            "0012677",
            "12677.7",
            "1.2677E+04",
            "+12677.",
            "\xa012677\n",
        ],
        "12677",
    ),
    **dict.fromkeys([None, "", " \t", "nan", "NONE"], None),
    **dict.fromkeys(
        ["-0.5", ".5", "0e999999999", "1e-999999999", "0." + "9" * 50], "0"
    ),
    **{
        text: text
        for text in [
            "EXT-12",
            "12677,0",
            "12677D",
            "inf",
            "NaT",
            "1e15",
            "1e999999999",
            "١٢",
            ".",
            "1 2",
        ]
    },
    "-12.9": "-12",
    "999999999999999.9": "999999999999999",
    "1000000000000000": "1000000000000000",
    "1000000000000000.0": "1000000000000000.0",
    "0" * 40 + "7": "7",
}

SPORT_CASES = {
    "Runing": "Running",
    " RUNING\t": "Running",
    "TENNIS DE TABLE": "Tennis de table",
    "équitation": "Équitation",
    "VTT": "Vtt",
    "ski  DE fond": "Ski  de fond",
    "🏓 PONG": "🏓 pong",
    "x": "X",
    **dict.fromkeys([None, "", "NaN", "None"], None),
}


def test_strip_removes_only_unicode_whitespace(spark):
    padding = "".join(filter(str.isspace, map(chr, range(0x20, 0x3001)))) + "\t\n\v\f\r"
    non_whitespace = "\N{ZERO WIDTH SPACE}a\0"
    assert_maps(
        spark,
        strip,
        {
            f"{padding}a \n b{padding}": "a \n b",
            padding: "",
            non_whitespace: non_whitespace,
            None: None,
        },
    )


def test_clean_staff_number(spark):
    assert_maps(spark, cleaning.clean_staff_number, STAFF_NUMBER_CASES)


def test_clean_sport(spark):
    assert_maps(spark, cleaning.clean_sport, SPORT_CASES)


@pytest.mark.parametrize(
    "clean, cases",
    [
        (cleaning.clean_staff_number, STAFF_NUMBER_CASES),
        (cleaning.clean_sport, SPORT_CASES),
    ],
)
def test_cleaning_is_idempotent(spark, clean, cases):
    assert_maps(spark, clean, {cleaned: cleaned for cleaned in cases.values()})


def test_clean_date(spark):
    valid_dates = [
        "33060",
        "33060.9",
        "3.306E4",
        "1990-07-06",
        "1990-7-6 0:0:0",
        "06/07/1990",
        "6/7/1990\n",
    ]
    invalid_dates = [
        "1000",
        "100000",
        "19870412",
        "31/02/1988",
        "1990-07-06T00:00:00",
        "1990-07-06 24:00:00",
        "90-07-06",
    ]
    cases = {
        **dict.fromkeys(valid_dates, date(1990, 7, 6)),
        **dict.fromkeys(
            [
                *invalid_dates,
                "1990-07-06 12:00",
                "0000-01-01",
                "13/13/1990",
                "inf",
                "NaT",
                "",
                None,
            ],
            None,
        ),
        "04/23/1990": date(1990, 4, 23),
        "29/02/2000": date(2000, 2, 29),
        "1000.5": date(1902, 9, 26),
        "1582-10-10": date(1582, 10, 10),
    }
    assert_maps(spark, cleaning.clean_date, cases)


def test_clean_salary(spark):
    cases = {
        "30940.0": Decimal("30940.00"),
        "2.675": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        " 3.4415E+04\xa0": Decimal("34415.00"),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            [
                "9999999999.995",
                "1e15",
                "36760,0",
                "36 210",
                "5 €",
                "12d",
                "inf",
                "nan",
                "",
                None,
            ],
            None,
        ),
    }
    assert_maps(spark, cleaning.clean_salary, cases)


def test_clean_leave_days(spark):
    cases = {
        "27.5": 27,
        "-2.5": -2,
        " +3 ": 3,
        "7.x": 7,
        **dict.fromkeys([".5", "27,5", "27 j", "2147483648", None]),
    }
    assert_maps(spark, cleaning.clean_leave_days, cases)


def test_clean_commute(spark):
    cases = {
        "Marche/running": "marche_running",
        "MARCHE/RUNING ": "marche_running",
        "VÉLO/Trottinette/Autres": "velo_trottinette",
        "Transports en commun": "transports_commun",
        "véhicule thermique/électrique": "vehicule",
        **dict.fromkeys(
            [
                "ve\N{COMBINING ACUTE ACCENT}lo/trottinette/autres",
                "vehicule",
                "Marche / running",
                None,
            ]
        ),
    }
    assert_maps(spark, cleaning.clean_commute, cases)


def test_bonus_eligibility_distance_threshold_is_inclusive(spark):
    cases = {
        ("marche_running", 15.0): True,
        ("marche_running", 15.01): False,
        ("velo_trottinette", 25.0): True,
        ("velo_trottinette", 26.0): False,
        ("velo_trottinette", math.nan): False,
        ("transports_commun", 5.0): False,
        ("vehicule", 3.0): False,
        ("marche_running", None): False,
        (None, 1.0): False,
    }
    commute_type = pa.struct({"mode": pa.string(), "km": pa.float64()})
    assert_maps(
        spark,
        lambda commute: is_bonus_eligible(commute["mode"], commute["km"], Parameters()),
        cases,
        commute_type,
    )


def test_bonus_rounds_exact_halves_away_from_zero(spark):
    cases = {
        Decimal("30000.10"): Decimal("1500.01"),
        Decimal("-0.10"): Decimal("-0.01"),
        None: Decimal(0),
    }
    assert_maps(
        spark,
        lambda salary: compute_bonus(salary, lit(True), Decimal("0.05")),
        cases,
        pa.decimal128(12, 2),
    )


def test_chat_distance_and_duration_formatting(spark):
    distances = {
        10800.0: "10,8 km",
        10250.0: "10,3 km",
        49.99: "0,0 km",
        1e18: "1000000000000000,0 km",
    }
    assert_maps(
        spark,
        display.chat_distance,
        distances | dict.fromkeys([0.0, -5.0, math.nan, None], ""),
        pa.float64(),
    )
    durations = {
        2760: "46 min",
        59: "0 min",
        3600: "1h",
        3659: "1h",
        3900: "1h 05min",
        360000: "100h",
    }
    assert_maps(
        spark,
        display.chat_duration,
        durations | dict.fromkeys([0, -60, None], "?"),
        pa.int32(),
    )


def test_page_distance_and_duration_formatting(spark):
    distances = {
        10800.0: "10.8 km",
        -1050.0: "-1.1 km",
        -49.0: "0.0 km",
        999.0: "1.0 km",
        0.0: "—",
        None: "—",
    }
    assert_maps(spark, display.page_distance, distances, pa.float64())
    durations = {
        2760: "46min",
        3600: "1h00",
        3900: "1h05",
        -61: "-2min",
        -7200: "-120min",
        0: "—",
        None: "—",
    }
    assert_maps(spark, display.page_duration, durations, pa.int32())


def test_fill_template_preserves_braces_in_values(spark):
    assert_maps(
        spark,
        lambda text: fill_template("<{a}{b}>", a=text, b=lit(1)),
        {"{b}": "<{b}1>", None: None},
    )


def test_sum_and_mean_round_using_decimal_representation(spark):
    groups = {
        "tie": [0.1, 0.2, 0.705],
        "negative tie": [-1.005],
        "many digits": [0.0049999999999, 0.0000000000001],
        "just short of a tie": [1.0049999999999997],
        "large": [123456789012345.67, -123456789012345.0],
        "beyond decimals": [1e300, 3e300],
        "unknown": [None],
    }
    df = spark.createDataFrame(
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    aggregates = array(rounded_sum(df.x, 2), rounded_mean(df.x, 2)).alias("figures")
    assert collect_by_key(df.groupBy("name").agg(aggregates), "name", "figures") == {
        "tie": [1.01, 0.34],
        "negative tie": [-1.01, -1.01],
        "many digits": [0.01, 0.0],
        "just short of a tie": [1.0, 1.0],
        "large": [0.67, 0.34],
        "beyond decimals": [4e300, 2e300],
        "unknown": [None, None],
    }


def test_json_parsing_preserves_value_type_and_literal_text(spark):
    def parse_field(text):
        token = parse_json_fields(text, ["a"])["a"]
        converters = (token_text, token_string, token_whole, token_double)
        return struct(
            *[convert(token) for convert in converters],
            token_equals_boolean(token, True),
        )

    cases = {
        '{"a": 12}': ("12", None, 12, 12.0, False),
        '{"a": "12"}': ("12", "12", None, None, False),
        '{"a" : 12677.50}': ("12677.50", None, None, 12677.5, False),
        '{"a":1E3}': ("1E3", None, None, 1000.0, False),
        '{"a": true}': ("true", None, None, None, True),
        '{"a": "true"}': ("true", "true", None, None, False),
        r'{"a": "\"a\": 1\n"}': ('"a": 1\n', '"a": 1\n', None, None, False),
        '{"b": {"a": 1}, "a": null}': (None, None, None, None, False),
    }
    assert_maps(spark, parse_field, cases)


def test_json_parsing_requires_single_well_formed_object(spark):
    malformed = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    other_invalid = [
        '{"a": 1,}',
        '{"a": 1',
        '[{"a": 1}]',
        "[]",
        "null",
        '"a"',
        "5",
        "",
        None,
    ]
    cases = dict.fromkeys(malformed + other_invalid, False) | dict.fromkeys(
        ["{}", ' {"b": [1, {}]}\n'], True
    )
    assert_maps(spark, lambda text: parse_json_fields(text, ["a"]).isNotNull(), cases)


def test_parameters_parse_casts_values_and_applies_defaults():
    parsed = Parameters.parse(
        {"taux_prime": " 0.07\xa0", "min_activites_be": "+8", "params_version": " v2 "}
    )
    assert parsed == Parameters(
        taux_prime=Decimal("0.07"), min_activites_be=8, params_version=" v2 "
    )


@pytest.mark.parametrize(
    "key, text",
    [
        ("taux_prime", "0,05"),
        ("seuil_velo_km", "inf"),
        ("min_activites_be", "15.5"),
        ("nb_jours_bienetre", "3000000000"),
    ],
)
def test_invalid_parameter_raises_error_with_key_name(key, text):
    with pytest.raises(ConfigurationError, match=key):
        Parameters.parse({key: text})
