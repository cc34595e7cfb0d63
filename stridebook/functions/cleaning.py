"""Parse raw HR and sport sheet cells into typed values. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    lit,
    lower,
    regexp_replace,
    substr,
    substring,
    substring_index,
    upper,
    when,
)

from stridebook.functions.commutes import BICYCLE, ON_FOOT, PUBLIC_TRANSPORT, VEHICLE
from stridebook.functions.numbers import AMOUNT_TYPE, INTEGER_PATTERN, parse_decimal
from stridebook.functions.text import (
    NULL_TOKENS,
    has_value,
    matches,
    trim_to_null,
    recode,
    strip,
)

DATE_NULL_TOKENS = (*NULL_TOKENS, "nat")

# Epoch for spreadsheet serial dates; only numbers strictly between 1000 and 100000 are treated as dates.
SERIAL_EPOCH = "1899-12-30"
SERIAL_DATE_THRESHOLD = 1000

# Maps lowercase HR form answers to canonical commute modes.
COMMUTE_SPELLINGS = {
    "marche/running": ON_FOOT,
    "marche/runing": ON_FOOT,
    "vélo/trottinette/autres": BICYCLE,
    "velo/trottinette/autres": BICYCLE,
    "transports en commun": PUBLIC_TRANSPORT,
    "véhicule thermique/électrique": VEHICLE,
    "vehicule thermique/electrique": VEHICLE,
}

# Known misspellings of sports, in lower case.
SPORT_TYPOS = {"runing": "Running"}

_EMPLOYEE_ID_PATTERN = r"[+-]?0*\d{1,15}(?:\.\d*)?"
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_ISO_DATE = rf"{_YEAR}-\d\d?-\d\d?(?: {_TIME_OF_DAY})?"
_SLASHED_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"


def clean_staff_number(raw: Column) -> Column:
    """Normalise a staff number: '12677.0', '0012677' and '1.2677E+04' all become '12677'.

    Numbers below 10^15 are truncated to integers; other text, such as 'EXT-12', is only trimmed; blanks become null.
    """
    integer_part = when(
        matches(raw, _EMPLOYEE_ID_PATTERN),
        _extract_integer_part(raw).try_cast("bigint"),
    ).otherwise(parse_decimal(raw, "decimal(38,23)").try_cast("bigint"))
    return coalesce(integer_part.cast("string"), trim_to_null(raw))


def clean_date(raw: Column) -> Column:
    """Parse year-month-day (with an optional time), day/month/year, month/day/year or a spreadsheet serial date.

    Ambiguous slash-separated dates are parsed day-first. Any other input returns null.
    """
    text = strip(raw)
    day_first = regexp_replace(text, _SLASHED_DATE, "$3-$2-$1").try_cast("date")
    month_first = regexp_replace(text, _SLASHED_DATE, "$3-$1-$2").try_cast("date")
    # This type allows only five integer digits, which enforces the upper bound on serial dates.
    serial = parse_decimal(raw, "decimal(38,33)")
    return (
        when(matches(raw, _ISO_DATE), substring_index(text, " ", 1).try_cast("date"))
        .when(matches(raw, _SLASHED_DATE), coalesce(day_first, month_first))
        .when(
            serial > SERIAL_DATE_THRESHOLD,
            date_add(lit(SERIAL_EPOCH), serial.try_cast("int")),
        )
    )


def is_unparseable_date(raw: Column, parsed_date: Column) -> Column:
    """Return whether a cell has a value that could not be parsed as a date."""
    return parsed_date.isNull() & has_value(raw, DATE_NULL_TOKENS)


def clean_salary(raw: Column) -> Column:
    """Parse a salary to two decimal places; null for decimal commas, units, words or more than ten integer digits."""
    return parse_decimal(raw, AMOUNT_TYPE)


def clean_leave_days(raw: Column) -> Column:
    """Parse the integer before the first decimal point: '27.5' becomes 27."""
    return when(
        matches(raw, rf"{INTEGER_PATTERN}(?s:\..*)?"),
        _extract_integer_part(raw).try_cast("int"),
    )


def clean_commute(raw: Column) -> Column:
    """Map a form answer to one of the four commute modes; null if it is not recognised."""
    return recode(lower(strip(raw)), COMMUTE_SPELLINGS)


def is_sport_typo(raw: Column) -> Column:
    """Return whether the value is a known misspelling that `clean_sport` corrects. Never null."""
    return raw.isNotNull() & lower(strip(raw)).isin(*SPORT_TYPOS)


def clean_sport(raw: Column) -> Column:
    """Correct known typos in a sport name and capitalise only its first letter; blanks become null."""
    text = strip(raw)
    capitalised = concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))
    return when(has_value(raw), recode(lower(text), SPORT_TYPOS, default=capitalised))


def _extract_integer_part(raw: Column) -> Column:
    return substring_index(strip(raw), ".", 1)
