"""Numeric parsing, and deterministic sums and means that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nanvl,
    rint,
    signum,
    try_divide,
    try_sum,
    when,
)

from stridebook.functions.text import matches, strip

INTEGER_PATTERN = r"[+-]?[0-9]+"
_MANTISSA = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DECIMAL_PATTERN = rf"{_MANTISSA}(?:[eE][+-]?[0-9]+)?"
INT_RANGE = range(-(2**31), 2**31)

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_AMOUNT_TYPE = "decimal(22,2)"

_FIXED_POINT_LIMIT = 1e9
_EXACT_DECIMAL_TYPE = "decimal(38,18)"
_EXACT_DECIMAL_LIMIT = 1e15


def parse_double(text: Column) -> Column:
    """Trim and parse a decimal string as a double. Unlike a plain cast, return null for values like 'inf' or '12D'."""
    return when(matches(text, DECIMAL_PATTERN), strip(text).try_cast("double"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a string as an exact decimal, rounded half away from zero to the type's scale; null on overflow."""
    # Exponents like 1e-999999999 must not reach the cast, which would compute all their digits.
    rounds_to_zero = matches(
        text, rf"(?=.*[eE]-0*[1-9]\d{{3}}|[^1-9]*[eE]){DECIMAL_PATTERN}"
    )
    safe_to_cast = matches(text, rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})?")
    return (
        when(rounds_to_zero, "0").when(safe_to_cast, strip(text)).try_cast(decimal_type)
    )


def nan_as_null(measure: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as a non-null value greater than any other."""
    return nanvl(measure, lit(None).cast("double"))


def sum_amounts(amount: Column) -> Column:
    """Aggregate: sum monetary amounts; 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_AMOUNT_TYPE)


def mean_amount(amount: Column) -> Column:
    """Aggregate: average the non-null amounts, rounded to cents. Spark's `avg` would round twice."""
    return try_divide(F.sum(amount), F.count(amount)).cast(AMOUNT_TYPE)


def sum_counts(count: Column) -> Column:
    """Aggregate: sum integer counts; 0 if there are no non-null values."""
    return coalesce(F.sum(count), lit(0))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the ratio of two integers, rounded half away from zero; null if the denominator is 0.

    Scaling before dividing makes every rounding tie end in .5, which a double represents exactly.
    """
    scale = float(10**digits)
    scaled = try_divide(numerator * scale, denominator)
    shifted = scaled + signum(scaled) / 2
    return (shifted - shifted % 1) / scale


def percentage(part: Column, total: Column) -> Column:
    """Return an integer percentage, rounded down; null unless `total` is positive."""
    return when(total > 0, integer_divide(part * 100, total)).cast("int")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def to_thousandths(measure: Column) -> Column:
    """Scale by 1000. Values with up to three decimals become exact integers, avoiding floating-point error in sums."""
    return coalesce(_try_exact_thousandths(measure), measure * 1000)


def rounded_sum(measure: Column, digits: int, unit: int = 1) -> Column:
    """Aggregate: sum a double column and divide by `unit`, rounding half away from zero."""
    return _divide_exact_sum(measure, lit(unit), digits)


def rounded_mean(measure: Column, digits: int, unit: int = 1) -> Column:
    """Aggregate: average a double column and divide by `unit`, rounding half away from zero."""
    return _divide_exact_sum(measure, F.count(measure) * unit, digits)


def _try_exact_thousandths(measure: Column) -> Column:
    thousandths = rint(measure * 1000)
    return when(
        (thousandths / 1000 == measure) & (F.abs(measure) < _FIXED_POINT_LIMIT),
        thousandths,
    )


def _divide_exact_sum(measure: Column, divisor: Column, digits: int) -> Column:
    """Sum doubles by their decimal representation and divide by `divisor`, so ties round deterministically.

    Values with up to three decimals (nearly all) are summed as fixed-point thousandths. Only the rest incur the cost
    of decimal arithmetic, and a group with a value outside the decimal range falls back to floating point.
    """
    fixed_point_sum = F.sum(_try_exact_thousandths(measure))
    other_values = when(_try_exact_thousandths(measure).isNull(), measure)
    max_abs_other = F.max(F.abs(other_values))
    exact_sum = try_sum(other_values.try_cast(_EXACT_DECIMAL_TYPE)) + (
        coalesce(fixed_point_sum, lit(0)) / 1000
    ).try_cast(_EXACT_DECIMAL_TYPE)
    return (
        when(
            max_abs_other.isNull(),
            rounded_ratio(fixed_point_sum, divisor * 1000.0, digits),
        )
        .when(
            max_abs_other < _EXACT_DECIMAL_LIMIT,
            F.round(exact_sum / divisor, digits).cast("double"),
        )
        .otherwise(F.round(F.sum(measure) / divisor, digits))
    )
