"""Format labels and numbers for dashboards, the entry page and chat messages."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    floor,
    format_string,
    isnan,
    lpad,
    quarter,
    translate,
    when,
    year,
)

from stridebook.functions.commutes import BICYCLE, ON_FOOT, PUBLIC_TRANSPORT, VEHICLE
from stridebook.functions.numbers import integer_divide
from stridebook.functions.text import fill_template, case_when, recode

# Dashboard labels by commute mode.
COMMUTE_LABELS = {
    ON_FOOT: "Marche / Running",
    BICYCLE: "Vélo / Trottinette",
    PUBLIC_TRANSPORT: "Transports en commun",
    VEHICLE: "Véhicule",
}

# The three dashboard binning schemes for activity counts. Each maps a band's inclusive lower bound to its label.
ACTIVITY_LEVELS = {
    0: "Peu actif (0-4)",
    5: "Occasionnel (5-14)",
    15: "Actif (15-24) — éligible BE",
    25: "Très actif (25+)",
}
FINE_ACTIVITY_LEVELS = {
    0: "0 — Aucune activité",
    1: "1-4 — Peu actif",
    5: "5-14 — Occasionnel",
    15: "15-29 — Actif (éligible BE)",
    30: "30+ — Très actif",
}
HISTOGRAM_BANDS = {
    0: "0 activité",
    1: "1-4 activités",
    5: "5-14 activités",
    15: "15-29 activités (éligibles BE)",
    30: "30+ activités",
}

NULL_PLACEHOLDER = "—"


def commute_label(commute_mode: Column) -> Column:
    """Return the dashboard label for a commute mode; unknown values pass through unchanged."""
    return recode(commute_mode, COMMUTE_LABELS, default=commute_mode)


def band_label(count: Column, bands: Mapping[int, str]) -> Column:
    """Return the label of the highest band whose lower bound is at most `count`."""
    return case_when(
        [
            (count >= lower_bound, bands[lower_bound])
            for lower_bound in sorted(bands, reverse=True)
        ]
    )


def month_label(date: Column) -> Column:
    """Format a date as a month label, such as 'Mar 2025'."""
    return date_format(date, "MMM yyyy")


def quarter_label(date: Column) -> Column:
    """Format a date as a quarter label, such as 'T3 2025'."""
    return fill_template("T{quarter} {year}", quarter=quarter(date), year=year(date))


def chat_distance(distance_m: Column) -> Column:
    """Format a distance for chat, such as '10,8 km'; '' unless the distance is positive."""
    return when(
        (distance_m > 0) & ~isnan(distance_m), _format_kilometres(distance_m, ",")
    ).otherwise("")


def chat_duration(duration_s: Column) -> Column:
    """Format a duration for chat, such as '46 min', '1h' or '1h 05min'; '?' unless the duration is positive."""
    hours, minutes = _split_hours_minutes(duration_s)
    return (
        when(duration_s.isNull() | (duration_s <= 0), "?")
        .when(hours == 0, fill_template("{minutes} min", minutes=minutes))
        .when(minutes == 0, fill_template("{hours}h", hours=hours))
        .otherwise(
            fill_template(
                "{hours}h {minutes}min", hours=hours, minutes=_pad_two_digits(minutes)
            )
        )
    )


def page_distance(distance_m: Column) -> Column:
    """Format a distance for the entry page, such as '10.8 km'; a dash for null, NaN or zero."""
    return when(
        (distance_m != 0) & ~isnan(distance_m), _format_kilometres(distance_m, ".")
    ).otherwise(NULL_PLACEHOLDER)


def page_duration(duration_s: Column) -> Column:
    """Format a duration for the entry page, such as '46min' or '1h05'; a dash for null or zero."""
    hours, minutes = _split_hours_minutes(duration_s)
    return (
        when(duration_s.isNull() | (duration_s == 0), NULL_PLACEHOLDER)
        .when(hours <= 0, fill_template("{minutes}min", minutes=floor(duration_s / 60)))
        .otherwise(
            fill_template(
                "{hours}h{minutes}", hours=hours, minutes=_pad_two_digits(minutes)
            )
        )
    )


def _format_kilometres(distance_m: Column, decimal_separator: str) -> Column:
    """Format as km to one decimal, rounding half away from zero. Ties fall on whole metres, so integers are exact."""
    tenths = integer_divide(floor(F.abs(distance_m)) + 50, 100)
    exact_text = fill_template(
        "{sign}{whole}" + decimal_separator + "{tenth} km",
        sign=when(distance_m <= -50, "-").otherwise(""),
        whole=integer_divide(tenths, 10),
        tenth=tenths % 10,
    )
    fallback_text = translate(
        format_string("%.1f km", distance_m / 1000), ".", decimal_separator
    )
    return when(F.abs(distance_m) < 1e15, exact_text).otherwise(fallback_text)


def _split_hours_minutes(duration_s: Column) -> tuple[Column, Column]:
    return integer_divide(duration_s, 3600), integer_divide(duration_s % 3600, 60)


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
