"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, least, lit, make_dt_interval, trunc

# Exceeds the span between any two dates with four-digit years, but stays well below timestamp overflow.
MAX_INTERVAL_DAYS = 4_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def format_month_partition(timestamp: datetime) -> str:
    """Format a timestamp as a month partition value, such as '2025-06'."""
    return timestamp.isoformat()[:7]


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return make_dt_interval(
        days=lit(max(-MAX_INTERVAL_DAYS, min(count, MAX_INTERVAL_DAYS)))
    )


def minutes(count: Column) -> Column:
    """Return an interval of `count` minutes."""
    return expr("INTERVAL 1 MINUTE") * least(count, lit(MAX_INTERVAL_DAYS * 24 * 60))


def seconds(count: Column) -> Column:
    """Return an interval of `count` seconds."""
    return expr("INTERVAL 1 SECOND") * count


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from `start` to `end`, truncated to whole seconds."""
    return (end - start).cast("bigint")
