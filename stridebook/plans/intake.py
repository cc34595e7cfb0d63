"""Validate entry form requests and convert the valid ones into manual activities."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    when,
)

from stridebook.functions.json_fields import parse_json_fields, token_double, token_text
from stridebook.functions.numbers import parse_decimal, parse_double, sum_counts
from stridebook.functions.text import null_to_empty, strip
from stridebook.functions.times import seconds
from stridebook.operators.keyed import union_all
from stridebook.sources.schemas import get_table_spec

MANUAL_SOURCE = "manual"
ACCEPTED = "accepted"
MISSING_FIELD = "missing_field"
INVALID_NUMBER = "invalid_number"

# Activity ids with this bit set are reserved for form entries. Deriving the id from the request id avoids a shared
# counter, and a redelivered request gets the same id regardless of which job, batch or task processes it.
FORM_ID_BIT = 1 << 62

_FORM_FIELDS = ("employee_id", "sport_type", "duree_min", "distance_km", "commentaire")
_ACTIVITY_COLUMNS = (
    "employee_id",
    "sport_type",
    "date_debut",
    "date_fin",
    "duree_s",
    "distance_m",
    "commentaire",
    "source",
)


def validate_requests(submissions: DataFrame) -> DataFrame:
    """Deduplicate and validate requests, populating either `reject_reason` or the parsed activity columns.

    The reason is 'missing_field' if the body is not a JSON object or lacks the employee, sport or duration, and
    'invalid_number' if the duration or distance cannot be parsed. Malformed bodies never raise an error.
    """
    requests = submissions.dropDuplicates(["request_id"])
    form = col("form")
    extracted = requests.withColumn(
        "form", parse_json_fields(col("body_json"), _FORM_FIELDS)
    ).select(
        *submissions.columns,
        *[null_to_empty(token_text(form[name])).alias(name) for name in _FORM_FIELDS],
        token_double(form["duree_min"]).eqNullSafe(0).alias("zero_duration"),
    )
    parsed = extracted.withColumns(
        {
            "employee_id": strip(col("employee_id")),
            "sport_type": strip(col("sport_type")),
            "duree_s": _parse_minutes_to_seconds(col("duree_min")),
            "km": parse_double(col("distance_km")),
        }
    )
    is_missing = lit("").isin(
        col("employee_id"), col("sport_type"), col("duree_min")
    ) | col("zero_duration")
    numbers_valid = col("duree_s").isNotNull() & (
        (col("distance_km") == "") | (F.abs("km") < math.inf)
    )
    reject_reason = (
        when(is_missing, MISSING_FIELD)
        .when(numbers_valid, None)
        .otherwise(INVALID_NUMBER)
    )
    validated = parsed.withColumns(
        {
            "reject_reason": reject_reason,
            "date_debut": col("received_at"),
            "date_fin": col("received_at") + seconds(col("duree_s")),
            "distance_m": when(
                col("km") > 0, _km_to_metres(col("distance_km"), col("km"))
            ),
            "commentaire": nullif("commentaire", lit("")),
            "source": lit(MANUAL_SOURCE),
        }
    )
    activity_cols = [
        when(col("reject_reason").isNull(), col(name)).alias(name)
        for name in _ACTIVITY_COLUMNS
    ]
    return validated.select(*submissions.columns, "reject_reason", *activity_cols)


def get_accepted_activities(validated: DataFrame) -> DataFrame:
    """Return the accepted requests in the activities schema, each with its source `request_id`."""
    metadata_cols = {
        "id": col("request_id").bitwiseXOR(FORM_ID_BIT),
        "created_at": col("received_at"),
    }
    accepted = validated.filter(col("reject_reason").isNull()).withColumns(
        metadata_cols
    )
    return accepted.select(*get_table_spec("activities").columns, "request_id")


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests in the quarantine schema, with their body and reject reason."""
    rejected = validated.filter(col("reject_reason").isNotNull())
    return rejected.select("request_id", "received_at", "body_json", "reject_reason")


def union_requests(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the outputs of `get_accepted_activities` and `get_rejected_requests`."""
    return union_all([accepted, rejected]).select(
        "request_id", "reject_reason", *_ACTIVITY_COLUMNS
    )


def get_request_outcomes(validated: DataFrame) -> DataFrame:
    """Return each request's outcome and the date it was received."""
    day = col("received_at").cast("date")
    outcome = coalesce("reject_reason", lit(ACCEPTED))
    return validated.select(
        "request_id",
        day.alias("jour"),
        outcome.alias("outcome"),
        "employee_id",
        "duree_s",
    )


def daily_counts(outcomes: DataFrame) -> DataFrame:
    """Aggregate the request count, distinct employee count and total duration in seconds by day and outcome."""
    return outcomes.groupBy("jour", "outcome").agg(
        count("*").alias("nb_requests"),
        count_distinct("employee_id").alias("nb_athletes"),
        sum_counts(col("duree_s")).alias("total_duree_s"),
    )


def _parse_minutes_to_seconds(text: Column) -> Column:
    return (parse_decimal(text, "decimal(38,28)").cast("bigint") * 60).try_cast("int")


def _km_to_metres(km_text: Column, km: Column) -> Column:
    """Convert km to metres, rounded to 0.1 m in exact decimal arithmetic.

    Values that overflow the decimal type fall back to doubles, which have no fraction to round at that magnitude.
    """
    return coalesce(
        (parse_decimal(km_text, "decimal(30,4)") * 1000).cast("double"), km * 1000
    )
