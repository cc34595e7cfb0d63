"""Select activities to announce, format their chat messages, and build alerts for failed runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    lit,
    nullif,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

from stridebook.functions import chat
from stridebook.functions.display import chat_distance, chat_duration
from stridebook.functions.json_fields import (
    parse_json_fields,
    token_equals_boolean,
    token_whole,
)
from stridebook.functions.text import fill_template, null_to_empty, strip
from stridebook.functions.times import timestamp_literal, minutes
from stridebook.operators.keyed import latest_per_key, build_key_range_filter
from stridebook.operators.lookup import lookup_join
from stridebook.operators.ordering import number_rows
from stridebook.plans.intake import MANUAL_SOURCE
from stridebook.sources.services import (
    SUCCESS_BODY,
    SUCCESS_STATUS,
    MAX_ERROR_BODY_CHARS,
)

# The outbox holds one message per activity and `occasion`; this value identifies the initial announcement.
FIRST_ANNOUNCEMENT = "new"

# Error reported when a post was lost to a network failure or has no recorded response.
NO_ANSWER = "no answer"

# Flows required to compute and validate benefits.
CRITICAL_FLOWS = ("ingest_sheets", "etl_silver", "etl_gold", "quality_check")


def filter_manual_entries(activities: DataFrame) -> DataFrame:
    """Return the activities submitted through the entry form. Bulk loads and tracker data are not announced."""
    return activities.filter(col("source") == MANUAL_SOURCE)


def poll_manual_entries(
    activities: DataFrame, poll_time: datetime, lookback_minutes: int
) -> DataFrame:
    """Return the manual activities recorded since `lookback_minutes` before `poll_time`.

    Spark cannot prune Parquet row groups on a TIMESTAMP_NTZ column. The matching id range is therefore computed
    first from narrow columns, so downstream steps scan only that range of the log.
    """
    since = timestamp_literal(poll_time) - minutes(lit(lookback_minutes))
    entries = filter_manual_entries(activities).filter(col("created_at") >= since)
    return entries.filter(build_key_range_filter(entries, "id"))


def build_congratulations(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Enrich each activity with employee details, formatted metrics, `greeting`, `message` and chat `payload`.

    Activities with no matching employee are kept, with `known` false. Spark computes only the selected columns.
    """
    employee_lookup = employees.select(
        col("id").alias("employee_id"), "prenom", "nom", "bu", lit(True).alias("known")
    )
    sport, emoji = col("sport"), col("emoji")
    distance = col("distance_text")
    duration = col("duration_text")
    derived_cols = {
        "activity_id": col("id"),
        "known": col("known").isNotNull(),
        "sport": strip(col("sport_type")),
        "distance_text": chat_distance(col("distance_m")),
        "duration_text": chat_duration(col("duree_s")),
    }
    headline = concat_ws(
        " ",
        "greeting",
        chat.format_activity_sentence(col("id"), sport, distance, duration),
    )
    fields = {
        "field_distance": chat.field(
            "Distance", when(col("distance_m") != 0, distance)
        ),
        "field_duration": chat.field("Durée", when(col("duree_s") != 0, duration)),
        "field_bu": chat.field("BU", nullif("bu", lit(""))),
    }
    field_cols = [col(name) for name in fields]
    payload = chat.payload(
        col("message"), field_cols, fill_template(chat.FOOTER, emoji=emoji, sport=sport)
    )
    return (
        lookup_join(activities, employee_lookup, "employee_id", spread_by="id")
        .withColumns(derived_cols)
        .withColumn("emoji", chat.sport_emoji(sport))
        .withColumn("greeting", chat.greeting(emoji, col("prenom"), col("nom")))
        .withColumns(
            {
                "message": concat_ws(
                    "\n", headline, chat.format_comment(col("commentaire"))
                ),
                **fields,
            }
        )
        .withColumns({"nb_blocks": chat.count_blocks(field_cols), "payload": payload})
    )


def format_poll_listing(queued: DataFrame) -> DataFrame:
    """Number the outbox rows oldest first and format employee names for display."""
    return number_rows(
        queued.drop("payload"), ["created_at", "activity_id"], "rang"
    ).select(
        "activity_id",
        "rang",
        "employee_id",
        "created_at",
        null_to_empty(col("prenom")).alias("prenom"),
        coalesce("nom", lit(chat.UNKNOWN_NAME)).alias("nom"),
        null_to_empty(col("bu")).alias("bu"),
        "greeting",
        "message",
    )


def get_announced_entries(outbox: DataFrame, form_activities: DataFrame) -> DataFrame:
    """Return the first announcement of each activity that has a `request_id`."""
    requests = form_activities.select("request_id", col("id").alias("activity_id"))
    first_announcements = outbox.filter(col("occasion") == FIRST_ANNOUNCEMENT).drop(
        "occasion", "prenom", "nom", "bu"
    )
    return requests.join(first_announcements, "activity_id").select(
        "request_id", *first_announcements.columns
    )


def build_entry_log(entries: DataFrame, run_id: str, logged_at: datetime) -> DataFrame:
    """Build a run log record for each stored and announced entry, keyed by its activity id."""
    metadata = struct(
        col("id").alias("activity_id"),
        col("sport_type").alias("sport"),
        lit(True).alias("announced"),
    )
    literals = {
        "run_id": run_id,
        "flow_name": "manual_entry",
        "etape": "announce",
        "statut": "SUCCESS",
        "nb_lignes": 1,
    }
    return entries.select(
        "id",
        *[
            lit(value).alias(name)
            for name, value in (literals | {"duree_ms": None, "erreur": None}).items()
        ],
        *[timestamp_literal(logged_at).alias(name) for name in ("debut", "fin")],
        to_json(metadata).alias("metadata"),
    )


def find_failed_announcements(flow_runs: DataFrame) -> DataFrame:
    """Return the activities whose chat message the entry form logged as unsent, with their failure counts.

    Each additional failure produces a new `occasion`, so the activity can be announced again.
    """
    entries = flow_runs.filter(
        (col("flow_name") == "manual_entry") & col("metadata").contains("false")
    )
    parsed = entries.select(
        parse_json_fields(col("metadata"), ["activity_id", "chat_sent"]).alias(
            "details"
        )
    )
    unsent_id = when(
        token_equals_boolean(col("details.chat_sent"), False),
        token_whole(col("details.activity_id")),
    )
    # Drop nulls with explode rather than a filter, which Spark would push down, parsing the JSON a second time.
    return (
        parsed.select(explode(array_compact(array(unsent_id))).alias("activity_id"))
        .groupBy("activity_id")
        .agg(count("*").alias("nb_requests"))
        .withColumn(
            "occasion", fill_template("failure {count}", count=col("nb_requests"))
        )
    )


def get_activities_to_resend(activities: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the activities listed by `find_failed_announcements`, regardless of source, with their `occasion`."""
    return activities.join(
        requests.select(col("activity_id").alias("id"), "occasion"), "id"
    )


def build_resend_report(requests: DataFrame, outbox: DataFrame) -> DataFrame:
    """Join each resend request to its queued message, with `found` false if the activity no longer exists."""
    found = col("message").isNotNull().alias("found")
    joined = requests.join(outbox, ["activity_id", "occasion"], "left")
    return joined.select(
        "activity_id", "nb_requests", found, "employee_id", "greeting", "message"
    )


def with_delivery_receipts(
    queued: DataFrame, chat_responses: DataFrame, max_attempts: int
) -> DataFrame:
    """Add `accepted`, `attempts` and the last `error` from the chat service's responses for each `activity_id`.

    A message is attempted until accepted, up to `max_attempts` times; responses after that are ignored. An attempt
    with no recorded response counts as failed, and duplicate responses resolve to the latest one. Responses are
    partially aggregated to one row per activity before the shuffle, regardless of the number of retries.
    """
    status, body = col("http_status"), col("body")
    http_error = concat_ws(
        ": ", format_string("HTTP %d", status), substring(body, 1, MAX_ERROR_BODY_CHARS)
    )
    is_accepted = (status == SUCCESS_STATUS) & (body == SUCCESS_BODY)
    error = (
        when(is_accepted, None).when(status.isNull(), NO_ANSWER).otherwise(http_error)
    )
    outcome = struct("response_id", is_accepted.alias("accepted"), error.alias("error"))
    attempt_outcomes = [
        F.max(when(col("attempt") == attempt, outcome))
        for attempt in range(1, max_attempts + 1)
    ]
    outcomes_by_activity = chat_responses.groupBy("activity_id").agg(
        array(*attempt_outcomes).alias("outcomes")
    )

    accepted_attempt = nullif(array_position("outcomes.accepted", True), lit(0))
    last_error = coalesce(get("outcomes.error", max_attempts - 1), lit(NO_ANSWER))
    return queued.join(outcomes_by_activity, "activity_id", "left").select(
        *queued.columns,
        accepted_attempt.isNotNull().alias("accepted"),
        coalesce(accepted_attempt, lit(max_attempts)).cast("int").alias("attempts"),
        when(accepted_attempt.isNull(), last_error).alias("error"),
    )


def get_final_receipts(deliveries: DataFrame) -> DataFrame:
    """Return one receipt per message: the accepted one if any, otherwise the most recent."""
    ranked = deliveries.withColumn(
        "rank", struct("accepted", "attempted_at", "attempts", "error")
    )
    return latest_per_key(ranked, ["message_key"], "rank").drop("rank")


def build_failure_alerts(flow_runs: DataFrame) -> DataFrame:
    """Build one alert per failed run, with the first line of its error as `cause` and a chat `payload`."""
    failed = flow_runs.filter(col("statut") == "FAILED").select(
        "id",
        "flow_name",
        "run_id",
        "debut",
        when(col("flow_name").isin(*CRITICAL_FLOWS), "high")
        .otherwise("low")
        .alias("criticality"),
        substring_index("erreur", "\n", 1).alias("cause"),
    )
    text = concat_ws(
        "\n",
        fill_template(
            "⛔ Le traitement {flow} a échoué (criticité {level}).",
            flow=failed.flow_name,
            level=failed.criticality,
        ),
        fill_template("Identifiant : {run_id}", run_id=failed.run_id),
        fill_template("Motif : {cause}", cause=failed.cause),
    )
    return failed.withColumn("payload", to_json(struct(text.alias("text"))))
