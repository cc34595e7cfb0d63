"""Streaming ingestion of requests submitted through the entry form."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridebook.functions.times import utc_now
from stridebook.jobs.intake import store_requests
from stridebook.jobs.notify import build_new_outbox_rows
from stridebook.jobs.run_log import new_run_id
from stridebook.operators.keyed import build_key_range_filter
from stridebook.plans import intake, messages
from stridebook.sources.warehouse import Warehouse
from stridebook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    start,
)


def take_in_submissions(
    warehouse: Warehouse, schedule: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Write each request once, as an activity or to quarantine, and upsert the daily `submission_counts`.

    Distinct person counts are not additive across micro-batches. Stored requests are therefore recorded in the narrow
    `request_outcomes` table, from which the days affected by a batch are recomputed. This makes replays idempotent.
    """
    outcomes_table = warehouse.table("request_outcomes")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with warehouse.staged(intake.validate_requests(batch_df)) as validated_df:
            store_requests(warehouse, validated_df)
            outcomes_df = intake.get_request_outcomes(validated_df)
            outcomes_table.append(outcomes_table.absent(outcomes_df))
            affected_days_df = outcomes_table.read().filter(
                build_key_range_filter(outcomes_df, "jour")
            )
        warehouse.table("submission_counts").merge(
            intake.daily_counts(affected_days_df)
        )

    return start(
        warehouse,
        "submission_intake",
        read_table_stream(warehouse, "submissions", schedule),
        process_batch,
        schedule,
    )


def take_in_and_announce(
    warehouse: Warehouse, schedule: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Write each request once and, in the same micro-batch, enqueue and log a congratulation for each accepted one.

    The activity is written first, then the outbox message, then the log record, and each write inserts only missing
    rows. A message is therefore never enqueued before its activity is stored, and a replay completes a partial batch.
    """
    run_id = new_run_id()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with warehouse.staged(intake.validate_requests(batch_df)) as validated_df:
            store_requests(warehouse, validated_df)
            activities_df = intake.get_accepted_activities(validated_df)
            warehouse.table("outbox").append(
                build_new_outbox_rows(warehouse, activities_df)
            )
            warehouse.table("flow_runs").insert_absent(
                messages.build_entry_log(activities_df, run_id, utc_now())
            )

    return start(
        warehouse,
        "entry_announcement",
        read_table_stream(warehouse, "submissions", schedule),
        process_batch,
        schedule,
    )
