"""Streams that write each incoming row, or a message derived from it, exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from stridebook.jobs.notify import build_new_outbox_rows
from stridebook.plans import messages
from stridebook.sources.warehouse import Warehouse
from stridebook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    start,
)


def append_to_bronze(
    warehouse: Warehouse, schedule: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append incoming activities unchanged to `bronze_activities`, deduplicating by `id`."""
    bronze_table = warehouse.table("bronze_activities")
    stream_df = read_table_stream(warehouse, "activities", schedule)
    return start(
        warehouse,
        "bronze_append",
        stream_df,
        lambda batch_df, _: bronze_table.insert_mostly_new(batch_df),
        schedule,
    )


def announce_entries(
    warehouse: Warehouse,
    schedule: TriggerConfig = AVAILABLE_NOW,
    stale_after: str | None = None,
) -> StreamingQuery:
    """Write one congratulation message to `outbox` for each incoming manual activity.

    By default every entry is announced, however late. Setting `stale_after` to an interval such as '1 day' adds a
    watermark that drops entries recorded that long before the latest one seen.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table("outbox").append(
            build_new_outbox_rows(warehouse, batch_df.dropDuplicates(["id"]))
        )

    entries = messages.filter_manual_entries(
        read_table_stream(warehouse, "activities", schedule)
    )
    if stale_after:
        event_time = coalesce("created_at", "date_debut").cast("timestamp")
        entries = entries.withColumn("recorded", event_time).withWatermark(
            "recorded", stale_after
        )
        entries = entries.dropDuplicatesWithinWatermark(["id"]).drop("recorded")
    return start(
        warehouse,
        "announce_recent_entries" if stale_after else "announce_entries",
        entries,
        process_batch,
        schedule,
    )


def alert_on_failures(
    warehouse: Warehouse, schedule: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Write one alert to `alerts` for each failed run in `flow_runs`."""
    alerts_table = warehouse.table("alerts")
    alerts_df = messages.build_failure_alerts(
        read_table_stream(warehouse, "flow_runs", schedule)
    )
    return start(
        warehouse,
        "failure_alerts",
        alerts_df,
        lambda batch_df, _: alerts_table.insert_absent(batch_df),
        schedule,
    )
