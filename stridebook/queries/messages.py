"""Queries for the congratulation messages sent to the chat channel."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stridebook.jobs import notify
from stridebook.plans import messages
from stridebook.queries.clock import CAMPAIGN_CLOSE
from stridebook.sources.warehouse import Warehouse


def notify_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Build a congratulation message for each activity, with formatted distance and duration."""
    warehouse = Warehouse(spark, folder)
    messages_df = messages.build_congratulations(
        warehouse.read("activities"), warehouse.read("employees")
    )
    return messages_df.select(
        "activity_id", "distance_text", "duration_text", "greeting", "message"
    )


def notify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Build the JSON chat payload for each manual activity."""
    warehouse = Warehouse(spark, folder)
    messages_df = messages.build_congratulations(
        messages.filter_manual_entries(warehouse.read("activities")),
        warehouse.read("employees"),
    )
    return messages_df.select(
        "activity_id",
        "field_distance",
        "field_duration",
        "field_bu",
        "nb_blocks",
        "payload",
    )


def notify_poll(
    spark: SparkSession,
    folder: str,
    poll_time: datetime | None = None,
    lookback_minutes: int = notify.POLL_LOOKBACK_MINUTES,
) -> DataFrame:
    """Poll once, by default as of the latest record, and return the lookback window's messages, oldest first."""
    sandbox = Warehouse(spark, folder).sandbox()
    notify.poll_activities(sandbox, poll_time, lookback_minutes)
    return messages.format_poll_listing(sandbox.read("last_poll"))


def notify_resend(spark: SparkSession, folder: str) -> DataFrame:
    """Resend failed notifications and report those whose activity no longer exists."""
    sandbox = Warehouse(spark, folder).sandbox()
    failed_df = messages.find_failed_announcements(sandbox.read("flow_runs"))
    notify.resend_notifications(sandbox)
    return messages.build_resend_report(failed_df, sandbox.read("outbox"))


def notify_delivery(
    spark: SparkSession,
    folder: str,
    run_time: datetime = CAMPAIGN_CLOSE,
    attempts: int = notify.RECORDED_ATTEMPTS,
) -> DataFrame:
    """Queue a message per manual activity, replay recorded chat responses and return each final delivery status."""
    sandbox = Warehouse(spark, folder).sandbox()
    sandbox.table("outbox").append(
        notify.build_new_outbox_rows(
            sandbox, messages.filter_manual_entries(sandbox.read("activities"))
        )
    )
    notify.replay_chat_responses(sandbox, run_time, attempts)
    return messages.get_final_receipts(sandbox.read("deliveries"))
