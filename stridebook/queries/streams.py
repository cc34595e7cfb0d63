"""Queries that run each streaming job over all available input and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stridebook.jobs.intake import read_form_activities
from stridebook.plans.activity_reports import monthly_volume
from stridebook.plans.messages import get_announced_entries
from stridebook.sources.warehouse import Warehouse
from stridebook.streaming import copies, declarations, monitor, progress, submissions


def notify_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Queue exactly one notification per manual activity and return the outbox."""
    outbox_df = (
        _run_stream_to_completion(spark, folder, copies.announce_entries)
        .table("outbox")
        .read_or_empty()
    )
    return outbox_df.select(
        "activity_id", "employee_id", "created_at", "known", "bu", "greeting", "message"
    )


def stream_bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream activities into the bronze table and return monthly totals for reconciliation with the source."""
    return monthly_volume(
        _run_stream_to_completion(spark, folder, copies.append_to_bronze)
        .table("bronze_activities")
        .read_or_empty()
    )


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert for each failed run in the run log."""
    return (
        _run_stream_to_completion(spark, folder, copies.alert_on_failures)
        .table("alerts")
        .read_or_empty()
    )


def stream_submission_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of accepted and rejected form submissions, deduplicated by request."""
    return (
        _run_stream_to_completion(spark, folder, submissions.take_in_submissions)
        .table("submission_counts")
        .read_or_empty()
    )


def stream_entry_announcement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the message queued for each accepted form submission in the micro-batch that wrote its activity."""
    sandbox = _run_stream_to_completion(spark, folder, submissions.take_in_and_announce)
    return get_announced_entries(
        sandbox.table("outbox").read_or_empty(), read_form_activities(sandbox)
    )


def stream_wellbeing_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's yearly progress toward well-being days and when the goal was reached."""
    return (
        _run_stream_to_completion(spark, folder, progress.track_progress)
        .table("wellbeing_progress")
        .read_or_empty()
        .drop("earliest")
    )


def stream_declaration_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all declarations and return each employee's declared sport with its source declaration."""
    sandbox = _run_stream_to_completion(spark, folder, declarations.apply_declarations)
    sports_df = sandbox.read("employees").select(
        col("id").alias("employee_id"), "sport_declare"
    )
    return sports_df.join(
        sandbox.table("applied_declarations").read_or_empty(), "employee_id", "left"
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily violation counts for the three activity rules, with a status per day."""
    return (
        _run_stream_to_completion(spark, folder, monitor.monitor_activities)
        .table("daily_quality")
        .read_or_empty()
    )


def _run_stream_to_completion(
    spark: SparkSession, folder: str, stream: Callable[[Warehouse], StreamingQuery]
) -> Warehouse:
    sandbox = Warehouse(spark, folder).sandbox()
    stream(sandbox).awaitTermination()
    return sandbox
