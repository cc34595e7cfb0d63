"""Queue congratulation messages in the outbox and deliver them to the chat service.

Queuing and delivery are separate jobs. The outbox deduplicates announcements across jobs and overlapping polls,
so a failed delivery can be retried without rendering the messages again.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from stridebook.errors import ConfigurationError
from stridebook.functions.times import (
    timestamp_literal,
    format_month_partition,
    utc_now,
)
from stridebook.jobs.run_log import Run, logged_run
from stridebook.operators.keyed import build_key_range_filter
from stridebook.operators.remote import CallPolicy, call_per_row, foreach_chunk
from stridebook.plans import messages
from stridebook.sources.services import ChatService
from stridebook.sources.tables import Table
from stridebook.sources.warehouse import Warehouse

# The five-minute poll interval plus one minute of overlap, so that a late poll misses nothing.
POLL_LOOKBACK_MINUTES = 6

# Maximum number of attempts per message recorded in `chat_responses`.
RECORDED_ATTEMPTS = 4

# Message queue table -> timestamp column that determines its delivery order.
MAILBOX_TIME_COLUMNS = {"outbox": "created_at", "alerts": "debut"}


def poll_activities(
    warehouse: Warehouse,
    poll_time: datetime | None = None,
    lookback_minutes: int = POLL_LOOKBACK_MINUTES,
    run_id: str | None = None,
) -> Run:
    """Queue messages for manual activities in the lookback window before `poll_time` (default: latest `created_at`).

    All messages in the window are written to `last_poll` and counted in the run; only new ones go to the outbox.
    Activity data written by jobs is partition-pruned to the months of the window.
    """
    with logged_run(warehouse, "notify_poll", "poll", run_id) as run:
        source, last_poll, outbox = map(
            warehouse.table, ("activities", "last_poll", "outbox")
        )
        poll_time = (
            poll_time
            or source.read_months().agg(F.max("created_at")).first()[0]
            or utc_now()
        )
        window_start = poll_time - min(
            timedelta(minutes=lookback_minutes), poll_time - datetime.min
        )
        entries = messages.poll_manual_entries(
            source.read_months(format_month_partition(window_start)),
            poll_time,
            lookback_minutes,
        )
        announcements = messages.build_congratulations(
            entries, warehouse.read("employees")
        )
        run.rows = last_poll.replace(
            announcements.withColumn("occasion", lit(messages.FIRST_ANNOUNCEMENT))
        )
        queued_count = 0
        # Skip empty windows: they are frequent, and every outbox write adds a folder that later reads must scan.
        if run.rows or not outbox.exists():
            queued_count = outbox.append(
                outbox.absent(last_poll.read()).orderBy("created_at", "activity_id")
            )
        run.details = {
            "since_minutes": lookback_minutes,
            "nb_queued": queued_count,
            "dry_run": warehouse.dry_run,
        }
    return run


def resend_notifications(warehouse: Warehouse, activity_id: int | None = None) -> Run:
    """Requeue the announcements logged as failed, or only the one for `activity_id` if given.

    Each logged failure is requeued once, however often this job runs. An unknown id produces no message.
    """
    with logged_run(warehouse, "notify_resend", "resend") as run:
        activities = warehouse.read("activities")
        if activity_id is None:
            resends = messages.get_activities_to_resend(
                activities,
                messages.find_failed_announcements(warehouse.read("flow_runs")),
            )
        else:
            resends = activities.filter(col("id") == activity_id).withColumn(
                "occasion", lit(f"run {run.run_id}")
            )
        run.rows = warehouse.table("outbox").append(
            build_new_outbox_rows(warehouse, resends)
        )
        run.details = {"activity_id": activity_id, "dry_run": warehouse.dry_run}
    return run


def build_new_outbox_rows(warehouse: Warehouse, activities: DataFrame) -> DataFrame:
    """Build outbox rows for activities not yet queued for their `occasion` (default: the first announcement)."""
    if "occasion" not in activities.columns:
        activities = activities.withColumn("occasion", lit(messages.FIRST_ANNOUNCEMENT))
    new_activities = warehouse.table("outbox").absent(
        activities.withColumn("activity_id", col("id"))
    )
    return messages.build_congratulations(new_activities, warehouse.read("employees"))


def deliver_messages(
    warehouse: Warehouse,
    service: ChatService,
    run_time: datetime,
    mailbox: str = "outbox",
    policy: CallPolicy = CallPolicy(),
) -> Run:
    """Post the pending payloads in `outbox` or `alerts` and record each result in `deliveries`.

    Messages rejected after all retries stay pending for the next run. Delivery is at-least-once: a retried task
    reposts its messages with the same keys. Receipts are committed per chunk, oldest messages first, so an
    interrupted job repeats at most one chunk. A dry run only counts the pending messages.
    """
    with _delivery_context(warehouse, mailbox, run_time) as (
        run,
        pending,
        write_receipts,
    ):

        def post_chunk(chunk: DataFrame) -> None:
            responses = call_per_row(
                chunk,
                service,
                ["message_key", "payload"],
                {},
                policy,
                order=["queued_at"],
            )
            write_receipts(responses.withColumn("accepted", col("error").isNull()))

        if warehouse.dry_run:
            run.details = {"nb_pending": pending.count()}
        else:
            foreach_chunk(
                pending,
                ["queued_at", "message_key"],
                policy.rows_per_commit,
                post_chunk,
            )
    return run


def replay_chat_responses(
    warehouse: Warehouse, run_time: datetime, attempts: int = RECORDED_ATTEMPTS
) -> Run:
    """Simulate `deliver_messages` for the outbox, using recorded `chat_responses` instead of calling the service."""
    if attempts < 1:
        raise ConfigurationError("a message needs one attempt at least")
    with _delivery_context(warehouse, "outbox", run_time) as (
        run,
        pending,
        write_receipts,
    ):
        write_receipts(
            messages.with_delivery_receipts(
                pending, warehouse.read("chat_responses"), attempts
            )
        )
    return run


@contextmanager
def _delivery_context(
    warehouse: Warehouse, mailbox: str, run_time: datetime
) -> Iterator[tuple[Run, DataFrame, Callable[[DataFrame], None]]]:
    """Yield the logged run, the pending messages, and a callback that writes and counts a batch of receipts."""
    receipts = warehouse.table("deliveries")

    def write_receipts(responses: DataFrame) -> None:
        with warehouse.staged(
            responses.drop("payload").withColumn(
                "attempted_at", timestamp_literal(run_time)
            )
        ) as results:
            receipts.append(results)
            for accepted, count in results.groupBy("accepted").count().collect():
                run.details["nb_accepted" if accepted else "nb_pending"] += count
        run.rows = run.details["nb_accepted"]

    with logged_run(warehouse, "notify_delivery", mailbox) as run:
        run.rows, run.details = 0, {"nb_accepted": 0, "nb_pending": 0}
        yield run, _pending(warehouse.table(mailbox), receipts), write_receipts


def _pending(mailbox: Table, receipts: Table) -> DataFrame:
    """Return messages with no accepted receipt, filtering by key range to avoid reading old payloads."""
    key_cols = mailbox.layout.key
    queued = mailbox.read_or_empty().withColumn(
        "message_key", concat_ws("/", lit(mailbox.name), *key_cols)
    )
    if receipts.exists():
        undelivered = queued.join(
            receipts.read().filter("accepted"), "message_key", "left_anti"
        )
        queued = undelivered.filter(build_key_range_filter(undelivered, key_cols[0]))
    return queued.select(
        key_cols[0],
        "message_key",
        col(MAILBOX_TIME_COLUMNS[mailbox.name]).alias("queued_at"),
        "payload",
    )
