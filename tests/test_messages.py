"""Test messages and payloads against a row-by-row reference model, and outbox delivery to the chat service."""

import io
import json
from collections import Counter
from dataclasses import dataclass
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from urllib.response import addinfourl

import pyarrow.parquet as pq
import pytest

from stridebook import Warehouse
from stridebook.jobs import ingest, notify
from stridebook.operators.remote import CallPolicy
from stridebook.queries import messages, streams
from stridebook.sources.services import Webhook
from tests.support import (
    NOW,
    activity,
    collect_by_key,
    make_employee,
    get_file_mtimes,
    opened_paths,
    collect_sorted_rows,
    stopped_at,
)

# The emoji that the company's chat expects for each sport.
SPORT_EMOJIS = {
    "Badminton": "🏸",
    "Basketball": "🏀",
    "Boxe": "🥊",
    "Équitation": "🐎",
    "Escalade": "🧗",
    "Football": "⚽",
    "Judo": "🥋",
    "Natation": "🏊",
    "Randonnée": "🏔",
    "Rugby": "🏉",
    "Runing": "🏃",
    "Running": "🏃",
    "Tennis": "🎾",
    "Tennis de table": "🏓",
    "Triathlon": "🏅",
    "Vélo": "🚴",
    "Voile": "⛵",
}


@dataclass
class MessageReferenceModel:
    """Pure-Python reference model that derives each activity's expected message parts from the input tables."""

    folder: str
    activities: dict[int, dict]
    people: dict[str, dict]
    runs: list[dict]

    def manual(self) -> list[dict]:
        return [row for row in self.activities.values() if row["source"] == "manual"]

    def person(self, activity_id: int) -> dict:
        employee = self.people.get(self.activities[activity_id]["employee_id"], {})
        non_null_fields = {
            key: value for key, value in employee.items() if value is not None
        }
        return {"prenom": "", "nom": "Salarié", "bu": ""} | non_null_fields

    def sport(self, activity_id: int) -> tuple[str, str]:
        name = self.activities[activity_id]["sport_type"].strip()
        return SPORT_EMOJIS.get(name, "💪"), name

    def figures(self, activity_id: int) -> tuple[str, str]:
        metres, seconds = (
            self.activities[activity_id][column] or 0
            for column in ("distance_m", "duree_s")
        )
        kilometres = (Decimal(repr(metres)) / 1000).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )
        hours, minutes = divmod(seconds // 60, 60)
        duration = (
            f"{hours}h {minutes:02}min".removesuffix(" 00min")
            if hours
            else f"{minutes} min"
        )
        return f"{kilometres} km".replace(".", ",") if metres > 0 else "", (
            duration if seconds > 0 else "?"
        )

    def greeting(self, activity_id: int) -> str:
        employee = self.person(activity_id)
        return f"{self.sport(activity_id)[0]} Bravo {employee['prenom'].strip()} {employee['nom'].strip()} !"

    def assert_message(self, activity_id: int, message: str) -> None:
        comment = (self.activities[activity_id]["commentaire"] or "").strip()
        prefix = f"{self.greeting(activity_id)} "
        suffix = "" if comment in ("", "None") else f'\n_"{comment}"_'
        assert message.startswith(prefix) and message.endswith(suffix)
        body = message.removeprefix(prefix).removesuffix(suffix)
        (distance, duration), sport = (
            self.figures(activity_id),
            self.sport(activity_id)[1],
        )
        assert duration in body and "\n" not in body and "{" not in body
        assert (
            distance if sport in ("Running", "Randonnée", "Natation", "Vélo") else sport
        ) in body


@pytest.fixture(scope="module", params=["sample", "odd"])
def company(request, sample_data, odd_folder) -> MessageReferenceModel:
    folder = sample_data / "sf0.01" if request.param == "sample" else odd_folder
    activities, employees, runs = (
        pq.read_table(folder / f"{name}.parquet").to_pylist()
        for name in ("activities", "employees", "flow_runs")
    )
    return MessageReferenceModel(
        str(folder),
        {row["id"]: row for row in activities},
        {row["id"]: row for row in employees},
        runs,
    )


def test_builds_message_for_every_activity(spark, company):
    messages_by_id = collect_by_key(
        messages.notify_messages(spark, company.folder), "activity_id"
    )
    assert messages_by_id.keys() == company.activities.keys()
    for activity_id, row in messages_by_id.items():
        assert (row.distance_text, row.duration_text) == company.figures(activity_id)
        assert row.greeting == company.greeting(activity_id)
        company.assert_message(activity_id, row.message)


def test_payloads_contain_expected_blocks(spark, as_on_a_cluster, company):
    def make_markdown_element(text: str) -> dict:
        return {"type": "mrkdwn", "text": text}

    payloads_by_id = collect_by_key(
        messages.notify_payloads(spark, company.folder), "activity_id"
    )
    assert payloads_by_id.keys() == {
        activity_row["id"] for activity_row in company.manual()
    }
    for activity_id, row in payloads_by_id.items():
        activity_row, business_unit = (
            company.activities[activity_id],
            company.person(activity_id)["bu"],
        )
        distance, duration = company.figures(activity_id)
        fields = (
            f"*Distance*\n{distance}" if activity_row["distance_m"] else None,
            f"*Durée*\n{duration}" if activity_row["duree_s"] else None,
            f"*BU*\n{business_unit}" if business_unit else None,
        )
        payload = json.loads(row.payload)
        text_block, *field_blocks, context_block = payload["blocks"]
        company.assert_message(activity_id, payload["text"])
        assert (row.field_distance, row.field_duration, row.field_bu) == fields
        assert row.nb_blocks == len(payload["blocks"])
        assert text_block == {
            "type": "section",
            "text": make_markdown_element(payload["text"]),
        }
        assert field_blocks == [
            {
                "type": "section",
                "fields": list(map(make_markdown_element, filter(None, fields))),
            }
        ] * any(fields)
        emoji, sport = company.sport(activity_id)
        assert context_block == {
            "type": "context",
            "elements": [make_markdown_element(f"{emoji} *{sport}* · Carnet sportif")],
        }


def test_poll_returns_last_six_minutes_oldest_first(spark, company):
    window_start = max(
        filter(None, (row["created_at"] for row in company.activities.values()))
    ) - timedelta(minutes=6)
    sorted_activities = sorted(
        (row["created_at"], row["id"]) for row in company.manual() if row["created_at"]
    )
    expected = [
        (created_at, activity_id)
        for created_at, activity_id in sorted_activities
        if created_at >= window_start
    ]
    rows_by_rank = collect_by_key(messages.notify_poll(spark, company.folder), "rang")
    assert {
        rank: (row.created_at, row.activity_id) for rank, row in rows_by_rank.items()
    } == dict(enumerate(expected, 1))
    for row in rows_by_rank.values():
        assert all(
            row[name] == company.person(row.activity_id)[name]
            for name in ("prenom", "nom", "bu")
        )
        company.assert_message(row.activity_id, row.message)


def test_stream_queues_message_for_every_manual_activity(spark, company):
    outbox = collect_by_key(streams.notify_stream(spark, company.folder), "activity_id")
    assert outbox.keys() == {activity_row["id"] for activity_row in company.manual()}
    for activity_id, row in outbox.items():
        employee = company.people.get(row.employee_id, {})
        assert (row.known, row.bu) == (bool(employee), employee.get("bu"))
        company.assert_message(activity_id, row.message)


def test_resends_failed_messages(spark, company):
    request_counts = Counter()
    for run in company.runs:
        try:
            metadata = dict(json.loads(run["metadata"]))
        except (TypeError, ValueError):
            continue
        is_unsent = (
            run["flow_name"] == "manual_entry" and metadata.get("chat_sent") is False
        )
        if is_unsent and type(metadata["activity_id"]) is int:
            request_counts[metadata["activity_id"]] += 1

    report = collect_by_key(
        messages.notify_resend(spark, company.folder), "activity_id"
    )
    assert {
        activity_id: row.nb_requests for activity_id, row in report.items()
    } == request_counts
    for activity_id, row in report.items():
        assert row.found == (activity_id in company.activities)
        if row.found:
            company.assert_message(activity_id, row.message)
        else:
            assert (row.employee_id, row.greeting, row.message) == (None, None, None)


def test_emits_one_alert_per_failed_run(spark, company):
    failed_runs = {run["id"]: run for run in company.runs if run["statut"] == "FAILED"}
    alerts = collect_by_key(streams.stream_failure_alerts(spark, company.folder), "id")
    assert alerts.keys() == failed_runs.keys()
    for row_id, run in failed_runs.items():
        cause = run["erreur"] and run["erreur"].split("\n")[0]
        severity = (
            "high"
            if run["flow_name"]
            in ("ingest_sheets", "etl_silver", "etl_gold", "quality_check")
            else "low"
        )
        assert alerts[row_id][1:-1] == (
            run["flow_name"],
            run["run_id"],
            run["debut"],
            severity,
            cause,
        )
        text = json.loads(alerts[row_id].payload)["text"]
        assert all(
            part in text
            for part in filter(None, (run["flow_name"], run["run_id"], cause))
        )


@pytest.fixture
def warehouse(warehouse_of):
    activities = [
        activity(i, created_at=NOW - timedelta(minutes=3 * i)) for i in range(4)
    ]
    send_failure = {
        "id": 1,
        "flow_name": "manual_entry",
        "metadata": '{"activity_id": 2, "chat_sent": false}',
    }
    return warehouse_of(
        activities=activities, employees=[make_employee("1")], flow_runs=[send_failure]
    )


def test_overlapping_polls_queue_each_activity_once(warehouse):
    assert notify.poll_activities(warehouse, NOW).rows == 3
    assert [row.activity_id for row in warehouse.read("outbox").collect()] == [2, 1, 0]
    overlapping_run = notify.poll_activities(warehouse, NOW, lookback_minutes=15)
    assert (
        overlapping_run.rows,
        overlapping_run.details["nb_queued"],
        overlapping_run.details["since_minutes"],
    ) == (4, 1, 15)
    assert len(collect_by_key(warehouse.read("outbox"), "activity_id")) == 4
    assert notify.poll_activities(warehouse, NOW + timedelta(days=1)).rows == 0


def test_empty_poll_does_not_modify_outbox(warehouse):
    notify.poll_activities(warehouse, NOW)
    version = warehouse.table("outbox").version()
    assert (
        notify.poll_activities(warehouse, NOW + timedelta(days=1)).details["nb_queued"]
        == 0
    )
    assert (
        warehouse.table("outbox").version() == version
        and warehouse.read("last_poll").isEmpty()
    )


def test_poll_prunes_partitions_outside_lookback_window(warehouse_of):
    timestamps = [None, *[NOW - timedelta(days=40 * i) for i in range(6)]]
    warehouse = warehouse_of(
        activities=[
            activity(i, created_at=timestamp) for i, timestamp in enumerate(timestamps)
        ]
    )
    ingest.snapshot_bronze(warehouse)
    assert len(warehouse.read("bronze_activities").inputFiles()) == 7
    with opened_paths("bronze_activities") as paths_per_read:
        assert (
            notify.poll_activities(
                warehouse.substituting(activities="bronze_activities")
            ).rows
            == 1
        )
    assert {path.split("/")[-2] for paths in paths_per_read for path in paths} == {
        "part=2026-01"
    }


def test_interrupted_delivery_resumes_after_committed_batches(spark, warehouse):
    post_count = spark.sparkContext.accumulator(0)
    policy = CallPolicy(connections=1, rows_per_commit=2)
    notify.poll_activities(warehouse, NOW)
    with stopped_at("deliveries", after_writing=True), pytest.raises(RuntimeError):
        notify.deliver_messages(
            warehouse, lambda key, payload: post_count.add(1), NOW, policy=policy
        )
    assert collect_sorted_rows(warehouse.read("deliveries"), "message_key") == [
        ("outbox/1/new",),
        ("outbox/2/new",),
    ]
    notify.deliver_messages(
        warehouse, lambda key, payload: post_count.add(1), NOW, policy=policy
    )
    assert post_count.value == warehouse.read("deliveries").count() == 3


def test_resends_logged_failure_once_and_explicit_id_on_every_call(warehouse):
    notify.poll_activities(warehouse, NOW)
    assert [notify.resend_notifications(warehouse).rows for _ in range(2)] == [1, 0]
    assert [
        notify.resend_notifications(warehouse, activity_id).rows
        for activity_id in (0, 0, 99)
    ] == [1, 1, 0]


def test_dry_run_counts_messages_without_writing_or_posting(spark, warehouse, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    dry_run_warehouse = Warehouse(spark, warehouse.folder, dry_run=True)
    assert (
        notify.poll_activities(dry_run_warehouse, NOW).rows,
        notify.resend_notifications(dry_run_warehouse).rows,
    ) == (3, 1)
    assert notify.deliver_messages(dry_run_warehouse, pytest.fail, NOW).details == {
        "nb_pending": 4
    }
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_accepted_messages_are_posted_once_and_failed_messages_stay_pending(
    spark, warehouse
):
    post_count = spark.sparkContext.accumulator(0)

    def post_with_failing_key(key: str, payload: str) -> None:
        post_count.add(1)
        if key == "outbox/1/new":
            raise ConnectionError("refused")

    notify.poll_activities(warehouse, NOW)
    policy = CallPolicy(connections=2, attempts=2, first_pause_s=0)
    assert notify.deliver_messages(
        warehouse, post_with_failing_key, NOW, policy=policy
    ).details == {"nb_accepted": 2, "nb_pending": 1}
    assert post_count.value == 4
    failed_deliveries = collect_sorted_rows(
        warehouse.read("deliveries").filter("NOT accepted"),
        "message_key",
        "attempts",
        "error",
    )
    assert failed_deliveries == [("outbox/1/new", 2, "ConnectionError: refused")]

    rerun_row_counts = [
        notify.deliver_messages(
            warehouse, lambda key, payload: post_count.add(1), NOW, policy=policy
        ).rows
        for _ in range(2)
    ]
    assert (rerun_row_counts, post_count.value) == ([1, 0], 5)


def make_http_response(status: int, body: bytes) -> addinfourl:
    return addinfourl(io.BytesIO(body), {}, "", status)


@pytest.mark.parametrize(
    "status, body",
    [(200, b"OK"), (200, b"ok\n"), (200, b""), (200, b"\xff"), (202, b"ok")],
)
def test_webhook_raises_unless_response_is_exactly_200_ok(status, body):
    webhook = Webhook(
        "https://chat.example/",
        open_url=lambda request, timeout: make_http_response(status, body),
    )
    with pytest.raises(ConnectionError, match=f"HTTP {status}"):
        webhook("outbox/1/new", "{}")


def test_webhook_posts_payload_with_idempotency_key():
    requests = []

    def capture_request(request, timeout: float) -> addinfourl:
        requests.append(
            (
                request.get_method(),
                request.data.decode(),
                request.get_header("Idempotency-key"),
            )
        )
        return make_http_response(200, b"ok")

    # The URL and its token are dummy values.
    webhook = Webhook("https://chat.example/hooks/token", open_url=capture_request)
    webhook("outbox/1/new", '{"text": "é"}')
    assert requests == [
        ("POST", '{"text": "é"}', "outbox/1/new")
    ] and "token" not in repr(webhook)
