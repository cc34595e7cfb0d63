"""Test jobs that replay recorded responses instead of calling a service. All responses and addresses are synthetic."""

from datetime import timedelta

import pytest

from stridebook import Warehouse
from stridebook.jobs import notify
from stridebook.queries.cleaning import route_cache_fill, route_service_enrichment
from stridebook.queries.messages import notify_delivery
from tests.support import (
    NOW,
    OFFICE,
    activity,
    collect_by_key,
    config,
    get_file_mtimes,
    make_hr_row,
    make_route,
)

# Activity ID -> recorded attempts (attempt, status, body) and expected delivery receipt (accepted, attempts, error).
POST_CASES = {
    1: ([(1, 200, "ok")], (True, 1, None)),
    2: ([(2, 200, "ok"), (1, 500, "down")], (True, 2, None)),
    3: ([(3, 200, "ok")], (True, 3, None)),
    4: ([(1, 200, "ok"), (2, 500, "down")], (True, 1, None)),
    5: (
        [(1, 200, "ok"), (1, 429, "slow down"), (2, 500, "down"), (2, 200, "ok")],
        (True, 2, None),
    ),
    6: (
        [(1, 200, "OK"), (2, 200, " ok"), (3, 200, None), (4, 202, "ok")],
        (False, 4, "HTTP 202: ok"),
    ),
    7: ([(3, 500, "down"), (4, None, "ok")], (False, 4, "no answer")),
    8: ([(None, 200, "ok"), (0, 200, "ok"), (5, 200, "ok")], (False, 4, "no answer")),
    9: ([(4, 400, "é" * 5000)], (False, 4, "HTTP 400: " + "é" * 200)),
    10: ([], (False, 4, "no answer")),
}


@pytest.fixture
def warehouse(warehouse_of):
    posts = [
        (activity_id, *post)
        for activity_id, (recorded, _) in POST_CASES.items()
        for post in recorded
    ]
    unmatched_posts = [(activity_id, 1, 200, "ok") for activity_id in (None, 11, 99)]
    columns = ("response_id", "activity_id", "attempt", "http_status", "body")
    responses = [
        dict(zip(columns, (response_id, *post)))
        for response_id, post in enumerate(posts + unmatched_posts)
    ]
    return warehouse_of(
        activities=[*map(activity, POST_CASES), activity(11, source="tracker")],
        chat_responses=responses,
    )


def test_delivery_retries_until_accepted_regardless_of_previous_runs(spark, warehouse):
    def collect_receipts() -> dict:
        return {
            key: row[2:]
            for key, row in collect_by_key(
                notify_delivery(spark, warehouse.folder), "message_key"
            ).items()
        }

    expected = {
        f"outbox/{activity_id}/new": receipt
        for activity_id, (_, receipt) in POST_CASES.items()
    }
    assert collect_receipts() == expected
    notify.poll_activities(warehouse)
    notify.replay_chat_responses(warehouse, NOW - timedelta(days=30), attempts=1)
    assert collect_receipts() == expected


def test_rerun_processes_only_pending_messages(spark, warehouse, tmp_path):
    notify.poll_activities(warehouse)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        notify.replay_chat_responses(
            Warehouse(spark, warehouse.folder, dry_run=True), NOW
        ).rows
        == 5
    )
    assert get_file_mtimes(tmp_path) == mtimes_before

    run_details = [
        notify.replay_chat_responses(warehouse, NOW, attempts).details
        for attempts in (1, 4, 4)
    ]
    assert [(run["nb_accepted"], run["nb_pending"]) for run in run_details] == [
        (2, 8),
        (3, 5),
        (0, 5),
    ]


def test_missing_route_uses_latest_response_or_falls_back_to_estimate(
    spark, warehouse_of
):
    def make_response(
        response_id: int, address: str, meters: int, status: str = "OK", **overrides
    ) -> dict:
        request = {
            "response_id": response_id,
            "origin": address,
            "destination": OFFICE,
            "mode": "walking",
        }
        payload = {
            "elements": [{"status": status, "meters": meters}],
            "places": [{"lat": 45.0, "lng": 4.0}],
        }
        return request | payload | overrides

    addresses = [
        "cached",
        "asked twice",
        "not found",
        "failed",
        "by car only",
        "never asked",
    ]
    folder = warehouse_of(
        raw_rh=[
            make_hr_row(i, str(i), adresse_domicile=address)
            for i, address in enumerate(addresses * 2)
        ],
        route_cache=[make_route(1, "cached", "walking", 3.0)],
        route_responses=[
            make_response(1, "cached", 9000),
            make_response(3, " Asked Twice ", 15_005),
            make_response(2, "asked twice", 1000),
            make_response(4, "not found", 1000, "NOT_FOUND"),
            make_response(5, "failed", 1000, error="timeout", places=None),
            make_response(6, "by car only", 1000, mode="driving"),
        ],
        config=config(),
    ).folder
    enriched = collect_by_key(route_service_enrichment(spark, folder), "adresse_hash")
    estimates = collect_by_key(
        route_cache_fill(spark, folder), "adresse_hash", "distance_km"
    )
    cached_key, service_key, *fallback_keys = [
        make_route(0, address, "walking", None)["adresse_hash"] for address in addresses
    ]

    assert len(enriched) == len(addresses)
    assert enriched[cached_key][1:] == ("walking", 3.0, 43.5, 3.9, "cache")
    assert enriched[service_key][1:] == ("walking", 15.01, 45.0, 4.0, "service")
    for key in fallback_keys:
        assert (enriched[key].distance_km, enriched[key].provenance) == (
            estimates[key],
            "estimate",
        )
