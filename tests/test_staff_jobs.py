"""Test the silver layer, employee upsert and route cache jobs."""

import io
import json
import math
from decimal import Decimal
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql.functions import format_string, lit

from stridebook.errors import ConfigurationError
from stridebook.functions import commutes
from stridebook.jobs.chain import refresh_silver_and_gold
from stridebook.jobs.routes import (
    fill_route_cache,
    purge_route_cache,
    replay_route_responses,
)
from stridebook.jobs.staff import upsert_employees, publish_silver
from stridebook.operators.remote import CallPolicy
from stridebook.queries import cleaning, sql
from stridebook.queries.benefits import silver_gold_with_routes
from stridebook.sources.schemas import get_table_spec
from stridebook.sources.services import HttpRouteService
from tests.support import (
    NOW,
    OFFICE,
    activity,
    collect_by_key,
    config,
    connect_duckdb,
    make_employee,
    make_hr_row,
    make_route,
    collect_sorted_rows,
)

# Assumed commute distance distribution per transport mode: (min km, max km, probability).
DISTANCE_BANDS = {
    "walking": [(0, 2, 0.4), (2, 8, 0.3), (8, 20, 0.2), (20, 60, 0.1)],
    "bicycling": [(0, 10, 0.3), (10, 25, 0.3), (25, 50, 0.25), (50, 100, 0.15)],
}


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(
        raw_rh=[
            make_hr_row(1, "1.0", salaire_brut="1"),
            make_hr_row(2, " 1"),
            make_hr_row(3, "nan"),
            make_hr_row(4, None),
        ],
        raw_sport=[
            {"id": 1, "id_salarie": "1", "pratique_sport": "runing"},
            {"id": 2, "id_salarie": "1.0"},
        ],
        route_cache=[
            make_route(1, "2 rue Haute", "walking", 15.0),
            make_route(2, "2 rue Haute", "driving", 1.0),
        ],
        employees=[make_employee("1", "5.00"), make_employee("1.0", "6.00")],
        config=config(),
    )


def test_silver_deduplicates_employees_and_rejects_missing_ids(warehouse):
    run = publish_silver(warehouse)
    employees = collect_sorted_rows(
        warehouse.read("silver_employees"),
        "id",
        "salaire_brut",
        "sport_declare",
        "eligible_prime",
    )
    assert employees == [("1", Decimal("30000.00"), "Running", True)]
    assert collect_sorted_rows(warehouse.read("rejected_rh"), "id") == [(3,), (4,)]
    assert (run.rows, run.details) == (
        1,
        {"nb_eligible_prime": 1, "nb_set_aside": 2, "skip_routes": False},
    )


def test_skipped_distances_are_null_and_preserve_schema(warehouse):
    publish_silver(warehouse, skip_distances=True)
    stored_df = warehouse.table("silver_employees").read_as_stored()
    assert stored_df.schema == get_table_spec("silver_employees").schema
    assert collect_sorted_rows(
        stored_df, "distance_bureau_km", "coords_lat", "eligible_prime"
    ) == [(None, None, False)]


def test_distances_require_office_address(warehouse_of):
    with pytest.raises(ConfigurationError, match="adresse_bureau"):
        publish_silver(warehouse_of(raw_rh=[make_hr_row(1, "1")]))


def test_duplicate_cached_routes_do_not_duplicate_employees(warehouse_of):
    duplicate_routes = [
        make_route(2, "2 rue Haute", "walking", 99.0),
        make_route(1, "2 rue Haute", "walking", 3.0),
    ]
    warehouse = warehouse_of(
        raw_rh=[make_hr_row(1, "1")], route_cache=duplicate_routes, config=config()
    )
    publish_silver(warehouse)
    assert collect_sorted_rows(
        warehouse.read("silver_employees"), "distance_bureau_km"
    ) == [(3.0,)]


def test_employee_upsert_is_idempotent(warehouse):
    publish_silver(warehouse)
    for _ in range(2):
        upsert_employees(warehouse, NOW)
        merged = collect_sorted_rows(
            warehouse.read("employees"), "id", "salaire_brut", "updated_at"
        )
        assert merged == [
            ("1", Decimal("30000.00"), NOW),
            ("1.0", Decimal("6.00"), None),
        ]


def test_cache_purge_is_idempotent(warehouse):
    assert [purge_route_cache(warehouse).rows for _ in range(2)] == [1, 1]


def test_cache_fill_adds_exactly_the_missing_routes(spark, sample_data):
    folder = sample_data / "sf0.01"
    filled_cache = collect_by_key(
        cleaning.route_cache_fill(spark, str(folder)), "adresse_hash"
    )
    conn = connect_duckdb(folder)
    cache_misses = (
        conn.sql(sql.load_statement("commute_distance_lookup"))
        .filter("cache_status = 'miss'")
        .select("adresse_hash")
    )
    columns = "adresse_hash, mode_transport, distance_km, lat_origine, lng_origine"
    cached_routes = conn.sql(f"SELECT {columns}, false FROM route_cache")

    assert {(key,) for key, entry in filled_cache.items() if entry.added} == set(
        cache_misses.fetchall()
    )
    assert {tuple(entry) for entry in filled_cache.values() if not entry.added} == set(
        cached_routes.fetchall()
    )


def test_cache_fill_deduplicates_addresses_and_is_idempotent(warehouse_of):
    addresses = ["9 Rue Basse", " 9 RUE BASSE\n", "2 rue Haute", "nan", None]
    hr_rows = [
        make_hr_row(i, str(i), adresse_domicile=address)
        for i, address in enumerate(addresses)
    ]
    warehouse = warehouse_of(
        raw_rh=hr_rows,
        route_cache=[make_route(1, "2 rue Haute", "walking", None)],
        config=config(),
    )

    assert [fill_route_cache(warehouse, NOW).rows for _ in range(2)] == [1, 0]
    cache = collect_by_key(warehouse.read("route_cache"), "adresse_origine")
    assert cache["2 rue Haute"].distance_km is None
    assert (cache["9 RUE BASSE"].adresse_dest, cache["9 RUE BASSE"].cached_at) == (
        OFFICE,
        NOW,
    )


@pytest.mark.parametrize("transport", DISTANCE_BANDS)
def test_estimates_match_distance_bands_and_are_deterministic_per_address(
    spark, transport
):
    def collect_estimates(address_format: str) -> list:
        address = format_string(address_format, "id")
        distance = commutes.estimate_distance_km(address, lit(transport))
        coordinates = (
            commutes.estimate_latitude(address),
            commutes.estimate_longitude(address),
        )
        return spark.range(10_000).select(distance, *coordinates).collect()

    estimates = collect_estimates("%d rue Élevée")
    assert estimates == collect_estimates(" %d RUE ÉLEVÉE\t")
    for min_km, max_km, probability in DISTANCE_BANDS[transport]:
        band_distances = [
            distance for distance, _, _ in estimates if min_km <= distance < max_km
        ]
        assert len(band_distances) / len(estimates) == pytest.approx(
            probability, abs=0.02
        )
        assert math.fsum(band_distances) / len(band_distances) == pytest.approx(
            (min_km + max_km) / 2, abs=0.04 * (max_km - min_km)
        )
    assert all(
        km == round(km, 1) and 43.3 <= lat <= 44.1 and 3.5 <= lng <= 4.7
        for km, lat, lng in estimates
    )


def test_service_is_called_once_per_missing_route_and_errors_fall_back_to_estimates(
    spark, warehouse_of
):
    call_count = spark.sparkContext.accumulator(0)

    def fake_service(origin: str, destination: str, transport: str) -> dict:
        call_count.add(1)
        return {
            "known": {"distance_km": 123.45, "lat_origine": 1.0, "lng_origine": 2.0}
        }[origin]

    addresses = ["known", "known", "lost", "2 rue Haute"]
    hr_rows = [
        make_hr_row(i, str(i), adresse_domicile=address)
        for i, address in enumerate(addresses)
    ]
    warehouse = warehouse_of(
        raw_rh=hr_rows,
        route_cache=[make_route(1, "2 rue Haute", "walking", 1.0)],
        config=config(),
    )
    run = fill_route_cache(
        warehouse, NOW, fake_service, CallPolicy(connections=2, attempts=1)
    )

    cache = collect_by_key(warehouse.read("route_cache"), "adresse_origine")
    assert call_count.value == 2 and run.details == {
        "nb_answered": 1,
        "nb_estimated": 1,
    }
    assert (cache["known"].distance_km, cache["known"].lat_origine) == (123.45, 1.0)
    assert cache["lost"].distance_km <= 60 and cache["lost"].lat_origine >= 43.3
    assert [cache[address].provenance for address in addresses[1:]] == [
        "service",
        "estimate",
        None,
    ]

    purge_route_cache(warehouse, estimates_too=True)
    assert (
        fill_route_cache(warehouse, NOW, lambda *args: {"distance_km": 2.0}).details[
            "nb_answered"
        ]
        == 1
    )


def test_refresh_fills_missing_routes_first_and_reports_provenance_per_bonus(
    spark, warehouse_of
):
    def make_response(
        response_id: int, address: str, metres: int, status: str = "OK", **overrides
    ) -> dict:
        request = {
            "response_id": response_id,
            "origin": address,
            "destination": OFFICE,
            "mode": "walking",
        }
        return (
            request
            | {
                "elements": [
                    {"status": status, "meters": metres},
                    {"status": "OK", "meters": 1},
                ]
            }
            | overrides
        )

    addresses = [
        "2 rue Haute",
        "near",
        "far",
        "failed",
        "unknown",
        "never asked",
        "nan",
    ]
    warehouse = warehouse_of(
        raw_rh=[
            make_hr_row(i, str(i), adresse_domicile=address)
            for i, address in enumerate(addresses)
        ],
        route_cache=[make_route(1, "2 rue Haute", "walking", None)],
        route_responses=[
            make_response(1, "2 rue Haute", 1000),
            make_response(2, "near", 99_000),
            make_response(3, " NEAR ", 15_004),
            make_response(4, "near", 99_000, mode="driving"),
            make_response(5, "far", 15_005),
            make_response(6, "failed", 1000, error="timeout"),
            make_response(7, "unknown", 1000, "NOT_FOUND"),
        ],
        employees=[make_employee("9", eligible=True, distance_bureau_km=3.0)],
        activities=[activity(1)],
        config=config(),
    )
    result_df = silver_gold_with_routes(spark, warehouse.folder)
    assert collect_sorted_rows(
        result_df, "employee_id", "provenance", "measured_km", "prime_confirmee"
    ) == [
        ("0", "cache", None, 0),
        ("1", "service", 15.0, 1500),
        ("2", "service", 15.01, 0),
        *[(employee_id, "estimate", None, None) for employee_id in "345"],
        ("6", "none", None, 0),
        ("9", "stored", 3.0, 1500),
    ]
    estimated_rows = result_df.filter("provenance = 'estimate'").collect()
    assert all(
        row.montant_prime == (1500 if row.distance_bureau_km <= 15 else 0)
        for row in estimated_rows
    )
    refresh_silver_and_gold(
        warehouse, NOW, fill_routes=lambda: replay_route_responses(warehouse, NOW)
    )
    assert collect_sorted_rows(
        silver_gold_with_routes(spark, warehouse.folder)
    ) == collect_sorted_rows(result_df)


def test_http_client_sends_route_request_and_parses_response():
    def fake_urlopen(request, timeout: float) -> io.StringIO:
        expected_params = {
            "key": ["k"],
            "origin": ["1 rue É & F"],
            "destination": [OFFICE],
            "mode": ["walking"],
        }
        assert parse_qs(urlsplit(request.full_url).query) == expected_params
        return io.StringIO(json.dumps({"distance_m": 6357, "lat": 43}))

    # The URL and API key are dummy values.
    client = HttpRouteService("https://routes.example/v1?key=k", open_url=fake_urlopen)
    assert client("1 rue É & F", OFFICE, "walking") == {
        "distance_km": 6.36,
        "lat_origine": 43.0,
        "lng_origine": None,
    }


def test_distance_uses_only_latest_row_per_employee(warehouse_of):
    initial_rows = [make_hr_row(i, str(i)) for i in (1, 2, 3)] + [
        make_hr_row(4, "4", mode_deplacement=None)
    ]
    changes = {
        "1": {"mode_deplacement": None},
        "2": {"adresse_domicile": " "},
        "3": {"adresse_domicile": "9 rue Bas"},
    }
    updated_rows = [
        make_hr_row(
            10 + int(employee_id), f"{employee_id}.0", **changes.get(employee_id, {})
        )
        for employee_id in "1234"
    ]
    cache = [make_route(1, "2 rue Haute", "walking", 3.0)]
    warehouse = warehouse_of(
        raw_rh=initial_rows + updated_rows, route_cache=cache, config=config()
    )
    publish_silver(warehouse)
    distances = collect_by_key(
        warehouse.read("silver_employees"), "id", "distance_bureau_km"
    )
    assert distances == {"1": None, "2": None, "3": None, "4": 3.0}
