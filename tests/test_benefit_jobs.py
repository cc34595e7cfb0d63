"""Tests for publishing, incrementally refreshing and validating the gold table."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from stridebook.errors import ConfigurationError, InputError
from stridebook.jobs import benefits, quality
from stridebook.jobs.diagnosis import diagnose_bonuses
from stridebook.jobs.settings import apply_config_changes, set_parameters
from stridebook.plans import gold
from stridebook.queries.benefits import typed_parameters
from tests.support import (
    NOW,
    activity,
    at,
    collect_by_key,
    config,
    write_input_file,
    make_employee,
    opened_paths,
    collect_sorted_rows,
    stopped_at,
)

TODAY = NOW.date()
WALKER = {
    "eligible": True,
    "mode_deplacement": "marche_running",
    "distance_bureau_km": 1.0,
}


@pytest.fixture
def warehouse(warehouse_of):
    """Build a warehouse with valid data, except for one outlier salary that only triggers a warning."""
    return warehouse_of(
        employees=[make_employee("1", **WALKER), make_employee("2", "900000.00")],
        activities=[activity(1), activity(2)],
        config=config(min_activites_be="2"),
        quality_results=[{"id": 1, "run_id": "earlier"}],
    )


def assert_equals_full_computation(warehouse) -> None:
    expected_df = gold.build_benefits(
        warehouse.read("employees"),
        warehouse.read("activities"),
        warehouse.parameters(),
        TODAY,
    )
    assert collect_sorted_rows(warehouse.read("benefits")) == collect_sorted_rows(
        expected_df
    )


def test_benefits_are_published_verified_and_logged(warehouse):
    benefits.publish_benefits(warehouse, TODAY, params_version="trial")
    assert collect_sorted_rows(warehouse.read("benefits")) == [
        ("1", Decimal("1500.00"), True, True, 2, 5, TODAY, "trial"),
        ("2", Decimal("0.00"), False, False, 0, 0, TODAY, "trial"),
    ]
    metadata = json.loads(warehouse.read("flow_runs").first().metadata)
    assert metadata == {
        "nb_eligible_prime": 1,
        "nb_eligible_be": 1,
        "cout_total_primes": 1500,
        "params_version": "trial",
    }


def test_publish_fails_without_activities(warehouse_of):
    with pytest.raises(InputError, match="'activities' is empty"):
        benefits.publish_benefits(warehouse_of(employees=[make_employee("1")]), TODAY)


def test_reverting_parameters_restores_original_result(warehouse):
    costs = []
    for rate in ("0.05", "0.07", "0.05"):
        set_parameters(warehouse, {"taux_prime": rate}, NOW)
        costs.append(
            benefits.publish_benefits(warehouse, TODAY).details["cout_total_primes"]
        )
    assert costs == [1500, 2100, 1500]
    assert warehouse.parameters().min_activites_be == 2


@pytest.mark.parametrize("values", [{"taux_prime": "0,07"}, {"plafond": "1"}])
def test_invalid_parameter_is_not_written(warehouse, values):
    original_config = collect_sorted_rows(warehouse.read("config"))
    with pytest.raises(ConfigurationError):
        set_parameters(warehouse, values, NOW)
    assert collect_sorted_rows(warehouse.read("config")) == original_config


def test_config_changes_apply_verbatim_and_invalid_value_fails_on_read(
    spark, warehouse_of
):
    change = {
        "change_id": 1,
        "params_version": "v2",
        "cle": "min_activites_be",
        "valeur": " douze",
    }
    warehouse = warehouse_of(config_changes=[change])
    for _ in range(2):
        apply_config_changes(warehouse)
        assert collect_sorted_rows(warehouse.read("config"), "cle", "valeur") == [
            ("min_activites_be", " douze")
        ]
    with pytest.raises(ConfigurationError, match="min_activites_be"):
        typed_parameters(spark, warehouse.folder)


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    warehouse_of, tmp_path
):
    rng = random.Random(5)
    first_day = at("2025-01-01")

    def make_activities(days: range) -> list[dict]:
        arrival_delays = [0, 0, 1, 9, 10, 11, 30]
        return [
            activity(
                day,
                str(rng.randrange(5)),
                first_day + timedelta(day - rng.choice(arrival_delays)),
            )
            | {"created_at": first_day + timedelta(day)}
            for day in days
        ]

    warehouse = warehouse_of(
        employees=[make_employee(str(i)) for i in range(4)],
        activities=[
            *make_activities(range(30)),
            activity(99, "0", "2025-01-15", created_at=None),
        ],
        config=config(fenetre_activites_j="10", min_activites_be="2"),
    )
    benefits.publish_benefits_as_of(warehouse, first_day + timedelta(20), TODAY)
    for days in (range(0), range(30, 36), range(60, 63)):
        write_input_file(tmp_path, "activities", make_activities(days))
        assert benefits.refresh_benefits(warehouse, TODAY).step == "refresh"
        assert_equals_full_computation(warehouse)
    assert benefits.refresh_benefits(warehouse, TODAY).rows == 0


def test_next_day_refresh_reads_only_new_files_and_expiring_partition(
    warehouse_of, tmp_path
):
    activities = [
        activity(day, "1", at("2025-01-01") + timedelta(day)) for day in range(380)
    ]
    warehouse = warehouse_of(
        employees=[make_employee("1"), make_employee("2")], activities=activities
    )
    benefits.refresh_benefits(warehouse, TODAY - timedelta(1))
    (old_file,) = (tmp_path / "activities.parquet").iterdir()
    write_input_file(
        tmp_path,
        "activities",
        [activity(400, "2", "2026-01-18"), activity(401, "2", created_at=None)],
    )

    # Temporarily zero out the old file so that any attempt to read it fails.
    original_bytes = old_file.read_bytes()
    old_file.write_bytes(bytes(len(original_bytes)))
    with opened_paths("counted_activities") as files_per_read:
        assert benefits.refresh_benefits(warehouse, TODAY).step == "refresh"
    old_file.write_bytes(original_bytes)

    assert {path.split("/")[-2] for paths in files_per_read for path in paths} == {
        "part=2025-01"
    }
    assert collect_by_key(
        warehouse.read("benefits"), "employee_id", "nb_activites_12m"
    ) == {"1": 363, "2": 2}
    assert_equals_full_computation(warehouse)


def test_refresh_recovers_from_failure_between_writes(warehouse, tmp_path):
    benefits.refresh_benefits(warehouse, TODAY)
    write_input_file(tmp_path, "activities", [activity(3, "2")])
    with stopped_at("benefits"), pytest.raises(RuntimeError):
        benefits.refresh_benefits(warehouse, TODAY)
    assert benefits.refresh_benefits(warehouse, TODAY).step == "closing"
    assert_equals_full_computation(warehouse)


@pytest.mark.parametrize(
    "table, row",
    [
        ("employees", make_employee("3")),
        ("config", {"cle": "nb_jours_bienetre", "valeur": "7"}),
    ],
)
def test_refresh_falls_back_to_full_recompute_when_merge_would_miss_changes(
    warehouse, tmp_path, table, row
):
    benefits.refresh_benefits(warehouse, TODAY)
    write_input_file(tmp_path, table, [row])
    assert benefits.refresh_benefits(warehouse, TODAY).step == "closing"
    assert_equals_full_computation(warehouse)


@pytest.mark.parametrize(
    "salaries, cause",
    [
        ([], "nobody eligible"),
        ([None], "salaries missing"),
        ([None, "-1.00"], "mixed"),
        ([None, "100.00"], None),
    ],
)
def test_diagnosis_reports_root_cause(warehouse_of, salaries, cause):
    eligible_employees = [
        make_employee(str(i), salary, eligible=True)
        for i, salary in enumerate(salaries)
    ]
    diagnosis = diagnose_bonuses(
        warehouse_of(employees=[*eligible_employees, make_employee("other")])
    )
    assert (diagnosis.totals.cause, diagnosis.totals.nb_salaries) == (
        cause,
        len(salaries) + 1,
    )
    assert diagnosis.examples.count() == len(salaries)


@pytest.mark.parametrize(
    "job, suite, count",
    [
        (quality.run_input_rules, "silver", 6),
        (quality.run_input_rules, "bronze", 3),
        (quality.run_checks, "gold", 2),
    ],
)
def test_suite_appends_results_and_succeeds_despite_warnings(
    warehouse, job, suite, count
):
    run = job(warehouse, NOW, suite)
    history_df = warehouse.read("quality_results")
    assert (run.status, run.rows) == ("SUCCESS", count)
    assert len(collect_by_key(history_df, "id")) == count + 1
    assert (
        collect_sorted_rows(
            history_df.filter(col("detail").isNotNull()), "run_id", "run_at"
        )
        == [(run.run_id, NOW)] * count
    )


def test_blocking_failure_fails_run_but_saves_all_results(warehouse, tmp_path):
    write_input_file(tmp_path, "employees", [make_employee("3.0")])
    run = quality.run_checks(warehouse, NOW)
    assert (run.status, run.error) == (
        "FAILED",
        "blocking checks failed: id_sans_decimal",
    )
    assert warehouse.read("quality_results").count() == 1 + 11
    assert collect_sorted_rows(warehouse.read("flow_runs"), "statut", "nb_lignes") == [
        ("FAILED", 11)
    ]


def test_quality_gate_keeps_previous_benefits_unless_overridden(
    warehouse, tmp_path, caplog
):
    assert quality.publish_with_quality_gate(warehouse, NOW).details["published"]
    write_input_file(tmp_path, "employees", [make_employee("3.0")])

    blocked_run = quality.publish_with_quality_gate(warehouse, NOW)
    assert (
        blocked_run.status,
        blocked_run.rows,
        warehouse.read("benefits").count(),
    ) == ("FAILED", 5, 2)
    assert (
        warehouse.read("quality_results")
        .filter(col("run_id") == blocked_run.run_id)
        .count()
        == 5
    )

    overridden_run = quality.publish_with_quality_gate(warehouse, NOW, fail_fast=False)
    assert (
        overridden_run.status,
        overridden_run.rows,
        warehouse.read("benefits").count(),
    ) == ("SUCCESS", 9, 3)
    assert "although blocking rules failed: id_sans_decimal" in caplog.text

    unchecked_run = quality.publish_with_quality_gate(warehouse, NOW, skip_checks=True)
    assert (unchecked_run.rows, unchecked_run.details["published"]) == (0, True)
