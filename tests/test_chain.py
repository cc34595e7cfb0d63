"""Tests for the end-to-end pipeline: metrics, failure handling and restarts."""

import csv
import io
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stridebook import Warehouse
from stridebook.errors import InputError
from stridebook.functions.text import BYTE_ORDER_MARK
from stridebook.jobs.chain import refresh_silver_and_gold, run_pipeline
from stridebook.jobs.readiness import build_readiness_report, require_ready
from stridebook.plans.sheets import SHEET_HEADERS
from stridebook.queries import sql
from stridebook.queries.operations import full_run
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    NOW,
    make_arrow_table,
    collect_by_key,
    connect_duckdb,
    write_input_file,
    get_file_mtimes,
    make_hr_row,
    collect_sorted_rows,
    stopped_at,
)

OUTPUT_TABLES = (
    "raw_rh",
    "raw_sport",
    "bronze_activities",
    "silver_employees",
    "employees",
    "benefits",
    "outbox",
)
EDGE_CASE_REPORT = [
    (1, "ingest", "SUCCESS", 7, None, None),
    (2, "bronze", "SUCCESS", 17, None, None),
    (3, "silver", "SUCCESS", 2, None, None),
    (4, "gold", "SUCCESS", 9, Decimal("13500.00"), None),
    (5, "quality", "FAILED", 11, None, 22),
    (6, "notify", "SUCCESS", 3, None, None),
]


def get_step_statuses(warehouse: Warehouse) -> list[str]:
    return [
        status
        for _, status in collect_sorted_rows(
            warehouse.read("chain_report"), "step_no", "statut"
        )
    ]


def test_pipeline_metrics_match_reference_sql(spark, sample_data):
    folder = sample_data / "sf0.01"
    header_to_column = {
        header: name
        for name, label in SHEET_HEADERS.items()
        for header in (name, label)
    }
    raw_rows = {"rh": [], "sport": []}
    for file in (
        pq.read_table(folder / "sheet_files.parquet").sort_by("file_id").to_pylist()
    ):
        csv_buffer = io.StringIO(
            file["csv_text"].removeprefix(BYTE_ORDER_MARK), newline=""
        )
        header, *records = [record for record in csv.reader(csv_buffer) if record] or [
            []
        ]
        for record in records:
            cells = {
                header_to_column.get(name.strip()): cell or None
                for name, cell in reversed(list(zip(header, record)))
            }
            raw_rows[file["sheet_kind"]].append(
                cells | {"id": len(raw_rows[file["sheet_kind"]])}
            )
    connection = connect_duckdb(folder)
    for sheet_kind, rows in raw_rows.items():
        connection.from_arrow(make_arrow_table(f"raw_{sheet_kind}", rows)).create_view(
            f"raw_{sheet_kind}"
        )

    def query_scalar(expression: str, source: str) -> object:
        return connection.sql(f"SELECT {expression} FROM {source}").fetchall()[0][0]

    employee_count = query_scalar(
        "count(*)", f"({sql.load_statement('silver_employees')})"
    )
    connection.sql(sql.load_statement("employees_upsert")).create("merged")
    connection.table("merged").create_view("employees")
    total_cost = query_scalar(
        "sum(montant_prime)", f"({sql.load_statement('gold_benefits')})"
    )
    failure_count = query_scalar(
        "sum(nb_echecs)", f"({sql.load_statement('quality_declared_checks')})"
    )
    recent_filter = "source = 'manual' AND created_at >= (SELECT max(created_at) FROM activities) - INTERVAL 6 MINUTE"

    assert collect_sorted_rows(full_run(spark, str(folder))) == [
        (
            1,
            "ingest",
            "SUCCESS",
            len(raw_rows["rh"]) + len(raw_rows["sport"]),
            None,
            None,
        ),
        (2, "bronze", "SUCCESS", query_scalar("count(*)", "activities"), None, None),
        (3, "silver", "SUCCESS", employee_count, None, None),
        (4, "gold", "SUCCESS", query_scalar("count(*)", "merged"), total_cost, None),
        (5, "quality", "FAILED", 11, None, failure_count),
        (
            6,
            "notify",
            "SUCCESS",
            query_scalar("count(*)", f"activities WHERE {recent_filter}"),
            None,
            None,
        ),
    ]


def test_restarts_produce_same_tables_without_duplicate_messages(spark, odd_folder):
    baseline, restarted = (
        Warehouse(spark, str(odd_folder)).sandbox() for _ in range(2)
    )
    run_pipeline(baseline, NOW)
    for table in ("raw_sport", "employees", "benefits", "outbox"):
        with stopped_at(table, after_writing=True):
            run_pipeline(restarted, NOW)
    assert run_pipeline(restarted, NOW).status == "SUCCESS"

    assert (
        collect_sorted_rows(restarted.read("chain_report"))
        == collect_sorted_rows(baseline.read("chain_report"))
        == EDGE_CASE_REPORT
    )
    for table in OUTPUT_TABLES:
        assert collect_sorted_rows(restarted.read(table)) == collect_sorted_rows(
            baseline.read(table)
        ), table
    assert (
        restarted.read("quality_results").count()
        == len(EDGE_CASE_TABLES["quality_results"]) + 11
    )
    assert restarted.read("alerts").count() == 3


def test_dry_run_reports_same_metrics_without_writing(spark, odd_folder):
    original_mtimes = get_file_mtimes(odd_folder)
    warehouse = Warehouse(spark, str(odd_folder), dry_run=True)
    run_pipeline(warehouse, NOW)
    assert collect_sorted_rows(warehouse.read("chain_report")) == EDGE_CASE_REPORT
    assert get_file_mtimes(odd_folder) == original_mtimes


def test_early_failure_skips_downstream_steps_and_raises_alert(warehouse_of):
    warehouse = warehouse_of(**EDGE_CASE_TABLES | {"sheet_files": []})
    run = run_pipeline(warehouse, NOW)

    assert get_step_statuses(warehouse) == [
        "SUCCESS",
        "SUCCESS",
        "FAILED",
        "SKIPPED",
        "SKIPPED",
        "SKIPPED",
    ]
    assert (
        collect_sorted_rows(
            warehouse.read("chain_report").filter("step_no > 2"), "nb_lignes"
        )
        == [(None,)] * 4
    )
    unsuccessful_df = warehouse.read("flow_runs").filter(
        f"run_id = '{run.run_id}' AND statut != 'SUCCESS'"
    )
    assert collect_by_key(unsuccessful_df, "etape", "statut") == {
        **dict.fromkeys(["clean", "chain"], "FAILED"),
        **dict.fromkeys(["gold", "quality", "notify"], "SKIPPED"),
    }
    (alert,) = warehouse.read("alerts").collect()
    assert (
        "interrupted at step 'silver'" in alert.cause
        and "'raw_rh' is empty" in alert.payload
    )


def test_gold_fails_without_activities(warehouse_of):
    warehouse = warehouse_of(**EDGE_CASE_TABLES | {"activities": []})
    run_pipeline(warehouse, NOW, skip_distances=True)
    assert get_step_statuses(warehouse) == [
        "SUCCESS",
        "SUCCESS",
        "SUCCESS",
        "FAILED",
        "SKIPPED",
        "SKIPPED",
    ]


def test_fail_fast_skips_notifications_after_quality_failure(warehouse_of):
    warehouse = warehouse_of(**EDGE_CASE_TABLES)
    assert run_pipeline(warehouse, NOW, fail_fast=True).status == "FAILED"
    assert (
        get_step_statuses(warehouse)[-2:] == ["FAILED", "SKIPPED"]
        and not warehouse.table("outbox").exists()
    )


def test_failed_refresh_stage_stops_downstream_stages(warehouse_of):
    warehouse = warehouse_of(**EDGE_CASE_TABLES | {"flow_runs": []})
    with stopped_at("employees"), pytest.raises(RuntimeError):
        refresh_silver_and_gold(warehouse, NOW)
    assert (
        warehouse.table("silver_employees").exists()
        and not warehouse.table("benefits").exists()
    )
    assert (
        collect_by_key(warehouse.read("flow_runs"), "etape", "erreur")["upsert"]
        == "RuntimeError: stopped by the test"
    )


def test_readiness_check_reports_all_input_errors(spark, tmp_path):
    write_input_file(tmp_path, "raw_rh", [make_hr_row(1, "1")])
    write_input_file(tmp_path, "raw_sport", [])
    pq.write_table(
        make_arrow_table("config", []).drop_columns(["valeur"]),
        tmp_path / "config.parquet",
    )
    warehouse = Warehouse(spark, str(tmp_path))
    table_names = ["raw_rh", "raw_sport", "config", "activities"]

    assert collect_sorted_rows(build_readiness_report(warehouse, table_names)) == [
        ("activities", False, None, None, 100, False),
        ("config", True, 1, 0, 0, False),
        ("raw_rh", True, 0, 1, 10, False),
        ("raw_sport", True, 0, 0, 0, True),
    ]
    with pytest.raises(
        InputError,
        match="'raw_rh' holds fewer.*'config' lacks column 'valeur'.*'activities' does not",
    ):
        require_ready(warehouse, table_names)
    with pytest.raises(InputError, match="'sheet_files' does not exist"):
        run_pipeline(warehouse, NOW)
