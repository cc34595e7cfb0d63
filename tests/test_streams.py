"""Streaming results match batch results regardless of input order, batching, duplicates or restarts."""

import json
import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stridebook.jobs import notify
from stridebook.jobs.ingest import load_sheets
from stridebook.jobs.intake import read_form_activities, ingest_submissions
from stridebook.jobs.run_log import logged_run
from stridebook.plans.messages import get_announced_entries
from stridebook.queries import sql
from stridebook.sources import files
from stridebook.sources.commits import REPLACE
from stridebook.streaming import copies, declarations, monitor, progress, submissions
from stridebook.streaming.runner import TriggerConfig
from tests.support import (
    NOW,
    activity,
    make_arrow_table,
    collect_by_key,
    config,
    connect_duckdb,
    write_input_file,
    make_employee,
    normalise_rows,
    make_request,
    collect_sorted_rows,
    make_sheet_file,
    stopped_at,
)


@pytest.fixture
def sample(sample_data):
    return sample_data / "sf0.001"


@pytest.fixture
def stated(sample):
    """Return a function that runs SQL on the sample tables in DuckDB to get the expected rows."""
    return lambda statement: normalise_rows(
        connect_duckdb(sample).sql(statement).fetchall()
    )


@pytest.fixture
def run_roughly(sample, warehouse_of, tmp_path):
    """Stream a sample table in three shuffled batches, injecting one failure right after the write to `fail_after`."""

    def read_sample_rows(table_name: str) -> list[dict]:
        return pq.read_table(sample / f"{table_name}.parquet").to_pylist()

    def run_stream(
        start_stream, source_table: str, fail_after: str, redeliver: bool = True
    ):
        warehouse = warehouse_of(
            employees=read_sample_rows("employees"), config=read_sample_rows("config")
        )
        rows = read_sample_rows(source_table)
        random.Random(6).shuffle(rows)
        first_batch, second_batch, third_batch = (
            rows[offset::3] for offset in range(3)
        )

        write_input_file(tmp_path, source_table, first_batch)
        start_stream(warehouse).awaitTermination()
        write_input_file(tmp_path, source_table, second_batch)
        with stopped_at(fail_after, after_writing=True), pytest.raises(
            StreamingQueryException
        ):
            start_stream(warehouse).awaitTermination()
        write_input_file(
            tmp_path,
            source_table,
            third_batch + (first_batch + third_batch if redeliver else []),
        )
        start_stream(warehouse).awaitTermination()
        return warehouse

    return run_stream


def test_bronze_stores_each_activity_once_and_unchanged(run_roughly, stated):
    warehouse = run_roughly(copies.append_to_bronze, "activities", "bronze_activities")
    assert collect_sorted_rows(warehouse.read("bronze_activities")) == stated(
        "FROM activities"
    )

    idle_query = copies.append_to_bronze(warehouse)
    idle_query.awaitTermination()
    assert sum(batch.numInputRows for batch in idle_query.recentProgress) == 0


def test_ingests_file_with_old_modification_time(warehouse_of, tmp_path):
    warehouse = warehouse_of(activities=[activity(1)])
    copies.append_to_bronze(warehouse).awaitTermination()
    write_input_file(tmp_path, "activities", [activity(2)])
    os.utime(max((tmp_path / "activities.parquet").iterdir()), (1, 1))
    copies.append_to_bronze(warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read("bronze_activities"), "id") == [
        (1,),
        (2,),
    ]


def test_each_manual_activity_is_announced_once(run_roughly, stated):
    outbox_df = run_roughly(copies.announce_entries, "activities", "outbox").read(
        "outbox"
    )
    expected_rows = stated(
        "SELECT id, created_at FROM activities WHERE source = 'manual'"
    )
    assert collect_sorted_rows(outbox_df, "activity_id", "created_at") == expected_rows


def test_each_failed_run_triggers_one_alert(run_roughly, stated):
    alerts_df = run_roughly(copies.alert_on_failures, "flow_runs", "alerts").read(
        "alerts"
    )
    assert collect_sorted_rows(alerts_df, "id") == stated(
        "SELECT id FROM flow_runs WHERE statut = 'FAILED'"
    )


def test_each_request_is_stored_and_counted_once(run_roughly, stated):
    warehouse = run_roughly(
        submissions.take_in_submissions, "submissions", "activities"
    )
    intake_sql = sql.load_statement("submission_intake")
    assert collect_sorted_rows(warehouse.read("submission_counts")) == stated(
        sql.load_statement("stream_submission_intake")
    )
    assert collect_sorted_rows(
        warehouse.read("activities"), "employee_id", "date_fin", "distance_m"
    ) == stated(
        f"SELECT employee_id, date_fin, distance_m FROM ({intake_sql}) WHERE reject_reason IS NULL"
    )
    assert collect_sorted_rows(
        warehouse.read("rejected_submissions"), "request_id", "reject_reason"
    ) == stated(
        f"SELECT request_id, reject_reason FROM ({intake_sql}) WHERE reject_reason IS NOT NULL"
    )


def test_upsert_applies_latest_declaration_and_preserves_other_columns(
    run_roughly, stated
):
    employees_df = run_roughly(
        declarations.apply_declarations, "raw_sport", "employees"
    ).read("employees")
    upsert_sql = sql.load_statement("stream_declaration_upsert")
    assert collect_sorted_rows(employees_df, "id", "sport_declare") == stated(
        f"SELECT employee_id, sport_declare FROM ({upsert_sql})"
    )
    assert collect_sorted_rows(employees_df.drop("sport_declare")) == stated(
        "SELECT * EXCLUDE (sport_declare) FROM employees"
    )


def test_late_activities_move_goal_date_earlier_and_state_stays_bounded(
    run_roughly, stated
):
    warehouse = run_roughly(
        progress.track_progress, "activities", "wellbeing_progress", redeliver=False
    )
    progress_df = warehouse.read("wellbeing_progress")
    assert collect_sorted_rows(progress_df.drop("earliest")) == stated(
        sql.load_statement("stream_wellbeing_progress")
    )
    assert max(len(row.earliest) for row in progress_df.collect()) == 15


def test_daily_quality_and_quarantine_count_each_row_once(run_roughly, stated):
    warehouse = run_roughly(
        monitor.monitor_activities, "activities", "daily_quality", redeliver=False
    )
    assert collect_sorted_rows(warehouse.read("daily_quality")) == stated(
        sql.load_statement("stream_quality_monitor")
    )
    assert collect_sorted_rows(
        warehouse.read("rejected_activities"), "id", "regle"
    ) == stated(
        """SELECT id, 'distance_sport_positive' FROM activities WHERE distance_m <= 0
           UNION ALL SELECT id, 'employee_id_fk' FROM activities WHERE employee_id NOT IN (SELECT id FROM employees)"""
    )


def test_each_accepted_request_is_stored_announced_and_logged_once(run_roughly, stated):
    warehouse = run_roughly(
        submissions.take_in_and_announce, "submissions", "activities"
    )
    announced_df = get_announced_entries(
        warehouse.read("outbox"), read_form_activities(warehouse)
    )
    assert collect_sorted_rows(
        announced_df, "request_id", "employee_id", "sport_type", "created_at", "known"
    ) == stated(
        f"""SELECT request_id, employee_id, sport_type, date_debut, employee_id IN (SELECT id FROM employees)
            FROM ({sql.load_statement("submission_intake")}) WHERE reject_reason IS NULL"""
    )
    sports_by_id = collect_by_key(warehouse.read("activities"), "id", "sport_type")
    assert (
        collect_by_key(warehouse.read("outbox"), "activity_id", "sport_type")
        == sports_by_id
    )
    logged_metadata = [
        tuple(json.loads(row.metadata).values())
        for row in warehouse.read("flow_runs").collect()
    ]
    assert sorted(logged_metadata) == sorted(
        (activity_id, sport, True) for activity_id, sport in sports_by_id.items()
    )


def test_applies_reloaded_declarations_and_skips_superseded_ones(warehouse_of):
    outdated_rows = [
        {"id": 2**60 + n, "id_salarie": str(n), "pratique_sport": "Voile"}
        for n in (1, 2)
    ]
    warehouse = warehouse_of(
        employees=[make_employee("1"), make_employee("2")], raw_sport=outdated_rows
    )
    for csv_rows, expected_sport in (
        ("3,Boxe\n1,Judo", "Judo"),
        ("1,Tennis", "Tennis"),
    ):
        warehouse.table("sheet_files").write_records(
            [make_sheet_file(1, "sport", f"id_salarie,pratique_sport\n{csv_rows}")],
            REPLACE,
        )
        load_sheets(warehouse, "sport")
        declarations.apply_declarations(
            warehouse, TriggerConfig(max_files_per_batch=1)
        ).awaitTermination()
        assert collect_by_key(warehouse.read("employees"), "id", "sport_declare") == {
            "1": expected_sport,
            "2": None,
        }


def test_monitor_ignores_uncommitted_superseded_and_compaction_writes(
    warehouse_of, spark, monkeypatch
):
    warehouse = warehouse_of(activities=[activity(9)])
    table = warehouse.table("activities")
    first_df, second_df = (
        spark.createDataFrame(
            make_arrow_table("activities", [activity(n)]), table.layout.schema
        )
        for n in (1, 2)
    )
    table.append(second_df)
    table.replace(first_df)
    with monkeypatch.context() as patch:
        patch.setattr(files, "rename", lambda *args: None)
        table.append(second_df)
    table.append(second_df)
    table.compact()
    monitor.monitor_activities(warehouse).awaitTermination()
    assert (
        warehouse.read("daily_quality").first().nb_lignes == table.read().count() == 2
    )


def test_progress_stream_fails_when_goal_changes(warehouse_of, tmp_path):
    warehouse = warehouse_of(activities=[activity(1)])
    progress.track_progress(warehouse).awaitTermination()
    write_input_file(tmp_path, "config", config(min_activites_be="20"))
    write_input_file(tmp_path, "activities", [activity(2)])
    with pytest.raises(StreamingQueryException, match="min_activites_be has changed"):
        progress.track_progress(warehouse).awaitTermination()


def test_running_streams_process_rows_appended_by_batch_jobs(warehouse_of):
    warehouse = warehouse_of(
        submissions=[make_request(1)], activities=[activity(1, created_at=NOW)]
    )
    notify.poll_activities(warehouse, NOW)
    trigger = TriggerConfig(every="100 milliseconds")
    active_queries = [
        copies.announce_entries(warehouse, trigger),
        copies.alert_on_failures(warehouse, trigger),
    ]
    try:
        ingest_submissions(warehouse)
        with logged_run(warehouse, "etl_gold", "compute benefits") as run:
            run.fail("no staff")
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert len(collect_by_key(warehouse.read("outbox"), "activity_id")) == 2
    assert collect_sorted_rows(
        warehouse.read("alerts"), "run_id", "criticality", "cause"
    ) == [(run.run_id, "high", "no staff")]


def test_stale_after_skips_late_activities(warehouse_of, tmp_path):
    warehouse = warehouse_of(activities=[activity(1, created_at=NOW)])
    copies.announce_entries(warehouse, stale_after="1 hour").awaitTermination()
    late_rows = [
        activity(activity_id, created_at=NOW - timedelta(minutes=delay))
        for activity_id, delay in ((1, 0), (2, 30), (3, 90))
    ]
    write_input_file(tmp_path, "activities", late_rows)
    copies.announce_entries(warehouse, stale_after="1 hour").awaitTermination()
    assert collect_sorted_rows(warehouse.read("outbox"), "activity_id") == [(1,), (2,)]
