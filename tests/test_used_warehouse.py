"""Queries return the same results on a warehouse where the production jobs have already run."""

from stridebook.jobs.benefits import publish_benefits
from stridebook.jobs.chain import run_pipeline
from stridebook.jobs.intake import ingest_submissions
from stridebook.jobs.run_log import Run, log_run
from stridebook.queries import loading, messages, operations, quality
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    NOW,
    activity,
    collect_by_key,
    write_input_file,
    make_employee,
    make_request,
    collect_sorted_rows,
)


def test_queries_after_full_run_are_repeatable_and_reflect_new_data(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(**EDGE_CASE_TABLES)
    run_pipeline(warehouse, NOW)
    assert collect_sorted_rows(
        messages.notify_poll(spark, warehouse.folder), "rang"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(
        operations.full_run(spark, warehouse.folder)
    ) == collect_sorted_rows(warehouse.read("chain_report"))

    write_input_file(tmp_path, "employees", [make_employee("newcomer")])
    assert "newcomer" in collect_by_key(warehouse.read("employees"), "id")

    warehouse.table("activities").replace(warehouse.read("activities").limit(0))
    assert (
        collect_by_key(operations.full_run(spark, warehouse.folder), "etape", "statut")[
            "gold"
        ]
        == "FAILED"
    )


def test_previously_ingested_requests_are_still_listed(spark, warehouse_of):
    warehouse = warehouse_of(
        submissions=[make_request(1), make_request(2, duree_min="long")]
    )
    ingest_submissions(warehouse)
    intake_df = loading.submission_intake(spark, warehouse.folder)
    assert collect_sorted_rows(intake_df, "request_id", "reject_reason", "duree_s") == [
        (1, None, 1800),
        (2, "invalid_number", None),
    ]


def test_quality_checks_use_current_data_instead_of_stale_gold_table(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(employees=[make_employee("1")], activities=[activity(1)])
    publish_benefits(warehouse, NOW.date())
    write_input_file(
        tmp_path, "employees", [make_employee("unpaid", None, eligible=True)]
    )
    failure_counts = collect_by_key(
        quality.quality_declared_checks(spark, warehouse.folder), "regle", "nb_echecs"
    )
    failed_df = quality.quality_failed_rows(spark, warehouse.folder).filter(
        "regle = 'prime_coherence_gold'"
    )
    assert failure_counts["prime_coherence_gold"] == failed_df.count() == 1


def test_health_report_includes_row_counts_above_int32_max(spark, warehouse_of):
    warehouse = warehouse_of()
    log_run(warehouse, Run("bronze_writer", "snapshot", rows=3_000_000_000))
    assert (
        operations.flow_health(spark, warehouse.folder).first().total_lignes
        == 3_000_000_000
    )
    assert operations.run_log_latest(spark, warehouse.folder).first().nb_lignes is None
