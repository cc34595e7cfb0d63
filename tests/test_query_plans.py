"""Test the physical plan properties that determine performance on large tables."""

import re

import pytest

from stridebook import Warehouse
from stridebook.plans import intake, messages, silver
from stridebook.queries import catalog
from stridebook.streaming.progress import aggregate_yearly_counts
from tests.support import get_physical_plan, settings


@pytest.fixture
def tables(spark, as_on_a_cluster, sample_data):
    untruncated_plan_conf = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with settings(spark, untruncated_plan_conf):
        yield Warehouse(spark, str(sample_data / "sf0.001"))


def get_query_plan(query: str, warehouse: Warehouse) -> str:
    return get_physical_plan(catalog()[query](warehouse.spark, warehouse.folder))


def get_scanned_columns(plan: str, table: str) -> set[str]:
    schemas = re.findall(rf"/{table}\.parquet\].*ReadSchema: struct<(.*)>", plan)
    return {column for schema in schemas for column in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "query, table, columns",
    [
        ("unit_overview", "activities", {"employee_id", "date_debut"}),
        ("unit_overview", "employees", {"id", "bu", "salaire_brut", "eligible_prime"}),
        ("unit_benefits_view", "raw_rh", {"id", "id_salarie", "bu"}),
        ("top_athletes", "activities", {"employee_id"}),
        ("layer_consistency_audit", "activities", {"source", "date_debut"}),
        ("notify_messages", "employees", {"id", "prenom", "nom"}),
    ],
)
def test_unused_columns_are_pruned(tables, query, table, columns):
    assert get_scanned_columns(get_query_plan(query, tables), table) == columns


@pytest.mark.parametrize(
    "query, condition",
    [
        ("notify_payloads", "EqualTo(source,manual)"),
        ("whatif_bonus_rates", "EqualTo(eligible_prime,true)"),
        ("last_success_metadata", "EqualTo(statut,SUCCESS)"),
        ("activity_sample", "In(id"),
    ],
)
def test_filters_are_pushed_down(tables, query, condition):
    assert re.search(
        rf"PushedFilters: \[.*{re.escape(condition)}", get_query_plan(query, tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        "unit_overview",
        "benefit_kpis",
        "monthly_activity",
        "unit_month_heatmap",
        "declared_athletes",
        "orphan_activity_ids",
        "repeated_activity_impact",
        "benefit_history_replay",
        "scenario_costs",
    ],
)
def test_activities_are_aggregated_before_shuffle(tables, query):
    def find_scan_consumers(node, nearest_consumer: str | None) -> set[str | None]:
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan"):
            return (
                {nearest_consumer}
                if "/activities.parquet" in node.toString()
                else set()
            )
        nearest_consumer = (
            name if name in ("Exchange", "HashAggregate") else nearest_consumer
        )
        return set().union(
            *[
                find_scan_consumers(children.apply(i), nearest_consumer)
                for i in range(children.size())
            ]
        )

    plan = (
        catalog()[query](tables.spark, tables.folder)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert find_scan_consumers(plan.initialPlan(), None) == {"HashAggregate"}


def test_window_group_limit_is_applied_before_shuffle(tables):
    plan = get_physical_plan(
        aggregate_yearly_counts(
            tables.read("activities"), tables.read("employees"), goal=15
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*15, Partial", plan)


def test_json_is_parsed_once_per_row(tables):
    requests_df = messages.find_failed_announcements(tables.read("flow_runs"))
    resend_df = messages.get_activities_to_resend(
        tables.read("activities"), requests_df
    )
    for df in (intake.validate_requests(tables.read("submissions")), resend_df):
        assert get_physical_plan(df).count("from_json") == 1


def test_silver_shuffles_wide_rows_once_and_reuses_partitioning_for_joins(tables):
    def get_shuffle_schemas(node) -> list[str]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        node_schemas = (
            [node.schema().catalogString()] if node.nodeName() == "Exchange" else []
        )
        return node_schemas + [
            schema for child in children for schema in get_shuffle_schemas(child)
        ]

    input_dfs = [tables.read(name) for name in ("raw_rh", "raw_sport", "route_cache")]
    employees_df = silver.silver_employees(*input_dfs, tables.parameters())
    shuffle_schemas = get_shuffle_schemas(
        employees_df._jdf.queryExecution().executedPlan().initialPlan()
    )
    assert (
        sum(
            "prenom" in schema or "adresse_domicile" in schema
            for schema in shuffle_schemas
        )
        == 1
    )
    assert len(
        re.findall(
            r"Exchange hashpartitioning\((?:employee_)?id#",
            get_physical_plan(employees_df),
        )
    ) == len(input_dfs)
