"""Queries for running data quality checks and reporting on past results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stridebook.jobs.quality import (
    publish_with_quality_gate,
    run_checks,
    run_input_rules,
)
from stridebook.plans import quality_reports, rules
from stridebook.queries.clock import CAMPAIGN_CLOSE
from stridebook.sources.warehouse import Warehouse


def quality_rules_run(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Run the nine input rules on employees and activities and return total and failed row counts per rule."""
    sandbox = Warehouse(spark, folder).sandbox()
    run_input_rules(sandbox, run_time)
    return sandbox.read("quality_outcomes").drop("colonne", "detail")


def quality_declared_checks(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Run the eleven publication checks on employees, activities and benefits, with a readable result for each."""
    sandbox = Warehouse(spark, folder).sandbox()
    run_checks(sandbox, run_time)
    return sandbox.read("quality_outcomes").drop("colonne", "nb_total")


def quality_gate_fail_fast(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Run the benefits quality gate, which stops at the first blocking failure, and report where each suite stops."""
    sandbox = Warehouse(spark, folder).sandbox()
    publish_with_quality_gate(sandbox, run_time, also_report=("silver", "bronze"))
    return sandbox.read("gate_report")


def quality_failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows that fail a row-level check, for manual correction."""
    warehouse = Warehouse(spark, folder)
    return rules.find_rows_for_review(
        warehouse.read("employees"),
        warehouse.read("activities"),
        warehouse.parameters(),
    )


def quality_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all recorded rule results with a status and a latest-run flag."""
    return quality_reports.history(Warehouse(spark, folder).read("quality_results"))


def quality_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts, overall status and gate decision for each recorded quality run."""
    return quality_reports.run_summary(Warehouse(spark, folder).read("quality_results"))


def quality_latest_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs for the latest quality run."""
    return quality_reports.latest_kpis(Warehouse(spark, folder).read("quality_results"))


def quality_rule_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly failure rate and regressions for each rule."""
    return quality_reports.rule_trend(Warehouse(spark, folder).read("quality_results"))
