"""Audits for duplicate payments, double counting and missed messages."""

from pyspark.sql import DataFrame, SparkSession

from stridebook.plans import audits, forecasts
from stridebook.sources.warehouse import Warehouse


def layer_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check consistency across activities, employees, route cache, benefits and logs. Run before publishing."""
    warehouse = Warehouse(spark, folder)
    table_names = (
        "activities",
        "employees",
        "route_cache",
        "quality_results",
        "flow_runs",
    )
    return audits.check_layer_consistency(
        **{name: warehouse.read(name) for name in table_names},
        params=warehouse.parameters()
    )


def orphan_activity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find employee IDs that have activities but are missing from the employee table, with the likely cause."""
    warehouse = Warehouse(spark, folder)
    return audits.find_orphan_employee_ids(
        warehouse.read("activities"),
        warehouse.read("employees"),
        warehouse.read("raw_rh"),
    )


def stale_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Find employees wrongly flagged as bonus-eligible or ineligible under current limits, with the cost impact."""
    warehouse = Warehouse(spark, folder)
    return audits.stale_eligibility(warehouse.read("employees"), warehouse.parameters())


def double_submissions(
    spark: SparkSession, folder: str, within_minutes: int = 10
) -> DataFrame:
    """Find form submissions that duplicate an earlier one under a new ID, at most `within_minutes` later."""
    return audits.double_submissions(
        Warehouse(spark, folder).read("submissions"), within_minutes
    )


def implausible_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions whose duration is missing or an outlier for their sport and distance, with an estimated value."""
    return forecasts.find_duration_outliers(Warehouse(spark, folder).read("activities"))


def repeated_activity_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find employees with counts inflated by duplicate sessions, and whether their well-being days depend on them."""
    warehouse = Warehouse(spark, folder)
    return audits.find_duplicate_sessions(
        warehouse.read("activities"),
        warehouse.read("employees"),
        warehouse.parameters(),
    )


def overlapping_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions that start during another session by the same employee."""
    return audits.find_overlapping_sessions(Warehouse(spark, folder).read("activities"))


def poll_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the logged polls missed each manual activity or covered it more than once."""
    warehouse = Warehouse(spark, folder)
    return audits.check_poll_coverage(
        warehouse.read("activities"), warehouse.read("flow_runs")
    )


def duplicate_person_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group HR records for the same person across employee ID and name changes, to prevent duplicate payments."""
    return audits.find_duplicate_employees(Warehouse(spark, folder).read("raw_rh"))
