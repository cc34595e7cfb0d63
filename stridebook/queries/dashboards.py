"""Employee and benefit datasets for dashboards and the entry form."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stridebook.jobs.export import export_dashboards, count_exported_rows
from stridebook.plans import gold, silver, staff_reports
from stridebook.queries.clock import CAMPAIGN_CLOSE
from stridebook.sources.warehouse import Warehouse


def unit_overview(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Return headcount, bonus cost and well-being days per business unit."""
    return staff_reports.unit_overview(
        _load_staff_with_benefits(spark, folder), run_time.date()
    )


def bonus_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's commute, salary and bonus."""
    return staff_reports.bonus_detail(_load_staff_with_benefits(spark, folder))


def wellbeing_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's activity count, well-being days and activity bucket."""
    return staff_reports.wellbeing_detail(_load_staff_with_benefits(spark, folder))


def activity_bucket_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of employees across five activity buckets."""
    return staff_reports.activity_histogram(_load_staff_with_benefits(spark, folder))


def declared_sport_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize headcount, activity level and well-being day eligibility per declared sport."""
    return staff_reports.declared_sport_summary(
        _load_staff_with_benefits(spark, folder)
    )


def benefit_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return company-wide KPIs: coverage and cost of both benefits, and activity volume."""
    warehouse = Warehouse(spark, folder)
    return staff_reports.benefit_kpis(
        warehouse.read("employees"),
        warehouse.read("activities"),
        warehouse.parameters(),
    )


def unit_benefits_view(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Report each business unit's staff after the HR merge alongside the benefits computed before it."""
    warehouse = Warehouse(spark, folder)
    employees_df = warehouse.read("employees")
    params = warehouse.parameters()
    merged_df = silver.merged_staff(
        employees_df.select("id", "bu"),
        silver.get_incoming_units(warehouse.read("raw_rh")),
        run_time,
    )
    pre_merge_benefits_df = gold.build_benefits(
        employees_df, warehouse.read("activities"), params, run_time.date()
    )
    return staff_reports.unit_benefits(merged_df, pre_merge_benefits_df)


def top_bonuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest bonuses and their recipients."""
    warehouse = Warehouse(spark, folder)
    return staff_reports.top_bonuses(
        warehouse.read("employees"), warehouse.parameters()
    )


def shortest_commutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five eligible employees who live closest to the office."""
    return staff_reports.shortest_commutes(Warehouse(spark, folder).read("employees"))


def commute_mode_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize eligibility, declared sports and distances per commute mode and overall."""
    return staff_reports.commute_summary(Warehouse(spark, folder).read("employees"))


def employee_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return all employees, numbered in name order."""
    return staff_reports.directory(Warehouse(spark, folder).read("employees"))


def bi_export(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Export the seven dashboard datasets as CSV, read them back and return their row counts."""
    sandbox = Warehouse(spark, folder).sandbox()
    return count_exported_rows(
        sandbox,
        export_dashboards(sandbox, f"{sandbox.folder}/exports", run_time.date()),
    )


def _load_staff_with_benefits(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, folder)
    return gold.with_benefits(
        warehouse.read("employees"),
        warehouse.read("activities"),
        warehouse.parameters(),
    )
