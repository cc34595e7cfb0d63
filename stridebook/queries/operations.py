"""Queries for running the end-to-end pipeline and monitoring its runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stridebook.jobs.chain import run_pipeline
from stridebook.jobs.readiness import build_readiness_report
from stridebook.plans import gold, run_reports
from stridebook.queries.clock import CAMPAIGN_CLOSE
from stridebook.sources.warehouse import Warehouse


def full_run(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Run the pipeline from ingestion through benefits, checks and notifications, and return each step's status."""
    sandbox = Warehouse(spark, folder).sandbox()
    run_pipeline(sandbox, run_time)
    return sandbox.read("chain_report")


def prerequisite_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each core table exists, has the required columns and meets its minimum row count."""
    return build_readiness_report(Warehouse(spark, folder))


def ops_dashboard(
    spark: SparkSession, folder: str, report_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Return a one-row summary of data volumes, benefits and the last three hours of data quality results."""
    warehouse = Warehouse(spark, folder)
    benefits_df = gold.with_benefits_including_orphans(
        warehouse.read("employees"),
        warehouse.read("activities"),
        warehouse.parameters(),
    )
    return run_reports.build_closing_summary(
        benefits_df, warehouse.read("quality_results"), report_time
    )


def run_log_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 200 most recently started runs."""
    return run_reports.latest_runs(Warehouse(spark, folder).read("flow_runs"))


def last_success_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flow's last successful run, with metrics parsed from its JSON details."""
    return run_reports.last_successes(Warehouse(spark, folder).read("flow_runs"))


def flow_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly run counts, failures, durations and rows processed for each flow."""
    return run_reports.flow_health(Warehouse(spark, folder).read("flow_runs"))
