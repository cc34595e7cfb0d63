"""Reports on the activity log."""

from pyspark.sql import DataFrame, SparkSession

from stridebook.plans import activity_reports
from stridebook.plans.rules import CAMPAIGN_YEAR
from stridebook.sources.warehouse import Warehouse


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return activity volume, distance and duration per employee, sport, month and source."""
    warehouse = Warehouse(spark, folder)
    return activity_reports.monthly_activity(
        warehouse.read("activities"), warehouse.read("employees")
    )


def sport_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return session and athlete counts and mean distance and duration per sport, for sessions with a distance."""
    return activity_reports.sport_stats(
        Warehouse(spark, folder).read("activities").dropna(subset=["distance_m"])
    )


def sport_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `sport_stats` metrics over all sessions, including sports without a distance."""
    return activity_reports.sport_stats(Warehouse(spark, folder).read("activities"))


def top_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most active employees."""
    return activity_reports.top_athletes(Warehouse(spark, folder).read("activities"))


def frequent_athletes(
    spark: SparkSession, folder: str, year: int = CAMPAIGN_YEAR
) -> DataFrame:
    """Return employees with more than 15 activities in the given calendar year."""
    return activity_reports.frequent_athletes(
        Warehouse(spark, folder).read("activities"), year
    )


def recent_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most recently recorded activities, formatted for the entry page."""
    warehouse = Warehouse(spark, folder)
    return activity_reports.recent_activities(
        warehouse.read("activities"), warehouse.read("employees")
    )


def quarterly_source_split(spark: SparkSession, folder: str) -> DataFrame:
    """Break down activity per quarter and sport by source: bulk load, manual entry or other."""
    return activity_reports.quarterly_source_split(
        Warehouse(spark, folder).read("activities")
    )


def unit_month_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return activity volume and participation rate per business unit and month."""
    warehouse = Warehouse(spark, folder)
    return activity_reports.unit_month_heatmap(
        warehouse.read("activities"), warehouse.read("employees")
    )


def activity_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Return a random sample of 100 full activity records for spot checks."""
    return activity_reports.sample_activities(
        Warehouse(spark, folder).read("activities"), seed=seed
    )


def approx_active_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct athlete counts per sport, for each month and year."""
    return activity_reports.approx_active_athletes(
        Warehouse(spark, folder).read("activities")
    )


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate session duration quantiles per sport, for setting outlier thresholds."""
    return activity_reports.approx_duration_quantiles(
        Warehouse(spark, folder).read("activities")
    )
