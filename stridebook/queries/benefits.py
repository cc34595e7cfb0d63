"""Queries for benefit calculations and their parameters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stridebook.jobs.benefits import (
    publish_benefits,
    publish_benefits_as_of,
    refresh_benefits,
)
from stridebook.jobs.chain import refresh_silver_and_gold
from stridebook.jobs.diagnosis import diagnose_bonuses
from stridebook.jobs.routes import replay_route_responses
from stridebook.jobs.settings import apply_config_changes, set_parameters
from stridebook.plans import gold, settings, silver
from stridebook.queries.clock import CAMPAIGN_CLOSE
from stridebook.sources.warehouse import Warehouse


def gold_benefits(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Publish every employee's commuting bonus and well-being days."""
    sandbox = Warehouse(spark, folder).sandbox()
    publish_benefits(sandbox, run_time.date())
    return sandbox.read("benefits")


def silver_gold_refresh(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Clean the incoming batch, merge it into the employee table and publish the resulting benefits, as one job."""
    sandbox = Warehouse(spark, folder).sandbox()
    refresh_silver_and_gold(sandbox, run_time)
    return sandbox.read("benefits")


def silver_gold_with_routes(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Resolve uncached routes, refresh employees and benefits, and return benefits with distance provenance."""
    sandbox = Warehouse(spark, folder).sandbox()
    refresh_silver_and_gold(
        sandbox, run_time, fill_routes=lambda: replay_route_responses(sandbox, run_time)
    )
    provenance = silver.get_distance_provenance(
        sandbox.read("raw_rh"), sandbox.read("route_cache"), sandbox.parameters().office
    )
    return gold.benefits_with_provenance(
        sandbox.read("employees"), sandbox.read("benefits"), provenance
    )


def gold_recompute_new_rate(
    spark: SparkSession,
    folder: str,
    rate: str = "0.07",
    version: str = "v2.0_taux7pct",
    run_time: datetime = CAMPAIGN_CLOSE,
) -> DataFrame:
    """Publish benefits before and after a bonus rate change, and return the difference for each employee."""
    sandbox = Warehouse(spark, folder).sandbox()
    publish_benefits(sandbox, run_time.date())
    before = sandbox.read("benefits")
    set_parameters(sandbox, {"taux_prime": rate, "params_version": version}, run_time)
    publish_benefits(sandbox, run_time.date())
    return gold.diff_bonuses(before, sandbox.read("benefits"))


def gold_incremental_refresh(
    spark: SparkSession,
    folder: str,
    closing: datetime = datetime(2025, 12, 1),
    run_time: datetime = CAMPAIGN_CLOSE,
) -> DataFrame:
    """Publish benefits as of `closing`, refresh incrementally, and return employees whose activity count changed."""
    sandbox = Warehouse(spark, folder).sandbox()
    publish_benefits_as_of(sandbox, closing, run_time.date())
    before = sandbox.read("benefits")
    refresh_benefits(sandbox, run_time.date())
    return gold.diff_activity_counts(before, sandbox.read("benefits"))


def zero_bonus_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnose missing bonuses by breaking down null salaries and bonus totals by commute mode and eligibility."""
    return diagnose_bonuses(Warehouse(spark, folder)).breakdown


def typed_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current parameters as one typed row, with defaults for missing keys."""
    return settings.pivot_parameters(Warehouse(spark, folder).read("config"))


def config_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply pending parameter changes and return each parameter with its previous value."""
    sandbox = Warehouse(spark, folder).sandbox()
    before = sandbox.read("config")
    apply_config_changes(sandbox)
    return settings.diff_parameters(
        before, sandbox.read("config"), sandbox.read("config_changes")
    )
