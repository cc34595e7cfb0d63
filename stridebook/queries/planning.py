"""Queries for what-if scenarios, budgets and forecasts."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stridebook.plans import budgets, forecasts, scenarios, silver
from stridebook.plans.rules import CAMPAIGN_YEAR
from stridebook.sources.warehouse import Warehouse


def whatif_bonus_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the cost of each bonus rate from 1% to 20% with the current cost, per business unit."""
    warehouse = Warehouse(spark, folder)
    return scenarios.compute_rate_costs(
        warehouse.read("employees"), warehouse.parameters()
    )


def scenario_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coverage and cost of every proposed parameter version, recomputing eligibility for each."""
    warehouse = Warehouse(spark, folder)
    proposed_scenarios = scenarios.build_scenarios(
        warehouse.read("config_changes"), warehouse.parameters()
    )
    return scenarios.compute_scenario_costs(
        warehouse.read("employees"), warehouse.read("activities"), proposed_scenarios
    )


def benefit_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each business unit's well-being metrics at every past month-end using current data and parameters."""
    warehouse = Warehouse(spark, folder)
    return scenarios.backtest_monthly_eligibility(
        warehouse.read("employees"),
        warehouse.read("activities"),
        warehouse.parameters(),
    )


def hr_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report who would gain or lose the bonus if the incoming HR data were merged, and the cost impact."""
    warehouse = Warehouse(spark, folder)
    params = warehouse.parameters()
    incoming_df = silver.build_incoming_employees(
        warehouse.read("raw_rh"), warehouse.read("route_cache"), params
    )
    return scenarios.compute_merge_impact(
        incoming_df, warehouse.read("employees"), params
    )


def budget_rate_search(
    spark: SparkSession, folder: str, budget_per_head: Decimal = Decimal("700.00")
) -> DataFrame:
    """Find the highest bonus rate within each business unit's budget."""
    return budgets.find_max_affordable_rates(
        Warehouse(spark, folder).read("employees"), budget_per_head
    )


def wellbeing_forecast(
    spark: SparkSession, folder: str, year: int = CAMPAIGN_YEAR
) -> DataFrame:
    """Forecast, as of mid-year, each active employee's probability of reaching 15 activities by December."""
    return forecasts.forecast_goal_probability(
        Warehouse(spark, folder).read("activities"), year
    )


def duration_model(
    spark: SparkSession, folder: str, year: int = CAMPAIGN_YEAR
) -> DataFrame:
    """Predict activity durations from `year` onward by sport and distance, using a model fitted on earlier years."""
    return forecasts.predict_durations_since(
        Warehouse(spark, folder).read("activities"), since=datetime(year, 1, 1)
    )
