"""Queries for the HR data cleaning steps, the silver employee table and the route cache it depends on."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from stridebook.functions import cleaning
from stridebook.functions.commutes import get_travel_mode
from stridebook.functions.text import has_value
from stridebook.jobs.routes import (
    fill_route_cache,
    purge_route_cache,
    replay_route_responses,
)
from stridebook.jobs.staff import upsert_employees, publish_silver
from stridebook.operators.keyed import union_all
from stridebook.plans import routes, silver
from stridebook.queries.clock import CAMPAIGN_CLOSE
from stridebook.sources.warehouse import Warehouse


def clean_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized employee ID for every row of both raw tables."""
    warehouse = Warehouse(spark, folder)
    employee_id = cleaning.clean_staff_number(col("id_salarie")).alias("employee_id")
    return union_all(
        warehouse.read(name).select(lit(name).alias("source_table"), "id", employee_id)
        for name in ("raw_rh", "raw_sport")
    )


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the birth and hire dates of each raw HR row and count those that are populated but unparseable."""
    date_columns = ("date_naissance", "date_embauche")
    parsed_dates = [cleaning.clean_date(col(name)).alias(name) for name in date_columns]
    cleaned_df = (
        Warehouse(spark, folder)
        .read("raw_rh")
        .select("id", *parsed_dates, struct(*date_columns).alias("raw"))
    )
    unparseable_count = sum(
        cleaning.is_unparseable_date(col("raw")[name], col(name)).cast("int")
        for name in date_columns
    )
    return cleaned_df.select(
        "id", *date_columns, unparseable_count.alias("nb_unreadable")
    )


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the salary and leave days of each raw HR row as numbers. Unparseable values become null."""
    raw_hr_df = Warehouse(spark, folder).read("raw_rh")
    return raw_hr_df.select(
        "id",
        cleaning.clean_salary(col("salaire_brut")).alias("salaire_brut"),
        cleaning.clean_leave_days(col("nb_jours_cp")).alias("nb_jours_cp"),
    )


def clean_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the commute mode of each raw HR row, map it to a travel mode and flag unrecognized values."""
    raw_hr_df = Warehouse(spark, folder).read("raw_rh")
    commute_mode = col("mode_deplacement")
    cleaned_df = raw_hr_df.withColumns(
        {
            "answered": has_value(commute_mode),
            "mode_deplacement": cleaning.clean_commute(commute_mode),
        }
    )
    is_unrecognized = col("answered") & commute_mode.isNull()
    travel_mode = get_travel_mode(commute_mode).alias("mode_transport")
    return cleaned_df.select(
        "id", commute_mode, travel_mode, is_unrecognized.alias("unrecognised")
    )


def clean_sports(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the spelling and case of the sport in each raw declaration."""
    raw_sport_df = Warehouse(spark, folder).read("raw_sport")
    declared_sport = col("pratique_sport")
    return raw_sport_df.select(
        "id",
        cleaning.clean_sport(declared_sport).alias("sport"),
        cleaning.is_sport_typo(declared_sport).alias("typo_fixed"),
    )


def latest_declaration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest declared sport for each employee."""
    return silver.get_latest_declarations(Warehouse(spark, folder).read("raw_sport"))


def declared_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees who declared a sport, with their name and whether they have logged any activity."""
    warehouse = Warehouse(spark, folder)
    return silver.declared_athletes(
        warehouse.read("raw_sport"),
        warehouse.read("raw_rh"),
        warehouse.read("activities"),
    )


def commute_distance_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the commute of each raw HR row in the route cache, keeping cache misses."""
    warehouse = Warehouse(spark, folder)
    commutes_df = routes.extract_commutes(warehouse.read("raw_rh"))
    distances_df = routes.with_cached_distance(
        commutes_df, warehouse.read("route_cache"), warehouse.parameters().office
    )
    return distances_df.select(
        "id", "cache_status", "adresse_hash", *routes.DISTANCE_COLUMNS.values()
    )


def route_cache_fill(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Estimate uncached routes and return the updated cache with the new routes flagged."""
    sandbox = Warehouse(spark, folder).sandbox()
    before_df = sandbox.read("route_cache")
    fill_route_cache(sandbox, run_time)
    return routes.flag_added_routes(before_df, sandbox.read("route_cache"))


def route_service_enrichment(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Fill the cache from recorded service responses, falling back to estimates, and return route provenance."""
    sandbox = Warehouse(spark, folder).sandbox()
    replay_route_responses(sandbox, run_time)
    return routes.get_route_provenance(sandbox.read("route_cache"))


def route_cache_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge driving and transit routes and return the cache counts before and after."""
    sandbox = Warehouse(spark, folder).sandbox()
    before_df = sandbox.read("route_cache")
    purge_route_cache(sandbox)
    return routes.compare_cache_counts(before_df, sandbox.read("route_cache"))


def silver_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw HR data into one typed row per employee, with commute distance and bonus eligibility."""
    sandbox = Warehouse(spark, folder).sandbox()
    publish_silver(sandbox)
    return sandbox.read("silver_employees")


def employees_upsert(
    spark: SparkSession, folder: str, run_time: datetime = CAMPAIGN_CLOSE
) -> DataFrame:
    """Upsert the cleaned HR data into the employees table and return every row with its change type."""
    sandbox = Warehouse(spark, folder).sandbox()
    before_df = sandbox.read("employees")
    publish_silver(sandbox)
    upsert_employees(sandbox, run_time)
    return silver.with_change_type(
        sandbox.read("employees"), before_df, sandbox.read("silver_employees")
    )
