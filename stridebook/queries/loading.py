"""Queries for ingesting source data into the raw and bronze layers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stridebook.jobs import ingest
from stridebook.jobs.intake import read_form_activities, ingest_submissions
from stridebook.operators.keyed import union_all
from stridebook.plans import intake, profiles, sheets, silver
from stridebook.sources.schemas import HR_HEADERS, SPORT_HEADERS, get_table_spec
from stridebook.sources.warehouse import Warehouse


def ingest_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sites' spreadsheets into the raw tables and return all records, including unrouted ones."""
    sandbox = Warehouse(spark, folder).sandbox()
    ingest.load_sheets(sandbox)
    columns = get_table_spec("unrouted_records").columns
    loaded_dfs = [
        sandbox.table(name).read(**columns)
        for name in (*ingest.RAW_TABLES.values(), "unrouted_records")
    ]
    return union_all(loaded_dfs).select(*columns)


def resolve_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Match headers to required columns or aliases, ignoring accents and case; flag files with missing columns."""
    sandbox = Warehouse(spark, folder).sandbox()
    ingest.check_headers(sandbox)
    resolved_df = sheets.resolve_headers(sandbox.read("sheet_files"))
    return resolved_df.select(
        "file_id", "logical_column", "header_text", "column_no", "file_ok"
    )


def raw_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile a new load by counting each distinct raw commute mode and sport value."""
    warehouse = Warehouse(spark, folder)
    commute_counts_df = profiles.value_counts(
        warehouse.read("raw_rh"), "mode_deplacement"
    )
    return commute_counts_df.unionByName(
        profiles.value_counts(warehouse.read("raw_sport"), "pratique_sport")
    )


def raw_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, blank, unparseable and valid values in each column of both raw tables."""
    warehouse = Warehouse(spark, folder)

    def profile_table(table_name: str, columns: Iterable[str]) -> DataFrame:
        profile_df = profiles.profile_columns(
            warehouse.read(table_name), columns, silver.HR_CLEANERS
        )
        return profile_df.select(lit(table_name).alias("table_name"), "*")

    return profile_table("raw_rh", HR_HEADERS).unionByName(
        profile_table("raw_sport", SPORT_HEADERS)
    )


def bronze_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the activity log twice to simulate a rerun and return the bronze table's read-back checks."""
    sandbox = Warehouse(spark, folder).sandbox()
    for _ in range(2):
        ingest.snapshot_bronze(sandbox)
    return sandbox.table("bronze_checks").read_or_empty()


def submission_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new form submissions and return every request with its activity or rejection reason."""
    sandbox = Warehouse(spark, folder).sandbox()
    ingest_submissions(sandbox)
    processed_df = intake.union_requests(
        read_form_activities(sandbox), sandbox.read("rejected_submissions")
    )
    return processed_df.join(
        sandbox.read("submissions").select("request_id").distinct(),
        "request_id",
        "left_semi",
    )
