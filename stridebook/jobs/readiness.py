"""Preflight checks that a job's input tables exist, have the required columns and meet minimum row counts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from stridebook.errors import InputError
from stridebook.functions.benefits import is_true
from stridebook.operators.keyed import union_all
from stridebook.session import run_concurrently
from stridebook.sources.tables import Table
from stridebook.sources.warehouse import Warehouse

CORE_TABLES = (
    "raw_rh",
    "raw_sport",
    "activities",
    "employees",
    "config",
    "route_cache",
    "flow_runs",
    "quality_results",
    "benefits",
)

# Row counts below these thresholds suggest an incomplete load.
MINIMUM_ROWS = {"activities": 100, "employees": 100, "raw_rh": 10}


def build_readiness_report(
    warehouse: Warehouse, table_names: Iterable[str] = CORE_TABLES
) -> DataFrame:
    """Return one row per table with its exact row count and readiness. Missing tables are reported without raising."""

    def build_table_report(name: str) -> DataFrame:
        table = warehouse.table(name)
        if table.exists():
            df = table.read_as_stored()
            missing_count = len(_find_missing_columns(table, df))
            count_df = df.agg(count("*").alias("nb_lignes"))
        else:
            missing_count = None
            count_df = warehouse.spark.sql("SELECT CAST(NULL AS bigint) AS nb_lignes")
        return count_df.select(
            lit(name).alias("table_name"),
            lit(missing_count is not None).alias("present"),
            lit(missing_count).cast("int").alias("nb_missing_columns"),
            "nb_lignes",
            lit(MINIMUM_ROWS.get(name, 0)).cast("bigint").alias("min_rows"),
        )

    is_ready = is_true(
        (col("nb_missing_columns") == 0) & (col("nb_lignes") >= col("min_rows"))
    )
    return union_all(
        run_concurrently(warehouse.spark, build_table_report, table_names)
    ).withColumn("ready", is_ready)


def require_ready(
    warehouse: Warehouse,
    table_names: Iterable[str],
    minimum_rows: Mapping[str, int] = MINIMUM_ROWS,
) -> None:
    """Raise a single `InputError` listing every table that is not ready. Rows are counted only up to the minimum."""

    def validate_table(name: str) -> list[str]:
        table = warehouse.table(name)
        if not table.exists():
            return [f"table '{name}' does not exist"]
        df = table.read_as_stored()
        minimum = minimum_rows.get(name, 0)
        errors = [
            f"table '{name}' lacks column '{column}'"
            for column in _find_missing_columns(table, df)
        ]
        if minimum and len(df.select(lit(1)).take(minimum)) < minimum:
            errors.append(f"table '{name}' holds fewer than {minimum} rows")
        return errors

    all_errors = [
        error
        for errors in run_concurrently(warehouse.spark, validate_table, table_names)
        for error in errors
    ]
    if all_errors:
        raise InputError("input is not ready: " + "; ".join(all_errors))


def _find_missing_columns(table: Table, df: DataFrame) -> list[str]:
    return [
        column
        for column in table.layout.columns
        if column not in (*df.columns, *table.layout.optional)
    ]
