"""Jobs that clean an HR extract into the silver table and upsert it into the employees table."""

from datetime import datetime

from pyspark.sql.functions import col

from stridebook.jobs.run_log import Run, logged_run
from stridebook.plans import silver
from stridebook.session import run_concurrently
from stridebook.sources.warehouse import Warehouse


def publish_silver(
    warehouse: Warehouse, skip_distances: bool = False, run_id: str | None = None
) -> Run:
    """Overwrite `silver_employees` with the cleaned HR extract. Rows without an employee ID go to `rejected_rh`.

    With `skip_distances` the route cache is not read; distances stay null, so no employee is eligible for the bonus.
    """
    with logged_run(warehouse, "etl_silver", "clean", run_id) as run:
        raw_hr_df = warehouse.read_filled("raw_rh")
        route_cache_df = None if skip_distances else warehouse.read("route_cache")
        outputs = {
            "silver_employees": silver.silver_employees(
                raw_hr_df,
                warehouse.read("raw_sport"),
                route_cache_df,
                warehouse.parameters(),
            ),
            "rejected_rh": silver.find_rows_missing_employee_id(raw_hr_df),
        }
        run.rows, rejected_count = run_concurrently(
            warehouse.spark,
            lambda name: warehouse.table(name).replace(outputs[name]),
            outputs,
        )
        eligible_count = (
            warehouse.read("silver_employees").filter(col("eligible_prime")).count()
        )
        run.details = {
            "nb_eligible_prime": eligible_count,
            "nb_set_aside": rejected_count,
            "skip_routes": skip_distances,
        }
    return run


def upsert_employees(
    warehouse: Warehouse, run_time: datetime, run_id: str | None = None
) -> Run:
    """Upsert `silver_employees` into `employees` by employee ID.

    Each extract updates a large share of the rows, so the table is fully rewritten rather than updated incrementally.
    """
    with logged_run(warehouse, "etl_silver", "upsert", run_id) as run:
        silver_df = warehouse.read("silver_employees")
        run.rows = warehouse.table("employees").rewrite(
            lambda target_df: silver.merged_staff(target_df, silver_df, run_time)
        )
        run.details["updated_at"] = run_time
    return run
