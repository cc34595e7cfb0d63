"""Orchestrate jobs in sequence. Each step reads the output of earlier steps and logs under a shared run id.

Every step is idempotent: it either overwrites its tables or inserts only missing rows. To recover from a failure
at any point, rerun the pipeline with the same run time.
"""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql.functions import col

from stridebook.jobs import benefits, ingest, notify, quality, staff
from stridebook.jobs.readiness import require_ready
from stridebook.jobs.run_log import FAILED, SKIPPED, Run, log_run, logged_run
from stridebook.plans.messages import build_failure_alerts
from stridebook.sources.commits import REPLACE
from stridebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def refresh_silver_and_gold(
    warehouse: Warehouse,
    run_time: datetime,
    skip_distances: bool = False,
    fill_routes: Callable[[], Run] | None = None,
) -> Run:
    """Clean the raw data, upsert it into `employees` and publish the benefits. Raises if any step fails.

    `fill_routes` is a job that populates the route cache first, so that a new walker or cyclist can earn the bonus.
    """
    with logged_run(warehouse, "etl_silver_gold", "chain") as run:
        for name in ("raw_rh", "activities"):
            warehouse.read_filled(name)
        if fill_routes and not skip_distances:
            fill_routes()
        staff.publish_silver(warehouse, skip_distances, run.run_id)
        staff.upsert_employees(warehouse, run_time, run.run_id)
        gold_run = benefits.publish_benefits(
            warehouse, run_time.date(), run_id=run.run_id
        )
        run.rows, run.details = gold_run.rows, gold_run.details
    return run


def run_pipeline(
    warehouse: Warehouse,
    run_time: datetime,
    skip_distances: bool = False,
    fail_fast: bool = False,
    poll_time: datetime | None = None,
    fill_routes: Callable[[], Run] | None = None,
) -> Run:
    """Run every step from spreadsheet ingestion to notifications, writing each step's result to `chain_report`.

    A failure in or before the gold step aborts the pipeline: later steps are skipped, the run is marked FAILED and
    an alert is written. Quality failures abort it only with `fail_fast`; notification failures never do.

    Employees without a cached route get no distance and therefore no bonus. To avoid that, pass a `fill_route_cache`
    job as `fill_routes`; it runs between loading the sheets and cleaning them.
    """
    run_id = str(
        uuid.uuid5(uuid.NAMESPACE_URL, f"{warehouse.folder}#{run_time.isoformat()}")
    )
    step_runs: dict[str, Run] = {}

    def get_snapshot() -> Warehouse:
        """Pin reads to this run's snapshot, so later steps see the same activities even as new ones arrive."""
        return (
            warehouse.substituting(activities="bronze_activities")
            if step_runs["bronze"].rows
            else warehouse
        )

    def clean_and_upsert() -> Run:
        if fill_routes and not skip_distances:
            fill_routes()
        silver_run = staff.publish_silver(warehouse, skip_distances, run_id)
        staff.upsert_employees(warehouse, run_time, run_id)
        return silver_run

    steps = {
        "ingest": lambda: ingest.load_sheets(warehouse, run_id=run_id),
        "bronze": lambda: ingest.snapshot_bronze(warehouse, run_id=run_id),
        "silver": clean_and_upsert,
        "gold": lambda: benefits.publish_benefits(
            get_snapshot(), run_time.date(), run_id=run_id
        ),
        "quality": lambda: quality.run_checks(
            get_snapshot(), run_time, run_id=run_id, published=True
        ),
        "notify": lambda: notify.poll_activities(
            get_snapshot(), poll_time, run_id=run_id
        ),
    }
    non_blocking_steps = {"notify"} if fail_fast else {"quality", "notify"}
    input_tables = [
        "sheet_files",
        "activities",
        "config",
        *([] if skip_distances or fill_routes else ["route_cache"]),
    ]

    with logged_run(warehouse, "full_run", "chain", run_id) as run:
        require_ready(warehouse, input_tables, minimum_rows={})
        report = []
        for step_no, (name, step) in enumerate(steps.items(), start=1):
            step_run = (
                _skip_step(warehouse, name, run_id)
                if run.status == FAILED
                else _run_step(name, step)
            )
            step_runs[name] = step_run
            if step_run.status == FAILED and name not in non_blocking_steps:
                run.fail(f"interrupted at step '{name}': {step_run.error}")
            report.append(_build_report_row(step_no, name, step_run))
        warehouse.table("chain_report").write_records(report, REPLACE)
        run.rows, run.details = len(report), {
            row["etape"]: row["statut"] for row in report
        }

    if run.status == FAILED:
        run_record = warehouse.read("flow_runs").filter(col("id") == run.log_id)
        warehouse.table("alerts").insert_absent(build_failure_alerts(run_record))
    return run


def _run_step(name: str, step: Callable[[], Run]) -> Run:
    try:
        return step()
    except Exception as error:
        logger.exception("step '%s' failed", name)
        return Run(
            "full_run", name, status=FAILED, error=f"{type(error).__name__}: {error}"
        )


def _skip_step(warehouse: Warehouse, name: str, run_id: str) -> Run:
    skipped_run = Run("full_run", name, run_id, SKIPPED)
    log_run(warehouse, skipped_run)
    return skipped_run


def _build_report_row(step_no: int, name: str, step_run: Run) -> dict[str, object]:
    return {
        "step_no": step_no,
        "etape": name,
        "statut": step_run.status,
        "nb_lignes": step_run.rows,
        "cout_primes": step_run.details.get("cout_total_primes"),
        "nb_echecs": step_run.details.get("nb_echecs"),
    }
