"""Export the dashboard datasets as CSV."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from stridebook.jobs.run_log import Run, logged_run
from stridebook.operators.keyed import union_all
from stridebook.plans import (
    activity_reports,
    gold,
    quality_reports,
    run_reports,
    settings,
    staff_reports,
)
from stridebook.session import run_concurrently
from stridebook.sources import csv_files
from stridebook.sources.warehouse import Warehouse


def export_dashboards(warehouse: Warehouse, folder: str, run_date: date) -> Run:
    """Write each dashboard dataset to `<folder>/<name>`, overwriting the previous export.

    The run details contain each dataset's output path, or its row count in a dry run.
    """
    with logged_run(warehouse, "export_bi", "csv") as run:
        employees = warehouse.read("employees").drop("adresse_domicile")
        activities = warehouse.read("activities")
        with warehouse.staged(
            gold.with_benefits(employees, activities, warehouse.parameters())
        ) as employee_benefits:
            datasets = {
                "vue_globale": staff_reports.unit_overview(employee_benefits, run_date),
                "primes_sportives": staff_reports.bonus_detail(employee_benefits),
                "journees_bienetre": staff_reports.wellbeing_detail(employee_benefits),
                "activites_sportives": activity_reports.monthly_activity(
                    activities, employees
                ),
                "anomalies_qualite": quality_reports.history(
                    warehouse.table("quality_results").read_or_empty()
                ),
                "config_params": settings.list_parameters(
                    warehouse.table("config").read_or_empty()
                ),
                "run_logs": run_reports.latest_runs(
                    warehouse.table("flow_runs").read_or_empty()
                ),
            }

            def export_dataset(name: str) -> str | int:
                df = datasets[name]
                return (
                    df.count()
                    if warehouse.dry_run
                    else csv_files.write_export(df, f"{folder}/{name}")
                )

            exports = dict(
                zip(
                    datasets,
                    run_concurrently(warehouse.spark, export_dataset, datasets),
                )
            )
        run.rows, run.details = len(exports), {
            "format": "csv",
            "output_dir": folder,
            "datasets": exports,
        }
    return run


def count_exported_rows(warehouse: Warehouse, export_run: Run) -> DataFrame:
    """Read the exported files back and return the row count of each dataset."""

    def count_rows(name: str) -> DataFrame:
        df = csv_files.read_export(
            warehouse.spark,
            f"{export_run.details['output_dir']}/{name}",
            "first_cell string",
        )
        return df.agg(lit(name).alias("dataset"), count("*").alias("nb_lignes"))

    return union_all(map(count_rows, export_run.details["datasets"]))
