"""Ingest submissions from the manual entry form."""

from pyspark.sql import DataFrame

from stridebook.jobs.run_log import Run, logged_run
from stridebook.plans import intake
from stridebook.session import run_concurrently
from stridebook.sources.commits import APPEND
from stridebook.sources.schemas import LONG
from stridebook.sources.warehouse import Warehouse


def ingest_submissions(warehouse: Warehouse) -> Run:
    """Append valid `submissions` to `activities` and invalid ones to `rejected_submissions`."""
    with logged_run(warehouse, "manual_entry", "intake") as run:
        with warehouse.staged(
            intake.validate_requests(warehouse.read("submissions"))
        ) as validated_requests:
            accepted_count, rejected_count = store_requests(
                warehouse, validated_requests
            )
        run.rows, run.details = accepted_count, {
            "nb_accepted": accepted_count,
            "nb_rejected": rejected_count,
        }
    return run


def store_requests(warehouse: Warehouse, validated_requests: DataFrame) -> list[int]:
    """Append the requests that are not already stored, and return the accepted and rejected counts.

    Each table is checked for existing rows separately, so the next run recovers from a failure between the writes.
    """
    outputs = {
        "activities": intake.get_accepted_activities(validated_requests),
        "rejected_submissions": intake.get_rejected_requests(validated_requests),
    }

    def append_new_rows(name: str) -> int:
        table = warehouse.table(name)
        return table.copy_from(table.absent(outputs[name]), APPEND)

    return run_concurrently(warehouse.spark, append_new_rows, outputs)


def read_form_activities(warehouse: Warehouse) -> DataFrame:
    """Read the activities submitted through the entry form, including their `request_id`."""
    return (
        warehouse.table("activities")
        .read(request_id=LONG)
        .dropna(subset=["request_id"])
    )
