"""Validate incoming activities against the three activity data quality rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from stridebook.functions.text import case_when
from stridebook.operators.checks import BLOCKING, failing_rows
from stridebook.plans import rules
from stridebook.sources.warehouse import Warehouse
from stridebook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    is_batch_applied,
    read_table_stream,
    start,
)

# Maps each failure count column to its rule, most severe first.
COUNTED_RULES = {
    "nb_bad_distance": rules.POSITIVE_DISTANCE,
    "nb_orphans": rules.EMPLOYEE_FOREIGN_KEY,
    "nb_outside_2025": rules.WITHIN_CAMPAIGN,
}


def monitor_activities(
    warehouse: Warehouse, schedule: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update the `daily_quality` metrics and copy rows that fail a blocking rule to `rejected_activities`."""
    metrics_table = warehouse.table("daily_quality")
    quarantine_table = warehouse.table("rejected_activities")
    blocking_rules = [
        rule for rule in COUNTED_RULES.values() if rule.severity == BLOCKING
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(metrics_table, batch_id):
            return
        foreign_key_rule = rules.EMPLOYEE_FOREIGN_KEY
        existing_counts = metrics_table.read() if batch_id > 0 else None
        tables = {"activities": batch_df, "employees": warehouse.read("employees")}
        with warehouse.staged(foreign_key_rule.unknown_keys(tables)) as orphan_keys:
            flagged_df = foreign_key_rule.mark_rows(batch_df, orphan_keys, row_id="id")
            quarantine_table.insert_absent(failing_rows(flagged_df, blocking_rules))
            metrics_table.replace(
                aggregate_daily_counts(flagged_df, existing_counts),
                {"batch_id": batch_id},
            )

    return start(
        warehouse,
        "quality_monitor",
        read_table_stream(warehouse, "activities", schedule),
        process_batch,
        schedule,
    )


def aggregate_daily_counts(
    flagged_df: DataFrame, existing_counts: DataFrame | None
) -> DataFrame:
    """Count rows and failures per rule by creation date, add any `existing_counts`, and set the most severe status."""
    counts = flagged_df.groupBy(col("created_at").cast("date").alias("jour")).agg(
        count("*").alias("nb_lignes"),
        *[count_if(rule.fails()).alias(name) for name, rule in COUNTED_RULES.items()]
    )
    if existing_counts is not None:
        combined_df = counts.unionByName(existing_counts.drop("statut"))
        counts = combined_df.groupBy("jour").agg(
            *[F.sum(name).alias(name) for name in ("nb_lignes", *COUNTED_RULES)]
        )
    status = case_when(
        [(col(name) > 0, rule.severity) for name, rule in COUNTED_RULES.items()],
        default="OK",
    )
    return counts.withColumn("statut", status)
