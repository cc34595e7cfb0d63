"""Update each employee's declared sport from a stream of declarations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stridebook.plans.silver import get_latest_declarations
from stridebook.sources.warehouse import Warehouse
from stridebook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    start,
)


def apply_declarations(
    warehouse: Warehouse, schedule: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge incoming `raw_sport` rows into `employees`.

    `applied_declarations` tracks each employee's latest declaration, so older ones that arrive out of order are
    ignored. It is written second, so a failure between the two writes just replays the batch. A full reload of
    `raw_sport` reassigns row IDs, so the whole table is reprocessed and the tracked state is reset.
    """
    employees_table = warehouse.table("employees")
    applied_table = warehouse.table("applied_declarations")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        metadata = {"reload": warehouse.table("raw_sport").last_reload()}
        was_reloaded = metadata["reload"] != applied_table.note().get("reload")
        applied_df = applied_table.read_or_empty()
        incoming_df = batch_df
        if was_reloaded:
            applied_df = applied_df.limit(0)
            incoming_df = warehouse.read("raw_sport")
        with warehouse.staged(
            get_employees_with_new_declarations(
                employees_table.read(), applied_df, incoming_df
            )
        ) as updates_df:
            employees_table.merge(updates_df)
            write_state = applied_table.replace if was_reloaded else applied_table.merge
            write_state(
                updates_df.select(col("id").alias("employee_id"), "declaration_id"),
                metadata,
            )

    stream_df = read_table_stream(warehouse, "raw_sport", schedule).select(
        "id", "id_salarie", "pratique_sport"
    )
    return start(warehouse, "declarations", stream_df, process_batch, schedule)


def get_employees_with_new_declarations(
    employees: DataFrame, applied_df: DataFrame, raw_sport: DataFrame
) -> DataFrame:
    """Return employees that have a newer declaration in `raw_sport`, with its sport and `declaration_id`."""
    new_declarations = (
        get_latest_declarations(raw_sport)
        .join(
            applied_df.withColumnRenamed("declaration_id", "applied_id"),
            "employee_id",
            "left",
        )
        .filter(
            col("applied_id").isNull() | (col("declaration_id") > col("applied_id"))
        )
        .select(col("employee_id").alias("id"), "sport_declare", "declaration_id")
    )
    return employees.drop("sport_declare").join(new_declarations, "id")
