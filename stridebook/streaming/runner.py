"""Helpers for running streaming queries over warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridebook.errors import ConfigurationError
from stridebook.sources.tables import Table
from stridebook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a streaming query.

    Attributes:
        every: processing-time interval such as '5 minutes'; None processes all available data and stops.
        max_files_per_batch: maximum number of input files per micro-batch.
    """

    every: str | None = None
    max_files_per_batch: int = 10_000


AVAILABLE_NOW = TriggerConfig()
EVERY_FIVE_MINUTES = TriggerConfig(every="5 minutes")


def read_table_stream(
    warehouse: Warehouse, name: str, schedule: TriggerConfig
) -> DataFrame:
    """Read a table as a stream. Select and filter on the result: Spark cannot push either down from `foreachBatch`."""
    return warehouse.table(name).read_stream(schedule.max_files_per_batch)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    schedule: TriggerConfig,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch and its ID, checkpointing in the warehouse under `name`."""
    if warehouse.dry_run:
        raise ConfigurationError("a stream cannot run dry; try it in a sandbox instead")
    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{warehouse.folder}/_checkpoints/{name}"
    ).start()


def is_batch_applied(aggregate_table: Table, batch_id: int) -> bool:
    """Return whether this batch was already committed to `aggregate_table` before the stream could checkpoint it.

    Batch 0 is never skipped: it means the stream is starting from a new checkpoint and overwrites the aggregates.
    """
    return batch_id > 0 and aggregate_table.note().get("batch_id") == batch_id
