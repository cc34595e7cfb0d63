"""Jobs that update the config table. Each run commits its changes atomically."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from stridebook.errors import ConfigurationError
from stridebook.functions.text import literal_map
from stridebook.functions.times import timestamp_literal
from stridebook.jobs.run_log import Run, logged_run
from stridebook.parameters import PARAMETER_TYPES, Parameters
from stridebook.plans.settings import upsert_parameters
from stridebook.sources.warehouse import Warehouse


def apply_config_changes(warehouse: Warehouse) -> Run:
    """Upsert pending `config_changes` into `config`, using the latest change for each key."""
    with logged_run(warehouse, "config", "apply changes") as run:
        run.rows = _upsert_config(warehouse, warehouse.read("config_changes"))
    return run


def set_parameters(
    warehouse: Warehouse, values: Mapping[str, str], run_time: datetime
) -> Run:
    """Upsert parameters. Unknown keys and unparsable values are rejected before anything is written."""
    with logged_run(warehouse, "config", "set parameters") as run:
        if unknown_keys := set(values) - set(PARAMETER_TYPES):
            raise ConfigurationError(
                f"unknown parameters {sorted(unknown_keys)}; choose from {list(PARAMETER_TYPES)}"
            )
        Parameters.parse(values)
        changes_df = warehouse.spark.range(1, numPartitions=1).select(
            col("id").alias("change_id"),
            explode(literal_map(values)).alias("cle", "valeur"),
            timestamp_literal(run_time).alias("requested_at"),
        )
        run.rows, run.details = _upsert_config(warehouse, changes_df), dict(values)
    return run


def _upsert_config(warehouse: Warehouse, changes_df: DataFrame) -> int:
    return warehouse.table("config").rewrite(
        lambda config_df: upsert_parameters(config_df, changes_df)
    )
