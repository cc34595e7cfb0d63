"""Transformations for viewing and updating the parameter table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stridebook.functions.text import strip
from stridebook.operators.keyed import (
    change_kind,
    latest_per_key,
    upsert,
    with_exists_flag,
)
from stridebook.parameters import PARAMETER_TYPES, Parameters

_COLUMN_TYPES = {Decimal: "double", float: "double", int: "int", str: "string"}


def pivot_parameters(config: DataFrame) -> DataFrame:
    """Pivot key-value rows into one typed row, with defaults for missing keys. Invalid values raise eagerly."""
    Parameters.read(config)
    defaults = Parameters()

    def resolve_parameter(key: str) -> Column:
        data_type = _COLUMN_TYPES[PARAMETER_TYPES[key]]
        raw_value = F.max(when(col("cle") == key, col("valeur")))
        value = raw_value if data_type == "string" else strip(raw_value).cast(data_type)
        return coalesce(value, lit(getattr(defaults, key)).cast(data_type)).alias(key)

    return config.agg(*map(resolve_parameter, PARAMETER_TYPES))


def upsert_parameters(config: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each key, storing values verbatim and preserving existing descriptions."""
    latest_changes = latest_per_key(changes, ["cle"], "change_id")
    enriched = latest_changes.join(config.select("cle", "description"), "cle", "left")
    updates = enriched.select(
        "cle", "valeur", "description", col("requested_at").alias("updated_at")
    )
    return upsert(config, updates, ["cle"])


def diff_parameters(
    before: DataFrame, after: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each parameter with its previous value and change type: 'updated', 'inserted' or 'kept'."""
    previous_values = before.select(
        "cle", col("valeur").alias("valeur_before"), lit(True).alias("was_stored")
    )
    flagged = with_exists_flag(
        after.join(previous_values, "cle", "left"), changes, "cle", "was_changed"
    )
    change_type = change_kind(col("was_stored"), col("was_changed"))
    return flagged.select(
        "cle",
        "valeur",
        "description",
        "valeur_before",
        change_type.alias("change_kind"),
    )


def list_parameters(config: DataFrame) -> DataFrame:
    """Return the parameter table with dashboard column names, sorted by key."""
    return config.withColumnsRenamed(
        {"cle": "parametre", "updated_at": "mis_a_jour"}
    ).orderBy("parametre")
