"""Reports on the run log, and the end-of-run summary."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    json_object_keys,
    size,
    try_divide,
    when,
)

from stridebook.functions.json_fields import (
    parse_json_fields,
    token_double,
    token_string,
    token_whole,
)
from stridebook.functions.numbers import sum_counts
from stridebook.functions.times import timestamp_literal, truncate_to_month
from stridebook.operators.keyed import latest_per_key, cross_join_aggregates
from stridebook.operators.ordering import top_n
from stridebook.plans.staff_reports import benefit_totals, activity_totals

# Parsers for the fields that jobs write to their JSON metadata.
_DETAIL_PARSERS = {
    "declared_athletes": token_whole,
    "nb_eligible_prime": token_whole,
    "cout_total_primes": token_double,
    "params_version": token_string,
    "since_minutes": lambda token: token_whole(token, "int"),
}


def latest_runs(flow_runs: DataFrame, limit: int = 200) -> DataFrame:
    """Return the most recently started runs across all flows, newest first."""
    return top_n(
        flow_runs, limit, [desc_nulls_last("debut"), desc("id")], "rang"
    ).select(
        "id",
        "rang",
        col("flow_name").alias("flow"),
        "etape",
        "statut",
        "debut",
        "fin",
        "duree_ms",
        _row_count_as_int(),
        "erreur",
    )


def last_successes(flow_runs: DataFrame) -> DataFrame:
    """Return each flow's latest successful run with its parsed metadata. Missing or wrongly typed fields are null."""
    output_cols = ("flow_name", "id", "debut")
    successes = flow_runs.filter(col("statut") == "SUCCESS").select(
        *output_cols, "nb_lignes", "metadata"
    )
    latest = latest_per_key(successes, ["flow_name"], "id")
    details = col("details")
    return latest.withColumn(
        "details", parse_json_fields(col("metadata"), list(_DETAIL_PARSERS))
    ).select(
        *output_cols,
        _row_count_as_int(),
        when(details.isNotNull(), size(json_object_keys("metadata")))
        .otherwise(0)
        .alias("nb_keys"),
        *[
            parser(details[name]).alias(name)
            for name, parser in _DETAIL_PARSERS.items()
        ],
    )


def flow_health(flow_runs: DataFrame) -> DataFrame:
    """Aggregate by flow and month: run counts by status, failure rate, and successful runs' durations and row totals."""
    succeeded, failed, running = (
        col("statut") == status for status in ("SUCCESS", "FAILED", "RUNNING")
    )
    duration = when(succeeded, col("duree_ms"))
    return flow_runs.groupBy(
        "flow_name", truncate_to_month(col("debut")).alias("mois")
    ).agg(
        count("*").alias("nb_runs"),
        count_if(succeeded).alias("nb_success"),
        count_if(failed).alias("nb_failed"),
        count_if(running).alias("nb_running"),
        try_divide(count_if(failed), count_if(succeeded | failed)).alias(
            "failure_rate"
        ),
        avg(duration).alias("duree_moy_ms"),
        F.max(duration).alias("duree_max_ms"),
        sum_counts(when(succeeded, col("nb_lignes"))).alias("total_lignes"),
    )


def build_closing_summary(
    benefits: DataFrame,
    quality_results: DataFrame,
    report_time: datetime,
    lookback: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Summarise `gold.with_benefits_including_orphans` and the quality results within `lookback` in one row."""
    recent_results = quality_results.filter(
        col("run_at") >= timestamp_literal(report_time - lookback)
    )
    return cross_join_aggregates(
        benefits.agg(*activity_totals(), *benefit_totals()),
        recent_results.agg(
            count("*").alias("nb_regles"), count_if("resultat").alias("nb_regles_ok")
        ),
    )


def _row_count_as_int() -> Column:
    """Cast the row count to the 32-bit integer used in per-run reports, returning null on overflow."""
    return col("nb_lignes").try_cast("int").alias("nb_lignes")
