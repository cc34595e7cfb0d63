"""Reports on recorded data quality results. A null result counts as a failure unless stated otherwise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    try_divide,
    when,
)

from stridebook.functions.benefits import is_true
from stridebook.functions.times import truncate_to_month
from stridebook.operators.checks import BLOCKING, WARNING
from stridebook.operators.ordering import previous_value


def history(results: DataFrame) -> DataFrame:
    """Return all check results with their status, newest first, with `dernier_run` flagging the latest run."""
    return results.select(
        "id",
        "run_id",
        col("run_at").alias("date_run"),
        col("suite_name").alias("suite"),
        "regle",
        "table_cible",
        "colonne",
        "severite",
        col("resultat").alias("resultat_ok"),
        when(_is_passed(), "OK")
        .when(_is_blocking(), BLOCKING)
        .otherwise(WARNING)
        .alias("statut"),
        "detail",
        _is_latest(results).alias("dernier_run"),
    ).orderBy(desc_nulls_first("date_run"), desc_nulls_first("severite"), "id")


def run_summary(results: DataFrame) -> DataFrame:
    """Summarise each run: passed, blocking and warning counts, overall status, and whether the quality gate passed."""
    counts = results.groupBy("run_id").agg(
        F.max("run_at").alias("run_at"),
        count("*").alias("nb_regles"),
        count_if(_is_passed()).alias("nb_ok"),
        count_if(~_is_passed() & _is_blocking()).alias("nb_bloquants"),
        count_if(~_is_passed() & ~_is_blocking()).alias("nb_warnings"),
    )
    is_blocked = col("nb_bloquants") > 0
    status = (
        when(is_blocked, BLOCKING)
        .when(col("nb_warnings") > 0, "AVERTISSEMENTS")
        .otherwise("TOUT PASSÉ")
    )
    return counts.withColumns({"statut_global": status, "gate_open": ~is_blocked})


def latest_run(results: DataFrame) -> DataFrame:
    """Return the check results with the latest run timestamp."""
    return results.filter(_is_latest(results))


def blocking_failures() -> Column:
    """Return an aggregate expression that counts failed blocking checks, excluding null results."""
    return count_if(_is_blocking() & ~col("resultat"))


def latest_kpis(results: DataFrame) -> DataFrame:
    """Return one row with the latest run's rule count, pass rate and blocking failure count."""
    rule_count = count_distinct("regle")
    passed_count = count_if(_is_passed())
    return latest_run(results).agg(
        F.max("run_at").alias("date_run"),
        rule_count.alias("nb_regles"),
        passed_count.alias("nb_ok"),
        try_divide(passed_count, rule_count).alias("share_ok"),
        blocking_failures().alias("nb_bloquants_ko"),
    )


def rule_trend(results: DataFrame) -> DataFrame:
    """Compute the failure rate and regression count (failures directly after a pass) per rule and month."""
    outcomes = results.dropna(subset=["regle", "run_at"]).select(
        "regle", "run_at", "id", _is_passed().alias("passed")
    )
    failed = ~col("passed")
    return (
        previous_value(outcomes, ["regle"], ["run_at", "id"], "passed", "passed_before")
        .groupBy("regle", truncate_to_month(col("run_at")).alias("mois"))
        .agg(
            count("*").alias("nb_checks"),
            count_if(failed).alias("nb_failed"),
            (count_if(failed) / count("*")).alias("failure_rate"),
            count_if(failed & col("passed_before")).alias("nb_relapses"),
        )
    )


def _is_passed() -> Column:
    return is_true(col("resultat"))


def _is_blocking() -> Column:
    return col("severite").eqNullSafe(BLOCKING)


def _is_latest(results: DataFrame) -> Column:
    return col("run_at") == results.agg(F.max("run_at")).scalar()
