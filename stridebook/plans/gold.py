"""Compute employee benefits from the employees table, the activity log and the parameters.

Activities are always aggregated per employee before being joined to the employees table. Partial aggregation thus
reduces a skewed key, such as a shared account with a third of the log, to one row per task before the shuffle.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from stridebook.functions.benefits import (
    compute_bonus,
    is_wellbeing_eligible,
    is_true,
    compute_wellbeing_days,
)
from stridebook.functions.numbers import AMOUNT_TYPE
from stridebook.functions.times import days, timestamp_literal
from stridebook.parameters import Parameters
from stridebook.plans.routes import ESTIMATE
from stridebook.sources.schemas import get_table_spec


def period_start(activities: DataFrame, period_days: int) -> Column:
    """Return the start timestamp of the counting period.

    The period ends at the latest activity rather than today, so the same log always yields the same benefits. The
    bound is a scalar subquery, so it is computed once and then filters the scan like a literal.
    """
    return activities.agg(F.max("date_debut") - days(period_days)).scalar()


def filter_to_counting_period(activities: DataFrame, period_days: int) -> DataFrame:
    """Return the activities that count toward well-being days."""
    return activities.filter(col("date_debut") >= period_start(activities, period_days))


def with_benefits(
    employees: DataFrame, activities: DataFrame, params: Parameters
) -> DataFrame:
    """Add each employee's activity count, bonus and well-being days, along with the parameter version."""
    activity_counts = (
        filter_to_counting_period(activities, params.fenetre_activites_j)
        .groupBy(col("employee_id").alias("id"))
        .agg(count("*").alias("nb_activites_12m"))
    )
    joined = with_bonus(employees, params).join(activity_counts, "id", "left")
    return _with_wellbeing_days(joined, coalesce("nb_activites_12m", lit(0)), params)


def with_benefits_including_orphans(
    employees: DataFrame, activities: DataFrame, params: Parameters
) -> DataFrame:
    """Like `with_benefits`, but add the all-time activity count `nb_logged` to total both tables in one pass.

    Orphan employee ids, which have activities but no employee record, also get a row, with a null `params_version`.
    """
    in_period = col("date_debut") >= period_start(
        activities, params.fenetre_activites_j
    )
    activity_counts = activities.groupBy(col("employee_id").alias("id")).agg(
        count("*").alias("nb_logged"), count_if(in_period).alias("nb_activites_12m")
    )
    period_count = when(
        col("params_version").isNotNull(), coalesce("nb_activites_12m", lit(0))
    )
    return _with_wellbeing_days(
        with_bonus(employees, params).join(activity_counts, "id", "full"),
        period_count,
        params,
    )


def with_bonus(employees: DataFrame, params: Parameters) -> DataFrame:
    """Add `montant_prime`, treating a null `eligible_prime` as false. The bonus does not depend on activities."""
    eligible = col("eligible_prime")
    return employees.withColumns(
        {
            "montant_prime": compute_bonus(
                col("salaire_brut"), eligible, params.taux_prime
            ),
            "eligible_prime": is_true(eligible),
            "params_version": lit(params.params_version),
        }
    )


def build_benefits(
    employees: DataFrame, activities: DataFrame, params: Parameters, run_date: date
) -> DataFrame:
    """Build the rows of the gold benefits table."""
    extra_cols = {"employee_id": col("id"), "date_calcul": lit(run_date)}
    return (
        with_benefits(employees, activities, params)
        .withColumns(extra_cols)
        .select(*get_table_spec("benefits").columns)
    )


def is_recorded_before(cutoff: datetime) -> Column:
    """Return whether an activity was recorded before the cutoff. A null `created_at` always qualifies."""
    return col("created_at").isNull() | (col("created_at") < timestamp_literal(cutoff))


def init_benefits(employees: DataFrame, params: Parameters) -> DataFrame:
    """Build the initial state for `apply_activity_deltas`: each employee's bonus and an activity count of zero."""
    return with_bonus(employees, params).withColumns(
        {"employee_id": col("id"), "nb_activites_12m": lit(0)}
    )


def apply_activity_deltas(
    benefits: DataFrame,
    added: DataFrame,
    removed: DataFrame,
    params: Parameters,
    run_date: date,
) -> DataFrame:
    """Incrementally update the gold table for activities added to or removed from the counting period."""
    deltas = added.select("employee_id", lit(1).alias("by")).union(
        removed.select("employee_id", lit(-1))
    )
    joined = benefits.join(
        deltas.groupBy("employee_id").agg(F.sum("by").alias("by")),
        "employee_id",
        "left",
    )
    updated_count = col("nb_activites_12m") + coalesce("by", lit(0))
    return _with_wellbeing_days(joined, updated_count, params).withColumn(
        "date_calcul", lit(run_date)
    )


def benefits_with_provenance(
    employees: DataFrame, benefits: DataFrame, provenance: DataFrame
) -> DataFrame:
    """Join each employee's benefits to the `provenance` of their distance, defaulting to 'stored' if unmatched.

    `measured_km` and `prime_confirmee` copy the distance and the bonus, and are null when the distance is estimated.
    """
    staff = employees.withColumnRenamed("id", "employee_id").drop("eligible_prime")
    joined = (
        staff.join(benefits, "employee_id")
        .join(provenance, "employee_id", "left")
        .fillna({"provenance": "stored"})
    )
    is_measured = col("provenance") != ESTIMATE
    return joined.select(
        "employee_id",
        "provenance",
        "mode_deplacement",
        "sport_declare",
        "salaire_brut",
        "distance_bureau_km",
        when(is_measured, col("distance_bureau_km")).alias("measured_km"),
        "eligible_prime",
        "montant_prime",
        when(is_measured, col("montant_prime")).alias("prime_confirmee"),
        "nb_activites_12m",
        "nb_jours_bienetre",
    )


def diff_bonuses(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each employee's bonus between two snapshots of the gold table."""
    return _join_snapshots(before, after).select(
        "employee_id",
        col("before.montant_prime").alias("prime_before"),
        col("after.montant_prime").alias("prime_after"),
        (col("after.montant_prime") - col("before.montant_prime"))
        .cast(AMOUNT_TYPE)
        .alias("ecart"),
        "after.nb_jours_bienetre",
        col("before.params_version").alias("version_before"),
        col("after.params_version").alias("version_after"),
    )


def diff_activity_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return employees whose activity count changed between two gold snapshots, with the effect on well-being days."""
    was_eligible = col("before.eligible_jours_be")
    is_eligible = col("after.eligible_jours_be")
    comparison = _join_snapshots(before, after).select(
        "employee_id",
        col("before.nb_activites_12m").alias("nb_before"),
        col("after.nb_activites_12m").alias("nb_after"),
        col("before.nb_jours_bienetre").alias("jours_before"),
        col("after.nb_jours_bienetre").alias("jours_after"),
        when(was_eligible == is_eligible, "same")
        .when(is_eligible, "gained")
        .otherwise("lost")
        .alias("effect"),
    )
    return comparison.filter(col("nb_before") != col("nb_after"))


def _join_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.alias("before").join(after.alias("after"), "employee_id")


def _with_wellbeing_days(
    employees: DataFrame, activity_count: Column, params: Parameters
) -> DataFrame:
    return employees.withColumns(
        {
            "nb_activites_12m": activity_count,
            "eligible_jours_be": is_wellbeing_eligible(activity_count, params),
            "nb_jours_bienetre": compute_wellbeing_days(activity_count, params),
        }
    )
