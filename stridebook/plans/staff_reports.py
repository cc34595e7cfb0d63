"""Employee and benefit reports. `employee_benefits` is always the output of `gold.with_benefits`."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from stridebook.functions import display
from stridebook.functions.benefits import compute_bonus
from stridebook.functions.numbers import (
    mean_amount,
    percentage,
    rounded_mean,
    rounded_ratio,
    sum_amounts,
    sum_counts,
)
from stridebook.functions.text import fill_template, null_to_empty
from stridebook.operators.keyed import cross_join_aggregates, union_all
from stridebook.operators.ordering import number_rows, top_n
from stridebook.parameters import Parameters
from stridebook.plans.gold import with_benefits_including_orphans, with_bonus


def unit_overview(employee_benefits: DataFrame, run_date: date) -> DataFrame:
    """Aggregate headcount, bonus cost and well-being days per business unit, highest cost first."""
    amount = col("montant_prime")
    totals = employee_benefits.groupBy("bu", "params_version").agg(
        count("*").alias("nb_salaries"),
        _count_bonus_eligible(),
        sum_amounts(amount).alias("cout_prime_euros"),
        _count_wellbeing_eligible(),
        F.sum("nb_jours_bienetre").alias("total_jours_be"),
        mean_amount(when(col("eligible_prime"), amount)).alias("prime_moy_euros"),
    )
    report = totals.select(
        "bu", *totals.columns[2:], "params_version", lit(run_date).alias("date_calcul")
    )
    return report.orderBy(desc("cout_prime_euros"))


def bonus_detail(employee_benefits: DataFrame) -> DataFrame:
    """Return each employee's commute, salary and bonus, highest bonus first."""
    return employee_benefits.select(
        col("id").alias("id_salarie"),
        "nom",
        "prenom",
        "bu",
        "type_contrat",
        "mode_deplacement",
        F.round("distance_bureau_km", 2).alias("distance_bureau_km"),
        "salaire_brut",
        "eligible_prime",
        col("montant_prime").alias("montant_prime_euros"),
        "nb_activites_12m",
        "eligible_jours_be",
        col("nb_jours_bienetre").alias("nb_jours_be"),
        "params_version",
        display.commute_label(col("mode_deplacement")).alias("mode_label"),
    ).orderBy(desc("montant_prime_euros"), asc_nulls_last("nom"), "id_salarie")


def wellbeing_detail(employee_benefits: DataFrame) -> DataFrame:
    """Return each employee's activity count, well-being days and activity bands, most active first."""
    activity_count = col("nb_activites_12m")
    # Adding the ID to the sort key avoids skew by spreading employees with equal counts across tasks.
    return employee_benefits.select(
        col("id").alias("id_salarie"),
        "nom",
        "prenom",
        "bu",
        "sport_declare",
        activity_count,
        "eligible_jours_be",
        col("nb_jours_bienetre").alias("nb_jours_be"),
        display.band_label(activity_count, display.ACTIVITY_LEVELS).alias(
            "tranche_activite"
        ),
        display.band_label(activity_count, display.FINE_ACTIVITY_LEVELS).alias(
            "tranche_fine"
        ),
        (activity_count >= 15).alias("depasse_seuil_15"),
        "params_version",
    ).orderBy(activity_count.desc(), "id_salarie")


def benefit_totals() -> list[Column]:
    """Return aggregate expressions for headcount, eligible employees per benefit and total bonus cost."""
    cost = sum_amounts(col("montant_prime")).alias("cout_primes")
    return [
        count("params_version").alias("nb_salaries"),
        _count_bonus_eligible(),
        cost,
        _count_wellbeing_eligible(),
    ]


def activity_totals() -> list[Column]:
    """Return aggregate expressions for activity and athlete counts over `gold.with_benefits_including_orphans`."""
    return [
        sum_counts(col("nb_logged")).alias("nb_activites"),
        count("nb_logged").alias("nb_athletes"),
    ]


def benefit_kpis(
    employees: DataFrame, activities: DataFrame, params: Parameters
) -> DataFrame:
    """Return one row of KPIs: eligibility and cost for both benefits, and activity volume."""
    headcount = count("params_version")
    activity_count = col("nb_activites_12m")
    bonus_eligible_count = count_if("eligible_prime")
    wellbeing_eligible_count = count_if("eligible_jours_be")
    employee_kpis = with_benefits_including_orphans(employees, activities, params).agg(
        headcount.alias("total_salaries"),
        bonus_eligible_count.alias("nb_prime"),
        percentage(bonus_eligible_count, headcount).alias("pct_prime"),
        sum_amounts(col("montant_prime")).alias("cout_primes"),
        mean_amount(when(col("eligible_prime"), col("montant_prime"))).alias(
            "prime_moyenne"
        ),
        mean_amount(col("salaire_brut")).alias("salaire_moyen"),
        wellbeing_eligible_count.alias("nb_be"),
        percentage(wellbeing_eligible_count, headcount).alias("pct_be"),
        sum_counts(col("nb_jours_bienetre")).alias("total_jours"),
        rounded_ratio(F.sum(activity_count), headcount, 1).alias("moy_activites"),
        F.max(activity_count).alias("max_activites"),
        *activity_totals(),
    )
    sport_count = activities.agg(count_distinct("sport_type").alias("nb_sports"))
    return cross_join_aggregates(employee_kpis, sport_count).withColumn(
        "params_version", lit(params.params_version)
    )


def unit_benefits(employees: DataFrame, benefits: DataFrame) -> DataFrame:
    """Aggregate the last computed benefits by current business unit. New employees count towards headcount only."""
    joined = employees.select(col("id").alias("employee_id"), "bu").join(
        benefits, "employee_id", "left"
    )
    return joined.groupBy("bu").agg(
        count("*").alias("nb_salaries"),
        _count_bonus_eligible(),
        F.sum("montant_prime").alias("total_primes"),
        _count_wellbeing_eligible(),
    )


def activity_histogram(employee_benefits: DataFrame) -> DataFrame:
    """Count employees per activity count band."""
    band = display.band_label(col("nb_activites_12m"), display.HISTOGRAM_BANDS)
    return employee_benefits.groupBy(band.alias("tranche")).agg(
        count("*").alias("nb_salaries")
    )


def declared_sport_summary(employee_benefits: DataFrame) -> DataFrame:
    """Aggregate headcount, activity in any sport and well-being days per declared sport."""
    return (
        employee_benefits.filter(col("sport_declare").isNotNull())
        .groupBy("sport_declare")
        .agg(
            count("*").alias("nb_salaries"),
            count_if(col("nb_activites_12m") > 0).alias("nb_actifs"),
            _count_wellbeing_eligible(),
            F.sum("nb_jours_bienetre").alias("total_jours_be"),
            avg("nb_activites_12m").alias("moy_activites"),
        )
    )


def top_bonuses(employees: DataFrame, params: Parameters, limit: int = 10) -> DataFrame:
    """Return the employees with the highest bonuses, breaking ties by lowest employee ID."""
    eligible_employees = with_bonus(employees.filter("eligible_prime"), params)
    return top_n(
        eligible_employees, limit, [desc("montant_prime"), "id"], "rang"
    ).select(
        "rang",
        col("id").alias("employee_id"),
        "nom",
        "prenom",
        "bu",
        "mode_deplacement",
        F.round("distance_bureau_km", 1).alias("km"),
        "montant_prime",
    )


def shortest_commutes(employees: DataFrame, limit: int = 5) -> DataFrame:
    """Return the eligible employees who live closest to the office, to help detect geocoding errors."""
    eligible_with_distance = employees.filter(
        col("eligible_prime") & col("distance_bureau_km").isNotNull()
    )
    return top_n(
        eligible_with_distance, limit, ["distance_bureau_km", "id"], "rang"
    ).select(
        "rang",
        col("id").alias("employee_id"),
        "sport_declare",
        "mode_deplacement",
        F.round("distance_bureau_km", 2).alias("km"),
    )


def commute_summary(employees: DataFrame) -> DataFrame:
    """Aggregate eligibility, declared sports and distances per commute mode, with a grand total row."""
    distance = col("distance_bureau_km")
    aggregates = (
        count("*").alias("nb"),
        count_if("eligible_prime").alias("nb_eligibles"),
        count("sport_declare").alias("nb_with_sport"),
        count(distance).alias("nb_with_distance"),
        count_if(col("eligible_prime") & distance.isNotNull()).alias(
            "nb_eligibles_with_distance"
        ),
        rounded_mean(distance, 1).alias("dist_moy"),
        F.round(F.min(distance), 1).alias("dist_min"),
        F.round(F.max(distance), 1).alias("dist_max"),
    )
    per_commute = employees.groupBy(
        lit(False).alias("is_total"), "mode_deplacement"
    ).agg(*aggregates)
    # A rollup would omit the total row of an empty table.
    return union_all(
        [per_commute, employees.agg(lit(True).alias("is_total"), *aggregates)]
    )


def bonus_diagnosis(employees: DataFrame, params: Parameters) -> DataFrame:
    """Aggregate null salaries, salary and distance statistics, and bonuses per commute mode and stored eligibility."""
    salary = col("salaire_brut")
    amount = compute_bonus(salary, col("eligible_prime"), params.taux_prime)
    return employees.groupBy("mode_deplacement", "eligible_prime").agg(
        count("*").alias("nb"),
        count_if(salary.isNull()).alias("null_salaire"),
        mean_amount(salary).alias("avg_salaire"),
        F.min(salary).alias("min_salaire"),
        F.max(salary).alias("max_salaire"),
        rounded_mean(col("distance_bureau_km"), 1).alias("dist_moy"),
        count_if(amount > 0).alias("nb_avec_prime"),
        sum_amounts(amount).alias("total_primes"),
    )


def bonus_diagnosis_summary(diagnosis: DataFrame) -> DataFrame:
    """Return one row with the company-wide totals of `bonus_diagnosis` and, if no bonus is positive, the `cause`."""
    eligible = col("eligible_prime")
    totals = diagnosis.agg(
        sum_counts(col("nb")).alias("nb_salaries"),
        sum_counts(col("null_salaire")).alias("null_salaire"),
        sum_counts(when(eligible, col("nb"))).alias("nb_eligibles"),
        sum_counts(when(eligible, col("null_salaire"))).alias(
            "nb_eligibles_sans_salaire"
        ),
        sum_counts(col("nb_avec_prime")).alias("nb_avec_prime"),
        sum_amounts(col("total_primes")).alias("total_primes"),
    )
    cause = (
        when(col("nb_avec_prime") > 0, None)
        .when(col("nb_eligibles") == 0, "nobody eligible")
        .when(
            col("nb_eligibles_sans_salaire") == col("nb_eligibles"), "salaries missing"
        )
        .otherwise("mixed")
    )
    return totals.withColumn("cause", cause)


def lowest_bonuses(
    employees: DataFrame, params: Parameters, limit: int = 20
) -> DataFrame:
    """Return the eligible employees with the lowest bonuses, to help detect missing bonuses."""
    eligible_employees = with_bonus(employees.filter("eligible_prime"), params)
    report = eligible_employees.select(
        "id", "nom", "prenom", "mode_deplacement", "salaire_brut", "montant_prime"
    )
    return report.orderBy("montant_prime", "id").limit(limit)


def directory(employees: DataFrame) -> DataFrame:
    """Return all employees, numbered in name order, with their display label for the entry form."""
    entries = employees.select(
        col("id").alias("employee_id"), "nom", "prenom", "bu", "sport_declare"
    )
    numbered = number_rows(
        entries,
        [asc_nulls_last("nom"), asc_nulls_last("prenom"), "employee_id"],
        "rang",
    )
    label = fill_template(
        "{prenom} {nom} ({bu})",
        **{name: null_to_empty(col(name)) for name in ("prenom", "nom", "bu")},
    )
    return numbered.select(
        "employee_id", "rang", *entries.columns[1:], label.alias("label")
    )


def _count_bonus_eligible() -> Column:
    return count_if("eligible_prime").alias("nb_eligible_prime")


def _count_wellbeing_eligible() -> Column:
    return count_if("eligible_jours_be").alias("nb_eligible_be")
