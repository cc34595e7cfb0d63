"""What the benefits would cost under other rates, rules, budgets, dates or staff records."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    timestamp_diff,
    when,
)

from stridebook.functions.benefits import (
    compute_bonus,
    is_wellbeing_eligible,
    is_true,
    apply_salary_rate,
)
from stridebook.functions.commutes import ACTIVE_COMMUTES, ON_FOOT
from stridebook.functions.numbers import (
    AMOUNT_TYPE,
    TOTAL_AMOUNT_TYPE,
    sum_amounts,
    integer_divide,
)
from stridebook.functions.text import matches, strip
from stridebook.functions.times import days, truncate_to_month
from stridebook.operators.keyed import union_all
from stridebook.parameters import PARAMETER_TYPES, Parameters
from stridebook.plans.gold import with_bonus

WHAT_IF_PERCENTAGES = range(1, 21)

# How a proposed value must be written to be taken into account, its type, and what stands for one too large for that.
_PARSE_RULES = {
    int: (r"\d+", "bigint", 2**63 - 1),
    float: (r"\d+(?:\.\d+)?", "double", float("inf")),
    Decimal: (r"\d+(?:\.\d+)?", "decimal(25,18)", 10**7 - 1),
}
_BONUS_PARAMETERS = ["taux_prime", "seuil_marche_km", "seuil_velo_km"]
_MICROS_PER_DAY = 86_400_000_000


def compute_rate_costs(
    employees: DataFrame,
    params: Parameters,
    percentages: Sequence[int] = WHAT_IF_PERCENTAGES,
) -> DataFrame:
    """Per unit and rate: what the eligible staff would cost, against today. Rates meet unit totals, not people."""
    units = (
        with_bonus(employees.filter("eligible_prime"), params)
        .groupBy("bu")
        .agg(
            count("*").alias("nb_eligibles"),
            sum_amounts(col("salaire_brut")).alias("payroll"),
            sum_amounts(col("montant_prime")).alias("cout_actuel"),
        )
    )
    simulated = apply_salary_rate(col("payroll"), col("taux")).cast(TOTAL_AMOUNT_TYPE)
    rates = lit([Decimal(percent).scaleb(-2) for percent in percentages]).cast(
        "array<decimal(3,2)>"
    )
    return units.withColumn("taux", explode(rates)).select(
        "bu",
        "taux",
        "nb_eligibles",
        simulated.alias("cout_simule"),
        "cout_actuel",
        (simulated - col("cout_actuel")).cast(TOTAL_AMOUNT_TYPE).alias("ecart"),
    )


def build_scenarios(config_changes: DataFrame, current: Parameters) -> DataFrame:
    """One row per proposed version with its six figures: the latest readable change of each, or else `current`'s."""
    text = strip(col("valeur"))

    def figure(key: str) -> Column:
        pattern, kind, largest = _PARSE_RULES[PARAMETER_TYPES[key]]
        latest = max_by(
            text, when((col("cle") == key) & matches(text, pattern), col("change_id"))
        )
        proposed = when(
            latest.isNotNull(), coalesce(latest.try_cast(kind), lit(largest).cast(kind))
        )
        return coalesce(proposed, lit(getattr(current, key)).cast(kind)).alias(key)

    numeric = [key for key, kind in PARAMETER_TYPES.items() if kind in _PARSE_RULES]
    return config_changes.groupBy("params_version").agg(*map(figure, numeric))


def compute_scenario_costs(
    employees: DataFrame, activities: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Reach and cost of each row of `proposed_scenarios`, with eligibility decided afresh from commute and distance.

    The plan, and so the number of scans, is the same for any number of scenarios.
    """
    priced = _with_wellbeing_eligible_count(scenarios, employees, activities).join(
        _compute_bonus_totals(employees, scenarios), _BONUS_PARAMETERS, "left"
    )
    return priced.select(
        "params_version",
        coalesce("nb_eligible_prime", lit(0)).alias("nb_eligible_prime"),
        coalesce("cout_primes", lit(0)).cast(TOTAL_AMOUNT_TYPE).alias("cout_primes"),
        "nb_eligible_be",
        (col("nb_eligible_be") * col("nb_jours_bienetre")).alias("total_jours"),
    )


def backtest_monthly_eligibility(
    employees: DataFrame, activities: DataFrame, params: Parameters
) -> DataFrame:
    """Per unit and month: who would have been active and eligible for days, had the period ended with that month.

    An activity enters the count in its own month and leaves it a period later, so each person's history is a
    running sum over a few rows per month, and a unit's is a running sum of its people's changes of status.
    """
    start = col("date_debut")
    months = activities.agg(
        sequence(
            truncate_to_month(F.min(start)),
            truncate_to_month(F.max(start)),
            expr("INTERVAL 1 MONTH"),
        )
    )
    eligible_from_the_start = (col("place") == 0) & is_wellbeing_eligible(
        lit(0), params
    )
    calendar = (
        employees.groupBy("bu")
        .count()
        .withColumn("months", months.scalar())
        .select("bu", "count", posexplode("months").alias("place", "mois"))
        .select(
            "bu",
            "mois",
            "place",
            when(eligible_from_the_start, col("count")).otherwise(0).alias("eligible"),
        )
        .withColumn("active", lit(0))
    )
    so_far = Window.partitionBy("bu").orderBy("mois")
    return (
        union_all([calendar, _compute_status_deltas(employees, activities, params)])
        .groupBy("bu", "mois")
        .agg(
            F.sum("active").alias("active"),
            F.sum("eligible").alias("eligible"),
            F.max("place").alias("place"),
        )
        .withColumns(
            {
                "nb_actifs": F.sum("active").over(so_far),
                "nb_eligible_be": F.sum("eligible").over(so_far),
            }
        )
        .filter(col("place").isNotNull())
        .select("bu", "mois", "nb_actifs", "nb_eligible_be")
        .withColumn("total_jours_be", col("nb_eligible_be") * params.nb_jours_bienetre)
    )


def compute_merge_impact(
    delivered: DataFrame, employees: DataFrame, params: Parameters
) -> DataFrame:
    """For each person of an HR delivery: their eligibility and bonus as stored and as they would be after a merge."""

    def side(name: str) -> tuple[Column, Column]:
        eligible = is_true(col(f"{name}.eligible_prime"))
        return eligible, compute_bonus(
            col(f"{name}.salaire_brut"), eligible, params.taux_prime
        )

    (was_eligible, old_bonus), (is_eligible, new_bonus) = side("stored"), side(
        "delivered"
    )
    is_new = col("stored.id").isNull()
    same_commute = col("stored.mode_deplacement").eqNullSafe(
        col("delivered.mode_deplacement")
    )
    effect = (
        when(was_eligible & is_eligible, "kept")
        .when(is_eligible, "gained")
        .when(was_eligible, "lost")
    )
    paired = delivered.alias("delivered").join(
        employees.alias("stored"), col("delivered.id") == col("stored.id"), "left"
    )
    return paired.select(
        col("delivered.id").alias("employee_id"),
        is_new.alias("is_new"),
        was_eligible.alias("eligible_before"),
        is_eligible.alias("eligible_after"),
        old_bonus.alias("prime_before"),
        new_bonus.alias("prime_after"),
        (new_bonus - old_bonus).cast(AMOUNT_TYPE).alias("ecart"),
        effect.otherwise("none").alias("effect"),
        when(~is_new, ~same_commute).alias("mode_changed"),
    )


def _compute_status_deltas(
    employees: DataFrame, activities: DataFrame, params: Parameters
) -> DataFrame:
    """Per employee and month, under their unit: +1 where they become `active` or `eligible`, -1 where that ends."""
    start = col("date_debut")
    enters = truncate_to_month(start)
    leaves = truncate_to_month(start + days(max(params.fenetre_activites_j, 0)))
    spans = activities.groupBy(
        col("employee_id").alias("id"), enters.alias("enters"), leaves.alias("leaves")
    ).count()
    moves = array(
        struct(col("enters").alias("mois"), col("count").alias("by")),
        struct(col("leaves").alias("mois"), (-col("count")).alias("by")),
    )
    so_far = (
        Window.partitionBy("id")
        .orderBy("mois")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = (
        spans.join(employees, "id")
        .select("id", "bu", inline(moves))
        .filter(col("mois") <= activities.agg(F.max(start).cast("date")).scalar())
        .withColumn("count", F.sum("by").over(so_far))
    )
    now = col("count")
    before = col("count") - col("by")
    return counted.select(
        "bu",
        "mois",
        ((now > 0).cast("int") - (before > 0).cast("int")).alias("active"),
        (
            is_wellbeing_eligible(now, params).cast("int")
            - is_wellbeing_eligible(before, params).cast("int")
        ).alias("eligible"),
    )


def _compute_bonus_totals(employees: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per distinct rate and pair of limits. Every bonus is rounded by itself, so each is priced under all of them."""
    limit_km = when(
        col("mode_deplacement") == ON_FOOT, col("seuil_marche_km")
    ).otherwise(col("seuil_velo_km"))
    amount = apply_salary_rate(col("salaire_brut"), col("taux_prime"))
    return (
        employees.filter(col("mode_deplacement").isin(*ACTIVE_COMMUTES))
        .select(
            "*", inline(scenarios.agg(collect_set(struct(*_BONUS_PARAMETERS))).scalar())
        )
        .filter(col("distance_bureau_km") <= limit_km)
        .groupBy(*_BONUS_PARAMETERS)
        .agg(
            count("*").alias("nb_eligible_prime"),
            sum_amounts(amount).alias("cout_primes"),
        )
    )


def _with_wellbeing_eligible_count(
    scenarios: DataFrame, employees: DataFrame, activities: DataFrame
) -> DataFrame:
    """Add `nb_eligible_be`. Each person has, per goal, a shortest period in which they meet it; longer ones add up."""
    goal = "min_activites_be"
    period = "fenetre_activites_j"
    age = timestamp_diff(
        "MICROSECOND", col("date_debut"), activities.agg(F.max("date_debut")).scalar()
    )
    dated = activities.select(
        col("employee_id").alias("id"),
        integer_divide(age + _MICROS_PER_DAY - 1, _MICROS_PER_DAY).alias(period),
    )
    reached = F.sum("count").over(Window.partitionBy("id").orderBy(period))
    meeting = (
        dated.groupBy("id", period)
        .count()
        .join(employees.select("id"), "id")
        .withColumn("reached", reached)
        .withColumn(goal, explode(scenarios.agg(collect_set(goal)).scalar()))
        .filter(
            (col("reached") - col("count") < col(goal)) & (col(goal) <= col("reached"))
        )
        .groupBy(goal, period)
        .agg(count("*").alias("people"))
    )
    so_far = coalesce(
        F.sum("people").over(Window.partitionBy(goal).orderBy(period)), lit(0)
    )
    earners = when(col(goal) > 0, col("so_far")).otherwise(
        employees.agg(count("*")).scalar()
    )
    counted = union_all([scenarios, meeting]).withColumn("so_far", so_far)
    return counted.filter(col("people").isNull()).withColumn("nb_eligible_be", earners)
