"""Data quality rules for employees, activities and benefits, and the suites that group them."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from stridebook.errors import ConfigurationError
from stridebook.functions.commutes import (
    BICYCLE,
    MOTORISED_COMMUTES,
    ON_FOOT,
    TRAVEL_MODES,
)
from stridebook.functions.text import fill_template
from stridebook.operators.checks import (
    BLOCKING,
    Bounds,
    Check,
    FailingRows,
    ForbiddenPattern,
    ForeignKey,
    RowCount,
    ValidValues,
    failing_rows,
)
from stridebook.parameters import Parameters
from stridebook.plans.gold import with_bonus

MAX_PLAUSIBLE_SALARY = 500_000
CAMPAIGN_YEAR = 2025

# Maps each suite to the table it covers; a suite can be referenced by layer or by table name.
SUITE_TABLES = {
    "silver": "employees",
    "employees": "employees",
    "bronze": "activities",
    "activities": "activities",
    "gold": "benefits",
}
SUITES = ("all", *SUITE_TABLES)

POSITIVE_DISTANCE = FailingRows(
    name="distance_sport_positive",
    table="activities",
    column="distance_m",
    severity=BLOCKING,
    among="distance_m IS NOT NULL",
    condition="distance_m <= 0",
)
EMPLOYEE_FOREIGN_KEY = ForeignKey(
    name="employee_id_fk",
    table="activities",
    column="employee_id",
    severity=BLOCKING,
    parent_table="employees",
    parent_column="id",
)
WITHIN_CAMPAIGN = Bounds(
    name=f"dates_fenetre_{CAMPAIGN_YEAR}",
    table="activities",
    column="date_debut",
    minimum=f"{CAMPAIGN_YEAR}-01-01 00:00:00",
    maximum=f"{CAMPAIGN_YEAR}-12-31 23:59:59",
)
BENEFITS_NOT_EMPTY = RowCount(name="gold_non_vide", table="benefits", severity=BLOCKING)
ELIGIBLE_ARE_PAID = FailingRows(
    name="prime_coherence_gold",
    table="benefits",
    column="montant_prime",
    severity=BLOCKING,
    among="eligible_prime",
    condition="coalesce(montant_prime, 0) <= 0",
)


def build_input_rules(params: Parameters) -> list[Check]:
    """Build the nine employee and activity rules that gate the benefit computation, in evaluation order.

    Exceeding the distance limit for the declared commute mode is only a warning, since those employees get no
    bonus. An incorrect eligibility flag is blocking, since it would trigger a payment.
    """
    over_limit = {
        ON_FOOT: f"distance_bureau_km > {params.seuil_marche_km}D",
        BICYCLE: f"distance_bureau_km > {params.seuil_velo_km}D",
    }
    ineligible_conditions = [
        f"(mode_deplacement = '{mode}' AND {condition})"
        for mode, condition in over_limit.items()
    ]
    ineligible_conditions += [
        f"mode_deplacement = '{mode}'" for mode in MOTORISED_COMMUTES
    ]

    def build_distance_check(name: str, mode: str) -> Check:
        row_filter = f"mode_deplacement = '{mode}' AND distance_bureau_km IS NOT NULL"
        return FailingRows(
            name=name,
            table="employees",
            column="distance_bureau_km",
            among=row_filter,
            condition=over_limit[mode],
        )

    return [
        build_distance_check("anomalie_declaration_marche", ON_FOOT),
        build_distance_check("anomalie_declaration_velo", BICYCLE),
        FailingRows(
            name="eligible_prime_coherence_etl",
            table="employees",
            column="eligible_prime",
            severity=BLOCKING,
            among="eligible_prime",
            condition=" OR ".join(ineligible_conditions),
        ),
        ValidValues(
            name="mode_deplacement_enum",
            table="employees",
            column="mode_deplacement",
            severity=BLOCKING,
            values=tuple(TRAVEL_MODES),
        ),
        ForbiddenPattern(
            name="id_sans_decimal",
            table="employees",
            column="id",
            severity=BLOCKING,
            pattern=r"\.",
        ),
        FailingRows(
            name="salaire_plausible",
            table="employees",
            column="salaire_brut",
            among="salaire_brut IS NOT NULL",
            condition=f"salaire_brut <= 0 OR salaire_brut > {MAX_PLAUSIBLE_SALARY}",
        ),
        POSITIVE_DISTANCE,
        EMPLOYEE_FOREIGN_KEY,
        WITHIN_CAMPAIGN,
    ]


def build_publication_checks(params: Parameters) -> list[Check]:
    """Build the eleven post-computation checks: the input rules with a minimum salary of 1, plus two on benefits."""
    checks = {rule.name: rule for rule in build_input_rules(params)}
    eligibility_rule_name = "eligible_prime_coherence_etl"
    checks[eligibility_rule_name] = replace(
        checks[eligibility_rule_name], name="eligible_prime_coherence"
    )
    checks["salaire_plausible"] = Bounds(
        name="salaire_plausible",
        table="employees",
        column="salaire_brut",
        minimum=1,
        maximum=MAX_PLAUSIBLE_SALARY,
    )
    return [*checks.values(), BENEFITS_NOT_EMPTY, ELIGIBLE_ARE_PAID]


def filter_by_suite(checks: Sequence[Check], suite: str) -> list[Check]:
    """Return the checks that belong to a suite, preserving their order."""
    selected = [
        check
        for check in checks
        if suite == "all" or check.table == SUITE_TABLES.get(suite)
    ]
    if not selected:
        raise ConfigurationError(
            f"suite '{suite}' has no checks; the suites are {', '.join(SUITES)}"
        )
    return selected


def with_detail(results: DataFrame) -> DataFrame:
    """Add a readable `detail` to check results: a pass message, the failed row count, or the observed total."""
    values = {
        name: col(name) for name in ("severite", "regle", "nb_echecs", "nb_total")
    }
    failed_rows_msg = fill_template(
        "[{severite}] {nb_echecs} ligne(s) en échec sur la règle « {regle} ».", **values
    )
    failed_metric_msg = fill_template(
        "[{severite}] Valeur mesurée : {nb_total} (règle « {regle} »).", **values
    )
    detail = when(col("resultat"), "Tous les contrôles passés.").when(
        col("nb_echecs") > 0, failed_rows_msg
    )
    return results.withColumn("detail", detail.otherwise(failed_metric_msg))


def find_rows_for_review(
    employees: DataFrame, activities: DataFrame, params: Parameters
) -> DataFrame:
    """Return the failing rows that need manual review, each with its offending value."""
    checks = {check.name: check for check in build_publication_checks(params)}
    commute_rules = (
        "anomalie_declaration_marche",
        "anomalie_declaration_velo",
        "eligible_prime_coherence",
    )
    employee_failures = failing_rows(
        with_bonus(employees, params),
        [*map(checks.get, commute_rules), ELIGIBLE_ARE_PAID],
    )
    is_unpaid = col("regle") == ELIGIBLE_ARE_PAID.name
    employee_measure = when(is_unpaid, col("montant_prime").cast("double")).otherwise(
        col("distance_bureau_km")
    )
    activity_failures = failing_rows(activities, [POSITIVE_DISTANCE, WITHIN_CAMPAIGN])

    def format_rows(failures: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        formatted = failures.withColumns(
            {"row_id": col("id").cast("string"), **columns}
        )
        return formatted.select(
            "regle", "row_id", "employee_id", "category", "measure", "date_debut"
        )

    employee_cols = {
        "employee_id": col("id"),
        "category": col("mode_deplacement"),
        "measure": employee_measure,
        "date_debut": lit(None).cast("timestamp_ntz"),
    }
    activity_cols = {"category": col("sport_type"), "measure": col("distance_m")}
    return format_rows(employee_failures, employee_cols).unionByName(
        format_rows(activity_failures, activity_cols)
    )
