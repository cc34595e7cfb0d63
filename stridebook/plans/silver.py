"""From raw HR and sport rows to one clean, typed row per person, and from there into the staff table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from stridebook.functions import cleaning
from stridebook.functions.benefits import is_bonus_eligible
from stridebook.functions.text import has_value, null_to_empty
from stridebook.functions.times import timestamp_literal
from stridebook.operators.keyed import (
    change_kind,
    latest_per_key,
    upsert,
    with_exists_flag,
)
from stridebook.parameters import Parameters
from stridebook.plans.routes import (
    DISTANCE_COLUMNS,
    filter_active_commuters,
    extract_commutes,
    with_cached_distance,
    with_provenance,
)
from stridebook.sources.schemas import get_table_spec

# The raw HR columns that get a type or a fixed set of values; the others are kept as they are.
HR_CLEANERS = {
    "date_naissance": cleaning.clean_date,
    "date_embauche": cleaning.clean_date,
    "salaire_brut": cleaning.clean_salary,
    "nb_jours_cp": cleaning.clean_leave_days,
    "mode_deplacement": cleaning.clean_commute,
}


def with_valid_employee_id(rows: DataFrame, spelling: str = "id_salarie") -> DataFrame:
    """The rows that have a staff number, with its cleaned form as `employee_id` in place of the `spelling`."""
    # A key that cannot be null stops joins from adding a null filter, which would clean every number twice.
    number = null_to_empty(cleaning.clean_staff_number(col(spelling)))
    return (
        rows.filter(has_value(col(spelling)))
        .withColumn("employee_id", number)
        .drop(spelling)
    )


def get_latest_declarations(raw_sport: DataFrame) -> DataFrame:
    """Each person's most recent declared sport. Blank rows are ignored, so they never erase an earlier answer."""
    keyed = with_valid_employee_id(
        raw_sport.select("id", "id_salarie", "pratique_sport").filter(
            has_value(col("pratique_sport"))
        )
    )
    return latest_per_key(
        keyed, ["employee_id"], "id", count("*").alias("nb_declarations")
    ).select(
        "employee_id",
        cleaning.clean_sport(col("pratique_sport")).alias("sport_declare"),
        col("id").alias("declaration_id"),
        "nb_declarations",
    )


def get_latest_hr_records(raw_rh: DataFrame) -> DataFrame:
    """Each person's last raw row, whole, under the cleaned staff number `employee_id`.

    Numbers are cleaned before rows are compared: '123' and '123.0' are one person, not two.
    """
    return latest_per_key(
        with_valid_employee_id(raw_rh.drop("inserted_at", "source_file")),
        ["employee_id"],
        "id",
    )


def find_rows_missing_employee_id(raw_rh: DataFrame) -> DataFrame:
    """The raw rows that cannot be attributed to anyone."""
    return raw_rh.filter(~has_value(col("id_salarie")))


def build_incoming_employees(
    raw_rh: DataFrame, route_cache: DataFrame | None, params: Parameters
) -> DataFrame:
    """One typed row per person of an HR delivery, with distance and eligibility. No cache means no distances.

    The wide HR rows are shuffled once, by person, which is how everything that follows joins them. Only the narrow
    keys of walkers and cyclists travel to the cache and back.
    """
    people = get_latest_hr_records(raw_rh).withColumns(
        {name: clean(col(name)) for name, clean in HR_CLEANERS.items()}
    )
    if route_cache is None:
        located = people.withColumns(
            dict.fromkeys(DISTANCE_COLUMNS.values(), lit(None).cast("double"))
        )
    else:
        # A route that was found for an earlier row says nothing about the commute of today.
        is_current = col("routed_id") == col("id")
        located = people.join(
            _get_latest_routes(raw_rh, route_cache, params.office),
            "employee_id",
            "left",
        )
        located = located.withColumns(
            {name: when(is_current, col(name)) for name in DISTANCE_COLUMNS.values()}
        )
    eligible = is_bonus_eligible(
        col("mode_deplacement"), col("distance_bureau_km"), params
    )
    return (
        located.drop("id", "routed_id")
        .withColumnRenamed("employee_id", "id")
        .withColumn("eligible_prime", eligible)
    )


def get_distance_provenance(
    raw_rh: DataFrame, route_cache: DataFrame, office: str
) -> DataFrame:
    """Per delivered `employee_id`, the `provenance` of the route of their last raw row."""
    last = get_latest_hr_records(
        raw_rh.select("id", "id_salarie", "adresse_domicile", "mode_deplacement")
    )
    commuters = last.withColumn(
        "mode_deplacement", cleaning.clean_commute(col("mode_deplacement"))
    )
    return with_provenance(commuters, route_cache, office).select(
        "employee_id", "provenance"
    )


def get_incoming_units(raw_rh: DataFrame) -> DataFrame:
    """Only the `id` and `bu` of `delivered_people`, without reading any other column."""
    return get_latest_hr_records(raw_rh.select("id", "id_salarie", "bu")).select(
        col("employee_id").alias("id"), "bu"
    )


def silver_employees(
    raw_rh: DataFrame,
    raw_sport: DataFrame,
    route_cache: DataFrame | None,
    params: Parameters,
) -> DataFrame:
    """The silver table: the delivered people, each with their declared sport."""
    sports = get_latest_declarations(raw_sport).select(
        col("employee_id").alias("id"), "sport_declare"
    )
    people = build_incoming_employees(raw_rh, route_cache, params)
    return people.join(sports, "id", "left").select(
        *get_table_spec("silver_employees").columns
    )


def merged_staff(
    employees: DataFrame, delivered: DataFrame, run_time: datetime
) -> DataFrame:
    """The staff after a delivery. A delivered row replaces the stored one whole; nobody is deleted."""
    stamped = delivered.withColumn("updated_at", timestamp_literal(run_time))
    return upsert(employees, stamped.select(*employees.columns), ["id"])


def with_change_type(
    merged: DataFrame, stored: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Tell of each merged row whether it was 'updated', 'inserted' or 'kept'."""
    traced = with_exists_flag(
        with_exists_flag(merged, stored, "id", "was_stored"),
        delivered,
        "id",
        "was_delivered",
    )
    return traced.select(
        *merged.columns,
        change_kind(col("was_stored"), col("was_delivered")).alias("change_kind")
    )


def declared_athletes(
    raw_sport: DataFrame, raw_rh: DataFrame, activities: DataFrame
) -> DataFrame:
    """Everyone who declared a sport, with their name if HR knows them and whether they ever logged an activity."""
    names = get_latest_hr_records(raw_rh.select("id", "id_salarie", "nom", "prenom"))
    named = get_latest_declarations(raw_sport).join(names, "employee_id", "left")
    athletes = named.select(
        "employee_id",
        "sport_declare",
        col("id").isNotNull().alias("in_hr"),
        "nom",
        "prenom",
    )
    return with_exists_flag(athletes, activities, "employee_id", "has_activity")


def _get_latest_routes(
    raw_rh: DataFrame, route_cache: DataFrame, office: str
) -> DataFrame:
    """Per `employee_id`, the cached distance and position for `routed_id`, their last raw row that needs a route."""
    commuters = filter_active_commuters(
        extract_commutes(with_valid_employee_id(raw_rh), "employee_id")
    )
    routed = with_cached_distance(commuters, route_cache, office)
    figures = routed.select(
        "employee_id", col("id").alias("routed_id"), *DISTANCE_COLUMNS.values()
    )
    return latest_per_key(figures, ["employee_id"], "routed_id")
