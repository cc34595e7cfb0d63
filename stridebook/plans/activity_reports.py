"""Reports on the activity log. Activities are aggregated before joining employees to avoid skewed join keys."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    date_format,
    desc,
    desc_nulls_last,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    sort_array,
    trunc,
    when,
    xxhash64,
)

from stridebook.functions import display
from stridebook.functions.numbers import (
    rounded_mean,
    rounded_ratio,
    rounded_sum,
    to_thousandths,
    sum_counts,
)
from stridebook.functions.times import timestamp_literal, truncate_to_month
from stridebook.operators.ordering import Order, top_n
from stridebook.plans.intake import MANUAL_SOURCE

BULK_SOURCE = "generator"


def activity_volume(activities: DataFrame) -> DataFrame:
    """Return one row with the activity count, earliest and latest start, and exact athlete and sport counts."""
    per_employee_sport = activities.groupBy("employee_id", "sport_type").agg(
        count("*").alias("rows"),
        F.min("date_debut").alias("oldest"),
        F.max("date_debut").alias("newest"),
    )
    return per_employee_sport.agg(
        sum_counts(col("rows")).alias("nb_lignes"),
        F.min("oldest").alias("premiere_activite"),
        F.max("newest").alias("derniere_activite"),
        count_distinct("employee_id").alias("nb_athletes"),
        count_distinct("sport_type").alias("nb_sports"),
    )


def monthly_volume(activities: DataFrame) -> DataFrame:
    """Return row count, athlete count and id range per start month, to reconcile a copy of the log with its source."""
    return activities.groupBy(_month()).agg(
        count("*").alias("nb_lignes"),
        count_distinct("employee_id").alias("nb_athletes"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.max("created_at").alias("last_created_at"),
    )


def monthly_activity(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate count, distance and duration per employee, sport, month and source. Keeps unmatched employee ids."""
    keys = (
        col("employee_id").alias("id_salarie"),
        col("sport_type").alias("sport"),
        _month(),
        "source",
    )
    totals = activities.groupBy(*keys).agg(
        count("*").alias("nb_activites"),
        _mean_distance(),
        _mean_duration(),
        rounded_sum(col("distance_m"), 2, unit=1000).alias("distance_tot_km"),
    )
    employee_lookup = employees.select(
        col("id").alias("id_salarie"), "nom", "prenom", "bu"
    )
    enriched = totals.join(employee_lookup, "id_salarie", "left")
    return enriched.orderBy("mois", "sport", "id_salarie").select(
        *employee_lookup.columns,
        "sport",
        "mois",
        F.year("mois").alias("annee"),
        month("mois").alias("num_mois"),
        display.month_label(col("mois")).alias("label_mois"),
        *totals.columns[len(keys) :],
        "source",
    )


def sport_stats(activities: DataFrame) -> DataFrame:
    """Return activity and athlete counts and mean non-null distance and duration per sport, most popular first."""
    return (
        activities.groupBy("sport_type")
        .agg(
            count("*").alias("nb_activites"),
            count_distinct("employee_id").alias("nb_athletes"),
            _mean_distance(),
            _mean_duration(),
        )
        .orderBy(desc("nb_activites"))
    )


def top_athletes(activities: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top employees by activity count, breaking ties by lowest employee id."""
    ranked = top_n(
        _count_by_employee(activities),
        limit,
        [desc("nb_activites"), "employee_id"],
        "rang",
    )
    return ranked.select("rang", "employee_id", "nb_activites")


def frequent_athletes(
    activities: DataFrame, year: int, threshold: int = 15
) -> DataFrame:
    """Return employees with more than `threshold` activities in a calendar year, and the count of such employees."""
    start = col("date_debut")
    in_year = (start >= timestamp_literal(datetime(year, 1, 1))) & (
        start < timestamp_literal(datetime(year + 1, 1, 1))
    )
    frequent = _count_by_employee(activities.filter(in_year)).filter(
        col("nb_activites") > threshold
    )
    return frequent.withColumn("nb_frequent", frequent.agg(count("*")).scalar())


def recent_activities(
    activities: DataFrame, employees: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most recently recorded activities, formatted for the entry page."""
    order = [desc_nulls_last("created_at"), desc("id")]
    activity_ids, employee_ids = _collect_top_keys(
        activities, order, limit, "id", "employee_id"
    )
    recent = top_n(
        activities.filter(col("id").isin(activity_ids)), limit, order, "rang"
    )
    # Employee ids are unique, so this lookup has at most `limit` rows and is safe to broadcast.
    names = employees.filter(col("id").isin(employee_ids)).select(
        col("id").alias("employee_id"), "nom", "prenom"
    )
    return recent.join(broadcast(names), "employee_id", "left").select(
        "rang",
        col("id").alias("activity_id"),
        "employee_id",
        "nom",
        "prenom",
        "sport_type",
        display.page_distance(col("distance_m")).alias("distance_text"),
        display.page_duration(col("duree_s")).alias("duration_text"),
        "commentaire",
        "source",
        "created_at",
    )


def quarterly_source_split(activities: DataFrame) -> DataFrame:
    """Break down activities per quarter and sport by source: bulk loads, manual entry and other."""
    source, row_count = col("source"), col("rows")
    quarter = trunc(col("date_debut").cast("date"), "quarter").alias("quarter")
    per_source = activities.groupBy(quarter, "sport_type", source).agg(
        count("*").alias("rows"),
        count_distinct(when(source == MANUAL_SOURCE, col("employee_id"))).alias(
            "manual_athletes"
        ),
        F.sum(to_thousandths(col("distance_m"))).alias("millimetres"),
    )
    bulk, manual = (
        sum_counts(when(source == name, row_count))
        for name in (BULK_SOURCE, MANUAL_SOURCE)
    )
    return per_source.groupBy(
        display.quarter_label(col("quarter")).alias("trimestre"), "sport_type"
    ).agg(
        F.sum(row_count).alias("nb_activites"),
        bulk.alias("nb_bulk"),
        manual.alias("nb_manual"),
        (F.sum(row_count) - bulk - manual).alias("nb_other"),
        F.sum("manual_athletes").alias("nb_manual_athletes"),
        array_join(sort_array(collect_list(source)), ",").alias("sources"),
        (F.sum("millimetres") / 1e6).alias("distance_km"),
    )


def unit_month_heatmap(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the activity count and the fraction of employees with any activity, per business unit and month."""
    per_employee = activities.groupBy(col("employee_id").alias("id"), _month()).agg(
        count("*").alias("rows")
    )
    per_unit = (
        per_employee.join(employees, "id")
        .groupBy("bu", "mois")
        .agg(F.sum("rows").alias("nb_activites"), count("*").alias("nb_athletes"))
    )
    headcounts = employees.groupBy(col("bu").alias("unit")).agg(
        count("*").alias("nb_salaries")
    )
    return (
        per_unit.join(headcounts, col("bu").eqNullSafe(col("unit")))
        .drop("unit")
        .withColumn("participation", col("nb_athletes") / col("nb_salaries"))
    )


def sample_activities(
    activities: DataFrame, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of full rows, determined only by the seed and ids, regardless of storage layout."""
    (sampled_ids,) = _collect_top_keys(
        activities, [xxhash64(lit(seed), "id"), "id"], size, "id"
    )
    return activities.filter(col("id").isin(sampled_ids))


def approx_active_athletes(activities: DataFrame) -> DataFrame:
    """Count activities and approximate distinct athletes (about 1% error) per sport, by month and by year.

    The log is scanned once into a HyperLogLog sketch per sport and month; yearly estimates union those sketches.
    """
    monthly = activities.groupBy("sport_type", _month()).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64("employee_id"), 13).alias("sketch"),
    )
    periods = array(date_format("mois", "yyyy-MM"), date_format("mois", "yyyy"))
    return (
        monthly.withColumn("periode", explode(periods))
        .groupBy("sport_type", "periode")
        .agg(
            F.sum("rows").alias("nb_activites"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("nb_athletes"),
        )
    )


def approx_duration_quantiles(activities: DataFrame) -> DataFrame:
    """Return the exact min and max and the approximate p50, p90 and p99 of positive durations per sport."""
    probabilities = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    estimates = percentile_approx(
        "duree_s", list(probabilities.values()), accuracy=2000
    )
    return (
        activities.filter(col("duree_s") > 0)
        .groupBy("sport_type")
        .agg(
            count("*").alias("nb"),
            F.min("duree_s").alias("min_s"),
            *[estimates[i].alias(name) for i, name in enumerate(probabilities)],
            F.max("duree_s").alias("max_s"),
        )
    )


def _collect_top_keys(
    activities: DataFrame, order: Order, limit: int, *keys: str
) -> list[list]:
    """Collect the values of each key column from the first `limit` rows.

    Selecting rows on narrow columns and then fetching them by id avoids reading most of the wide column data.
    """
    top_rows = activities.orderBy(*order).select(*keys).take(limit)
    return [[row[key] for row in top_rows] for key in keys]


def _count_by_employee(activities: DataFrame) -> DataFrame:
    return activities.groupBy("employee_id").agg(count("*").alias("nb_activites"))


def _month() -> Column:
    return truncate_to_month(col("date_debut")).alias("mois")


def _mean_distance() -> Column:
    return rounded_mean(col("distance_m"), 2, unit=1000).alias("distance_moy_km")


def _mean_duration() -> Column:
    return rounded_ratio(F.sum("duree_s"), count("duree_s") * 60, 1).alias(
        "duree_moy_min"
    )
