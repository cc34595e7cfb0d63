"""Audits for data issues that cause duplicate payments, double counting or missed notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    length,
    lit,
    lower,
    sha2,
    struct,
    when,
)

from stridebook.functions.benefits import (
    compute_bonus,
    is_bonus_eligible,
    is_wellbeing_eligible,
    is_true,
    compute_wellbeing_days,
)
from stridebook.functions.cleaning import clean_date, clean_staff_number
from stridebook.functions.commutes import ACTIVE_TRAVEL_MODES, MOTORISED_COMMUTES
from stridebook.functions.json_fields import (
    parse_json_fields,
    token_equals_boolean,
    token_whole,
)
from stridebook.functions.text import trim_to_null, recode
from stridebook.functions.times import minutes, seconds_between
from stridebook.operators.components import connected_components
from stridebook.operators.keyed import union_all
from stridebook.operators.lookup import lookup_join
from stridebook.operators.ordering import max_before, previous_value, sum_before
from stridebook.parameters import Parameters
from stridebook.plans import quality_reports, rules
from stridebook.plans.activity_reports import BULK_SOURCE
from stridebook.plans.gold import filter_to_counting_period, with_bonus
from stridebook.plans.messages import filter_manual_entries
from stridebook.plans.silver import with_valid_employee_id
from stridebook.session import materialize

DEFAULT_POLL_LOOKBACK_MINUTES = 5

# Checks that require a minimum count; all others pass only when their count is 0.
CONSISTENCY_MINIMUMS = {"last_run_rules": 9, "flows_logged": 3, "bulk_activities": 1000}


def check_layer_consistency(
    activities: DataFrame,
    employees: DataFrame,
    route_cache: DataFrame,
    quality_results: DataFrame,
    flow_runs: DataFrame,
    params: Parameters,
) -> DataFrame:
    """Return the count and pass/fail status of eight pre-publish checks, using one aggregation per table."""
    is_motorised = col("mode_deplacement").isin(*MOTORISED_COMMUTES)
    metric_dfs = [
        activities.filter(col("source") == BULK_SOURCE).agg(
            count_if(rules.WITHIN_CAMPAIGN.fails()).alias(
                f"bulk_outside_{rules.CAMPAIGN_YEAR}"
            ),
            count("*").alias("bulk_activities"),
        ),
        route_cache.agg(
            count_if(~col("mode_transport").isin(*ACTIVE_TRAVEL_MODES)).alias(
                "cache_forbidden_mode"
            )
        ),
        with_bonus(employees, params).agg(
            count_if(is_motorised & col("distance_bureau_km").isNotNull()).alias(
                "needless_distance"
            ),
            count_if(rules.ELIGIBLE_ARE_PAID.fails()).alias("eligible_without_bonus"),
        ),
        quality_reports.latest_run(quality_results).agg(
            quality_reports.blocking_failures().alias("last_run_blocking"),
            count("*").alias("last_run_rules"),
        ),
        flow_runs.agg(count_distinct("flow_name").alias("flows_logged")),
    ]
    measured = col("measured")
    meets_minimum = {
        name: measured >= minimum for name, minimum in CONSISTENCY_MINIMUMS.items()
    }
    checks = union_all(
        df.unpivot([], df.columns, "check_name", "measured") for df in metric_dfs
    )
    return checks.withColumn(
        "passed", recode(col("check_name"), meets_minimum, default=measured == 0)
    )


def find_orphan_employee_ids(
    activities: DataFrame, employees: DataFrame, raw_hr: DataFrame
) -> DataFrame:
    """Find employee ids in the activity log that are missing from `employees`, with the likely `cause`.

    The cause is 'spelling' if the id matches an employee after both are normalized, 'pending_hr' if it matches
    the current HR extract, and 'unknown' otherwise.
    """
    activity_stats = activities.groupBy("employee_id").agg(
        count("*").alias("nb_activites"),
        F.min("date_debut").alias("first_activity"),
        F.max("date_debut").alias("last_activity"),
    )
    orphans = activity_stats.join(
        employees, col("employee_id") == col("id"), "left_anti"
    )
    stored_ids = with_valid_employee_id(
        employees.select("id", lit(True).alias("is_stored")), "id"
    )
    incoming_ids = with_valid_employee_id(
        raw_hr.select("id_salarie", lit(False).alias("is_stored"))
    )
    causes = (
        stored_ids.unionByName(incoming_ids)
        .groupBy(col("employee_id").alias("number"))
        .agg(
            when(bool_or("is_stored"), "spelling")
            .otherwise("pending_hr")
            .alias("cause")
        )
    )
    with_cause = orphans.withColumn(
        "number", clean_staff_number(col("employee_id"))
    ).join(causes, "number", "left")
    return with_cause.select(
        *activity_stats.columns, coalesce("cause", lit("unknown")).alias("cause")
    )


def stale_eligibility(employees: DataFrame, params: Parameters) -> DataFrame:
    """Find employees whose stored bonus flag disagrees with the current thresholds, and the cost of correcting it.

    The quality rules only catch ineligible employees who are paid; this also finds eligible ones who are not.
    """
    stored_flag = col("eligible_stored")
    expected_flag = col("eligible_by_rules")
    with_flags = employees.withColumns(
        {
            "eligible_stored": is_true(col("eligible_prime")),
            "eligible_by_rules": is_bonus_eligible(
                col("mode_deplacement"), col("distance_bureau_km"), params
            ),
        }
    )
    bonus = compute_bonus(col("salaire_brut"), lit(True), params.taux_prime)
    return with_flags.filter(stored_flag != expected_flag).select(
        col("id").alias("employee_id"),
        "mode_deplacement",
        "distance_bureau_km",
        stored_flag,
        expected_flag,
        when(expected_flag, bonus).otherwise(-bonus).alias("ecart"),
    )


def double_submissions(submissions: DataFrame, within_minutes: int) -> DataFrame:
    """Find requests that duplicate an earlier request's body within `within_minutes`, such as a resubmitted form.

    Each has its own request id, so ingestion treats them as separate sessions. Bodies are compared by hash to
    keep long comments out of the sort.
    """
    body_hash = sha2("body_json", 256).alias("body")
    hashed = submissions.dropna(subset=["body_json"]).select(
        "request_id", "received_at", body_hash
    )
    requests = hashed.distinct().withColumn(
        "request", struct("request_id", "received_at")
    )
    received_at = col("received_at")
    prev_received_at = col("previous.received_at")
    return (
        previous_value(
            requests, ["body"], ["received_at", "request_id"], "request", "previous"
        )
        .filter(received_at <= prev_received_at + minutes(lit(within_minutes)))
        .select(
            "request_id",
            received_at,
            col("previous.request_id").alias("repeats_request_id"),
            seconds_between(prev_received_at, received_at).alias("seconds_later"),
        )
    )


def find_duplicate_sessions(
    activities: DataFrame, employees: DataFrame, params: Parameters
) -> DataFrame:
    """Find employees with duplicate sessions (same start and sport), and the well-being days gained from them."""
    row_count = col("nb_rows")
    session_count = col("nb_sessions")
    with_duplicates = (
        filter_to_counting_period(activities, params.fenetre_activites_j)
        .groupBy("employee_id")
        .agg(
            count("*").alias("nb_rows"),
            count_distinct("date_debut", "sport_type").alias("nb_sessions"),
        )
        .filter(row_count > session_count)
    )
    return with_duplicates.join(
        employees.select(col("id").alias("employee_id")), "employee_id"
    ).withColumns(
        {
            "eligible_as_logged": is_wellbeing_eligible(row_count, params),
            "eligible_without_repeats": is_wellbeing_eligible(session_count, params),
            "jours_at_stake": compute_wellbeing_days(row_count, params)
            - compute_wellbeing_days(session_count, params),
        }
    )


def find_overlapping_sessions(activities: DataFrame) -> DataFrame:
    """Find sessions that start before an earlier session of the same employee has ended.

    Each session is compared with the maximum end time of the preceding ones (`busy_until`) rather than pairwise,
    so the cost is a single sort even for a shared account whose sessions all overlap.
    """
    start = col("date_debut")
    end = col("date_fin")
    busy_until = col("busy_until")
    sessions = activities.filter(end > start).select(
        col("id").alias("activity_id"), "employee_id", start, end
    )
    return (
        max_before(
            sessions,
            ["employee_id"],
            ["date_debut", "activity_id"],
            "date_fin",
            "busy_until",
        )
        .filter(start < busy_until)
        .withColumns(
            {
                "overlap_s": seconds_between(start, least(end, busy_until)),
                "contained": end <= busy_until,
            }
        )
        .drop("date_fin")
    )


def check_poll_coverage(activities: DataFrame, flow_runs: DataFrame) -> DataFrame:
    """Count the logged polls covering each manual activity and classify it as 'missed', 'once' or 'repeated'.

    Uses a sweep line to avoid a range join: poll interval starts (+1) and ends (-1) are summed per timestamp and
    unioned with the activities. The running sum at an activity is the number of polls that cover it.
    """
    start_kind, entry_kind, end_kind = range(3)

    def make_event(timestamp: Column, kind: int, delta: int) -> Column:
        return struct(
            timestamp.alias("created_at"),
            lit(kind).alias("kind"),
            lit(delta).alias("step"),
        )

    is_poll = (
        (col("flow_name") == "notify_poll")
        & (col("statut") == "SUCCESS")
        & col("debut").isNotNull()
    )
    polls = flow_runs.filter(is_poll).withColumn(
        "details", parse_json_fields(col("metadata"), ["since_minutes", "dry_run"])
    )
    lookback = coalesce(
        token_whole(col("details.since_minutes")), lit(DEFAULT_POLL_LOOKBACK_MINUTES)
    )
    has_coverage = ~token_equals_boolean(col("details.dry_run"), True) & (lookback >= 0)
    bounds = array(
        make_event(col("debut") - minutes(lookback), start_kind, 1),
        make_event(col("debut"), end_kind, -1),
    )
    entries = filter_manual_entries(activities).select(
        col("id").alias("activity_id"),
        "created_at",
        lit(entry_kind).alias("kind"),
        lit(0).alias("step"),
    )
    poll_events = polls.select(inline(when(has_coverage, bounds)))
    timeline = union_all(
        [
            entries,
            poll_events.groupBy("created_at", "kind").agg(F.sum("step").alias("step")),
        ]
    )
    outcome = recode(col("nb_polls"), {0: "missed", 1: "once"}, default="repeated")
    return (
        sum_before(
            timeline,
            [],
            [asc_nulls_first("created_at"), "kind", "activity_id"],
            "step",
            "nb_polls",
        )
        .filter(col("kind") == entry_kind)
        .select("activity_id", "created_at", "nb_polls", outcome.alias("outcome"))
    )


def find_duplicate_employees(raw_hr: DataFrame) -> DataFrame:
    """Cluster HR records of the same person, matching transitively on staff number or on name and birth date.

    Avoids pairwise comparison. Rows sharing a staff number are collapsed into a node identified by their minimum id.
    Nodes sharing a name and birth date get an edge to their minimum node; connected components runs on these few edges.
    """
    cleaned = raw_hr.select(
        "id",
        clean_staff_number(col("id_salarie")).alias("number"),
        *[lower(trim_to_null(col(name))).alias(name) for name in ("nom", "prenom")],
        clean_date(col("date_naissance")).alias("born"),
    )
    # The length prefix stops ('ab', 'c') colliding with ('a', 'bc'); any null part makes the whole key null.
    match_key = concat("born", lit("/"), length("nom"), lit("/"), "nom", "prenom")
    records = materialize(cleaned.select("id", "number", match_key.alias("identity")))

    nodes = materialize(_with_min_per_key(records, "number", "id", "node"))
    edges = _with_min_per_key(
        nodes.filter(col("identity").isNotNull()), "identity", "node", "namesake"
    )
    components = connected_components(edges, "node", "namesake")

    grouped = lookup_join(nodes, components, "node", spread_by="id").withColumn(
        "group_id", coalesce("component", "node")
    )
    is_first_for_staff_number = col("number").isNotNull() & (col("id") == col("node"))
    group_sizes = grouped.groupBy("group_id").agg(
        count("*").alias("nb_rows"),
        count_if(is_first_for_staff_number).alias("nb_staff_numbers"),
    )
    return lookup_join(grouped, group_sizes, "group_id", spread_by="id").select(
        "id", *group_sizes.columns
    )


def _with_min_per_key(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of `value_col` per `key`; rows with a null key keep their own value."""
    min_per_key = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(value_col).alias(output_col))
    )
    return lookup_join(df, min_per_key, key, spread_by="id").withColumn(
        output_col, coalesce(output_col, value_col)
    )
