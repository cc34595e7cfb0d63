"""Test searches, approximations and models against brute-force references or held-out data."""

import bisect
import math
import random
import statistics
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stridebook import Warehouse
from stridebook.plans import activity_reports, budgets, forecasts
from stridebook.queries import activity as activity_queries
from stridebook.queries import catalog, planning, sql
from tests.support import (
    activity,
    make_arrow_table,
    collect_by_key,
    config,
    connect_duckdb,
    write_input_file,
    make_employee,
    make_hr_row,
    normalise_rows,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def large(sample_data):
    return sample_data / "sf0.1"


def compute_affordable_by_bisection(
    employees: list[dict], per_head: Decimal
) -> list[tuple]:
    results = []
    for unit in {employee["bu"] for employee in employees}:
        members = [employee for employee in employees if employee["bu"] == unit]
        salaries = [
            employee["salaire_brut"]
            for employee in members
            if employee["eligible_prime"]
        ]
        positive_salaries = [salary for salary in salaries if salary and salary > 0]

        def compute_cost(
            rate_ppm: int, positive_salaries: list[Decimal] = positive_salaries
        ) -> Decimal:
            bonuses = [
                (salary * rate_ppm / 10**6).quantize(Decimal("0.01"), ROUND_HALF_UP)
                for salary in positive_salaries
            ]
            return sum(bonuses, Decimal("0.00"))

        max_rate_ppm = (
            bisect.bisect_right(
                range(200_001), per_head * len(members), key=compute_cost
            )
            - 1
        )
        results.append(
            (
                unit,
                len(positive_salaries),
                per_head * len(members),
                Decimal(max_rate_ppm).scaleb(-6),
                compute_cost(max_rate_ppm),
            )
        )
    return normalise_rows(results)


def test_affordable_rates_match_bisection_on_sample_data(spark, large):
    employees = pq.read_table(large / "employees.parquet").to_pylist()
    assert collect_sorted_rows(
        planning.budget_rate_search(spark, str(large))
    ) == compute_affordable_by_bisection(employees, Decimal("700.00"))


@pytest.mark.parametrize("per_head", ["0.00", "0.03", "700.00"])
def test_affordable_rates_match_bisection_when_rounding_dominates(spark, per_head):
    rng = random.Random(7)
    salary_scales = {None: 30, "": 300, "=": 30_000, "vast": 10**12 - 1}
    employees = [
        make_employee(
            f"{unit}/{i}",
            str(Decimal(rng.randrange(-5, scale)) / 100),
            rng.random() < 0.8,
            bu=unit,
        )
        for unit, scale in salary_scales.items()
        for i in range(25)
    ]
    employees += [
        make_employee("idle", bu="no payees"),
        make_employee("unknown", None, True, bu="no pay"),
    ]
    employees += [make_employee("exactly on budget", "14000", True)]
    rates_df = budgets.find_max_affordable_rates(
        spark.createDataFrame(make_arrow_table("employees", employees)),
        Decimal(per_head),
    )
    assert collect_sorted_rows(rates_df) == compute_affordable_by_bisection(
        employees, Decimal(per_head)
    )


def test_activity_scan_count_is_independent_of_scenario_count(
    spark, warehouse_of, tmp_path
):
    rng = random.Random(3)
    commute = {"mode_deplacement": "marche_running"}
    warehouse = warehouse_of(
        employees=[
            make_employee(
                str(n), f"{1000 + n}.55", distance_bureau_km=float(n), **commute
            )
            for n in range(20)
        ],
        activities=[
            activity(
                n, str(rng.randrange(22)), datetime(2025, 1, 1) + timedelta(hours=6 * n)
            )
            for n in range(200)
        ],
    )
    baseline_scans = get_physical_plan(
        planning.scenario_costs(spark, warehouse.folder)
    ).count("date_debut:timestamp_ntz")
    keys = ["taux_prime", "seuil_marche_km", "min_activites_be", "fenetre_activites_j"]
    changes = [
        {
            "change_id": n,
            "params_version": f"v{n // 4}",
            "cle": keys[n % 4],
            "valeur": "0." * (n % 4 == 0) + str(rng.randrange(25)),
        }
        for n in range(4000)
    ]
    write_input_file(tmp_path, "config_changes", changes)
    costs_df = planning.scenario_costs(spark, warehouse.folder)
    assert (
        get_physical_plan(costs_df).count("date_debut:timestamp_ntz")
        == baseline_scans
        > 0
    )
    assert collect_sorted_rows(costs_df) == normalise_rows(
        connect_duckdb(tmp_path).sql(sql.load_statement("scenario_costs")).fetchall()
    )


@pytest.mark.parametrize(
    "name",
    ["benefit_history_replay", "stream_wellbeing_progress", "gold_incremental_refresh"],
)
@pytest.mark.parametrize("period, goal", [("0", "0"), ("10", "1"), ("45", "3")])
def test_queries_match_duckdb_for_unusual_periods_and_goals(
    spark, warehouse_of, tmp_path, name, period, goal
):
    rng = random.Random(8)
    start_times = [
        datetime(2025, 9, 1) + timedelta(days=rng.randrange(125)) for _ in range(80)
    ]
    warehouse = warehouse_of(
        employees=[make_employee(str(i), bu=(None, "A")[i % 2]) for i in range(9)],
        activities=[
            activity(i, str(rng.randrange(1, 11)), start)
            for i, start in enumerate(start_times)
        ],
        config=config(fenetre_activites_j=period, min_activites_be=goal),
    )
    expected = connect_duckdb(tmp_path).sql(sql.load_statement(name)).fetchall()
    assert collect_sorted_rows(
        catalog()[name](spark, warehouse.folder)
    ) == normalise_rows(expected)


def test_duplicate_people_are_matched_transitively_by_id_and_name(spark, warehouse_of):
    linked_rows = [
        make_hr_row(
            100 - n, str(n // 2), nom=f"Nom {(n + 1) // 2}", date_naissance="1990-01-01"
        )
        for n in range(40)
    ]
    near_matches = [
        make_hr_row(200, None, nom="ab", prenom="c", date_naissance="1990-01-01"),
        make_hr_row(201, "nan", nom="a", prenom="bc", date_naissance="1990-01-01"),
    ]
    groups_df = catalog()["duplicate_person_groups"](
        spark, warehouse_of(raw_rh=linked_rows + near_matches).folder
    )
    assert set(collect_sorted_rows(groups_df.drop("id"))) == {
        (61, 40, 20),
        (200, 1, 0),
        (201, 1, 0),
    }


def test_sample_has_full_rows_and_is_unbiased_and_independent_of_partitioning(
    spark, large
):
    activities_df = Warehouse(spark, str(large)).read("activities")
    sample = collect_by_key(activity_queries.activity_sample(spark, str(large)), "id")
    conn = connect_duckdb(large)
    in_sample = f"id IN {tuple(sample)}"

    assert len(sample) == 100
    assert normalise_rows(sample.values()) == normalise_rows(
        conn.sql(f"FROM activities WHERE {in_sample}").fetchall()
    )
    assert (
        collect_by_key(
            activity_reports.sample_activities(activities_df.repartition(5)), "id"
        )
        == sample
    )
    assert (
        collect_by_key(
            activity_reports.sample_activities(activities_df, seed=1), "id"
        ).keys()
        != sample.keys()
    )
    for predicate in (
        "source = 'generator'",
        "employee_id = '7310'",
        "id < (SELECT median(id) FROM activities)",
    ):
        shares_sql = f"SELECT avg(({predicate})::INT), avg(({predicate})::INT) FILTER ({in_sample}) FROM activities"
        population_share, sample_share = conn.sql(shares_sql).fetchall()[0]
        assert sample_share == pytest.approx(population_share, abs=0.2)


def test_approx_athlete_counts_are_close_to_exact(spark, large):
    exact = connect_duckdb(large).sql(
        """SELECT sport_type, periode, count(*), count(DISTINCT employee_id)
           FROM (SELECT *, left(date_debut::VARCHAR, unnest([4, 7])) AS periode FROM activities)
           GROUP BY ALL"""
    )
    estimates = collect_sorted_rows(
        activity_queries.approx_active_athletes(spark, str(large))
    )
    for estimate, expected in zip(
        estimates, normalise_rows(exact.fetchall()), strict=True
    ):
        assert estimate[:3] == expected[:3] and estimate[3] == pytest.approx(
            expected[3], rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, large):
    durations_sql = "SELECT sport_type, list(duree_s ORDER BY duree_s) FROM activities WHERE duree_s > 0 GROUP BY ALL"
    exact = dict(connect_duckdb(large).sql(durations_sql).fetchall())
    estimates = collect_by_key(
        activity_queries.approx_duration_quantiles(spark, str(large)), "sport_type"
    )
    assert estimates.keys() == exact.keys()
    for sport, durations in exact.items():
        row = estimates[sport]
        tolerance = 0.005 * len(durations) + 1
        assert (row.nb, row.min_s, row.max_s) == (
            len(durations),
            durations[0],
            durations[-1],
        )
        for quantile, value in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
            min_rank = bisect.bisect_left(durations, value) + 1
            max_rank = bisect.bisect_right(durations, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.nb <= max_rank + tolerance
            )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_prior_year_baseline_without_data_leakage(
    spark, sample_data, size
):
    folder = sample_data / size
    yearly_stats = (
        connect_duckdb(folder)
        .sql(
            """SELECT year(date_debut), employee_id, count(*) FILTER (month(date_debut) <= 6) AS first_half, count(*) >= 15
           FROM activities GROUP BY ALL HAVING first_half > 0"""
        )
        .fetchall()
    )
    forecast_df = planning.wellbeing_forecast(spark, str(folder))
    rows = forecast_df.collect()
    base_rate = statistics.mean(
        reached for year, _, _, reached in yearly_stats if year == 2024
    )

    assert collect_sorted_rows(forecast_df.drop("probability")) == normalise_rows(
        row[1:] for row in yearly_stats if row[0] == 2025
    )
    assert all(
        0 <= row.probability <= 1 and (row.nb_first_half < 15 or row.probability == 1)
        for row in rows
    )
    baseline_error = sum((base_rate - row.reached) ** 2 for row in rows)
    assert (
        sum((row.probability - row.reached) ** 2 for row in rows)
        <= 0.6 * baseline_error
    )
    through_june_df = (
        Warehouse(spark, str(folder))
        .read("activities")
        .filter(col("date_debut") < "2025-07-01")
    )
    midyear_forecast_df = forecasts.forecast_goal_probability(
        through_june_df.repartition(3), 2025
    )
    assert collect_sorted_rows(
        midyear_forecast_df.drop("reached")
    ) == collect_sorted_rows(forecast_df.drop("reached"))


@pytest.mark.parametrize(
    "history", [[], [activity(100 + i, "old", "2024-02-01") for i in range(14)]]
)
def test_forecast_handles_sparse_or_empty_history(warehouse_of, history):
    activities_df = warehouse_of(
        activities=[*history, activity(1), activity(2, "late", "2025-07-01")]
    ).read("activities")
    (row,) = forecasts.forecast_goal_probability(activities_df, 2025).collect()
    assert row.employee_id == "1" and 0 <= row.probability <= 1


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_duration_model_beats_per_sport_median_baseline(spark, sample_data, size):
    folder = sample_data / size
    training_sql = "FROM activities WHERE date_debut < '2025-01-01' AND duree_s > 0"
    conn = connect_duckdb(folder)
    medians = dict(
        conn.sql(
            f"SELECT sport_type, median(duree_s) {training_sql} GROUP BY ROLLUP (1)"
        ).fetchall()
    )
    rows = planning.duration_model(spark, str(folder)).collect()
    labelled_rows = [row for row in rows if (row.duree_s or 0) > 0]

    assert [(len(rows),)] == conn.sql(
        "SELECT count(*) FROM activities WHERE year(date_debut) >= 2025"
    ).fetchall()
    assert all(0 < row.predicted_s < math.inf for row in rows)
    baseline_error = sum(
        abs(row.duree_s - medians.get(row.sport_type, medians[None]))
        for row in labelled_rows
    )
    assert (
        sum(abs(row.duree_s - row.predicted_s) for row in labelled_rows)
        <= 0.8 * baseline_error
    )


def test_unseen_sports_and_invalid_distances_fall_back_to_median_duration(
    as_on_a_cluster, warehouse_of
):
    history = [
        activity(-km, start="2024-05-01", distance_m=km * 1000.0, duree_s=km * 300)
        for km in range(5, 16)
    ]
    invalid_distances = [None, 0.0, -5.0, 1e-320, 1e300, math.inf, math.nan]
    test_rows = [
        activity(i, distance_m=distance) for i, distance in enumerate(invalid_distances)
    ]
    test_rows += [activity(20, sport_type="Curling"), activity(21, distance_m=20_000.0)]
    activities_df = warehouse_of(activities=history + test_rows).read("activities")
    predictions_df = forecasts.predict_durations_since(
        activities_df, datetime(2025, 1, 1)
    )
    expected = dict.fromkeys([*range(len(invalid_distances)), 20], 3000) | {21: 6000}
    assert collect_by_key(
        predictions_df, "activity_id", "predicted_s"
    ) == pytest.approx(expected, rel=0.002)


def test_only_missing_and_outlier_durations_are_flagged_as_implausible(
    spark, warehouse_of
):
    typical_rows = [
        activity(km, distance_m=km * 1000.0, duree_s=km * (270 + km))
        for km in range(5, 45)
    ]
    suspect_durations = {101: None, 102: -600, 103: 60, 104: 86_400, 105: 9000}
    suspect_rows = [
        activity(activity_id, distance_m=10_000.0, duree_s=seconds)
        for activity_id, seconds in suspect_durations.items()
    ]
    flagged_df = catalog()["implausible_sessions"](
        spark, warehouse_of(activities=typical_rows + suspect_rows).folder
    )
    problems = collect_by_key(flagged_df, "activity_id", "problem")
    assert problems == {
        101: "missing",
        102: "missing",
        103: "too_short",
        104: "too_long",
    }
    assert flagged_df.first().predicted_s == pytest.approx(2950, rel=0.01)
