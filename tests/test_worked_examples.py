"""Check reports for a four-employee dataset against hand-calculated values."""

from decimal import Decimal

import pytest

from stridebook.queries import catalog
from tests.support import (
    activity,
    config,
    make_employee,
    make_hr_row,
    make_request,
    collect_sorted_rows,
)

WALKS = {"mode_deplacement": "marche_running"}
CYCLES = {"mode_deplacement": "velo_trottinette"}


@pytest.fixture
def report(spark, warehouse_of):
    warehouse = warehouse_of(
        employees=[
            make_employee("1", "30000.10", True, distance_bureau_km=2.345, **WALKS),
            make_employee("2", "40000.00", True, distance_bureau_km=15.1, **WALKS),
            make_employee(
                "3", "50000.00", False, distance_bureau_km=25.0, bu="Ventes", **CYCLES
            ),
            make_employee(
                "4", "20000.00", False, mode_deplacement="vehicule", bu="Ventes"
            ),
        ],
        activities=[
            activity(1, "1", distance_m=10_000.0, duree_s=3000),
            activity(2, "1", distance_m=6000.0, duree_s=1800),
            activity(3, "4", sport_type="Judo", distance_m=None, duree_s=5400),
        ],
        submissions=[
            make_request(1),
            make_request(1),
            make_request(2, "2025-06-01 10:10"),
            make_request(3, "2025-06-01 10:20:01"),
        ],
        raw_rh=[
            make_hr_row(row_id, "1", salaire_brut=salary)
            for row_id, salary in enumerate([None, " nan", "", "much", "1200"])
        ],
        config=config(min_activites_be="2"),
    )
    return lambda query_name: catalog()[query_name](spark, warehouse.folder)


def test_benefit_cost_reports(report):
    # 5% of 30,000.10 is 1,500.005, which rounds up; adding 2,000.00 gives 3,500.01.
    expected_cost = Decimal("3500.01")
    assert collect_sorted_rows(
        report("unit_overview"),
        "bu",
        "nb_eligible_prime",
        "cout_prime_euros",
        "total_jours_be",
    ) == [
        ("Achats", 2, expected_cost, 5),
        ("Ventes", 0, 0, 0),
    ]
    assert collect_sorted_rows(
        report("benefit_kpis"), "pct_prime", "cout_primes", "nb_be", "pct_be"
    ) == [(50, expected_cost, 1, 25)]
    assert collect_sorted_rows(
        report("whatif_bonus_rates").filter("taux = 0.10"), "bu", "cout_simule", "ecart"
    ) == [("Achats", Decimal("7000.01"), 3500)]


def test_stale_eligibility_and_shortest_commutes(report):
    assert collect_sorted_rows(
        report("stale_eligibility"), "employee_id", "eligible_by_rules", "ecart"
    ) == [
        ("2", False, -2000),
        ("3", True, 2500),
    ]
    assert collect_sorted_rows(
        report("shortest_commutes"), "rang", "employee_id", "km"
    ) == [(1, "1", 2.35), (2, "2", 15.1)]


def test_sport_volume_duplicate_submissions_and_raw_cell_profile(report):
    assert collect_sorted_rows(report("sport_volume")) == [
        ("Judo", 1, 1, None, 90),
        ("Running", 2, 1, 8, 40),
    ]
    assert collect_sorted_rows(
        report("double_submissions"),
        "request_id",
        "repeats_request_id",
        "seconds_later",
    ) == [(2, 1, 600)]
    salary_profile_df = report("raw_cell_profile").filter(
        "column_name = 'salaire_brut'"
    )
    assert collect_sorted_rows(
        salary_profile_df,
        "nb_rows",
        "nb_null",
        "nb_blank",
        "nb_unreadable",
        "nb_usable",
    ) == [(5, 1, 2, 1, 1)]
