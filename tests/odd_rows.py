"""Small edge-case tables covering ties, boundary values, nulls and duplicates, with non-default parameters.

All data here is synthetic, including the corrupted cells and request bodies.
"""

from datetime import timedelta

from tests.support import (
    NOW,
    activity,
    at,
    config,
    make_employee,
    make_hr_row,
    make_request,
    make_route,
    make_sheet_file,
)

LATEST_ACTIVITY_TIME = at("2026-01-03 12:00:00.000001")
PERIOD_START = LATEST_ACTIVITY_TIME - timedelta(days=200)


def _make_commuter(
    staff_number: str, commute_mode: str | None, distance_km: float | None, **columns
) -> dict:
    return make_employee(
        staff_number,
        mode_deplacement=commute_mode,
        distance_bureau_km=distance_km,
        **columns
    )


def _make_flow_run(
    row_id: int,
    flow: str,
    status: str | None,
    start: str | None,
    metadata: str | None = None,
    **columns
) -> dict:
    row = {
        "id": row_id,
        "flow_name": flow,
        "statut": status,
        "debut": start and at(start),
        "metadata": metadata,
    }
    return row | columns


def _make_quality_result(
    row_id: int,
    run_id: str | None,
    rule: str | None,
    passed: bool | None,
    severity: str | None,
    run_at,
) -> dict:
    row = {
        "id": row_id,
        "run_id": run_id,
        "regle": rule,
        "resultat": passed,
        "severite": severity,
    }
    return row | {
        "run_at": run_at and at(run_at),
        "detail": 'line one\r\n"line" two\rthree, ',
    }


EMPLOYEES = [
    _make_commuter(
        "1",
        "marche_running",
        10.0,
        salary="30000.20",
        eligible=True,
        sport_declare="Nan",
    ),
    _make_commuter(
        "2",
        "marche_running",
        10.005,
        salary="-30000.20",
        eligible=True,
        nom=" Éluard\t",
        bu=None,
    ),
    _make_commuter(
        "3",
        "velo_trottinette",
        20.5,
        salary=None,
        eligible=True,
        nom=None,
        prenom=None,
        bu=None,
    ),
    _make_commuter(
        "4",
        "velo_trottinette",
        20.55,
        salary="0.50",
        eligible=None,
        bu="Achats ",
        sport_declare="Judo",
    ),
    _make_commuter(
        "5.0", "vehicule", 1.005, salary="500000.01", eligible=True, nom="zola", bu=""
    ),
    _make_commuter(
        "9",
        "Vehicule",
        None,
        salary="0.00",
        eligible=True,
        bu="Sûreté, Sites",
        sport_declare="Judo",
    ),
    _make_commuter("10", None, 2.675, salary="30000.20", eligible=True, prenom=None),
    _make_commuter(
        "EXT-1", "transports_commun", None, salary="500000.00", bu="Juridique"
    ),
]

ACTIVITIES = [
    activity(1, "unknown", LATEST_ACTIVITY_TIME, created_at=NOW),
    activity(2, "1", PERIOD_START, created_at=NOW, distance_m=10250.0, duree_s=3659),
    activity(
        3, "1", PERIOD_START - timedelta(microseconds=1), created_at=None, source=None
    ),
    activity(
        4, "1", "2025-12-31 23:59:59", source="generator", distance_m=0.0, duree_s=0
    ),
    activity(
        5,
        "1",
        "2025-12-31 23:59:59.000001",
        source="generator",
        distance_m=-1050.0,
        duree_s=-61,
    ),
    activity(6, "2", "2025-08-01 10:00", distance_m=1004.9, duree_s=3),
    activity(
        7,
        "2",
        "2025-08-01 10:00",
        distance_m=1005.1,
        duree_s=3,
        date_fin=at("2025-08-01 10:30"),
    ),
    activity(
        8,
        "2",
        "2025-08-01 10:45:00.5",
        sport_type="running",
        source="Manual",
        distance_m=None,
        duree_s=None,
    ),
    activity(
        9,
        "3",
        "2025-03-30 01:30",
        date_fin=at("2025-03-30 04:00"),
        created_at=at("2025-03-30 02:30"),
    ),
    activity(
        10,
        "3",
        "2025-03-30 02:15",
        date_fin=at("2025-03-30 05:00"),
        created_at=at("2025-12-01 00:00"),
    ),
    activity(11, "3", "2025-03-30 05:00", date_fin=None, created_at=None),
    activity(
        12,
        "3",
        "2025-01-01 00:00",
        date_fin=at("2024-12-31 23:00"),
        created_at=NOW - timedelta(minutes=6),
    ),
    activity(13, "5", "2024-10-31 23:59:59.999999", sport_type="Vélo "),
    activity(14, "77.0", "2025-06-15 00:00", commentaire=' {dur} "ouf"\n\\ 🏅 '),
    activity(15, " nan", "2025-11-01 08:00", sport_type="Judo", commentaire="None"),
    activity(
        16,
        "9",
        "2025-06-15 00:00",
        created_at=NOW - timedelta(minutes=6, microseconds=1),
    ),
    activity(17, "10", "2025-06-14 23:59:59.999999", duree_s=2**31 - 1),
]

RAW_RH = [
    make_hr_row(1, "1.0", salaire_brut="1", date_naissance="33060.9"),
    make_hr_row(
        2,
        " 001\xa0",
        salaire_brut="3.00000050E+04",
        date_naissance="6/7/1990",
        nb_jours_cp="27.5",
        bu=None,
    ),
    make_hr_row(
        3,
        "2",
        nom=" VERMONT",
        date_naissance="1990-7-6 23:59:59",
        adresse_domicile=" 3 RUE LOINTAINE\n",
    ),
    make_hr_row(
        4,
        "7.7E+01",
        nom="nan",
        salaire_brut="30000,5",
        mode_deplacement="VÉLO/Trottinette/Autres\t",
    ),
    make_hr_row(
        5,
        "5",
        salaire_brut="9999999999.995",
        adresse_domicile="None",
        date_embauche="04/23/1990",
    ),
    make_hr_row(
        6,
        "NaN",
        nom="Autre",
        date_naissance="31/02/1988",
        date_embauche="NaT",
        mode_deplacement="marche_running",
    ),
    make_hr_row(
        7,
        None,
        nom=None,
        prenom=None,
        salaire_brut=None,
        adresse_domicile=None,
        mode_deplacement=None,
    ),
    make_hr_row(
        8,
        "4",
        salaire_brut="-0.005",
        date_naissance="1000",
        date_embauche="1990-07-06T00:00:00",
    ),
    make_hr_row(
        9,
        "12D",
        adresse_domicile="4 rue Sans Distance",
        date_naissance="1990-07-06 24:00:00",
        nb_jours_cp=".5",
    ),
    make_hr_row(
        10,
        "inf",
        adresse_domicile="5 rue Inconnue",
        salaire_brut="inf",
        nb_jours_cp="2147483648",
    ),
]

RAW_SPORT = [
    {"id": row_id, "id_salarie": staff_number, "pratique_sport": sport}
    for row_id, (staff_number, sport) in enumerate(
        [
            ("1", "Judo"),
            ("1.0", " RUNING"),
            ("01", "nan"),
            ("2", "équitation"),
            ("", "Judo"),
            ("5", "TENNIS DE TABLE"),
        ]
        + [("8", "VTT"), (None, None), ("4", "")]
    )
]

ROUTE_CACHE = [
    make_route(1, "2 rue Haute", "walking", 10.0),
    make_route(2, "2 rue Haute", "bicycling", 20.5),
    make_route(3, "3 rue Lointaine", "walking", 10.01),
    make_route(4, "4 rue Sans Distance", "walking", None),
    make_route(5, "2 rue Haute", "driving", 9.0),
    make_route(6, "2 rue Haute", None, 9.0),
]

SUBMISSIONS = [
    make_request(1, distance_km="10.00005", commentaire=" é\n"),
    make_request(1, distance_km="10.00005", commentaire=" é\n"),
    make_request(
        2,
        "2025-03-30 01:45",
        employee_id=12,
        duree_min=" 45.9 ",
        distance_km=-1,
        commentaire="",
    ),
    make_request(3, duree_min=0),
    make_request(4, duree_min="0"),
    make_request(5, duree_min="-1.5", employee_id="\xa01 "),
    make_request(6, duree_min=35791395),
    make_request(7, distance_km="5,2"),
    make_request(8, sport_type=None),
    {"request_id": 9, "received_at": NOW, "body_json": '{"employee_id": "1", "sport_'},
    {"request_id": -10, "received_at": NOW, "body_json": None},
    make_request(2**63 - 1),
    make_request(11),
    make_request(12, "2025-06-01 10:10"),
    make_request(13, "2025-06-01 10:20:00.000001"),
]

FLOW_RUNS = [
    _make_flow_run(
        1,
        "notify_poll",
        "SUCCESS",
        "2026-01-05 09:00",
        '{"since_minutes": 6, "dry_run": false}',
        duree_ms=5,
    ),
    _make_flow_run(
        2,
        "notify_poll",
        "SUCCESS",
        "2026-01-05 09:00",
        '{"since_minutes": "many"}',
        nb_lignes=2**31 - 1,
    ),
    _make_flow_run(
        3,
        "notify_poll",
        "SUCCESS",
        "2026-01-05 09:00",
        '{"since_minutes": 600, "dry_run": true}',
        nb_lignes=7,
    ),
    _make_flow_run(
        4, "notify_poll", "SUCCESS", "2025-08-01 10:58", '{"since_minutes": -5}'
    ),
    _make_flow_run(5, "notify_poll", "SUCCESS", "2025-03-30 02:35", "[]"),
    _make_flow_run(
        6, "notify_poll", "FAILED", None, erreur="first line\r\nsecond line"
    ),
    _make_flow_run(
        7,
        "etl_gold",
        "SUCCESS",
        None,
        '{"nb_eligible_prime": "3", "cout_total_primes": 12, "params_version": 2}',
    ),
    _make_flow_run(8, "etl_gold", "FAILED", "2025-01-31 23:59", run_id='run "8"'),
    _make_flow_run(
        9,
        "load_activities",
        "SUCCESS",
        "2025-01-01",
        '{"declared_athletes": 5, "nested": {"since_minutes": 1}}',
    ),
    _make_flow_run(
        10,
        "manual_entry",
        "RUNNING",
        "2025-01-01",
        '{"activity_id": 14, "chat_sent": false}',
    ),
    _make_flow_run(
        11, "manual_entry", None, "2025-01-01", '{"chat_sent":false,"activity_id":14}'
    ),
    _make_flow_run(
        12,
        "manual_entry",
        "SUCCESS",
        "2025-01-01",
        '{"activity_id": 999, "chat_sent": false}',
    ),
    _make_flow_run(
        13,
        "manual_entry",
        "SUCCESS",
        "2025-01-01",
        '{"activity_id": "2", "chat_sent": false}',
    ),
    _make_flow_run(
        14,
        "manual_entry",
        "SUCCESS",
        "2025-01-01",
        '{"activity_id": 3, "chat_sent": "false"}',
    ),
    _make_flow_run(
        15,
        "manual_entry",
        "SUCCESS",
        "2025-01-01",
        '{"activity_id": 4, "chat_sent": false} trailing',
    ),
]

QUALITY_RESULTS = [
    _make_quality_result(1, "a", "fk", True, "BLOQUANT", "2025-01-31 23:59"),
    _make_quality_result(2, "b", "fk", None, "BLOQUANT", "2025-03-01"),
    _make_quality_result(3, None, "fk", True, None, "2026-01-05 06:00"),
    _make_quality_result(4, None, "fk", False, "BLOQUANT", "2026-01-05 06:00"),
    _make_quality_result(5, "c", "dates", False, None, "2026-01-05 06:00"),
    _make_quality_result(6, "c", None, True, "WARNING", "2026-01-05 06:00"),
    _make_quality_result(7, "d", "dates", True, "WARNING", None),
]

CONFIG = config(
    taux_prime=" 0.025",
    seuil_marche_km="10",
    seuil_velo_km="20.5",
    min_activites_be="3",
    fenetre_activites_j="200",
    Taux_Prime="0.9",
)

CONFIG_CHANGES = [
    {"change_id": change_id, "params_version": version, "cle": key, "valeur": value}
    for change_id, (version, key, value) in enumerate(
        [
            ("everyone", "min_activites_be", "0"),
            ("everyone", "taux_prime", "1"),
            ("instant", "fenetre_activites_j", " 0 "),
            ("draft", "taux_prime", "0.0625"),
            ("draft", "taux_prime", "0,07"),
            ("draft", "nb_jours_bienetre", "2.0"),
            ("draft", "seuil_marche_km", "10.005"),
            ("long", "fenetre_activites_j", "10000"),
            ("unknown key", "plafond", "1"),
        ]
    )
]

SHEET_FILES = [
    make_sheet_file(
        2,
        "rh",
        "ID salarié,Salaire brut,adresse_domicile,mode_deplacement\n1,40000,2 rue Haute,Marche/running",
    ),
    make_sheet_file(1, "rh", "Salaire brut,id_salarie\r\n1,1.0\r\n2,20\r\n3,\r\n"),
    make_sheet_file(3, "sport", "ID salarié,Pratique d'un sport\n1,Judo\n1,runing\n"),
    make_sheet_file(4, "notes", "Nom\nVermont\n"),
]

EDGE_CASE_TABLES = {
    "sheet_files": SHEET_FILES,
    "raw_rh": RAW_RH,
    "raw_sport": RAW_SPORT,
    "employees": EMPLOYEES,
    "route_cache": ROUTE_CACHE,
    "activities": ACTIVITIES,
    "submissions": SUBMISSIONS,
    "flow_runs": FLOW_RUNS,
    "route_responses": [{"response_id": 1}],
    "chat_responses": [
        {"response_id": 1},
        {"response_id": 2, "activity_id": 1, "attempt": 4, "http_status": 200},
    ],
    "quality_results": QUALITY_RESULTS,
    "config": CONFIG,
    "config_changes": CONFIG_CHANGES,
}
