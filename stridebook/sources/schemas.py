"""Schema and primary key of every table. Reading with an explicit schema avoids schema inference and drift."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stridebook.errors import ConfigurationError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and primary key.

    Attributes:
        by_month_of: timestamp column used to partition job output by month.
        optional: columns that are populated by jobs and may be missing from source files.
    """

    key: tuple[str, ...]
    columns: dict[str, DataType]
    by_month_of: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


# Column name to source header mappings for the HR and sport sheets.
HR_HEADERS = {
    "id_salarie": "ID salarié",
    "nom": "Nom",
    "prenom": "Prénom",
    "date_naissance": "Date de naissance",
    "bu": "BU",
    "date_embauche": "Date d'embauche",
    "salaire_brut": "Salaire brut",
    "type_contrat": "Type de contrat",
    "nb_jours_cp": "Nombre de jours de CP",
    "adresse_domicile": "Adresse du domicile",
    "mode_deplacement": "Moyen de déplacement",
}
SPORT_HEADERS = {"id_salarie": "ID salarié", "pratique_sport": "Pratique d'un sport"}

_LOAD_METADATA_COLUMNS = {"inserted_at": TIMESTAMP, "source_file": TEXT}
_RAW_HR = TableSpec(
    ("id",), {"id": LONG, **dict.fromkeys(HR_HEADERS, TEXT), **_LOAD_METADATA_COLUMNS}
)
_EMPLOYEE_COLUMNS = {
    "id": TEXT,
    "nom": TEXT,
    "prenom": TEXT,
    "date_naissance": DATE,
    "bu": TEXT,
    "date_embauche": DATE,
    "salaire_brut": MONEY,
    "type_contrat": TEXT,
    "nb_jours_cp": INT,
    "adresse_domicile": TEXT,
    "mode_deplacement": TEXT,
    "sport_declare": TEXT,
    "coords_lat": DOUBLE,
    "coords_lng": DOUBLE,
    "distance_bureau_km": DOUBLE,
    "eligible_prime": BOOLEAN,
}
_ACTIVITY_COLUMNS = {
    "id": LONG,
    "employee_id": TEXT,
    "date_debut": TIMESTAMP,
    "date_fin": TIMESTAMP,
    "sport_type": TEXT,
    "distance_m": DOUBLE,
    "duree_s": INT,
    "commentaire": TEXT,
    "source": TEXT,
    "created_at": TIMESTAMP,
}
_MESSAGES = TableSpec(
    ("activity_id", "occasion"),
    {
        "activity_id": LONG,
        "occasion": TEXT,
        "employee_id": TEXT,
        "sport_type": TEXT,
        "created_at": TIMESTAMP,
        "known": BOOLEAN,
        "prenom": TEXT,
        "nom": TEXT,
        "bu": TEXT,
        "distance_text": TEXT,
        "duration_text": TEXT,
        "greeting": TEXT,
        "message": TEXT,
        "nb_blocks": INT,
        "payload": TEXT,
    },
)

TABLE_SPECS = {
    # Landing and raw layers
    "sheet_files": TableSpec(
        ("file_id",),
        {
            "file_id": LONG,
            "file_name": TEXT,
            "sheet_kind": TEXT,
            "csv_text": TEXT,
            "received_at": TIMESTAMP,
        },
    ),
    "header_problems": TableSpec(
        ("file_id", "logical_column"),
        {
            "file_id": LONG,
            "file_name": TEXT,
            "logical_column": TEXT,
            "names_expected": ArrayType(TEXT),
            "headers_found": ArrayType(TEXT),
        },
    ),
    "raw_rh": _RAW_HR,
    "raw_sport": TableSpec(
        ("id",),
        {"id": LONG, **dict.fromkeys(SPORT_HEADERS, TEXT), **_LOAD_METADATA_COLUMNS},
    ),
    "unrouted_records": TableSpec(
        ("file_id", "row_no"),
        {"file_id": LONG, "row_no": INT, "sheet_kind": TEXT, "source_file": TEXT}
        | dict.fromkeys(HR_HEADERS | SPORT_HEADERS, TEXT),
    ),
    "submissions": TableSpec(
        ("request_id",),
        {"request_id": LONG, "received_at": TIMESTAMP, "body_json": TEXT},
    ),
    "rejected_submissions": TableSpec(
        ("request_id",),
        {
            "request_id": LONG,
            "received_at": TIMESTAMP,
            "body_json": TEXT,
            "reject_reason": TEXT,
        },
    ),
    "request_outcomes": TableSpec(
        ("request_id",),
        {
            "request_id": LONG,
            "jour": DATE,
            "outcome": TEXT,
            "employee_id": TEXT,
            "duree_s": INT,
        },
    ),
    "submission_counts": TableSpec(
        ("jour", "outcome"),
        {
            "jour": DATE,
            "outcome": TEXT,
            "nb_requests": LONG,
            "nb_athletes": LONG,
            "total_duree_s": LONG,
        },
    ),
    # Activities
    "activities": TableSpec(("id",), _ACTIVITY_COLUMNS, by_month_of="created_at"),
    "bronze_activities": TableSpec(
        ("id",), _ACTIVITY_COLUMNS, by_month_of="created_at"
    ),
    "bronze_checks": TableSpec(
        ("table_name",),
        {
            "table_name": TEXT,
            "nb_lignes": LONG,
            "premiere_activite": TIMESTAMP,
            "derniere_activite": TIMESTAMP,
            "nb_athletes": LONG,
            "nb_sports": LONG,
        },
    ),
    "rejected_activities": TableSpec(
        ("id", "regle"), {**_ACTIVITY_COLUMNS, "regle": TEXT}
    ),
    # Employees
    "rejected_rh": _RAW_HR,
    "silver_employees": TableSpec(("id",), _EMPLOYEE_COLUMNS),
    "employees": TableSpec(("id",), {**_EMPLOYEE_COLUMNS, "updated_at": TIMESTAMP}),
    "applied_declarations": TableSpec(
        ("employee_id",), {"employee_id": TEXT, "declaration_id": LONG}
    ),
    "route_cache": TableSpec(
        ("adresse_hash",),
        {
            "id": LONG,
            "adresse_hash": TEXT,
            "adresse_origine": TEXT,
            "adresse_dest": TEXT,
            "distance_km": DOUBLE,
            "lat_origine": DOUBLE,
            "lng_origine": DOUBLE,
            "mode_transport": TEXT,
            "cached_at": TIMESTAMP,
            "provenance": TEXT,
        },
        optional=("provenance",),
    ),
    "route_responses": TableSpec(
        ("response_id",),
        {
            "response_id": LONG,
            "origin": TEXT,
            "destination": TEXT,
            "mode": TEXT,
            "answered_at": TIMESTAMP,
            "elements": ArrayType(StructType().add("status", TEXT).add("meters", LONG)),
            "places": ArrayType(StructType().add("lat", DOUBLE).add("lng", DOUBLE)),
            "error": TEXT,
        },
    ),
    # Benefits
    "benefits": TableSpec(
        ("employee_id",),
        {
            "employee_id": TEXT,
            "montant_prime": MONEY,
            "eligible_prime": BOOLEAN,
            "eligible_jours_be": BOOLEAN,
            "nb_activites_12m": LONG,
            "nb_jours_bienetre": INT,
            "date_calcul": DATE,
            "params_version": TEXT,
        },
    ),
    "counted_activities": TableSpec(
        ("id",),
        {"id": LONG, "employee_id": TEXT, "date_debut": TIMESTAMP},
        by_month_of="date_debut",
    ),
    "wellbeing_progress": TableSpec(
        ("employee_id", "annee"),
        {
            "employee_id": TEXT,
            "annee": INT,
            "nb_activites": LONG,
            "nb_missing": INT,
            "reached_at": TIMESTAMP,
            "reached_by": LONG,
            "earliest": ArrayType(
                StructType().add("date_debut", TIMESTAMP).add("id", LONG)
            ),
        },
    ),
    # Parameters
    "config": TableSpec(
        ("cle",),
        {"cle": TEXT, "valeur": TEXT, "description": TEXT, "updated_at": TIMESTAMP},
    ),
    "config_changes": TableSpec(
        ("change_id",),
        {
            "change_id": LONG,
            "params_version": TEXT,
            "cle": TEXT,
            "valeur": TEXT,
            "requested_at": TIMESTAMP,
        },
    ),
    # Data quality
    "quality_results": TableSpec(
        ("id",),
        {
            "id": LONG,
            "run_id": TEXT,
            "suite_name": TEXT,
            "regle": TEXT,
            "table_cible": TEXT,
            "colonne": TEXT,
            "resultat": BOOLEAN,
            "severite": TEXT,
            "detail": TEXT,
            "run_at": TIMESTAMP,
        },
    ),
    "quality_outcomes": TableSpec(
        ("regle",),
        {
            "regle": TEXT,
            "table_cible": TEXT,
            "colonne": TEXT,
            "severite": TEXT,
            "nb_total": LONG,
            "nb_echecs": LONG,
            "resultat": BOOLEAN,
            "detail": TEXT,
        },
    ),
    "gate_report": TableSpec(
        ("suite", "rang"),
        {
            "suite": TEXT,
            "rang": INT,
            "regle": TEXT,
            "statut": TEXT,
            "nb_echecs": LONG,
            "gate_open": BOOLEAN,
        },
    ),
    "daily_quality": TableSpec(
        ("jour",),
        {
            "jour": DATE,
            "nb_lignes": LONG,
            "nb_bad_distance": LONG,
            "nb_orphans": LONG,
            "nb_outside_2025": LONG,
            "statut": TEXT,
        },
    ),
    # Messages
    "outbox": _MESSAGES,
    "last_poll": _MESSAGES,
    "alerts": TableSpec(
        ("id",),
        {
            "id": LONG,
            "flow_name": TEXT,
            "run_id": TEXT,
            "debut": TIMESTAMP,
            "criticality": TEXT,
            "cause": TEXT,
            "payload": TEXT,
        },
    ),
    "chat_responses": TableSpec(
        ("response_id",),
        {
            "response_id": LONG,
            "activity_id": LONG,
            "attempt": INT,
            "http_status": INT,
            "body": TEXT,
            "answered_at": TIMESTAMP,
        },
    ),
    "deliveries": TableSpec(
        ("message_key", "attempted_at"),
        {
            "message_key": TEXT,
            "attempted_at": TIMESTAMP,
            "accepted": BOOLEAN,
            "attempts": INT,
            "error": TEXT,
        },
    ),
    # Operations
    "flow_runs": TableSpec(
        ("id",),
        {
            "id": LONG,
            "run_id": TEXT,
            "flow_name": TEXT,
            "etape": TEXT,
            "statut": TEXT,
            "debut": TIMESTAMP,
            "fin": TIMESTAMP,
            "duree_ms": INT,
            "nb_lignes": LONG,
            "erreur": TEXT,
            "metadata": TEXT,
        },
    ),
    "chain_report": TableSpec(
        ("step_no",),
        {
            "step_no": INT,
            "etape": TEXT,
            "statut": TEXT,
            "nb_lignes": LONG,
            "cout_primes": DecimalType(22, 2),
            "nb_echecs": LONG,
        },
    ),
}


def get_table_spec(table_name: str) -> TableSpec:
    """Return the spec of a registered table."""
    if table_name not in TABLE_SPECS:
        raise ConfigurationError(
            f"unknown table '{table_name}'; known tables: {', '.join(TABLE_SPECS)}"
        )
    return TABLE_SPECS[table_name]
