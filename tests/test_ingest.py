"""Test sheet and directory ingestion against Python's csv module. All malformed files are synthetic."""

import csv
import io
import json
import random
import unicodedata

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stridebook.errors import ConfigurationError, InputError
from stridebook.functions.text import BYTE_ORDER_MARK
from stridebook.jobs import ingest
from stridebook.plans import sheets
from stridebook.queries import loading
from tests.support import (
    NOW,
    activity,
    collect_by_key,
    normalise_rows,
    collect_sorted_rows,
    make_sheet_file,
)

EDGE_CASE_FILES = [
    "",
    BYTE_ORDER_MARK,
    "\n\r\n",
    "Nom",
    BYTE_ORDER_MARK
    + '\r\n"Nom",\xa0BU ,Nom\r\n"a,""b""\r\nc", nan ,second\r\n\r\n""\r\n,\r\n \r\nshort\r\n1,2,3,surplus',
    'nom,Nom,NOM,Prénom\nin"side,x,y,"closed"early\n"never closed,\nstill inside',
    "Matricule,ID-SALARIE,id salarié,Last Name,\N{LATIN SMALL LIGATURE FI}rst_name,Sport\n1,2,3,4,5,6\n",
    "Nom\n" + '"' + 'long ""cell"",\n' * 5000 + '"\n',
]


def generate_random_csv(rng: random.Random) -> str:
    names = [*sheets.SHEET_HEADERS, *sheets.SHEET_HEADERS.values(), "x,y", ""]
    headers = rng.choices(names, k=rng.randrange(1, 6))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(headers)
    for _ in range(rng.randrange(5)):
        cells = [
            rng.choices('a é,"\n\r\\$🏓', k=rng.randrange(4))
            for _ in range(rng.randrange(7))
        ]
        writer.writerow(map("".join, cells))
    return buffer.getvalue()


@pytest.fixture(params=["sample", "awkward"])
def delivery(request, sample_data, warehouse_of) -> tuple[str, list[dict]]:
    if request.param == "sample":
        folder = sample_data / "sf0.1"
        return str(folder), pq.read_table(folder / "sheet_files.parquet").to_pylist()
    rng = random.Random(4)
    csv_texts = EDGE_CASE_FILES * 3 + [generate_random_csv(rng) for _ in range(300)]
    files = [
        make_sheet_file(file_id, ("rh", "sport", "other")[file_id % 3], text)
        for file_id, text in enumerate(csv_texts)
    ]
    return warehouse_of(sheet_files=files).folder, files


def parse(file: dict) -> tuple[list[str], list[list[str]]]:
    reader = csv.reader(
        io.StringIO(file["csv_text"].removeprefix(BYTE_ORDER_MARK), newline="")
    )
    header, *records = [record for record in reader if record] or [[]]
    return [name.strip() for name in header], records


def test_ingested_records_match_python_csv_reader(spark, delivery):
    folder, files = delivery
    expected = []
    for file in files:
        header, records = parse(file)
        for row_number, record in enumerate(records, start=1):
            padded = list(zip(header, record + [""] * len(header)))
            column_matches = [
                [cell for name, cell in padded if name in aliases]
                for aliases in sheets.SHEET_HEADERS.items()
            ]
            cells = [
                matches[0] or None if matches else None for matches in column_matches
            ]
            expected.append(
                (
                    file["file_id"],
                    row_number,
                    file["sheet_kind"],
                    file["file_name"],
                    *cells,
                )
            )
    assert collect_sorted_rows(loading.ingest_sheets(spark, folder)) == normalise_rows(
        expected
    )


def test_header_resolution_matches_brute_force_reference(spark, delivery):
    def normalise_header(name: str) -> list[str]:
        return [
            char
            for char in unicodedata.normalize("NFKD", name).lower()
            if unicodedata.category(char)[0] in "LN"
        ]

    folder, files = delivery
    expected = []
    for file in files:
        reversed_headers = [
            (name, position) for position, name in enumerate(parse(file)[0], start=1)
        ][::-1]
        resolved = {}
        for column in sheets.REQUIRED_COLUMNS.get(file["sheet_kind"], ()):
            aliases = sheets.CANDIDATE_NAMES[column]
            matches = [
                header
                for name in aliases
                for header in reversed_headers
                if normalise_header(header[0]) == normalise_header(name)
            ]
            resolved[column] = matches[0] if matches else (None, None)
        all_resolved = (None, None) not in resolved.values()
        expected += [
            (file["file_id"], column, *match, all_resolved)
            for column, match in resolved.items()
        ]
    assert collect_sorted_rows(
        loading.resolve_headers(spark, folder)
    ) == normalise_rows(expected)


def test_unresolved_columns_report_expected_and_actual_headers(warehouse_of):
    warehouse = warehouse_of(
        sheet_files=[make_sheet_file(1, "sport", "Matricule, Loisir\n1,Judo")]
    )
    ingest.check_headers(warehouse)
    assert collect_sorted_rows(warehouse.read("header_problems")) == [
        (
            1,
            "site1.csv",
            "sport_type",
            ["Pratique d'un sport", "sport_type", "sport"],
            ["Matricule", "Loisir"],
        )
    ]


@pytest.mark.parametrize("first, second", [(-3, 10), (-(2**63), 2**63 - 1)])
def test_load_sheets_assigns_ids_in_file_and_row_order_and_is_idempotent(
    warehouse_of, first, second
):
    warehouse = warehouse_of(
        sheet_files=[
            make_sheet_file(second, "rh", "Nom\nc\n"),
            make_sheet_file(first, "rh", "Nom\na\nb\n"),
        ]
    )
    run = ingest.load_sheets(warehouse)
    initial_rows = collect_sorted_rows(warehouse.read("raw_rh"))
    ingest.load_sheets(warehouse)

    assert [row.nom for row in warehouse.read("raw_rh").orderBy("id").collect()] == [
        "a",
        "b",
        "c",
    ]
    assert collect_sorted_rows(warehouse.read("raw_rh")) == initial_rows
    run_log = collect_by_key(warehouse.read("flow_runs"), "run_id")[run.run_id]
    assert (run_log.statut, run_log.nb_lignes, run_log.erreur) == ("SUCCESS", 3, None)
    assert json.loads(run_log.metadata)["nb_rh"] == 3
    assert run_log.debut < run_log.fin and run_log.duree_ms > 0


def test_load_sheets_filters_by_kind(warehouse_of):
    files = [
        make_sheet_file(1, "rh", "Nom\nnew"),
        make_sheet_file(2, "sport", "pratique_sport\nJudo"),
    ]
    warehouse = warehouse_of(sheet_files=files, raw_rh=[{"id": 1, "nom": "old"}])
    ingest.load_sheets(warehouse, kind="sport")
    assert collect_sorted_rows(warehouse.read("raw_rh"), "nom") == [("old",)]
    assert collect_sorted_rows(warehouse.read("raw_sport"), "pratique_sport") == [
        ("Judo",)
    ]


def test_collect_sheets_handles_mixed_column_layouts(warehouse_of, tmp_path):
    warehouse = warehouse_of()
    input_files = {
        "rh/a.csv": "Nom,BU\r\nÉlie,x\r\n",
        "rh/b.csv": "BU,Nom\ny,Zoé",
        "sport/a.csv": "sport\n",
    }
    for name, text in input_files.items():
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_bytes(text.encode("utf-8-sig"))
    assert ingest.collect_sheets(warehouse, str(tmp_path / "drop")).rows == 3
    ingest.load_sheets(warehouse)
    loaded_rows = collect_sorted_rows(
        warehouse.read("raw_rh"), "bu", "nom", "source_file"
    )
    assert loaded_rows == [("x", "Élie", "a.csv"), ("y", "Zoé", "b.csv")]


def test_collect_sheets_raises_on_excel_workbook(warehouse_of, tmp_path):
    (tmp_path / "drop" / "rh").mkdir(parents=True)
    (tmp_path / "drop" / "rh" / "staff.xlsx").write_text("made up")
    with pytest.raises(InputError, match="staff.xlsx' is a workbook"):
        ingest.collect_sheets(warehouse_of(), str(tmp_path / "drop"))


def test_reload_handles_mixed_line_endings_within_and_across_files(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of()
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "mixed.csv").write_bytes(
        b'Ligne,Nom\r\n1,A\n2,"B\r"\r\n3,C\r\n\n4,"D\r\nE"'
    )
    (folder / "unix.csv").write_bytes(b"Ligne,Nom\n5,F\n6\n")
    (folder / "empty.csv").write_bytes(b"")
    ingest.reload_raw(warehouse, str(folder), NOW)
    assert collect_by_key(warehouse.read("raw_rh"), "id", "nom") == {
        1: "A",
        2: "B\r",
        3: "C",
        4: "D\r\nE",
        5: "F",
        6: None,
    }


@pytest.mark.parametrize(
    "text, problem",
    [('Nom,BU\na,"b\nc,d\n', "never closed"), ("Nom\na,b\n", "more cells")],
)
def test_reload_fails_on_malformed_record(warehouse_of, tmp_path, text, problem):
    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery" / "a.csv").write_text(text)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match=f"record 1 of 'a.csv'.*{problem}"
    ):
        ingest.reload_raw(warehouse_of(), str(tmp_path / "delivery"), NOW)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reload_preserves_exact_cell_text(warehouse_of, tmp_path, line_end):
    cells = [
        " 007 ",
        "nan",
        "null",
        '"',
        '""',
        "a,b",
        "é\r\nb\nc\rd",
        "\\",
        '\\"',
        "#note",
        "\t",
        " ",
        "\n",
        "",
    ]
    warehouse = warehouse_of()
    folder = tmp_path / "delivery"
    folder.mkdir()
    for part in range(2):
        with open(
            folder / f"part{part}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            records = [
                (cell, row_id, cell)
                for row_id, cell in enumerate(cells)
                if row_id % 2 == part
            ]
            csv.writer(file, lineterminator=line_end).writerows(
                [(" Nom ", " Ligne ", "BU\xa0"), *records]
            )
    for _ in range(2):
        ingest.reload_raw(warehouse, str(folder), NOW)

    assert collect_sorted_rows(
        warehouse.read("raw_rh"),
        "id",
        "nom",
        "bu",
        "prenom",
        "source_file",
        "inserted_at",
    ) == normalise_rows(
        (row_id, cell or None, cell or None, None, f"part{row_id % 2}.csv", NOW)
        for row_id, cell in enumerate(cells)
    )


def test_reload_fails_on_invalid_input_and_keeps_existing_rows(warehouse_of, tmp_path):
    warehouse = warehouse_of(raw_rh=[{"id": 1, "nom": "old"}])
    folder = tmp_path / "delivery"
    with pytest.raises(InputError, match="does not exist"):
        ingest.reload_raw(warehouse, str(folder), NOW)
    folder.mkdir()
    (folder / "a.csv").write_text("Nom,BU\na,b\n")
    (folder / "b.csv").write_text("BU,Nom\nb,a\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.reload_raw(warehouse, str(folder), NOW)

    assert collect_sorted_rows(warehouse.read("raw_rh"), "nom") == [("old",)]
    assert (
        collect_sorted_rows(warehouse.read("flow_runs"), "statut") == [("FAILED",)] * 2
    )


def test_bronze_snapshot_overwrites_appends_and_skips_empty_source(warehouse_of):
    warehouse = warehouse_of(
        activities=[
            activity(1),
            activity(2, "2", "2025-06-01 10:00:00.000001", created_at=None),
        ]
    )
    source_rows = collect_sorted_rows(warehouse.read("activities"))
    for _ in range(2):
        run = ingest.snapshot_bronze(warehouse)
    assert collect_sorted_rows(warehouse.read("bronze_activities")) == source_rows
    assert run.details["activities"]["nb_athletes"] == 2

    ingest.snapshot_bronze(warehouse, ["activities"], mode="append")
    warehouse.table("activities").replace(warehouse.read("activities").limit(0))
    assert ingest.snapshot_bronze(warehouse).rows == 0
    assert collect_sorted_rows(warehouse.read("bronze_activities")) == normalise_rows(
        source_rows * 2
    )
    with pytest.raises(ConfigurationError, match="payroll"):
        ingest.snapshot_bronze(warehouse, ["payroll"])
