"""Test CSV exports by reading them back with Python's csv module."""

import codecs
import csv
from pathlib import Path

from stridebook.jobs.export import export_dashboards
from stridebook.sources.csv_files import write_export
from tests.odd_rows import EDGE_CASE_TABLES, QUALITY_RESULTS
from tests.support import NOW, write_input_file, make_employee


def read_exported_records(folder: Path) -> list[dict]:
    records = []
    part_files = sorted(folder.glob("*.csv"))
    assert part_files
    for part_file in part_files:
        assert part_file.read_bytes().startswith(codecs.BOM_UTF8)
        with open(part_file, encoding="utf-8-sig", newline="") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames[0].isidentifier()
            records += reader
    return records


def test_export_preserves_text_and_row_order_across_part_files(
    spark, as_on_a_cluster, warehouse_of, tmp_path
):
    names = ["a\rb", "#c", "\\"]
    write_input_file(
        tmp_path,
        "employees",
        [make_employee(f"x{i}", nom=name) for i, name in enumerate(names)],
    )
    export_dashboards(
        warehouse_of(**EDGE_CASE_TABLES), str(tmp_path / "out"), NOW.date()
    )

    bonuses = read_exported_records(tmp_path / "out" / "primes_sportives")
    amounts = [float(record["montant_prime_euros"]) for record in bonuses]
    assert amounts == sorted(amounts, reverse=True)
    assert {record["nom"] for record in bonuses} == {
        "Vermont",
        " Éluard\t",
        "zola",
        "",
        *names,
    }
    assert "Sûreté, Sites" in {record["bu"] for record in bonuses}
    outcomes = read_exported_records(tmp_path / "out" / "anomalies_qualite")
    assert [record["detail"] for record in outcomes] == [
        row["detail"] for row in QUALITY_RESULTS
    ]
    parameters = read_exported_records(tmp_path / "out" / "config_params")
    assert list(parameters[0]) == ["parametre", "valeur", "description", "mis_a_jour"]
    assert [record["parametre"] for record in parameters] == sorted(
        row["cle"] for row in EDGE_CASE_TABLES["config"]
    )


def test_smaller_rerun_replaces_old_rows_and_keeps_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_export(spark.range(100, numPartitions=5), str(tmp_path))
    write_export(spark.range(3, numPartitions=2), str(tmp_path))
    assert read_exported_records(tmp_path) == [{"id": "0"}, {"id": "1"}, {"id": "2"}]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_empty_export_has_header_and_is_overwritten_on_rerun(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of()
    folder = tmp_path / "out"
    run = export_dashboards(warehouse, str(folder), NOW.date())
    assert [
        read_exported_records(folder / name) for name in run.details["datasets"]
    ] == [[]] * 7

    write_input_file(tmp_path, "employees", [make_employee("1")])
    export_dashboards(warehouse, str(folder), NOW.date())
    assert [
        record["id_salarie"]
        for record in read_exported_records(folder / "journees_bienetre")
    ] == ["1"]
