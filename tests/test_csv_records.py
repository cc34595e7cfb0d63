"""Test that chunked reads of large CSV files match whole-file reads. All test files are synthetic."""

import csv
import random

import pytest

from stridebook.functions.text import BYTE_ORDER_MARK
from stridebook.jobs import ingest
from stridebook.sources import csv_records
from tests.support import NOW, get_physical_plan, collect_sorted_rows, settings


@pytest.fixture
def folder(spark, as_on_a_cluster, tmp_path):
    """Yield an input directory, with Spark configured to split files into 400-byte partitions."""
    (tmp_path / "delivery").mkdir()
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield tmp_path / "delivery"


@pytest.mark.parametrize("lines_per_chunk", [1, 3])
def test_chunked_read_matches_whole_file_read_with_random_quoting(
    spark, folder, monkeypatch, lines_per_chunk
):
    rng = random.Random(lines_per_chunk)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        BYTE_ORDER_MARK,
    ]
    for i in range(20):
        text = BYTE_ORDER_MARK * (i % 2) + "".join(rng.choices(tokens, k=30 * i))
        partition_dir = folder / f"site={i % 2}"
        partition_dir.mkdir(exist_ok=True)
        (partition_dir / f"{i // 2}.csv").write_bytes(text.encode())
    whole_file_df = csv_records.read_records(spark, str(folder))
    assert "Exchange" not in get_physical_plan(whole_file_df)

    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_records, "LINES_PER_CHUNK", lines_per_chunk)
    assert collect_sorted_rows(
        csv_records.read_records(spark, str(folder))
    ) == collect_sorted_rows(whole_file_df)


def test_large_file_load_preserves_row_order_and_exact_text(
    warehouse_of, folder, monkeypatch
):
    names = [f'{i} "a",' + "\r\n\nline" * (i % 7) for i in range(200)]
    with open(folder / "staff.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([("Nom", "BU"), *[(name, "unit") for name in names]])
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_records, "LINES_PER_CHUNK", 5)

    warehouse = warehouse_of()
    ingest.reload_raw(warehouse, str(folder), NOW)
    assert [
        row.nom for row in warehouse.read("raw_rh").orderBy("id").collect()
    ] == names
