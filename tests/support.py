"""Helpers for building small tables and comparing results. All test people, addresses and messages are fictitious."""

import hashlib
import itertools
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partialmethod
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stridebook.sources.schemas import get_table_spec
from stridebook.sources.tables import Table

INPUT_TABLES = (
    "sheet_files",
    "raw_rh",
    "raw_sport",
    "employees",
    "route_cache",
    "route_responses",
    "chat_responses",
    "activities",
    "submissions",
    "flow_runs",
    "quality_results",
    "config",
    "config_changes",
)
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NOW = datetime(2026, 1, 5, 9)
OFFICE = "1 Place du Bureau"

_file_numbers = itertools.count()


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(get_table_spec(name).schema)
    )


def write_input_file(folder: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet file to an input table, as an upstream system would."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"{next(_file_numbers):06d}.parquet"
    )


def make_employee(
    staff_number: str,
    salary: str | None = "30000.00",
    eligible: bool | None = False,
    **columns,
) -> dict:
    row = {
        "id": staff_number,
        "nom": "Vermont",
        "prenom": "Lina",
        "bu": "Achats",
        "eligible_prime": eligible,
    }
    return row | {"salaire_brut": salary and Decimal(salary)} | columns


def activity(
    number: int,
    staff_number: str = "1",
    start: str | datetime = "2025-06-01 10:00",
    **columns,
) -> dict:
    start = at(start) if isinstance(start, str) else start
    end = start + timedelta(hours=1)
    defaults = {
        "sport_type": "Running",
        "distance_m": 10800.0,
        "duree_s": 3600,
        "source": "manual",
        "created_at": end,
    }
    return (
        {
            "id": number,
            "employee_id": staff_number,
            "date_debut": start,
            "date_fin": end,
        }
        | defaults
        | columns
    )


def make_hr_row(number: int, staff_number: str | None, **columns) -> dict:
    defaults = {
        "nom": "Vermont",
        "prenom": "Lina",
        "bu": "Achats",
        "salaire_brut": "30000.0",
    }
    commute = {"adresse_domicile": "2 rue Haute", "mode_deplacement": "Marche/running"}
    return {"id": number, "id_salarie": staff_number} | defaults | commute | columns


def make_route(
    number: int, home_address: str, travel_mode: str | None, distance_km: float | None
) -> dict:
    cache_key = hashlib.sha256(
        f"{home_address.lower()}|{OFFICE.lower()}|{travel_mode}".encode()
    ).hexdigest()
    endpoints = {
        "adresse_origine": home_address,
        "adresse_dest": OFFICE,
        "lat_origine": 43.5,
        "lng_origine": 3.9,
    }
    return {
        "id": number,
        "adresse_hash": cache_key,
        "distance_km": distance_km,
        "mode_transport": travel_mode,
    } | endpoints


def make_request(number: int, received_at: str = "2025-06-01 10:00", **fields) -> dict:
    body = {"employee_id": "1", "sport_type": "Running", "duree_min": 30} | fields
    return {
        "request_id": number,
        "received_at": at(received_at),
        "body_json": json.dumps(body),
    }


def make_sheet_file(number: int, sheet_kind: str, csv_text: str) -> dict:
    metadata = {"file_id": number, "file_name": f"site{number}.csv", "received_at": NOW}
    return metadata | {"sheet_kind": sheet_kind, "csv_text": csv_text}


def config(**values: str) -> list[dict]:
    return [
        {"cle": key, "valeur": value}
        for key, value in ({"adresse_bureau": OFFICE} | values).items()
    ]


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = folder / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def normalise_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, rounding floats so that summation order does not affect comparisons."""
    rounded_rows = [
        tuple(
            float(f"{cell:.12g}") + 0.0 if isinstance(cell, float) else cell
            for cell in row
        )
        for row in rows
    ]
    return sorted(rounded_rows, key=repr)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return normalise_rows((df.select(*columns) if columns else df).collect())


def collect_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Collect rows, or one column's values, into a dict and assert that the key is unique."""
    rows = df.collect()
    by_key = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(by_key) == len(rows), f"{key_col} repeats"
    return by_key


def apply_column_function(
    spark: SparkSession,
    column_fn,
    values: Sequence,
    data_type: pa.DataType = pa.string(),
) -> list:
    """Apply a column function to each value."""
    df = spark.createDataFrame(
        pa.table({"place": range(len(values)), "value": pa.array(values, data_type)})
    )
    results = collect_by_key(
        df.repartition(1).select("place", column_fn(df.value).alias("result")),
        "place",
        "result",
    )
    return [results[i] for i in range(len(values))]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_files(df: DataFrame) -> list[str]:
    """Return the files Spark will scan after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    splits = [
        split
        for scan in scans
        for partition in scan.inputRDD().partitions()
        for split in partition.files()
    ]
    return sorted({split.urlEncodedPath() for split in splits})


@contextmanager
def opened_paths(table_name: str) -> Iterator[list[list[str]]]:
    """Record the files Spark would scan for each DataFrame read from the table within the block."""
    files_per_read = []

    def record_read(
        table: Table, original_read: Callable[..., DataFrame], *args, **kwargs
    ) -> DataFrame:
        df = original_read(table, *args, **kwargs)
        if table.name == table_name:
            files_per_read.append(get_scanned_files(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        for name in ("read_paths", "read_months"):
            patch.setattr(Table, name, partialmethod(record_read, getattr(Table, name)))
        yield files_per_read


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at(table_name: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure into every write to the table, just before or just after the rows are written."""
    original_write = Table._write

    def write_with_failure(table: Table, *args, **kwargs) -> int:
        if table.name != table_name:
            return original_write(table, *args, **kwargs)
        if after_writing:
            original_write(table, *args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_with_failure)
        yield
