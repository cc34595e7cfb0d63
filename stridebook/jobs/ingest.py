"""Ingest source data into the raw and bronze layers without transforming it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql.functions import col

from stridebook.errors import ConfigurationError
from stridebook.jobs.run_log import Run, logged_run
from stridebook.plans import sheets
from stridebook.plans.activity_reports import activity_volume
from stridebook.session import run_concurrently
from stridebook.sources import csv_files
from stridebook.sources.commits import APPEND, REPLACE
from stridebook.sources.schemas import HR_HEADERS, SPORT_HEADERS
from stridebook.sources.warehouse import Warehouse

RAW_TABLES = {"rh": "raw_rh", "sport": "raw_sport"}
RAW_HEADERS = {"rh": HR_HEADERS, "sport": SPORT_HEADERS}
LINE_NUMBER_HEADER = "Ligne"

# Source table -> (bronze table name, function that builds the one-row summary used to verify it).
BRONZE_TABLES = {"activities": ("bronze_activities", activity_volume)}
BRONZE_MODES = {"overwrite": REPLACE, "append": APPEND}


def collect_sheets(warehouse: Warehouse, folder: str) -> Run:
    """Overwrite `sheet_files` with the CSV files in `<folder>/rh` and `<folder>/sport`."""
    with logged_run(warehouse, "ingest_sheets", "collect files") as run:
        run.rows = warehouse.table("sheet_files").replace(
            csv_files.read_sheet_files(warehouse.spark, folder)
        )
        run.details["folder"] = folder
    return run


def check_headers(warehouse: Warehouse) -> Run:
    """Write each sheet's missing required columns to `header_problems`, with the expected and actual headers."""
    with logged_run(warehouse, "ingest_sheets", "check headers") as run:
        resolved = sheets.resolve_headers(warehouse.read("sheet_files"))
        run.rows = warehouse.table("header_problems").replace(
            resolved.filter(col("column_no").isNull())
        )
    return run


def load_sheets(
    warehouse: Warehouse, kind: str | None = None, run_id: str | None = None
) -> Run:
    """Overwrite the raw tables with the source sheets' records. If `kind` is given, load only that table.

    Ids and timestamps come from the files rather than the clock, so reruns are deterministic. Every row keeps its
    `file_id` and `row_no` for lineage. Sheets of an unknown kind go to `unrouted_records`.
    """
    with logged_run(warehouse, "ingest_sheets", "reload raw", run_id) as run:
        kinds = [_validate_kind(kind)] if kind else [*RAW_TABLES, "other"]
        files = sheets.with_load_order(warehouse.read("sheet_files"))

        def load_kind(kind: str) -> int:
            sheet_kind = col("sheet_kind")
            matching_files = files.filter(
                sheet_kind == kind
                if kind in RAW_TABLES
                else ~sheet_kind.isin(*RAW_TABLES)
            )
            # `isEmpty` reads only the kind column, which avoids scanning every sheet's content when nothing matches.
            records = sheets.build_raw_rows(
                matching_files.limit(0) if matching_files.isEmpty() else matching_files
            )
            return warehouse.table(RAW_TABLES.get(kind, "unrouted_records")).copy_from(
                records, REPLACE
            )

        counts = run_concurrently(warehouse.spark, load_kind, kinds)
        run.rows = sum(counts)
        run.details = {f"nb_{kind}": count for kind, count in zip(kinds, counts)}
    return run


def reload_raw(
    warehouse: Warehouse, folder: str, load_time: datetime, kind: str = "rh"
) -> Run:
    """Overwrite a raw table from a folder of CSV files that share a schema, reading all columns as strings.

    The 'Ligne' column provides the row id. If it is missing, rows are numbered in read order.
    """
    with logged_run(warehouse, "ingest_sheets", "reload raw from folder") as run:
        headers = {"id": LINE_NUMBER_HEADER, **RAW_HEADERS[_validate_kind(kind)]}
        df = sheets.with_load_metadata(
            csv_files.read_text_columns(warehouse.spark, folder, headers), load_time
        )
        run.rows = warehouse.table(RAW_TABLES[kind]).replace(df)
        run.details = {f"nb_{kind}": run.rows, "folder": folder}
    return run


def snapshot_bronze(
    warehouse: Warehouse,
    table_names: Sequence[str] = (),
    mode: str = "overwrite",
    run_id: str | None = None,
) -> Run:
    """Copy the given tables (default: all of `BRONZE_TABLES`) to the bronze layer and read each back to verify it.

    Verification metrics are written to `bronze_checks`. Empty sources are skipped so that a failed upstream load
    cannot wipe the previous snapshot.
    """
    with logged_run(warehouse, "bronze_writer", "snapshot", run_id) as run:
        if unknown := set(table_names) - set(BRONZE_TABLES):
            raise ConfigurationError(
                f"no bronze copy of {sorted(unknown)}; choose from {list(BRONZE_TABLES)}"
            )
        if mode not in BRONZE_MODES:
            raise ConfigurationError(
                f"unknown mode '{mode}'; choose from {list(BRONZE_MODES)}"
            )
        run.rows, run.details = 0, {"mode": mode}
        summaries = []
        for name in table_names or BRONZE_TABLES:
            source = warehouse.table(name).read_as_stored()
            if source.isEmpty():
                run.details[name] = "skipped: the source is empty"
                continue
            bronze_name, summarise = BRONZE_TABLES[name]
            run.rows += warehouse.table(bronze_name).copy_from(
                source, BRONZE_MODES[mode]
            )
            run.details[name] = summarise(warehouse.read(bronze_name)).first().asDict()
            summaries.append({"table_name": name} | run.details[name])
        if summaries:
            warehouse.table("bronze_checks").write_records(summaries, REPLACE)
    return run


def _validate_kind(kind: str) -> str:
    if kind not in RAW_TABLES:
        raise ConfigurationError(
            f"unknown kind of sheet '{kind}'; choose from {list(RAW_TABLES)}"
        )
    return kind
