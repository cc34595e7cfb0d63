"""Run data quality checks, record their results, and gate the publication of benefits on them."""

import logging
import time
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from stridebook.errors import InputError
from stridebook.functions.times import timestamp_literal
from stridebook.jobs.benefits import publish_benefits
from stridebook.jobs.run_log import SKIPPED, Run, logged_run
from stridebook.operators.checks import BLOCKING, Check, evaluate, get_required_tables
from stridebook.plans import gold, rules
from stridebook.sources.commits import REPLACE
from stridebook.sources.warehouse import Warehouse

# Names of the two rule sets, as recorded in `quality_results`.
INPUT_RULES = "rules_v1"
PUBLICATION_CHECKS = "checks_v2"

logger = logging.getLogger(__name__)


def run_input_rules(
    warehouse: Warehouse, run_time: datetime, suite: str = "all"
) -> Run:
    """Validate employees and activities against the nine input rules. See `run_checks` for the output tables."""
    with logged_run(warehouse, "quality_check", f"suite={suite}") as run:
        checks = rules.filter_by_suite(
            rules.build_input_rules(warehouse.parameters()), suite
        )
        results = _evaluate_checks(warehouse, checks, run_time).values()
        _write_results(warehouse, results, INPUT_RULES, run.run_id, run_time)
        _finalise_run(warehouse, results, run)
    return run


def run_checks(
    warehouse: Warehouse,
    run_time: datetime,
    suite: str = "all",
    checks: Sequence[Check] | None = None,
    run_id: str | None = None,
    published: bool = False,
) -> Run:
    """Validate the tables against the eleven publication checks, or against custom `checks`.

    Results are appended to the `quality_results` history, and `quality_outcomes` is overwritten with this run's
    counts. The run is marked FAILED if and only if a blocking check fails; no exception is raised in that case.

    Benefits are recomputed from the current employees and activities. Set `published` to check the stored table.
    """
    with logged_run(warehouse, "quality_check", f"suite={suite}", run_id) as run:
        checks = (
            rules.build_publication_checks(warehouse.parameters())
            if checks is None
            else checks
        )
        results = _evaluate_checks(
            warehouse, rules.filter_by_suite(checks, suite), run_time, published
        ).values()
        if run_id is None or not _is_recorded(warehouse, run_id, run_time):
            _write_results(warehouse, results, PUBLICATION_CHECKS, run.run_id, run_time)
        _finalise_run(warehouse, results, run)
    return run


def publish_with_quality_gate(
    warehouse: Warehouse,
    run_time: datetime,
    fail_fast: bool = True,
    skip_checks: bool = False,
    also_report: Sequence[str] = (),
) -> Run:
    """Publish the benefits if no blocking input rule fails, and write each rule's status to `gate_report`.

    With `fail_fast`, rules after the first blocking failure are skipped, so the activity log is not scanned when
    employee data is invalid; the existing benefits are kept and the run is marked FAILED. Otherwise, every rule is
    evaluated and the benefits are published regardless. `also_report` lists additional suites to report on.
    """
    with logged_run(warehouse, "quality_check", "gate") as run:
        checks = rules.build_input_rules(warehouse.parameters())
        suites = () if skip_checks else ("all", *also_report)
        results: dict[str, Row] = {}
        report = []
        for suite in suites:
            report += _evaluate_suite(
                warehouse,
                suite,
                rules.filter_by_suite(checks, suite),
                results,
                run_time,
                fail_fast,
            )
        evaluated = {
            row["regle"]: results[row["regle"]]
            for row in report
            if row["statut"] != SKIPPED
        }
        _write_results(warehouse, evaluated.values(), INPUT_RULES, run.run_id, run_time)
        warehouse.table("gate_report").write_records(report, REPLACE)

        blocking_failures = [
            row["regle"]
            for row in report
            if row["suite"] == "all" and row["statut"] == BLOCKING
        ]
        run.rows, run.details = len(evaluated), {
            "blocking_rules": blocking_failures,
            "published": False,
        }
        if blocking_failures and fail_fast:
            run.fail(
                f"benefits not published; blocking rule failed: {blocking_failures[0]}"
            )
            return run
        if blocking_failures:
            logger.warning(
                "publishing benefits although blocking rules failed: %s",
                ", ".join(blocking_failures),
            )
        try:
            publish_benefits(warehouse, run_time.date(), run_id=run.run_id)
            run.details["published"] = True
        except InputError as error:
            run.fail(f"benefits not published; {error}")
    return run


def _finalise_run(warehouse: Warehouse, results: Collection[Row], run: Run) -> None:
    """Overwrite `quality_outcomes`, record the run's counts, and fail the run if a blocking check failed."""
    warehouse.table("quality_outcomes").write_records(
        [result.asDict() for result in results], REPLACE
    )
    failures = [result for result in results if not result.resultat]
    blocking_failures = [
        result.regle for result in failures if result.severite == BLOCKING
    ]
    run.rows = len(results)
    run.details = {
        "nb_ok": len(results) - len(failures),
        "nb_bloquants": len(blocking_failures),
        "nb_warnings": len(failures) - len(blocking_failures),
        "nb_echecs": sum(result.nb_echecs for result in results),
    }
    if blocking_failures:
        run.fail(f"blocking checks failed: {', '.join(blocking_failures)}")


def _evaluate_suite(
    warehouse: Warehouse,
    suite: str,
    checks: Sequence[Check],
    results: dict[str, Row],
    run_time: datetime,
    fail_fast: bool,
) -> list[dict]:
    """Return one suite's gate report rows. Checks are evaluated lazily per table and cached in `results`."""
    rows, gate_open = [], True
    for position, check in enumerate(checks, start=1):
        row = {"suite": suite, "rang": position, "regle": check.name, "statut": SKIPPED}
        if gate_open or not fail_fast:
            if check.name not in results:
                results |= _evaluate_checks(
                    warehouse,
                    [other for other in checks if other.table == check.table],
                    run_time,
                )
            result = results[check.name]
            row |= {
                "statut": "OK" if result.resultat else check.severity,
                "nb_echecs": result.nb_echecs,
            }
            gate_open &= row["statut"] != BLOCKING
        rows.append(row)
    return [row | {"gate_open": gate_open} for row in rows]


def _evaluate_checks(
    warehouse: Warehouse,
    checks: Sequence[Check],
    run_time: datetime,
    published: bool = False,
) -> Mapping[str, Row]:
    """Return results keyed by check name, in check order. Only one row per check is collected to the driver."""
    tables = {
        name: _read_table_for_checks(warehouse, name, run_time, published)
        for name in get_required_tables(checks)
    }
    results = {
        result.regle: result
        for result in rules.with_detail(evaluate(checks, tables)).collect()
    }
    return {check.name: results[check.name] for check in checks}


def _read_table_for_checks(
    warehouse: Warehouse, name: str, run_time: datetime, published: bool
) -> DataFrame:
    if name == "benefits" and not published:
        employees = warehouse.read("employees")
        activities = warehouse.read("activities")
        return gold.build_benefits(
            employees, activities, warehouse.parameters(), run_time.date()
        )
    return warehouse.read(name)


def _write_results(
    warehouse: Warehouse,
    results: Iterable[Row],
    rule_set: str,
    run_id: str,
    run_time: datetime,
) -> None:
    metadata = {"run_id": run_id, "suite_name": rule_set, "run_at": run_time}
    records = [
        result.asDict() | metadata | {"id": row_id}
        for row_id, result in enumerate(results, time.time_ns())
    ]
    warehouse.table("quality_results").write_records(records)


def _is_recorded(warehouse: Warehouse, run_id: str, run_time: datetime) -> bool:
    """Check whether a previous attempt of the same run already wrote its results."""
    history = warehouse.table("quality_results").read_or_empty()
    return not history.filter(
        (col("run_at") == timestamp_literal(run_time)) & (col("run_id") == run_id)
    ).isEmpty()
