"""In-process CLI tests against a working copy of the smallest sample dataset."""

import json

import pytest

from stridebook import Warehouse
from stridebook.cli import COMMANDS, main
from stridebook.sources.csv_files import read_export
from tests.support import (
    NOW,
    activity,
    collect_by_key,
    config,
    write_input_file,
    make_employee,
    make_sheet_file,
)


@pytest.fixture
def run(spark, sample_data, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its exit code and captured output."""

    def run_command(*args: str) -> tuple[int, str]:
        path_args = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--inputs",
            str(sample_data / "sf0.001"),
        ]
        exit_code = main([*args, *path_args, "--at", "2026-01-05T09:00"], spark)
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


def test_every_command_returns_expected_exit_code(run, tmp_path):
    (tmp_path / "drop" / "rh").mkdir(parents=True)
    (tmp_path / "drop" / "rh" / "site.csv").write_text(
        "id_salarie\n" + "".join(f"{n}\n" for n in range(12))
    )
    command_args = {
        "collect-sheets": [str(tmp_path / "drop")],
        "reload-raw": [str(tmp_path / "drop" / "rh")],
        "silver-gold": ["--fill-routes", "--replay"],
        "close": ["--closing", "2025-12-01"],
        "export": [str(tmp_path / "exports")],
        "deliver": ["--dry-run"],
        "set": ["taux_prime=0.07"],
        "apply-changes": ["--dry-run"],
        "stream": ["alerts"],
        "show": ["top_bonuses"],
        "compact": ["flow_runs"],
    }
    # The sample employee data violates blocking data quality rules.
    expected_failures = {"rules", "checks", "gate"}
    exit_codes = {name: run(name, *command_args.get(name, []))[0] for name in COMMANDS}
    assert exit_codes == {name: int(name in expected_failures) for name in COMMANDS}


def test_dry_run_prints_run_record_without_writing(run, tmp_path):
    exit_code, output = run("gold", "--dry-run", "--params-version", "trial")
    record = json.loads(output)
    assert (
        exit_code,
        record["rows"],
        record["details"]["params_version"],
        record["dry_run"],
    ) == (0, 100, "trial", True)
    assert not (tmp_path / "warehouse").exists()


def test_query_validates_typed_options_and_exports_csv(spark, run, tmp_path):
    assert (
        run(
            "show",
            "budget_rate_search",
            "--with",
            "budget_per_head=0",
            "--csv",
            str(tmp_path / "out"),
        )[0]
        == 0
    )
    schema = "bu string, payees int, budget double, rate double, cost double"
    exported_df = read_export(spark, str(tmp_path / "out"), schema)
    assert {row.budget for row in exported_df.collect()} == {0}
    for invalid_option in ("budget_per_head=much", "seed=1"):
        exit_code, output = run("show", "budget_rate_search", "--with", invalid_option)
        assert (
            exit_code == 2
            and "the options of this query are ['budget_per_head']" in output
        )


def test_loads_quality_checks_from_file(spark, run, tmp_path):
    checks = [
        {
            "kind": "bounds",
            "name": "leave_days",
            "table": "employees",
            "column": "nb_jours_cp",
            "maximum": 1,
        }
    ]
    (tmp_path / "checks.json").write_text(json.dumps(checks))
    assert run("checks", "--checks", str(tmp_path / "checks.json"))[0] == 0
    outcome = (
        Warehouse(spark, str(tmp_path / "warehouse")).read("quality_outcomes").first()
    )
    assert (outcome.regle, outcome.severite, outcome.resultat) == (
        "leave_days",
        "WARNING",
        False,
    )


def test_initial_run_requires_only_sheets_activities_and_office_config(spark, tmp_path):
    employee_rows = "".join(
        f"{i},30000,{i} rue Haute,Marche/running\n" for i in range(20)
    )
    header = "id_salarie,salaire_brut,adresse_domicile,mode_deplacement\n"
    write_input_file(
        tmp_path, "sheet_files", [make_sheet_file(1, "rh", header + employee_rows)]
    )
    write_input_file(tmp_path, "activities", [activity(1, created_at=NOW)])
    write_input_file(tmp_path, "config", config())

    paris_timestamp = "2026-01-05T10:00+01:00"
    assert (
        main(
            [
                "run-all",
                "--fill-routes",
                "--at",
                paris_timestamp,
                "--warehouse",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert set(
        collect_by_key(warehouse.read("chain_report"), "etape", "statut").values()
    ) == {"SUCCESS"}
    assert set(
        collect_by_key(
            warehouse.read("benefits"), "employee_id", "montant_prime"
        ).values()
    ) == {0, 1500}
    assert warehouse.read("outbox").count() == 1


def test_missing_file_fails_without_stack_trace(run):
    assert run("checks", "--checks", "absent") == (
        2,
        "stridebook: cannot read 'absent': No such file or directory\n",
    )


def test_job_fails_when_input_has_too_few_rows(spark, warehouse_of, capsys):
    warehouse = warehouse_of(
        employees=[make_employee("1")], activities=[activity(i) for i in range(100)]
    )
    assert main(["gold", "--warehouse", warehouse.folder], spark) == 2
    assert "table 'employees' holds fewer than 100 rows" in capsys.readouterr().err
    assert not warehouse.table("benefits").exists()
