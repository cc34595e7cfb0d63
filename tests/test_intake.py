"""Test validation of entry-form requests. All request bodies, including malformed ones, are synthetic."""

import pytest

from stridebook.jobs.intake import ingest_submissions
from stridebook.plans.intake import validate_requests
from tests.support import (
    NOW,
    activity,
    make_arrow_table,
    collect_by_key,
    write_input_file,
    make_request,
    collect_sorted_rows,
    stopped_at,
)


def validate_field_values(spark, field: str, values: list[str], column: str) -> list:
    """Set `field` to each JSON value in an otherwise valid request and return the reject reason or converted `column`."""
    rows = []
    for request_id, value in enumerate(values):
        fields = {
            "employee_id": '"1"',
            "sport_type": '"Judo"',
            "duree_min": "30",
            field: value,
        }
        body = (
            "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"
        )
        rows.append({"request_id": request_id, "received_at": NOW, "body_json": body})
    results = collect_by_key(
        validate_requests(spark.createDataFrame(make_arrow_table("submissions", rows))),
        "request_id",
    )
    return [
        results[request_id].reject_reason or results[request_id][column]
        for request_id in range(len(values))
    ]


@pytest.mark.parametrize(
    "field, column, cases",
    [
        (
            "employee_id",
            "employee_id",
            {"12.50": "12.50", "1E3": "1E3", '"\xa012\\n"': "12", '"nan"': "nan"}
            | dict.fromkeys(["null", '""', '" \\t"', "012", "'1'"], "missing_field"),
        ),
        (
            "duree_min",
            "duree_s",
            {
                "45.9": 2700,
                '" -1.9 "': -60,
                '"0"': 0,
                "0.5": 0,
                '"1e2"': 6000,
                "35791394": 2147483640,
            }
            | dict.fromkeys(["0", "-0.0", "0e5", '""', "null"], "missing_field")
            | dict.fromkeys(
                ["35791395", "1e30", '"NaN"', '"1,5"', '"1h30"', '" "', "true", "[30]"],
                "invalid_number",
            ),
        ),
        (
            "distance_km",
            "distance_m",
            {"1.00005": 1000.1, '" 10.8 "': 10800.0, "0.00001": 0.0, "1e40": 1e43}
            | dict.fromkeys(["0", "-3", '""', "null"])
            | dict.fromkeys(
                ['"inf"', '"5 km"', '"5,2"', '" "', "1e999", "false"], "invalid_number"
            ),
        ),
        (
            "commentaire",
            "commentaire",
            {
                '" \\"duree_min\\": 0 "': ' "duree_min": 0 ',
                '"🏅\\n"': "🏅\n",
                '""': None,
            },
        ),
    ],
)
def test_fields_are_converted_or_rejected(spark, field, column, cases):
    assert (
        dict(zip(cases, validate_field_values(spark, field, list(cases), column)))
        == cases
    )


def test_ingestion_is_idempotent_after_interruption_redelivery_and_rerun(
    warehouse_of, tmp_path
):
    valid_request = make_request(1)
    same_body_request = make_request(2)
    invalid_request = make_request(3, duree_min="quarante")
    warehouse = warehouse_of(
        submissions=[valid_request, valid_request, invalid_request],
        activities=[activity(1)],
    )
    with stopped_at("rejected_submissions"), pytest.raises(RuntimeError):
        ingest_submissions(warehouse)
    write_input_file(
        tmp_path, "submissions", [valid_request, same_body_request, invalid_request]
    )

    assert ingest_submissions(warehouse).details == {"nb_accepted": 1, "nb_rejected": 1}
    assert ingest_submissions(warehouse).details == {"nb_accepted": 0, "nb_rejected": 0}
    assert len(collect_by_key(warehouse.read("activities"), "id")) == 3
    assert collect_sorted_rows(warehouse.read("rejected_submissions")) == [
        (*invalid_request.values(), "invalid_number")
    ]
