"""Test the generic operators against brute-force references on skewed data."""

import os
import random
import threading
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lag,
    lit,
    raise_error,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import LongType

from stridebook.errors import ConfigurationError
from stridebook.operators import checks
from stridebook.operators.components import connected_components
from stridebook.operators.keyed import latest_per_key, build_key_range_filter
from stridebook.operators.lookup import lookup_join
from stridebook.operators.ordering import (
    max_before,
    number_rows,
    previous_value,
    sum_before,
)
from stridebook.operators.quantiles import histogram_quantiles, log_bin
from stridebook.operators.remote import CallPolicy, call_per_row
from tests.support import collect_by_key, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Skewed data: a third of the rows share the key 'hot' and the same time; another third have a null key."""
    rng = random.Random(1)
    keys = [("hot", None, f"k{rng.randrange(150)}")[i % 3] for i in range(1500)]
    columns = {
        "id": range(len(keys)),
        "key": keys,
        "time": [0 if key == "hot" else rng.choice([None, *range(20)]) for key in keys],
        "value": [rng.choice([None, *range(-50, 50)]) for _ in keys],
    }
    return spark.createDataFrame(pa.table(columns))


def get_largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_latest_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        pa.table(
            {"key": ["a", "a", None], "id": [1, 2, 3], "value": ["old", None, "x"]}
        )
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], "id")) == [
        ("a", 2, None),
        (None, 3, "x"),
    ]


def test_key_range_filter_excludes_gaps_between_distant_ids(spark):
    def make_ids_df(*values: int):
        return spark.createDataFrame(pa.table({"id": pa.array(values, pa.int64())}))

    stored_df = make_ids_df(4, 6, 8, 2**62, 2**62 + 1)
    assert collect_sorted_rows(
        stored_df.filter(build_key_range_filter(make_ids_df(5, 7, 2**62 + 1), "id"))
    ) == [(2**62 + 1,), (6,)]
    assert (
        collect_sorted_rows(
            stored_df.filter(build_key_range_filter(make_ids_df(), "id"))
        )
        == []
    )

    filter_with_outlier = build_key_range_filter(
        make_ids_df(17, *range(900_000, 905_000)), "id"
    )
    assert spark.range(1_000_000).filter(filter_with_outlier).count() == 5001
    sparse_df = make_ids_df(*range(-(2**63), 2**63, 2**55))
    assert sparse_df.filter(build_key_range_filter(sparse_df, "id")).count() == 512


def test_lookup_join_with_large_table_balances_hot_and_null_keys(
    spark, as_on_a_cluster, skewed
):
    lookup_df = spark.createDataFrame(
        pa.table({"key": ["hot", "k1", "unused", None], "label": list("abcd")})
    )
    joined_df = lookup_join(skewed, lookup_df, "key", spread_by="id")

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left")
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_largest_partition_share(joined_df) < 0.25


def test_lookup_join_with_known_counts_balances_hot_keys_without_eager_scan(
    spark, as_on_a_cluster, skewed
):
    lookup_df = skewed.groupBy("key").count()
    joined_df = lookup_join(skewed, lookup_df, "key", spread_by="id", counts="count")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left")
    )
    assert get_largest_partition_share(joined_df) < 0.25

    unreadable_df = spark.range(1).withColumn(
        "key", raise_error("read too early").cast("string")
    )
    assert lookup_join(
        unreadable_df, lookup_df, "key", spread_by="id", counts="count"
    ).columns == ["key", "id", "count"]


def test_lookup_join_with_small_table_does_not_shuffle(spark, skewed):
    lookup_df = spark.createDataFrame(pa.table({"key": ["hot"], "label": ["a"]}))
    assert "hashpartitioning" not in get_physical_plan(
        lookup_join(skewed, lookup_df, "key", spread_by="id")
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_ordering_operators_match_window_functions(as_on_a_cluster, skewed, group):
    order_by = ["time", "id"]
    window = Window.partitionBy(*group).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    reference_exprs = {
        sum_before: coalesce(F.sum("value").over(preceding_window), lit(0)),
        max_before: F.max("value").over(preceding_window),
        previous_value: lag("value").over(window),
    }
    for operator, expected in reference_exprs.items():
        assert collect_sorted_rows(
            operator(skewed, group, order_by, "value", "result")
        ) == collect_sorted_rows(skewed.select("*", expected))


def test_single_group_is_split_across_partitions(as_on_a_cluster, skewed):
    hot_key_df = skewed.filter(col("key") == "hot")
    assert (
        get_largest_partition_share(
            max_before(hot_key_df, ["key"], ["time", "id"], "value", "result")
        )
        < 0.25
    )


def test_rows_are_numbered_without_gaps(as_on_a_cluster, skewed):
    order_by = [desc_nulls_last("key"), "id"]
    expected_df = skewed.select("*", row_number().over(Window.orderBy(*order_by)))
    numbered_df = number_rows(skewed, order_by, "rank")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(expected_df)
    assert get_largest_partition_share(numbered_df) < 0.25


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled_path = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled_path, shuffled_path[1:]),
        *[(2500, leaf) for leaf in range(2000, 2300)],
        *[(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)],
        (9000, 9000),
    ]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unconverged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])

    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    actual = collect_by_key(
        connected_components(edges_df, "a", "b"), "node", "component"
    )
    assert actual == {node: root for node, root in labels.items() if node != root}


def test_histogram_quantiles_are_close_to_exact(spark):
    values = np.random.default_rng(3).lognormal(8, 1, 2001)
    df = spark.createDataFrame(
        pa.table({"x": [*values, 0.0, -1.0, np.inf, np.nan, None]})
    )
    histogram_df = df.groupBy(
        lit("all").alias("group"), log_bin(df.x).alias("bin")
    ).count()
    actual = histogram_quantiles(
        histogram_df, ["group"], {"median": 0.5, "high": 0.95}
    ).first()
    assert actual["count"] == len(values)
    exact = np.quantile(values, [0.5, 0.95], method="inverted_cdf")
    assert [actual.median, actual.high] == pytest.approx(exact, rel=0.0011)


def test_calls_are_retried_and_errors_recorded(spark):
    attempts = Counter()

    def flaky_service(failures: int) -> dict:
        attempts[failures] += 1
        if attempts[failures] <= failures:
            raise TimeoutError("no answer")
        return {"answer": failures * 10}

    responses_df = call_per_row(
        spark.range(4),
        flaky_service,
        ["id"],
        {"answer": LongType()},
        CallPolicy(2, 3, 0.001),
    )
    failed_row = (3, None, 3, "TimeoutError: no answer")
    assert collect_sorted_rows(responses_df) == [
        (0, 0, 1, None),
        (1, 10, 2, None),
        (2, 20, 3, None),
        failed_row,
    ]


def test_calls_run_concurrently_within_task_and_respect_rate_limit(spark):
    def fake_service(row_id: int) -> dict:
        return {
            "at": time.time_ns(),
            "connection": hash((os.getpid(), threading.get_ident())),
        }

    connections = 4 * spark.sparkContext.defaultParallelism
    policy = CallPolicy(connections, calls_per_second=connections * 10)
    responses_df = call_per_row(
        spark.range(connections * 5),
        fake_service,
        ["id"],
        dict.fromkeys(["at", "connection"], LongType()),
        policy,
    )
    calls = sorted((row.connection, row.at) for row in responses_df.collect())
    assert len(dict(calls)) > spark.sparkContext.defaultParallelism
    assert (
        min(
            next_ts - ts
            for (conn, ts), (next_conn, next_ts) in pairwise(calls)
            if conn == next_conn
        )
        > 0.08e9
    )


def test_checks_are_built_from_specs_and_evaluated(spark):
    tables = {
        "items": spark.createDataFrame(
            pa.table({"code": ["a", "a", "b.", "b.", None], "size": [0, 1, 5, 6, None]})
        ),
        "codes": spark.createDataFrame(pa.table({"id": ["a", "a"]})),
    }
    specs = [
        {"kind": "row_count", "minimum": 6},
        {
            "kind": "valid_values",
            "column": "code",
            "values": ["a", "b."],
            "severity": "BLOQUANT",
        },
        {"kind": "forbidden_pattern", "column": "code", "pattern": r"\."},
        {"kind": "bounds", "column": "size", "maximum": 5},
        {"kind": "failing_rows", "among": "code = 'a'", "condition": "size < 1"},
        {
            "kind": "known_key",
            "column": "code",
            "parent_table": "codes",
            "parent_column": "id",
        },
    ]
    quality_checks = checks.build_checks(
        spec | {"name": spec["kind"], "table": "items"} for spec in specs
    )

    assert collect_sorted_rows(
        checks.evaluate(quality_checks, tables),
        "regle",
        "severite",
        "nb_total",
        "nb_echecs",
        "resultat",
    ) == [
        ("bounds", "WARNING", 4, 1, False),
        ("failing_rows", "WARNING", 2, 1, False),
        ("forbidden_pattern", "WARNING", 4, 2, False),
        ("known_key", "WARNING", 2, 1, False),
        ("row_count", "WARNING", 5, 0, False),
        ("valid_values", "BLOQUANT", 4, 0, True),
    ]


@pytest.mark.parametrize(
    "fields",
    [
        {"kind": "spelling"},
        {"kind": "bounds"},
        {"kind": "row_count", "severity": "INFO"},
    ],
)
def test_invalid_check_spec_is_rejected(fields):
    with pytest.raises(ConfigurationError):
        checks.build_checks([{"name": "x", "table": "items"} | fields])


def test_duplicate_check_names_are_rejected(spark):
    duplicate_checks = [
        checks.RowCount(name="size", table="items", minimum=minimum)
        for minimum in (0, 9)
    ]
    with pytest.raises(ConfigurationError, match="a name of its own"):
        checks.evaluate(duplicate_checks, {"items": spark.range(1)})
