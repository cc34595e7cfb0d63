"""Table writes are atomic and never modify input files or delete existing files."""

import shutil
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from stridebook import Warehouse
from stridebook.errors import ConfigurationError, InputError
from stridebook.operators.ordering import number_rows
from stridebook.session import materialize, create_scratch_folder
from stridebook.sources import files
from tests.support import (
    activity,
    make_arrow_table,
    at,
    collect_by_key,
    write_input_file,
    get_file_mtimes,
    get_physical_plan,
    get_scanned_files,
    settings,
)


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(config=[{"cle": "a", "valeur": "delivered"}])


@pytest.fixture
def pairs(spark):
    def make_config_df(*items: tuple[str, str]):
        return spark.createDataFrame(
            make_arrow_table(
                "config", [{"cle": key, "valeur": value} for key, value in items]
            )
        )

    return make_config_df


def values(warehouse: Warehouse) -> dict:
    return collect_by_key(warehouse.read("config"), "cle", "valeur")


def test_replacing_table_from_itself_preserves_earlier_snapshots(warehouse):
    snapshot_df = warehouse.read("config")
    for _ in range(2):
        warehouse.table("config").replace(
            warehouse.read("config").withColumn("valeur", concat("valeur", lit("+")))
        )
    assert values(warehouse) == {"a": "delivered++"}
    assert snapshot_df.first().valeur == "delivered"
    assert len(warehouse.table("config").superseded_paths()) == 1


def test_failed_write_leaves_table_unchanged(warehouse, pairs):
    table = warehouse.table("config")
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("valeur", raise_error("lost")), {"unfinished": True}
        )
    assert values(warehouse) == {"a": "delivered"} and table.note() == {}
    assert table.append(pairs(("b", "later"))) == 1
    assert values(warehouse) == {"a": "delivered", "b": "later"}


def test_retried_task_writes_and_counts_rows_exactly_once(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    numbered_df = number_rows(df, ["id"], "declaration_id")
    for source_df in (df.withColumn("declaration_id", df.id + 1), numbered_df):
        table = warehouse.table("applied_declarations")
        assert table.replace(source_df.withColumnRenamed("id", "employee_id")) == 100
        assert collect_by_key(table.read(), "employee_id", "declaration_id") == {
            str(n): n + 1 for n in range(100)
        }


def test_insert_absent_skips_existing_keys_and_deduplicates(warehouse, pairs):
    df = pairs(("a", "other"), ("b", "new"), ("b", "new"))
    assert [warehouse.table("config").insert_absent(df) for _ in range(2)] == [1, 0]
    assert values(warehouse) == {"a": "delivered", "b": "new"}


def test_existing_key_lookup_pushes_down_range_filter(spark, warehouse, pairs):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(
            warehouse.table("config").absent(pairs(("b", ""), ("d", "")))
        )
    assert "GreaterThanOrEqual(cle,b), LessThanOrEqual(cle,d)" in plan


def test_merge_rewrites_table_without_referencing_earlier_files(warehouse, pairs):
    table = warehouse.table("config")
    initial_values = {str(n): "first" for n in range(200)}
    table.merge(pairs(*initial_values.items()))
    files_before = set(table.read().inputFiles())
    assert [
        table.merge(updates_df, {"step": 2})
        for updates_df in (pairs(("7", "second")), pairs())
    ] == [1, 0]
    assert values(warehouse) == {"a": "delivered"} | initial_values | {
        "7": "second"
    } and table.note() == {"step": 2}
    assert (
        files_before.isdisjoint(table.read().inputFiles())
        and len(table.superseded_paths()) == 1
    )
    assert "Join" not in get_physical_plan(table.read())


def test_read_months_prunes_partitions_across_writes_and_reads_all_input_files(
    spark, warehouse_of
):
    table = warehouse_of(activities=[activity(0, created_at=at("2020-01-01"))]).table(
        "activities"
    )
    for months in ((1, 2), (), (2, 3, 4)):
        rows = [
            activity(10 * len(months) + month, created_at=at(f"2025-0{month}-15"))
            for month in months
        ]
        table.append(spark.createDataFrame(make_arrow_table("activities", rows)))
    pruned_df = table.read_months("2025-02", "2025-03")
    assert sorted(row.id for row in pruned_df.collect()) == [0, 22, 32, 33]
    assert sorted(row.id for row in table.read_months().collect()) == [0, 34]
    scanned_folders = {path.split("/")[-2] for path in get_scanned_files(pruned_df)}
    assert scanned_folders == {"activities.parquet", "part=2025-02", "part=2025-03"}
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(pruned_df)


def test_read_rejects_unknown_write_mode(warehouse, pairs):
    warehouse.table("config").copy_from(pairs(("a", "patched")), "patch")
    with pytest.raises(InputError, match="unknown kind"):
        warehouse.read("config")


def test_input_files_added_after_repeated_merges_are_read(warehouse, pairs, tmp_path):
    table = warehouse.table("config")
    for n in range(14):
        table.merge(pairs(("a", str(n))))
    write_input_file(tmp_path, "config", [{"cle": "b", "valeur": "late"}])
    assert values(warehouse) == {"a": "13", "b": "late"}
    table.merge(pairs(("b", "merged")))
    assert values(warehouse) == {"a": "13", "b": "merged"}


def test_input_files_added_during_or_after_rewrite_are_read_once(
    spark, warehouse, pairs, tmp_path, tmp_path_factory
):
    def transform_with_concurrent_write(df):
        write_input_file(tmp_path, "config", [{"cle": "b", "valeur": "meanwhile"}])
        return df.withColumn("valeur", lit("changed"))

    table = warehouse.table("config")
    table.rewrite(transform_with_concurrent_write)
    table.compact()
    assert values(warehouse) == {"a": "changed", "b": "meanwhile"}
    table.replace(pairs(("c", "reloaded")))
    write_input_file(tmp_path, "config", [{"cle": "d", "valeur": "late"}])
    copy_path = shutil.copytree(tmp_path, tmp_path_factory.mktemp("elsewhere") / "copy")
    assert (
        values(warehouse)
        == values(Warehouse(spark, str(copy_path)))
        == {"c": "reloaded", "d": "late"}
    )


def test_read_rejects_input_file_modified_after_rewrite(warehouse, tmp_path):
    warehouse.table("config").compact()
    (path,) = (tmp_path / "config.parquet").iterdir()
    pq.write_table(
        make_arrow_table("config", [{"cle": "a", "valeur": "altered in place"}]), path
    )
    with pytest.raises(InputError, match="was altered"):
        warehouse.read("config")


def test_dry_run_logs_up_to_ten_rows(spark, warehouse, pairs, caplog):
    caplog.set_level("INFO", "stridebook")
    Warehouse(spark, warehouse.folder, dry_run=True).table("config").append(
        pairs(*[("k", "sample")] * 12)
    )
    assert (
        "12 rows of cle, valeur" in caplog.text
        and caplog.text.count("k | sample") == 10
    )


def test_sandbox_leaves_parent_warehouse_unchanged(spark, warehouse, pairs, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    sandbox = warehouse.sandbox()
    sandbox.table("config").append(pairs(("b", "own")))
    assert values(Warehouse(spark, sandbox.folder)) == {"a": "delivered", "b": "own"}
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ConfigurationError):
        sandbox.branch(warehouse.folder)


def test_dry_run_reads_its_own_writes_without_persisting_them(
    spark, warehouse, pairs, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    dry_run_warehouse = Warehouse(spark, warehouse.folder, dry_run=True)
    assert dry_run_warehouse.table("config").append(pairs(("b", "appended"))) == 1
    assert dry_run_warehouse.table("config").merge(pairs(("a", "merged"))) == 1
    assert values(dry_run_warehouse) == {"a": "merged", "b": "appended"}
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_missing_and_unknown_tables(warehouse):
    assert warehouse.table("outbox").read_or_empty().collect() == []
    with pytest.raises(InputError, match="'outbox' does not exist"):
        warehouse.read("outbox")
    with pytest.raises(ConfigurationError, match="unknown table"):
        warehouse.read("nothing")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_cleanup_only_removes_internal_staging_folder(spark, warehouse):
    with warehouse.staged(spark.range(1, numPartitions=1)) as staged_df:
        (path,) = staged_df.inputFiles()
        assert files.exists(spark, path)
    files.remove_temporary_folder(spark, warehouse.folder)
    assert not files.exists(spark, path) and values(warehouse) == {"a": "delivered"}


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "stage")
