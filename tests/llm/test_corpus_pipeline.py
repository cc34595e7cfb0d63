from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

import corpus_pipeline
from stridebook import session
from stridebook.llm.staging import stage
from stridebook.sources import files
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    create_df,
    read_sample_rows,
    write_parquet,
)
from tests.llm.test_exact import brute_force_dedup as exact_groups
from tests.llm.test_simhash import brute_force as simhash_groups
from tests.support import get_physical_plan, collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, sample_data):
    folder = sample_data / "sf0.01"
    stage_dfs = [spark.read.parquet(str(folder / "documents.parquet"))]
    for run_stage in STAGES.values():
        stage_dfs.append(stage(run_stage(spark, stage_dfs[-1], str(folder))))
    filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )

    assert {df.schema.simpleString() for df in stage_dfs[:-1]} == {
        stage_dfs[0].schema.simpleString()
    }
    label_matches = [
        (doc_id in dict(filtered)) == label
        for doc_id, label in read_sample_rows(folder, "labels", "doc_id", "quality")
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
    assert dict(exact_deduped).keys() == {
        keep_id for _, keep_id, *_ in exact_groups(filtered)
    }
    assert dict(near_deduped).keys() == {
        component_id for *_, component_id in simhash_groups(exact_deduped)
    }
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(
        row.doc_id for row in stage_dfs[-1].where("piece = 0").collect()
    ) == Counter(row[0] for row in mixed)
    piece_columns = ["doc_id", "piece", "ids_crc32"]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(folder)), *piece_columns
    ) == collect_sorted_rows(stage_dfs[-1], *piece_columns)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_task_retries(spark, sample_data, name):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost in the test")

    folder = sample_data / "sf0.001"
    sample_rows = read_sample_rows(folder, "documents", "doc_id", "text", "source")[:20]
    docs_df = stage(
        create_df(
            spark,
            sample_rows
            + sample_rows[:5]
            + EDGE_CASE_ROWS
            + [(None, sample_rows[0][1]), (None, None)],
        )
    )
    result_df = STAGES[name](spark, docs_df, str(folder))
    retried_df = STAGES[name](
        spark, docs_df.mapInArrow(fail_first_attempt, docs_df.schema), str(folder)
    )

    assert collect_sorted_rows(retried_df) == collect_sorted_rows(result_df) != []
    if name != "sequence_packing":
        assert result_df.columns == docs_df.columns and set(
            collect_sorted_rows(result_df)
        ) <= set(collect_sorted_rows(docs_df))


@pytest.mark.parametrize("name", ["exact_dedup", "source_mix"])
def test_native_stage_plans_have_no_python_operators(
    spark, sample_data, monkeypatch, name
):
    plans, original_written = [], session._written
    monkeypatch.setattr(
        session,
        "_written",
        lambda df, folder: plans.append(get_physical_plan(df))
        or original_written(df, folder),
    )
    folder = sample_data / "sf0.001"
    stage(
        STAGES[name](
            spark, spark.read.parquet(str(folder / "documents.parquet")), str(folder)
        )
    )
    assert len(plans) > 2
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        if keyword in "".join(plans)
    ]


def test_invalid_utf8_passes_through_every_stage(spark, tmp_path):
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_text = lit(b"caf\xe9 au lait").cast("string").alias("text")
    spark.range(1).select(
        col("id").alias("doc_id"), invalid_text, lit("a").alias("source")
    ).write.parquet(str(tmp_path / "documents.parquet"))
    write_parquet(tmp_path, "labels", [], LABEL_SCHEMA)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "offset"
    ) == [(0, 0)]


def test_intermediate_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_paths, existing_per_stage = [], []

    def record_existing_inputs(df):
        input_paths.append(df.inputFiles()[0])
        existing_per_stage.append(
            [i for i, path in enumerate(input_paths) if files.exists(spark, path)]
        )
        return df

    write_parquet(tmp_path, "documents", [(1, "text")], DOCUMENT_SCHEMA)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("unchanged", lambda spark, df, folder: record_existing_inputs(df))] * 4,
    )
    assert collect_sorted_rows(
        record_existing_inputs(corpus_pipeline.run(spark, str(tmp_path)))
    ) == [(1, "text", None)]
    assert existing_per_stage == [[0], [0, 1], [0, 2], [0, 3], [0, 4]]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_parquet(tmp_path, "documents", [], DOCUMENT_SCHEMA)
    write_parquet(tmp_path, "labels", [], LABEL_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
