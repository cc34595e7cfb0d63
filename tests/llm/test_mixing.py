import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from stridebook.llm import mixing
from stridebook.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    resample_documents,
)
from stridebook.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_by_key, collect_sorted_rows

WEIGHT_SCHEMA = {"source": pa.string(), "weight": pa.float64()}


def compute_expected_targets(rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (source_sizes.total() - sum(capped_targets.values())) / sum(
            weights[source] for source in source_sizes if source not in capped_targets
        )
        targets = {
            source: words_per_weight * weights[source] for source in source_sizes
        } | capped_targets
        newly_capped = {
            source: 3 * size
            for source, size in source_sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return source_sizes, targets
        capped_targets |= newly_capped


def assert_mixed(result_df, rows):
    source_sizes, targets = compute_expected_targets(rows)
    rows_by_id = collect_by_key(result_df, "doc_id")
    rows_by_source = defaultdict(list)
    assert len(rows_by_id) == len(rows)
    for doc_id, text, source in rows:
        row = rows_by_id[doc_id]
        assert (row.size, row.source_size, row.target) == (
            len(split_words(text)),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        rows_by_source[source].append(row)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


@pytest.fixture
def uneven_rows():
    rng = random.Random(1)
    doc_counts = {
        "hot": 400,
        "B": 3,
        "a": 25,
        "é": 45,
        "\uffff": 60,
        "😀": 14,
        "": 30,
        None: 8,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, rng.randrange(200)), source)
        for doc_id, source in enumerate(sources)
    ]
    return (
        rows + [(*row, "hot") for row in EDGE_CASE_ROWS[:-2]] + [(-1, None, "silent")]
    )


def test_sample_corpus_mix_meets_source_targets(spark, sample_data):
    folder = sample_data / "sf0.01"
    assert_mixed(
        source_mix(spark, str(folder)),
        read_sample_rows(folder, "documents", "doc_id", "text", "source"),
    )


def test_caps_small_sources_and_redistributes_excess_budget(
    spark, as_on_a_cluster, uneven_rows
):
    docs_df = create_df(spark, uneven_rows)
    result_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    assert_mixed(result_df, uneven_rows)
    assert (
        3
        <= result_df.filter("target = 3 * source_size")
        .select("source")
        .distinct()
        .count()
        <= 7
    )


def test_resampling_matches_planned_copies_after_repartition_and_varies_with_seed(
    spark, uneven_rows
):
    docs_df = create_df(spark, [*uneven_rows, (*EDGE_CASE_ROWS[-1], "long")])
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    planned_copies = Counter(
        collect_by_key(mix_sources(docs_df, weights_df), "doc_id", "copies")
    )
    resampled_df = resample_documents(docs_df.repartition(7), weights_df)
    assert resampled_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in resampled_df.collect()) == planned_copies
    assert (
        Counter(
            row.doc_id
            for row in resample_documents(
                docs_df, weights_df, MixConfig(seed=1)
            ).collect()
        )
        != planned_copies
    )


def test_finer_hash_ranges_select_same_documents_and_sort_fewer_rows(
    spark, uneven_rows, monkeypatch
):
    sorted_row_counts = []
    original_sum_before = mixing.sum_before
    monkeypatch.setattr(
        mixing,
        "sum_before",
        lambda df, *args: sorted_row_counts.append(df.count())
        or original_sum_before(df, *args),
    )
    docs_df = create_df(spark, uneven_rows)
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    baseline_rows = collect_sorted_rows(mix_sources(docs_df, weights_df))
    monkeypatch.setattr(mixing, "_STRETCH_BITS", 1)
    assert collect_sorted_rows(mix_sources(docs_df, weights_df)) == baseline_rows
    assert 0 < sorted_row_counts[0] < sorted_row_counts[1] / 20


def test_budget_above_caps_samples_every_weighted_source_to_max_epochs(spark):
    rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (None, "z", "a"),
        (2, "x", "zero"),
        (3, "x", "unlisted"),
    ]
    weights_df = create_df(
        spark, [("a", 1.0), ("zero", 0.0), ("absent", 5.0), ("a", None)], WEIGHT_SCHEMA
    )
    result_df = mix_sources(
        create_df(spark, rows), weights_df, MixConfig(share=100, max_epochs=2)
    )
    assert collect_sorted_rows(result_df, "doc_id", "target", "copies") == [
        (1, 10, 2),
        (1, 10, 2),
        (2, 0, 0),
        (3, 0, 0),
        (None, 10, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df(spark, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3))).isEmpty()
