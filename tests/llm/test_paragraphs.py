import random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from stridebook.llm.minhash import MinHashConfig, find_bucket_collisions
from stridebook.llm.paragraphs import (
    remove_repeated_paragraphs,
    mark_similar_paragraphs,
)
from stridebook.llm.queries import substring_dedup
from stridebook.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    classes,
    replace_words,
    create_df,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.llm.test_suffix_array import brute_force as exact_repeats
from tests.support import collect_by_key, normalise_rows, collect_sorted_rows, settings


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_dedup(rows):
    """Return each document's words after deduplication, using the exact Jaccard similarity of all paragraph pairs."""
    lines = {
        (doc_id, i): line
        for doc_id, text in rows
        for i, line in enumerate((text or "").split("\n"))
    }
    shingle_sets = {
        key: shingles(line) for key, line in lines.items() if shingles(line)
    }

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return (
            overlap / (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            >= 0.8
        )

    canonical_keys = classes(shingle_sets, is_similar)
    remaining_words = {doc_id: [] for doc_id, _ in rows}
    for key, line in lines.items():
        remaining_words[key[0]] += (
            split_words(line) if canonical_keys.get(key, key) == key else []
        )
    return remaining_words


def test_lsh_bands_meet_target_recall_at_threshold():
    config = MinHashConfig()
    # 54 words yield 50 shingles and the first 44 yield 40 of them, for a Jaccard similarity of 0.8.
    pairs = [
        (words, words[:44])
        for words in (generate_text(seed, 54).encode().split() for seed in range(4000))
    ]
    assert config.shape == (18, 5)
    assert (
        np.mean(
            [
                (config.buckets(left) == config.buckets(right)).any()
                for left, right in pairs
            ]
        )
        >= 0.997
    )
    with pytest.raises(ValueError, match="recall"):
        MinHashConfig(min_jaccard=0.01)


def test_span_buckets_match_hashing_each_span_separately():
    config = MinHashConfig()
    words = generate_text(1, 9000).encode().split()
    spans = [(2, 7), (7, 60), (63, 8995), (8995, 9000)]
    expected = [config.buckets(words[start:end]) for start, end in spans]
    assert np.array_equal(config.span_buckets(words, spans), expected)


def test_singleton_buckets_are_not_shuffled_as_individual_rows(
    spark, as_on_a_cluster, monkeypatch
):
    def count_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        child_records = sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        return child_records + (metric.get().value() if metric.isDefined() else 0)

    def materialize_with_metrics(df):
        df.collect()
        shuffle_record_counts.append(
            count_shuffle_records(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df)

    # Of 20,001 signatures with 18 buckets each, only the first and the last collide.
    buckets = array(*[xxhash64(col("id") % 20_000, lit(band)) for band in range(18)])
    columns = {
        "node": col("id").cast("string").cast("binary"),
        "words": lit(9),
        "buckets": buckets,
    }
    signatures_df = materialize(
        spark.range(20_001, numPartitions=3).withColumns(columns)
    )
    shuffle_record_counts = []
    monkeypatch.setattr("stridebook.llm.staging.materialize", materialize_with_metrics)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        collisions_df = materialize_with_metrics(
            find_bucket_collisions(signatures_df, MinHashConfig())
        )
    assert sorted(row.node for row in collisions_df.collect()) == [b"0", b"20000"]
    assert 0 < sum(shuffle_record_counts) < 1_000


@pytest.mark.parametrize("seats", [512, 3])
def test_paragraph_dedup_matches_brute_force(spark, as_on_a_cluster, seats):
    rng = random.Random(1)
    paragraphs = [
        generate_text(1, 90),
        generate_text(2, 60),
        generate_text(3, 39),
        generate_text(4, 900),
    ]
    for i in range(200):
        paragraphs.append(
            replace_words(
                rng.choice(paragraphs), *rng.sample(range(90), i % 4), mark=f"v{i % 9}x"
            )
        )
    rows = [
        (
            doc_id,
            "\n".join([generate_text(100 + doc_id, 45), *rng.sample(paragraphs, 2)]),
        )
        for doc_id in range(120)
    ]
    rows += EDGE_CASE_ROWS + [(9999, replace_words(EDGE_CASE_ROWS[-1][1], 5))]

    result_df = remove_repeated_paragraphs(
        create_df(spark, rows), MinHashConfig(seats=seats), passage_words=None
    )
    assert {
        doc_id: split_words(text)
        for doc_id, text in collect_by_key(result_df, "doc_id", "text").items()
    } == brute_force_dedup(rows)


def test_deduplicates_paragraphs_as_short_as_one_shingle(spark):
    four_words = generate_text(1, 4)
    five_words = generate_text(2, 5)
    long_paragraph = generate_text(3, 34)
    first_text = f"{four_words}\n{five_words}\n{long_paragraph}"
    rows = [
        (1, first_text),
        (2, f"{five_words}\n{four_words}"),
        (3, replace_words(long_paragraph, 33)),
        (4, long_paragraph),
    ]
    expected = [
        (1, first_text, 39, 0),
        (2, four_words, 5, 5),
        (3, "", 34, 34),
        (4, "", 34, 34),
    ]
    result_df = remove_repeated_paragraphs(create_df(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "repeated_words", "removed_words"
    ) == normalise_rows(expected)


def test_finds_similar_pairs_across_splits_of_a_skewed_bucket(spark):
    # With one band of one hash, most texts with the common prefix share a bucket; only same-seed pairs meet the threshold.
    config = MinHashConfig(recall=0.5, max_hashes=1, seats=2)
    texts = [
        f"{generate_text(0, 60)} {generate_text(1 + doc_id // 2, 30)} end{doc_id}"
        for doc_id in range(80)
    ]
    colliding_ids = [
        doc_id
        for doc_id in range(1, 80, 2)
        if config.buckets(texts[doc_id].encode().split())
        == config.buckets(texts[doc_id - 1].encode().split())
    ]
    result_df = remove_repeated_paragraphs(
        create_df(spark, list(enumerate(texts))), config, passage_words=None
    )
    assert len(colliding_ids) > 30
    assert (
        sorted(row.doc_id for row in result_df.collect() if row.removed_words)
        == colliding_ids
    )


def test_removes_duplicate_passages_within_or_across_paragraphs_unless_too_short(spark):
    def build_document(doc_id, passage):
        return f"{generate_text(doc_id, 70)} {passage.replace(' ', chr(10), doc_id % 3)} {generate_text(500 + doc_id, 70)}"

    rows = [
        (doc_id, build_document(doc_id, generate_text(900 + doc_id % 10, 50)))
        for doc_id in range(40)
    ]
    rows += [
        (doc_id, build_document(doc_id, generate_text(999, 39)))
        for doc_id in range(40, 50)
    ]
    results_by_id = collect_by_key(
        remove_repeated_paragraphs(create_df(spark, rows)), "doc_id"
    )
    for doc_id, text in rows:
        if 10 <= doc_id < 40:
            ((start, end),) = results_by_id[doc_id].removed_spans
            assert (start, end) == (70, 120)
        else:
            assert (
                results_by_id[doc_id].text,
                results_by_id[doc_id].repeated_words > 0,
            ) == (text, doc_id < 10)


def test_fully_removes_duplicate_passages_of_at_least_40_words_from_short_texts(spark):
    rows, expected = [], []
    for length in range(40, 60):
        # Eight words of padding, different in each text, keep the pair below the paragraph similarity threshold.
        first_text, second_text = (
            f"{padding} {generate_text(length, length)} {padding}"
            for padding in ("a b c d", "e f g h")
        )
        rows += [(length, first_text), (100 + length, second_text)]
        expected += [
            (length, first_text, length, 0),
            (100 + length, "e f g h e f g h", length, length),
        ]
    result_df = remove_repeated_paragraphs(create_df(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "repeated_words", "removed_words"
    ) == normalise_rows(expected)


def test_flags_exactly_the_sample_documents_with_duplicate_passages_or_similar_paragraphs(
    spark, sample_data
):
    folder = sample_data / "sf0.01"
    rows = read_sample_rows(folder, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id
        for doc_id, (_, repeated_words, _) in exact_repeats(rows, 40).items()
        if repeated_words
    }
    near_match_ids = {
        row.doc.doc_id
        for row in mark_similar_paragraphs(
            create_df(spark, rows), MinHashConfig()
        ).collect()
    }
    flagged_ids = {
        row.doc_id
        for row in substring_dedup(spark, str(folder))
        .filter("repeated_words > 0")
        .collect()
    }
    assert flagged_ids == exact_match_ids | near_match_ids


def test_identical_rows_count_once_and_null_ids_sort_last(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    rows = [(None, text_a), *[(4, text_a), (4, text_b)] * 3, (5, None)]
    expected = [(None, "", 60), (4, text_a, 60), (4, text_b, 0), (5, None, 0)]
    result_df = remove_repeated_paragraphs(create_df(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "repeated_words"
    ) == normalise_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(create_df(spark, [])).isEmpty()
