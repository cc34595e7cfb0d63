import random
from collections import defaultdict

import pytest

from stridebook.llm.queries import suffix_array_dedup
from stridebook.llm.suffix_array import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    read_sample_rows,
    count_text_shuffles,
    split_words,
)
from tests.support import (
    collect_by_key,
    normalise_rows,
    get_physical_plan,
    collect_sorted_rows,
)


def brute_force(rows, length):
    """Return each document's remaining words and its repeated and removed word counts, using a full n-gram index."""
    ngram_index = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    words_by_doc = {
        doc_id: split_words(text)
        for doc_id, text in sorted(rows, key=lambda row: row[0])
    }
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - length + 1):
            ngram_index[" ".join(words[start : start + length])].append((doc_id, start))
    for occurrences in ngram_index.values():
        for rank, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[doc_id].update(range(start, start + length))
            removed[doc_id].update(range(start, start + length) if rank else [])
    return {
        doc_id: (
            [w for i, w in enumerate(words) if i not in removed[doc_id]],
            len(repeated[doc_id]),
            len(removed[doc_id]),
        )
        for doc_id, words in words_by_doc.items()
    }


def collect_results(result_df):
    rows = collect_by_key(result_df, "doc_id")
    return {
        doc_id: (split_words(row.text), row.repeated_words, row.removed_words)
        for doc_id, row in rows.items()
    }


def test_dedup_matches_brute_force_on_sample_corpus(spark, sample_data):
    folder = sample_data / "sf0.01"
    expected = brute_force(read_sample_rows(folder, "documents", "doc_id", "text"), 50)
    assert collect_results(suffix_array_dedup(spark, str(folder))) == expected


@pytest.mark.parametrize(
    ("anchor_words", "bucket_rows"), [(3, 2048), (3, 4), (1, 50), (12, 3)]
)
def test_finds_non_adjacent_and_cross_shard_duplicates(
    spark, anchor_words, bucket_rows
):
    # A two-word vocabulary produces many matches of every length on both sides of an anchor.
    rows = [(doc_id, generate_text(doc_id, 60, vocabulary=2)) for doc_id in range(30)]
    result_df = remove_repeated_passages(
        create_df(spark, rows), 12, anchor_words, bucket_rows
    )
    assert collect_results(result_df) == brute_force(rows, 12)


def test_dedup_matches_brute_force_on_frequent_passages_and_edge_cases(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    passages = [
        generate_text(-1, 49, 4001),
        generate_text(-2, 50, 4002),
        generate_text(-3, 120, 4003),
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(90):
        prefix, suffix = (
            generate_text(seed, rng.randrange(40)) for seed in (doc_id, 500 + doc_id)
        )
        rows.append((doc_id, f"{prefix} {passages[doc_id % 3]}\n{suffix}"))
    result_df = remove_repeated_passages(create_df(spark, rows), bucket_rows=8)
    actual = collect_results(result_df)
    assert actual == brute_force(rows, 50)
    assert [actual[doc_id][2] for doc_id in range(6)] == [0, 0, 0, 0, 50, 120]
    assert count_text_shuffles(
        result_df
    ) == 1 and "ReusedExchange" in get_physical_plan(result_df)


def test_ngrams_do_not_cross_document_boundaries_within_batch(spark):
    rows = list(
        enumerate(
            ["x a b", "c y", "a b c", "a", None, "b", " ", "c", "d e f", "z d e f"]
        )
    )
    result_df = remove_repeated_passages(
        create_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id"), 3, 2
    )
    assert collect_results(result_df) == brute_force(rows, 3)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a b c",
        " x\ta  b\nc  y\n",
        "x a b c\ny",
        "x\n\na b c y",
        "x a b c\n",
        "a b c",
        None,
    ]
    result = collect_by_key(
        remove_repeated_passages(create_df(spark, list(enumerate(texts))), 3, 2),
        "doc_id",
    )
    assert [result[doc_id].text for doc_id in (0, 1, 5, 6)] == [
        "a b c",
        " x\ty\n",
        "",
        None,
    ]
    assert result[1].removed_spans == [(1, 4)]

    texts = ["a b c", "k a b c\nl", "m\n\na b c n", "o a b c\n"]
    result = collect_by_key(
        remove_repeated_passages(create_df(spark, list(enumerate(texts))), 3, 2),
        "doc_id",
        "text",
    )
    assert result == {0: "a b c", 1: "k\nl", 2: "m\n\nn", 3: "o\n"}


def test_duplicate_rows_count_once_and_null_ids_sort_last(spark):
    rows = [
        (None, "a b c"),
        (4, "a b c"),
        (4, "a b c"),
        (4, "d e f"),
        (4, "d e f"),
        (None, "g h i"),
    ]
    result_df = remove_repeated_passages(create_df(spark, rows), 3, 2)
    expected = [(None, "", 3), (4, "a b c", 3), (4, "d e f", 0), (None, "g h i", 0)]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "repeated_words"
    ) == normalise_rows(expected)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(create_df(spark, [])).isEmpty()
