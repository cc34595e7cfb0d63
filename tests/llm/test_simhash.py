import random

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit

from stridebook.llm import simhash
from stridebook.llm.graph import find_connected_components
from stridebook.llm.queries import simhash_near_dedup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    classes,
    replace_words,
    create_df,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_by_key, normalise_rows, collect_sorted_rows


def compute_expected_fingerprint(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force(rows):
    fingerprints = {doc_id: compute_expected_fingerprint(text) for doc_id, text in rows}
    components = classes(
        fingerprints,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4,
    )
    return normalise_rows(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_data):
    folder = sample_data / "sf0.01"
    actual = collect_sorted_rows(
        simhash_near_dedup(spark, str(folder)), "doc_id", "fingerprint", "component_id"
    )
    assert actual == brute_force(
        read_sample_rows(folder, "documents", "doc_id", "text")
    )


def test_near_duplicate_and_edge_case_groups_match_brute_force(spark, as_on_a_cluster):
    near_duplicates = [
        (i, replace_words(generate_text(1, 300), *range(i, 5 * i, 12)))
        for i in range(40)
    ]
    rows = (
        near_duplicates
        + [(100 + i, generate_text(2, 30)) for i in range(60)]
        + EDGE_CASE_ROWS
    )
    actual = collect_sorted_rows(
        simhash.group_by_simhash(create_df(spark, rows), tile_rows=4),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == brute_force(rows)
    assert (
        1
        < len({component_id for doc_id, _, component_id in actual if doc_id < 40})
        < 40
    )


@pytest.mark.parametrize("parts", [1, 2, 4, 8])
def test_tile_pruning_preserves_connected_components(spark, monkeypatch, parts):
    monkeypatch.setattr(simhash, "_CELLS", {parts: 0})
    rng = random.Random(parts)
    fingerprints = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(150)]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 5])))
        )
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]

    edges_df = simhash.link_similar_fingerprints(
        spark.createDataFrame(pa.table({"node": signed_fingerprints})), 4, tile_rows=16
    )
    expected = classes(
        signed_fingerprints,
        lambda left, right: ((left ^ right) % 2**64).bit_count() <= 4,
    )
    assert collect_by_key(find_connected_components(edges_df), "node", "component") == {
        node: component for node, component in expected.items() if node != component
    }


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    docs_df = create_df(
        spark,
        [
            (None, text_a),
            (7, text_a),
            (7, text_a),
            (8, text_a),
            (8, text_b),
            (None, generate_text(3, 50)),
        ],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == normalise_rows(
        [(7, text_a), (8, text_b), (None, generate_text(3, 50))]
    )


def test_invalid_utf8_is_hashed_as_raw_bytes(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    fingerprint_df = spark.range(1).select(simhash.fingerprint(lit(b"\xff\xfe"), 4))
    assert fingerprint_df.first()[0] % 2**64 == xxhash.xxh64_intdigest(b"\xff\xfe", 42)


def test_empty_input_returns_no_rows(spark):
    assert simhash.group_by_simhash(create_df(spark, [])).isEmpty()
