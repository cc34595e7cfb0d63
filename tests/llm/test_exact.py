import hashlib
import re

import duckdb
import pytest

from stridebook.llm import exact
from stridebook.llm.queries import EQUAL_TEXT_GROUPS_SQL, exact_dedup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    create_df,
    generate_text,
    count_text_shuffles,
)
from tests.support import normalise_rows, collect_sorted_rows


def normalise_whitespace(text):
    return re.sub(r"[ \t\n\v\f\r]+", " ", text or "")


def brute_force_dedup(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(normalise_whitespace(text), []).append(doc_id)
    return normalise_rows(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def get_chunks_by_document(spark, rows):
    return {
        row.doc.doc_id: row.chunks
        for row in exact.content_defined_chunks(
            create_df(spark, rows), 32, 1000
        ).collect()
    }


def test_sample_corpus_groups_match_reference_sql(spark, sample_data):
    folder = sample_data / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(str(folder / "documents.parquet")).create_view("documents")
    assert collect_sorted_rows(exact_dedup(spark, str(folder))) == normalise_rows(
        connection.sql(EQUAL_TEXT_GROUPS_SQL).fetchall()
    )


@pytest.mark.parametrize("identifier_bits", [64, 10, 1])
def test_groups_are_exact_despite_chunk_hash_collisions(
    spark, as_on_a_cluster, identifier_bits
):
    text = generate_text(1, 700)
    variants = [
        text,
        text.replace(" ", "\r\n"),
        text.replace(" ", "\t"),
        f" {text}",
        f"{text} ",
        text.upper(),
    ]
    texts = variants + [
        replace_words(text, 699),
        *["hot"] * 40,
        *[f"short {i}" for i in range(20)],
    ]
    rows = (
        list(enumerate(texts))
        + EDGE_CASE_ROWS
        + [(-doc_id, text) for doc_id, text in EDGE_CASE_ROWS]
    )
    groups_df = exact.group_exact_duplicates(
        create_df(spark, rows), identifier_bits=identifier_bits
    )
    assert collect_sorted_rows(groups_df.drop("doc")) == brute_force_dedup(rows)


def test_chunks_respect_max_size_and_reconstruct_text(spark):
    chunks_by_doc = get_chunks_by_document(spark, EDGE_CASE_ROWS)
    assert {
        doc_id: b"".join(chunks).decode() for doc_id, chunks in chunks_by_doc.items()
    } == {doc_id: normalise_whitespace(text) + " " for doc_id, text in EDGE_CASE_ROWS}
    assert (
        max(len(chunk) for chunks in chunks_by_doc.values() for chunk in chunks) == 1000
    )


def test_insertion_changes_only_adjacent_chunks(spark):
    chunks_by_doc = get_chunks_by_document(
        spark,
        [(1, generate_text(1, 3000)), (2, "a new opening " + generate_text(1, 3000))],
    )
    assert len(chunks_by_doc[1]) > 50
    assert len(set(chunks_by_doc[1]) - set(chunks_by_doc[2])) <= 2


def test_keeps_one_unchanged_row_per_group_with_duplicate_or_null_ids(
    spark, as_on_a_cluster
):
    rows = [
        (None, "a b"),
        (7, "a\nb", "x"),
        (7, "a\nb", "w"),
        (8, "a b"),
        (8, "c"),
        (None, "d"),
        (None, "d"),
        (9, None),
    ]
    docs_df = create_df(spark, rows)
    deduped_df = exact.drop_exact_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns and count_text_shuffles(deduped_df) == 1
    )
    expected = [(7, "a\nb", "w"), (8, "c", None), (None, "d", None), (9, None, None)]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "source"
    ) == normalise_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert exact.group_exact_duplicates(create_df(spark, [])).isEmpty()
