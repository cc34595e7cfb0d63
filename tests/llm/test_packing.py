import math
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridebook.llm import packing
from stridebook.llm.queries import sequence_packing
from stridebook.llm.tokens import (
    CachedWordEncoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, generate_text, read_sample_rows
from tests.support import normalise_rows, collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"


def compute_expected_pieces(rows, name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def check_contiguous_and_get_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, sample_data):
    folder = sample_data / "sf0.01"
    packed_df = sequence_packing(spark, str(folder))
    pieces = compute_expected_pieces(
        read_sample_rows(folder, "documents", "doc_id", "text"), WORD_BPE, 4096
    )
    expected = normalise_rows((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    sequence_lengths = check_contiguous_and_get_lengths(packed_df)
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_BPE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_and_duplicate_rows_round_trip_through_sequences(
    spark, name, by_word
):
    rows = (
        EDGE_CASE_ROWS
        + [(1, generate_text(1, 30))] * 300
        + [(None, "a " * 511), (None, "a " * 512)]
    )
    packed_df = packing.pack_pieces(
        tokenize_into_pieces(
            create_df(spark, rows), get_tokenizer_path(name), 1, 512, by_word
        ),
        512,
        shard_pieces=200,
    )
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == normalise_rows(compute_expected_pieces(rows, name, 512))
    assert max(check_contiguous_and_get_lengths(packed_df)) == 512

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.token_ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.token_ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer_json = Path(get_tokenizer_path(WORD_BPE)).read_text(encoding="utf-8")
    encoder = CachedWordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_case_strings = st.sampled_from(
        [
            " ",
            "\n",
            "\v",
            "\x1c",
            "\x85",
            "\u00a0",
            "\u0301",
            "'s",
            "Σ",
            "İ",
            "<|endoftext|>",
            "12",
        ]
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(edge_case_strings | st.text(max_size=4)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))
        ] == expected

    assert_encodings_match()


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    initial_bins = packing.best_fit_decreasing(lengths, 10)
    assert initial_bins.max() == 2
    assert np.bincount(
        packing.refine_packing(lengths, initial_bins, 10), lengths
    ).tolist() == [10, 10]


def test_local_search_swaps_two_for_one_when_no_other_move_improves_packing():
    lengths = np.array([12, 3, 4, 8, 8, 2, 3])
    initial_bins = np.array([0, 0, 0, 1, 1, 1, 2])
    assert np.bincount(
        packing.refine_packing(lengths, initial_bins, 20), lengths
    ).tolist() == [20, 20]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=40))
def test_local_search_respects_capacity_and_never_worsens_packing(sizes):
    lengths = np.array(sizes)
    initial_bins = packing.best_fit_decreasing(lengths, 50)
    loads_before, loads_after = (
        np.bincount(bins, lengths)
        for bins in (initial_bins, packing.refine_packing(lengths, initial_bins, 50))
    )
    assert loads_after.min() > 0 and loads_after.max() <= 50
    assert (
        len(loads_after) <= len(loads_before)
        and (loads_after**2).sum() >= (loads_before**2).sum()
    )


def test_packing_preserves_columns_and_rejects_oversized_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(3, "x", "y", 9, 9)],
        "length int, row string, shard string, number int, offset int",
    )
    assert collect_sorted_rows(packing.pack_pieces(pieces_df, 3)) == [
        (3, "x", "y", 9, 0, 0)
    ]
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(pieces_df, 2)


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_pieces(
        tokenize_into_pieces(create_df(spark, []), get_tokenizer_path(WORD_BPE), 1, 8),
        8,
    ).isEmpty()
