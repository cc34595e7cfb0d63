import numpy as np
import pyarrow as pa

from stridebook.llm.words import TokenizedTexts


def test_tokenization_matches_split_on_arbitrary_bytes():
    # The malformed UTF-8 is synthetic test data.
    texts = [
        b"",
        b" a\t\tb\n",
        b"c",
        b"d",
        b" \r\n",
        bytes(range(256)),
        b"\xff\x00 \xc3",
        b"",
    ]
    tokens = TokenizedTexts(pa.array(texts))
    expected = [(i, word) for i, text in enumerate(texts) for word in text.split()]
    positions = np.arange(len(expected))
    assert (
        list(zip(tokens.owners, tokens.joined(positions, positions + 1).to_pylist()))
        == expected
    )
    assert tokens.firsts.tolist() == [0, 0, 2, 3, 4, 4, 7, 9]


def test_ngram_hash_is_independent_of_batch_position_and_whitespace():
    (expected_hash,) = TokenizedTexts(pa.array([b"a bc d"])).run_hashes(3)
    batch_hashes = TokenizedTexts(pa.array([b"ab c d", b"x  a\n\nbc\td "])).run_hashes(
        3
    )
    assert np.flatnonzero(batch_hashes == expected_hash).tolist() == [4]
    assert len(TokenizedTexts(pa.array([b"a b", b""])).run_hashes(3)) == 0
