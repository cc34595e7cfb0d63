import random
from collections import Counter

import pyarrow as pa
import pytest

from stridebook.llm.repeats import DEFAULT_BUCKET_SIZE, _bucket_hashes, explode_repeated
from stridebook.llm.staging import stage
from tests.llm.corpus import create_df
from tests.support import normalise_rows, collect_sorted_rows

HASHES_SCHEMA = {"owner": pa.int64(), "hashes": pa.list_(pa.int64())}


@pytest.mark.parametrize("lot_size", [DEFAULT_BUCKET_SIZE, 7])
def test_keeps_all_duplicate_hash_occurrences_and_drops_unique_hashes(
    spark, as_on_a_cluster, lot_size
):
    rng = random.Random(1)
    hash_pool = [rng.randrange(-(2**63), 2**63) for _ in range(1500)]
    rows = [(owner, [5, *rng.choices(hash_pool, k=owner % 9)]) for owner in range(300)]
    rows += [
        (None, [-(2**63), 2**63 - 1]),
        (300, []),
        (301, None),
        (302, [0, 0, 1, 2**63 - 1]),
        (303, [-(2**63)]),
    ]
    exploded_rows = [(owner, value) for owner, hashes in rows for value in hashes or []]
    hash_counts = Counter(value for _, value in exploded_rows)

    result_df = explode_repeated(
        stage(create_df(spark, rows, HASHES_SCHEMA).select(*HASHES_SCHEMA)),
        "hashes",
        "value",
        lot_size,
    )
    assert collect_sorted_rows(result_df, "owner", "value") == normalise_rows(
        row for row in exploded_rows if hash_counts[row[1]] > 1
    )


def test_skewed_hash_does_not_overfill_a_bucket():
    (bucketed_batch,) = _bucket_hashes(
        [pa.record_batch({"value": [[5]] * 10_000})], "value", 100
    )
    assert bucketed_batch["value"].value_lengths().to_pylist() == [100] * 100
