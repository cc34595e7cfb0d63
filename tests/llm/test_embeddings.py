import math

import numpy as np
import pyarrow as pa
import pytest

from stridebook.llm.embeddings import Quantiser, group_similar_embeddings
from stridebook.llm.queries import embedding_near_dedup
from tests.llm.corpus import classes, create_df, read_sample_rows
from tests.support import normalise_rows, collect_sorted_rows

VECTOR_SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}


def generate_pairs_with_cosine(rng, cosine, num_pairs, dimensions=64):
    """Generate pairs of unit vectors with exactly the given cosine similarity."""
    base, orthogonal = np.linalg.qr(rng.standard_normal((num_pairs, dimensions, 2)))[
        0
    ].transpose(2, 0, 1)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    unit_vectors, blocking_keys = {}, {}
    for vec_id, embedding, label in rows:
        vector = np.array(embedding or [], np.float32).astype(float)
        if label is not None and vector.any() and np.isfinite(vector).all():
            unit_vectors[vec_id], blocking_keys[vec_id] = vector / np.linalg.norm(
                vector
            ), (label, len(vector))
    neighbours = {
        left: {
            right
            for right in unit_vectors
            if right != left
            and blocking_keys[left] == blocking_keys[right]
            and unit @ unit_vectors[right] >= 0.93
        }
        for left, unit in unit_vectors.items()
    }
    components = classes(
        [row[0] for row in rows], lambda left, right: right in neighbours.get(left, ())
    )
    return normalise_rows(
        (vec_id, len(neighbours.get(vec_id, ())), min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    )


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.93])
def test_cosine_estimates_are_unbiased(cosine):
    vectors, queries = generate_pairs_with_cosine(
        np.random.default_rng(1), cosine, 2000
    )
    quantiser = Quantiser()
    estimates = quantiser.estimate(
        *quantiser.encode(vectors), quantiser.rotate(queries)
    ).diagonal()
    assert estimates.mean() == pytest.approx(cosine, abs=0.007)


def test_error_bound_keeps_pairs_at_threshold_and_prunes_unrelated_pairs():
    vectors, queries = generate_pairs_with_cosine(np.random.default_rng(2), 0.93, 2000)
    quantiser = Quantiser()
    candidate_mask = quantiser.may_reach(
        *quantiser.encode(vectors), quantiser.rotate(queries), 0.93
    )
    assert candidate_mask.diagonal().all()
    assert candidate_mask.sum() - 2000 < candidate_mask.size / 10_000


@pytest.mark.parametrize("tile_values", [262_144, 4_000, 3_000])
def test_similarity_groups_match_brute_force(spark, as_on_a_cluster, tile_values):
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((4, 64))
    vectors = [
        (centroids[i % 4] + 0.27 * rng.standard_normal(64)).tolist() for i in range(300)
    ]
    vectors += [
        vector.tolist()
        for cosine in (0.9299, 0.9301)
        for pair_side in generate_pairs_with_cosine(rng, cosine, 12)
        for vector in pair_side
    ]
    vectors += [vectors[0]] * 150 + [
        [4 * value for value in vectors[1]],
        [1e37 * value for value in vectors[2]],
    ]
    vectors += [
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
        [1.0, 2.1],
    ] * 3
    rows = [(1000 - i, vector, int(i % 3 == 0)) for i, vector in enumerate(vectors)]
    rows += [(1, vectors[0], None), (2, vectors[0], None)]

    actual = collect_sorted_rows(
        group_similar_embeddings(
            create_df(spark, rows, VECTOR_SCHEMA), tile_values=tile_values
        )
    )
    assert actual == brute_force_dedup(rows)
    assert len({neighbour_count for _, neighbour_count, _, _ in actual}) > 20


def test_sample_embedding_groups_match_brute_force(spark, sample_data):
    folder = sample_data / "sf0.01"
    expected = brute_force_dedup(
        read_sample_rows(folder, "embeddings", "vec_id", "embedding", "label")
    )
    assert collect_sorted_rows(embedding_near_dedup(spark, str(folder))) == expected


def test_counts_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (5, [1.0, 0.0], 0),
        (5, [1.0, 0.0], 0),
        (None, [1.0, 0.1], 0),
        (None, [0.0, 1.0], 0),
    ]
    expected = [
        (5, 2, 5, True),
        (5, 2, 5, True),
        (None, 2, 5, False),
        (None, 0, None, True),
    ]
    assert collect_sorted_rows(
        group_similar_embeddings(create_df(spark, rows, VECTOR_SCHEMA))
    ) == normalise_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(create_df(spark, [], VECTOR_SCHEMA)).isEmpty()
