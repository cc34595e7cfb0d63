"""Near-duplicate vector detection using randomised binary quantisation (Gao and Long, "RaBitQ", SIGMOD 2024).

A unit vector x is randomly rotated and quantised to the signs of its coordinates, giving its *code* s. Each code has a
*correction* factor, c = <s, x> for s scaled to length 1. For any other unit vector y, <s, y> / c is an unbiased
estimate of the cosine similarity r of x and y, with standard deviation sqrt((1 - c^2) (1 - r^2) / (bits - 1)) / c.

Each label's vectors are partitioned into tiles of bounded size. Candidate generation joins each tile to only the codes
of the label's other tiles, avoiding a shuffle of their full vectors. A pair is pruned if its estimate is below the
threshold by more than the error bound. Full vectors are fetched only for the remaining candidates, whose cosine
similarity is recomputed in double precision.

All pairs within a label are estimated, so the cost is quadratic in its number of distinct vectors, balanced across
tasks. Labels are intended to be cluster IDs, with more clusters for a larger corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_length,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stridebook.llm.graph import (
    UnionFind,
    find_connected_components,
    with_representatives,
)
from stridebook.llm.staging import stage
from stridebook.operators.lookup import lookup_join

_ROWS_PER_BLOCK = 256


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser and cosine similarity estimator. Codes use one bit per dimension, padded to a multiple of 64.

    Attributes:
        seed: random seed for the rotation matrix.
        deviations: width of the confidence bound in standard deviations. At 5, the false negative rate is one in
            three million for pairs at the threshold, and far lower for more similar pairs.
    """

    seed: int = 0
    deviations: float = 5.0
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate unit vectors (one per row) into the code space."""
        dimensions = unit_vectors.shape[1]
        if dimensions not in self._rotations:
            gaussian = np.random.default_rng(self.seed).standard_normal(
                (64 * math.ceil(dimensions / 64), dimensions)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dimensions] = (q * np.sign(r.diagonal())).T.astype(
                np.float32
            )
        return unit_vectors.astype(np.float32) @ self._rotations[dimensions]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed codes and correction factors for `unit_vectors`."""
        rotated = self.rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(rotated.shape[1])

    def estimate(
        self, codes: np.ndarray, corrections: np.ndarray, rotated: np.ndarray
    ) -> np.ndarray:
        """Estimate pairwise cosine similarity between quantised vectors (rows) and rotated vectors (columns)."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return (signs / (corrections[:, None] * math.sqrt(signs.shape[1]))) @ rotated.T

    def may_reach(
        self,
        codes: np.ndarray,
        corrections: np.ndarray,
        rotated: np.ndarray,
        min_cosine: float,
    ) -> np.ndarray:
        """Return a mask of the pairs whose true similarity could reach `min_cosine` within the confidence bound."""
        variances = (
            np.maximum(1 / corrections**2 - 1, 0)
            * (1 - min_cosine**2)
            / (rotated.shape[1] - 1)
        )
        float32_tolerance = 1e-4
        lower_bounds = (
            min_cosine - self.deviations * np.sqrt(variances) - float32_tolerance
        )
        return self.estimate(codes, corrections, rotated) >= lower_bounds[:, None]


def group_similar_embeddings(
    vectors_df: DataFrame,
    min_cosine: float = 0.93,
    quantiser: Quantiser = Quantiser(),
    tile_values: int = 262_144,
) -> DataFrame:
    """Group rows (`vec_id`, `embedding`, `label`) that share a label and have cosine similarity >= `min_cosine`.

    For each row, returns `vec_id`, `n_links` (number of other rows matched directly), `component_id` (the smallest ID
    in its connected component) and `kept` (whether that is the row's own ID). Each tile holds roughly `tile_values`
    vector elements. Identical vectors are deduplicated before comparison.

    A row has no matches if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    value. Vectors of different dimensions never match. IDs may be null or duplicated: every row counts as a vector,
    and a null ID represents a group only if it has no non-null ID. Extra columns are ignored. Empty input produces
    empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    quantised_df = stage(_quantise_vectors(vectors_df, quantiser))
    tiles_df = stage(
        _build_tiles(quantised_df.filter(col("node").isNotNull()), tile_values)
    )
    options = {"quantiser": quantiser, "min_cosine": min_cosine}

    candidates_df = _build_tile_pairs(tiles_df).mapInArrow(
        partial(_find_candidates, **options),
        "space string, tile long, other_tile long, places array<int>",
    )
    candidate_vectors_df = candidates_df.join(
        tiles_df.withColumnRenamed("tile", "other_tile"), ["space", "other_tile"]
    ).select(
        *candidates_df.columns,
        transform("places", lambda index: get("members", index)).alias("others"),
    )
    verify = partial(_verify_candidates, **options)
    verified_df = stage(
        candidate_vectors_df.join(tiles_df, ["space", "tile"]).mapInArrow(
            verify, "node binary, root binary, links long"
        )
    )

    exact_match_counts_df = tiles_df.select(inline("members")).select(
        "node", (col("copies") - 1).alias("links")
    )
    match_counts_df = (
        verified_df.drop("root").union(exact_match_counts_df).filter(col("links") > 0)
    )
    degrees_df = match_counts_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = stage(
        lookup_join(
            quantised_df.select("vec_id", "node"),
            stage(degrees_df),
            "node",
            spread_by="vec_id",
        )
    )
    return with_representatives(
        nodes_df, find_connected_components(verified_df), "vec_id"
    ).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        col("leader").alias("component_id"),
        col("vec_id").eqNullSafe(col("leader")).alias("kept"),
    )


def _quantise_vectors(vectors_df: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Add `code`, `correction`, `space` (blocking key of dimension and label) and `node` (hash of space and vector)."""

    @arrow_udf("node binary, code binary, correction float")
    def encode(blocking_keys: pa.Array, embeddings: pa.Array) -> pa.Array:
        rows = [None] * len(blocking_keys)
        lengths = embeddings.value_lengths().fill_null(0).to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            indices = np.flatnonzero(lengths == length)
            unit_vectors = _to_unit_vectors(embeddings.take(indices))
            for index, unit_vector, code, correction in zip(
                indices, unit_vectors, *quantiser.encode(unit_vectors)
            ):
                node = xxhash.xxh3_128_digest(
                    blocking_keys[index].as_py().encode() + unit_vector.tobytes()
                )
                rows[index] = (node, code.tobytes(), correction)
        return pa.array(
            rows,
            pa.struct(
                {"node": pa.binary(), "code": pa.binary(), "correction": pa.float32()}
            ),
        )

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    is_valid_vector = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    validated_df = vectors_df.select(
        col("vec_id").cast("long"),
        concat_ws(":", size("embedding"), col("label").cast("string")).alias("space"),
        when(col("label").isNotNull() & is_valid_vector, col("embedding")).alias(
            "embedding"
        ),
    )
    return validated_df.withColumn("coded", encode("space", "embedding")).select(
        *validated_df.columns, "coded.*"
    )


def _build_tiles(quantised_df: DataFrame, tile_values: int) -> DataFrame:
    """Hash-partition each `space` into tiles, with the distinct vectors in `members` and the tile count in `tiles`."""
    value_columns = ["embedding", "code", "correction"]
    first_value_aggs = [first(name).alias(name) for name in value_columns]
    distinct_df = stage(
        quantised_df.groupBy("space", "node").agg(
            count("*").alias("copies"), *first_value_aggs
        )
    )
    tile_counts_df = stage(
        distinct_df.groupBy("space").agg(
            ceil(F.sum(bit_length("code")) / tile_values).alias("tiles")
        )
    )
    return (
        lookup_join(distinct_df, tile_counts_df, "space", spread_by="node")
        .groupBy("space", "tiles", pmod(xxhash64("node"), col("tiles")).alias("tile"))
        .agg(
            sort_array(collect_list(struct("node", "copies", *value_columns))).alias(
                "members"
            )
        )
    )


def _build_tile_pairs(tiles_df: DataFrame) -> DataFrame:
    """Build each tile pair in a `space` once, using cyclic offsets up to half the tile count to balance the load."""
    other_tile = col("other_tile")
    tile_count = col("tiles")
    max_offset = floor(
        (tile_count - when(2 * other_tile < tile_count, 0).otherwise(1)) / 2
    )
    codes_df = (
        tiles_df.select(
            "space",
            "tiles",
            col("tile").alias("other_tile"),
            "members.code",
            "members.correction",
        )
        .withColumn("step", explode(sequence(lit(0), max_offset)))
        .select(
            "space",
            ((other_tile + col("step")) % tile_count).alias("tile"),
            "other_tile",
            "code",
            "correction",
        )
    )
    return codes_df.join(
        tiles_df.select("space", "tile", "members.embedding"), ["space", "tile"]
    )


def _find_candidates(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """For each tile pair, yield the indices (`places`) of the quantised vectors not pruned by the confidence bound."""
    for batch in batches:
        candidate_lists = []
        for tile_pair in batch.to_struct_array():
            rotated = quantiser.rotate(_to_unit_vectors(tile_pair["embedding"].values))
            codes = _to_code_matrix(tile_pair["code"].values)
            corrections = tile_pair["correction"].values.to_numpy()
            candidate_indices = []
            for block in _split_row_blocks(len(codes)):
                candidate_mask = quantiser.may_reach(
                    codes[block], corrections[block], rotated, min_cosine
                )
                candidate_indices += block[
                    _deduplicate_pairs(candidate_mask, tile_pair, block).any(axis=1)
                ].tolist()
            candidate_lists.append(candidate_indices or None)
        pair_keys = batch.select(["space", "tile", "other_tile"])
        yield pair_keys.append_column(
            "places", pa.array(candidate_lists, pa.list_(pa.int32()))
        ).drop_null()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Check exact similarity per tile pair and yield each matched `node`, its `root` and its match count (`links`)."""
    for batch in batches:
        for tile_pair in batch.to_struct_array():
            candidates = tile_pair["others"].values
            candidate_indices = tile_pair["places"].values.to_numpy()
            combined = pa.concat_arrays(
                [
                    candidates.cast(tile_pair["members"].values.type),
                    tile_pair["members"].values,
                ]
            )
            unit_vectors = _to_unit_vectors(combined.field("embedding"))
            row_counts = combined.field("copies").to_numpy()
            codes = _to_code_matrix(candidates.field("code"))
            corrections = candidates.field("correction").to_numpy()
            rotated = quantiser.rotate(unit_vectors[len(candidates) :])
            union_find = UnionFind(len(combined))
            match_counts = np.zeros(len(combined), np.int64)
            for block in _split_row_blocks(len(candidates)):
                candidate_mask = quantiser.may_reach(
                    codes[block], corrections[block], rotated, min_cosine
                )
                candidate_mask = _deduplicate_pairs(
                    candidate_mask, tile_pair, candidate_indices[block]
                )
                member_indices = np.flatnonzero(candidate_mask.any(axis=0))
                similarities = (
                    unit_vectors[block]
                    @ unit_vectors[len(candidates) + member_indices].T
                )
                rows, columns = np.nonzero(
                    candidate_mask[:, member_indices] & (similarities >= min_cosine)
                )
                left = block[rows]
                right = len(candidates) + member_indices[columns]
                union_find.link(left, right)
                np.add.at(match_counts, left, row_counts[right])
                np.add.at(match_counts, right, row_counts[left])
            nodes = combined.field("node")
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes.take(union_find.roots),
                    "links": match_counts,
                }
            ).filter(match_counts > 0)


def _deduplicate_pairs(
    candidate_mask: np.ndarray, tile_pair: pa.StructScalar, row_indices: np.ndarray
) -> np.ndarray:
    """When a tile is paired with itself, keep only the upper triangle to drop self-matches and symmetric pairs."""
    if tile_pair["tile"] != tile_pair["other_tile"]:
        return candidate_mask
    return candidate_mask & (row_indices[:, None] < np.arange(candidate_mask.shape[1]))


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Rescale first to avoid overflow or underflow when computing the norm.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_code_matrix(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


def _split_row_blocks(row_count: int) -> list[np.ndarray]:
    return np.array_split(np.arange(row_count), math.ceil(row_count / _ROWS_PER_BLOCK))
