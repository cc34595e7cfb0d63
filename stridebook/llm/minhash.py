"""Cluster similar short texts using MinHash LSH for candidate generation and exact Jaccard similarity for verification.

Texts whose signatures match in one band share a *bucket*. The members of a bucket are collected into a *comparison
group* (the `meeting` column), where a task computes their exact similarities and keeps a spanning forest of the
resulting edges. Candidate pairs are never materialised as rows.

A bucket too large for one group is processed in two passes, without losing connectivity. First, its members are
compared in a ring of overlapping groups, which connects large clusters of near duplicates at linear cost. Then, members
still outside the bucket's largest component are compared with all others, unless they have too many unique shingles
to reach the similarity threshold.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    explode_outer,
    first,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from stridebook.llm.batches import iter_values, iter_weighted_slices
from stridebook.llm.graph import UnionFind, find_connected_components, with_component
from stridebook.llm.hashing import hash_ngrams
from stridebook.llm.repeats import explode_repeated
from stridebook.llm.staging import stage
from stridebook.operators.lookup import lookup_join

_SHINGLES_PER_BATCH = 4_096
_HASHES_PER_BATCH = 65_536
_MEMBERS_PER_BATCH = 512
# A text uses one slot in a comparison group per this many words, which also bounds the group's size in bytes.
_WORDS_PER_SLOT = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for MinHash LSH.

    Attributes:
        min_jaccard: minimum Jaccard similarity between shingle sets for two texts to match.
        shingle_words: number of words per shingle.
        recall: minimum probability that a pair at exactly `min_jaccard` shares a bucket. More similar pairs have a
            higher probability.
        max_hashes: maximum signature length.
        seats: approximate number of texts a bucket can hold before it is split.
        seed: random seed for the hash functions.
    """

    min_jaccard: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    max_hashes: int = 96
    seats: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_jaccard <= 1 and 0 < self.recall < 1 and self.shape):
            raise ValueError(
                "no signature of this length reaches this recall at this similarity"
            )

    @cached_property
    def shape(self) -> tuple[int, int] | None:
        """(bands, hashes per band), with as many hashes per band as `recall` allows, to minimise false positives."""
        for hashes_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // hashes_per_band + 1):
                if (
                    1 - (1 - self.min_jaccard**hashes_per_band) ** num_bands
                    >= self.recall
                ):
                    return num_bands, hashes_per_band
        return None

    def buckets(self, words: Sequence[bytes]) -> np.ndarray:
        """Return one 64-bit bucket id per band for a text of at least `shingle_words` words."""
        return self.span_buckets(words, [(0, len(words))])[0]

    def span_buckets(
        self, words: Sequence[bytes], spans: Sequence[tuple[int, int]]
    ) -> np.ndarray:
        """Return the `buckets` of one or more ordered spans of `words`. Short spans are cheaper to hash in a batch."""
        *boundaries, last_boundary = [
            boundary
            for start, end in spans
            for boundary in (start, end - self.shingle_words + 1)
        ]
        shingles = hash_ngrams(words, self.shingle_words)[:last_boundary]
        permutations, band_multipliers = self._multipliers[:, :, None]
        step = math.ceil(_HASHES_PER_BATCH / len(shingles))
        signatures = np.concatenate(
            [
                np.minimum.reduceat(
                    permutations[start : start + step] * shingles, boundaries, axis=1
                )[:, ::2]
                for start in range(0, len(permutations), step)
            ]
        )
        return (
            (signatures * band_multipliers)
            .reshape(*self.shape, -1)
            .sum(axis=1)
            .T.copy()
            .view(np.int64)
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**64, size=(2, math.prod(self.shape)), dtype=np.uint64
            )
            | 1
        )


def find_bucket_collisions(signatures: DataFrame, banding: MinHashConfig) -> DataFrame:
    """Return the `shared` buckets and their sizes for each distinct text that collides with another.

    `signatures` (`node`, `words`, `buckets`) must be staged. Similar texts match in many bands, so buckets with
    identical members are deduplicated.
    """
    slots = ceil(col("words") / _WORDS_PER_SLOT).alias("seats")
    members = stage(
        explode_repeated(
            signatures.select("node", slots, "buckets"), "buckets", "bucket"
        )
    )

    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.sum("seats").alias("seats"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    distinct_buckets = bucket_stats.groupBy("members", "seats", "roster").agg(
        F.min("bucket").alias("bucket")
    )
    num_tiles = least(
        ceil(col("seats") / banding.seats), ceil(col("members") / 2)
    ).alias("tiles")
    joined = lookup_join(
        members,
        stage(distinct_buckets.select("bucket", num_tiles)),
        "bucket",
        spread_by="node",
    )
    shared_buckets = collect_list(struct("bucket", "tiles")).alias("shared")
    return joined.filter(col("tiles").isNotNull()).groupBy("node").agg(shared_buckets)


def find_similar_components(texts: DataFrame, banding: MinHashConfig) -> DataFrame:
    """Run `graph.find_connected_components` on the verified similarity edges among `texts`.

    `texts` must be staged and hold the rows of `find_bucket_collisions` with a binary `text` column.
    """
    members = texts.select("node", "text", inline("shared"))
    tile = pmod(xxhash64("bucket", "node"), col("tiles"))
    ring_group_id = explode(array_distinct(array(tile, (tile + 1) % col("tiles"))))
    components = find_connected_components(
        _find_verified_edges(members.withColumn("meeting", ring_group_id), banding)
    )

    split_bucket_texts = texts.filter(
        exists("shared", lambda bucket: bucket["tiles"] > 1)
    )
    if split_bucket_texts.isEmpty():
        return components
    edges = _find_verified_edges(
        _build_cross_component_groups(
            stage(_prune_candidates(split_bucket_texts, banding)), components
        ),
        banding,
    )
    return find_connected_components(
        edges.union(components.select("node", "component"))
    )


def _prune_candidates(texts: DataFrame, banding: MinHashConfig) -> DataFrame:
    """Drop texts that share less than `min_jaccard` of their shingles with all other texts combined."""

    @arrow_udf("array<long>")
    def hash_shingles(text_batch: pa.Array) -> pa.Array:
        hash_sets = [
            np.unique(hash_ngrams(text.split(), banding.shingle_words)).view(np.int64)
            for text in iter_values(text_batch)
        ]
        return pa.array(hash_sets, pa.list_(pa.int64()))

    shingle_sets = texts.select("node", hash_shingles("text").alias("shingles"))
    owner = struct("node", size("shingles").alias("size")).alias("owner")
    exploded = shingle_sets.select(owner, "shingles").select(
        "owner", explode_outer("shingles").alias("shingle")
    )
    shingle_frequencies = exploded.groupBy("shingle").agg(
        F.count("*").alias("owners"), first("owner").alias("owner")
    )
    unique_counts = (
        shingle_frequencies.filter(col("owners") == 1)
        .groupBy("owner.node", "owner.size")
        .count()
    )
    below_threshold = unique_counts.filter(
        (col("size") - col("count")) / col("size") < banding.min_jaccard
    )
    return texts.join(below_threshold, "node", "left_anti")


def _build_cross_component_groups(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Build groups that compare each member outside its bucket's largest component with every member of the bucket."""
    members = texts.select("node", inline("shared")).filter(col("tiles") > 1)
    members = stage(with_component(members, components, spread_by="bucket"))
    component_sizes = members.groupBy("bucket", "tiles", "component").count()
    outside_fraction = 1 - F.max("count") / F.sum("count")
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    buckets = component_sizes.groupBy("bucket", "tiles").agg(
        largest_component, ceil(col("tiles") * outside_fraction).alias("parties")
    )
    unresolved_buckets = stage(buckets.filter(col("parties") > 0).drop("tiles"))

    num_probe_tiles = col("parties")
    num_tiles = col("tiles")
    node_hash = xxhash64("node")
    base_group_ids = transform(
        _index_range(num_probe_tiles),
        lambda probe_tile: probe_tile * num_tiles + pmod(node_hash, num_tiles),
    )
    probe_group_ids = transform(
        _index_range(num_tiles),
        lambda tile: pmod(node_hash, num_probe_tiles) * num_tiles + tile,
    )
    group_ids = when(col("component") == col("largest"), base_group_ids).otherwise(
        array_union(base_group_ids, probe_group_ids)
    )
    candidates = lookup_join(
        members, unresolved_buckets, "bucket", spread_by="node"
    ).filter(num_probe_tiles.isNotNull())
    return candidates.join(texts, "node").select(
        "bucket", explode(group_ids).alias("meeting"), "node", "text"
    )


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _find_verified_edges(members: DataFrame, banding: MinHashConfig) -> DataFrame:
    groups = members.groupBy("bucket", "meeting").agg(
        collect_list(struct("node", "text")).alias("present")
    )
    return groups.select("present").mapInArrow(
        partial(_verify_candidates, banding=banding), "node binary, root binary"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], banding: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["present"]
        for chunk in iter_weighted_slices(
            groups, groups.value_lengths().to_numpy(), _MEMBERS_PER_BATCH
        ):
            members, group_ends = (
                chunk.flatten(),
                chunk.value_lengths().to_numpy().cumsum().tolist(),
            )
            texts = members.field("text").to_pylist()
            edges = [
                np.add(
                    np.nonzero(
                        compute_pairwise_jaccard(
                            texts[start:end], banding.shingle_words
                        )
                        >= banding.min_jaccard
                    ),
                    start,
                )
                for start, end in pairwise([0, *group_ends])
            ]
            union_find = UnionFind(len(members))
            union_find.link(*np.concatenate(edges, axis=1))
            yield union_find.links(members.field("node"))


def compute_pairwise_jaccard(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Return the exact Jaccard similarity matrix of the texts' shingle sets, comparing words rather than hashes."""
    shingle_sets = (
        set(zip(*[words[shift:] for shift in range(shingle_words)]))
        for words in map(bytes.split, texts)
    )
    if len(texts) == 2:
        left, right = shingle_sets
        intersection_size = len(left & right)
        similarity = intersection_size / (len(left) + len(right) - intersection_size)
        return np.array([[1, similarity], [similarity, 1]])

    shingle_to_id: dict[tuple[bytes, ...], int] = {}
    ids_per_text = [
        [shingle_to_id.setdefault(shingle, len(shingle_to_id)) for shingle in shingles]
        for shingles in shingle_sets
    ]
    sizes = np.array([len(ids) for ids in ids_per_text])
    flat_ids = np.concatenate(ids_per_text)

    # Only shingles that occur in at least two texts can contribute to an intersection.
    is_shared = np.bincount(flat_ids) > 1
    rows = np.repeat(np.arange(len(ids_per_text)), sizes)[is_shared[flat_ids]]
    columns = is_shared.cumsum()[flat_ids[is_shared[flat_ids]]] - 1
    intersection_sizes = np.zeros((len(ids_per_text), len(ids_per_text)))
    for start in range(0, is_shared.sum(), _SHINGLES_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        incidence = np.zeros(
            (len(ids_per_text), columns[in_batch].max() + 1 - start), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
