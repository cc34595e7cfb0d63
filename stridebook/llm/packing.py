"""Pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are randomly assigned to shards of bounded size, so every shard follows the corpus's length distribution and no
source or run of duplicates causes task skew. Each shard starts from a best-fit-decreasing packing (Ding et al., "Fewer
Truncations Improve Language Modeling", ICML 2024) and improves it by local search. Underfull bins move a piece, swap
one for one or swap two for one whenever that increases the sum of squared bin loads. This shifts load from lighter
bins to fuller ones until the lighter ones are empty.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from stridebook.llm.staging import stage
from stridebook.session import shuffle_partitions


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 8_192
) -> DataFrame:
    """Add `sequence_id` and `offset` (contiguous from 0) to rows with a `length`, keeping sequences within `capacity`.

    Existing `sequence_id` and `offset` columns are replaced; all others are preserved. Duplicate rows are packed like
    any others. Raises ValueError if a length is null, below 1 or above `capacity`. Empty input produces empty output.
    Splitting into shards of about `shard_pieces` pieces adds less than one sequence of overhead per shard.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Materialise the row ids before anything depends on them, so shard assignment is stable across task retries.
    indexed_pieces = stage(
        pieces.select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        )
    )
    total_count, valid_count = indexed_pieces.agg(
        count("*"), count_if(col("row.length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length between 1 and {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        order = np.argsort(shard["number"].to_numpy())
        rows = pa.Table.from_struct_array(shard["row"])
        lengths = rows["length"].to_numpy()[order].astype(np.int64)
        bins = refine_packing(lengths, best_fit_decreasing(lengths, capacity), capacity)
        inverse_order = np.argsort(order)
        rows = rows.append_column(
            "sequence_id",
            pa.array((shard["shard"][0].as_py() << 32) + bins[inverse_order]),
        )
        return rows.append_column(
            "offset", pa.array(_offsets(lengths, bins)[inverse_order])
        )

    shard_id = pmod(
        xxhash64("number"), lit(max(1, math.ceil(total_count / shard_pieces)))
    ).cast("int")
    sharded_pieces = indexed_pieces.withColumn("shard", shard_id).repartitionById(
        shuffle_partitions(pieces.sparkSession), "shard"
    )
    schema = (
        StructType(list(pieces.schema.toNullable()))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sharded_pieces.groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the `token_ids` of each `sequence_id`, with its pieces' `doc_ids` and `offsets` for attention masking."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's bin, placing pieces longest first into the fullest bin with enough free space."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        best_fit_index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else (capacity, len(open_bins))
        )
        bins[piece] = bin_id
        insort(open_bins, (free_space - length, bin_id))
    return bins


def refine_packing(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Swap pieces until no swap increases the sum of squared loads or the bin count reaches its lower bound.

    Returns each piece's new bin, numbered consecutively from 0.
    """
    bins = bins.copy()
    loads = np.bincount(bins, lengths).astype(np.int64)
    min_bins = max(
        math.ceil(lengths.sum() / capacity), np.count_nonzero(2 * lengths > capacity)
    )
    improved = True
    while improved and np.count_nonzero(loads) > min_bins:
        improved = False
        movable_pieces = np.flatnonzero(loads[bins] < capacity)
        for bin_id in np.argsort(loads, kind="stable"):
            while 0 < loads[bin_id] < capacity and _try_best_swap(
                bin_id, movable_pieces, lengths, bins, loads, capacity
            ):
                improved = True
    return np.unique(bins, return_inverse=True)[1]


def _try_best_swap(
    bin_id: int,
    movable_pieces: np.ndarray,
    lengths: np.ndarray,
    bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> bool:
    """Apply the best improving swap of zero, one or two pieces in `bin_id` for a movable piece in another bin.

    Updates `bins` and `loads` in place and returns whether a swap was made.
    """
    in_bin = bins[movable_pieces] == bin_id
    candidates = _get_swap_candidates(movable_pieces[in_bin], lengths)
    other_pieces = movable_pieces[~in_bin]
    if not len(other_pieces):
        return False
    candidate_lengths = np.array(sorted(candidates))
    incoming = lengths[other_pieces]
    other_loads = loads[bins[other_pieces]]

    # The gain is convex in the net length moved, so only each piece's smallest or largest feasible candidate can be best.
    min_index = np.searchsorted(
        candidate_lengths, incoming - (capacity - loads[bin_id])
    )
    max_index = (
        np.searchsorted(
            candidate_lengths, incoming + (capacity - other_loads), side="right"
        )
        - 1
    )
    outgoing = candidate_lengths.take([min_index, max_index], mode="clip")
    load_deltas = incoming - outgoing
    gains = (
        load_deltas
        * (loads[bin_id] - other_loads + load_deltas)
        * (min_index <= max_index)
    )

    best_index = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best_index] <= 0:
        return False
    piece = other_pieces[best_index[1]]
    other_bin_id = bins[piece]
    bins[list(candidates[outgoing[best_index]])] = other_bin_id
    bins[piece] = bin_id
    loads[bin_id] += load_deltas[best_index]
    loads[other_bin_id] -= load_deltas[best_index]
    return True


def _get_swap_candidates(
    pieces: np.ndarray, lengths: np.ndarray
) -> dict[int, tuple[int, ...]]:
    """Map each total length reachable with zero, one or two of `pieces` to one such combination."""
    length_counts: Counter[int] = Counter()
    candidates = []
    for piece, length in zip(pieces.tolist(), lengths[pieces].tolist()):
        length_counts[length] += 1
        if length_counts[length] <= 2:
            candidates.append((piece, length))
    pairs = {
        length_a + length_b: (piece_a, piece_b)
        for (piece_a, length_a), (piece_b, length_b) in combinations(candidates, 2)
    }
    return {0: ()} | {length: (piece,) for piece, length in candidates} | pairs


def _offsets(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    order = np.argsort(bins, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(prefix_sums)
    offsets[order] = (
        prefix_sums - prefix_sums[np.searchsorted(bins[order], bins[order])]
    )
    return offsets
