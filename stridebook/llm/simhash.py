"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and an exact, tiled Hamming distance search.

Two fingerprints at Hamming distance d have population counts (popcounts) at most d apart. Distinct fingerprints are
therefore grouped by popcount into cells, which are split into tiles of bounded size. Only tiles whose popcounts are
within the search radius are compared, using NumPy's XOR and bit count. No pair within the radius is missed.

The bound also holds for the summed popcount differences of the fingerprint's halves, quarters or bytes, and tightens
with more segments: a radius of 4 leaves 57%, 33%, 9% and 0.4% of unrelated pairs to compare. Tiling uses as many
segments as the corpus size supports. The cost is still superlinear in corpus size, the trade-off for an exact search.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from stridebook.llm.batches import iter_values
from stridebook.llm.documents import document_key, filter_kept_documents, text_bytes
from stridebook.llm.graph import (
    UnionFind,
    find_connected_components,
    with_representatives,
)
from stridebook.llm.staging import stage
from stridebook.session import shuffle_partitions

SHINGLE_SEED = 42
# Approximate number of equally sized cells that random fingerprints fall into, keyed by number of segments.
_CELLS = {1: 14, 2: 100, 4: 2_600, 8: 450_000}
_SHINGLES_PER_BATCH = 65_536
_COMPARISONS_PER_BATCH = 131_072


def group_by_simhash(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most `max_distance` bits.

    Returns one row per document with `doc_id`, `fingerprint` (16 hex digits), `component_id` (the group's smallest
    id), `group_size`, `kept` (true for the group's representative) and the document key `doc`.

    Null and empty texts have fingerprint zero and are linked like any other text. Texts are never truncated.
    See `documents` for the handling of null and duplicate ids. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "shingles need a word at least, and the distance must be between 0 and 64"
        )
    fingerprints_df = stage(
        docs_df.select(
            document_key(), fingerprint(text_bytes(), shingle_words).alias("node")
        ).distinct()
    )
    edges_df = link_similar_fingerprints(
        fingerprints_df.select("node"), max_distance, tile_rows
    )
    return with_representatives(
        fingerprints_df, find_connected_components(edges_df), "doc"
    ).select(
        "doc.doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        "group_size",
        (col("doc") == col("leader")).alias("kept"),
        "doc",
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one document from each `group_by_simhash` group, preserving all input columns."""
    return filter_kept_documents(
        docs_df, group_by_simhash(docs_df, shingle_words, max_distance)
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a binary `text` column as a signed 64-bit integer.

    ASCII letters are lowercased. Each shingle of `shingle_words` words, or the whole text if shorter, is joined with
    spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the shingle hashes.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in iter_values(texts)],
            pa.int64(),
        )

    return fingerprint_udf(text)


def link_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connectivity as all `node` pairs within `max_distance` bits."""
    row_count = fingerprints_df.count()
    num_segments = max(
        n
        for n, num_cells in _CELLS.items()
        if n == 1 or num_cells * tile_rows <= row_count
    )
    popcounts_df = fingerprints_df.distinct().withColumn(
        "cell", _population_counts(col("node"), num_segments)
    )
    cells_df = stage(
        popcounts_df.groupBy("cell").agg(ceil(count("*") / tile_rows).alias("tiles"))
    )
    tiles_df = stage(
        popcounts_df.join(cells_df, "cell")
        .groupBy("cell", pmod(xxhash64("node"), col("tiles")).alias("tile"))
        .agg(collect_list("node").alias("members"))
    )
    tile_pairs_df = (
        _build_tile_pairs(cells_df, num_segments, max_distance)
        .join(
            tiles_df.toDF("other_cell", "other_tile", "others"),
            ["other_cell", "other_tile"],
        )
        # Tiles are small relative to their compute cost, so Spark must not coalesce these partitions by size.
        .repartition(shuffle_partitions(fingerprints_df.sparkSession), "cell", "tile")
        .join(tiles_df, ["cell", "tile"])
    )
    compare_tiles = partial(_compare_tiles, max_distance=max_distance)
    return tile_pairs_df.select("members", "others").mapInArrow(
        compare_tiles, "node long, root long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[shift:] for shift in range(min(shingle_words, len(words)))]),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while block := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(block, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(block) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _population_counts(value: Column, num_segments: int) -> Column:
    width = 64 // num_segments
    return array(
        *[
            bit_count(shiftrightunsigned(shiftleft(value, offset), 64 - width))
            for offset in range(0, 64, width)
        ]
    )


def _build_tile_pairs(
    cells_df: DataFrame, num_segments: int, max_distance: int
) -> DataFrame:
    """Return unique tile pairs, including self-pairs, whose popcounts are within L1 distance `max_distance`."""
    neighbours_df = cells_df.select(
        "cell",
        "tiles",
        array().cast("array<int>").alias("other_cell"),
        lit(max_distance).alias("left"),
    )
    for segment in range(num_segments):
        neighbours_df = neighbours_df.withColumn(
            "step", explode(sequence(-col("left"), col("left")))
        ).select(
            "cell",
            "tiles",
            array_append("other_cell", col("cell")[segment] + col("step")).alias(
                "other_cell"
            ),
            (col("left") - F.abs("step")).alias("left"),
        )
    return (
        neighbours_df.filter(col("cell") <= col("other_cell"))
        .join(cells_df.toDF("other_cell", "other_tiles"), "other_cell")
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumn("other_tile", explode(sequence(lit(0), col("other_tiles") - 1)))
        .filter((col("cell") != col("other_cell")) | (col("tile") <= col("other_tile")))
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(batch["members"], batch["others"]):
            left, right = (
                tile.values.to_numpy().view(np.uint64)
                for tile in (left_tile, right_tile)
            )
            union_find = UnionFind(len(left) + len(right))
            for rows, columns in _iter_candidate_blocks(left, right, max_distance):
                matches = np.flatnonzero(
                    np.bitwise_count(left[rows, None] ^ right[columns]) <= max_distance
                )
                union_find.link(
                    rows[matches // len(columns)],
                    len(left) + columns[matches % len(columns)],
                )
            edges = union_find.links(
                pa.concat_arrays([left_tile.values, right_tile.values])
            )
            yield edges.filter(edges["node"].to_numpy() != edges["root"].to_numpy())


def _iter_candidate_blocks(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cache-sized index blocks for a tile pair, pruning candidates by their per-quarter popcounts."""
    left_order, left_cells, left_sizes = _group_by_quarter_popcounts(left)
    right_order, right_cells, right_sizes = _group_by_quarter_popcounts(right)
    for cell, (start, end) in zip(left_cells, pairwise([0, *left_sizes.cumsum()])):
        columns = right_order[
            np.repeat(
                np.abs(right_cells - cell).sum(axis=1) <= max_distance, right_sizes
            )
        ]
        if len(columns):
            block_rows = max(1, _COMPARISONS_PER_BATCH // len(columns))
            for block_start in range(start, end, block_rows):
                yield left_order[
                    block_start : min(block_start + block_rows, end)
                ], columns


def _group_by_quarter_popcounts(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group `values` by per-quarter popcounts, returning the sort indices and each group's popcounts and size."""
    keys = np.bitwise_count(values.view(np.uint16)).view(np.uint32)
    cells, sizes = np.unique(keys, return_counts=True)
    return np.argsort(keys), cells.view(np.int8).reshape(-1, 4), sizes
