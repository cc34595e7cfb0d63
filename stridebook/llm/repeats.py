"""Find duplicate hashes in a large dataset where most hashes are unique.

One row per hash would need two shuffles: one to count the hashes and one to join the counts back. Instead, hashes are
assigned to buckets of bounded size that co-locate duplicates, and are shuffled once, as one row per batch and bucket.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, explode, lit

from stridebook.session import shuffle_partitions

DEFAULT_BUCKET_SIZE = 262_144
# Buckets are hash-partitioned; several buckets per partition reduce the skew caused by collisions.
_BUCKETS_PER_PARTITION = 4


def explode_repeated(
    df: DataFrame, hashes_col: str, name: str, bucket_size: int = DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Explode the array column `hashes_col` of a staged `df` into column `name`, keeping only repeated hashes.

    Hashes must be non-null 64-bit values. Duplicates within one array count as separate occurrences. `bucket_size`
    affects performance only, not the result.
    """
    df = df.withColumnRenamed(hashes_col, name)
    num_hashes = df.agg(F.sum(array_size(name))).first()[0] or 0
    num_buckets = max(
        math.ceil(num_hashes / bucket_size),
        _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession),
    )
    exploded_df = df.withColumn(name, explode(name))
    columns = exploded_df.columns
    array_cols = [array(column).alias(column) for column in columns]
    packed_df = exploded_df.select(
        *array_cols,
        array(lit(True)).alias("_repeated"),
        lit(0).cast("long").alias("_lot"),
    )

    def filter_repeated(bucket: pa.Table) -> pa.Table:
        _, inverse, counts = np.unique(
            pc.list_flatten(bucket[name]).to_numpy(),
            return_inverse=True,
            return_counts=True,
        )
        is_repeated = (counts[inverse] > 1) | pc.list_flatten(
            bucket["_repeated"]
        ).to_numpy()
        return pa.table(
            {column: pc.list_flatten(bucket[column]) for column in columns}
        ).filter(is_repeated)

    bucketed_df = df.mapInArrow(
        partial(_bucket_hashes, name=name, lots=num_buckets),
        packed_df.schema.toNullable(),
    )
    return bucketed_df.groupBy("_lot").applyInArrow(filter_repeated, exploded_df.schema)


def _bucket_hashes(
    batches: Iterator[pa.RecordBatch], name: str, lots: int
) -> Iterator[pa.RecordBatch]:
    """Distribute each batch's hashes over `lots` buckets, emitting one row per batch and bucket (`_lot`).

    Each row holds the exploded columns as lists. `_repeated` flags hashes that are duplicated within the batch.
    """
    for batch in batches:
        hashes, parent_indices = batch[name].flatten(), pc.list_parent_indices(
            batch[name]
        )
        _, inverse, counts = np.unique(
            hashes.to_numpy(), return_inverse=True, return_counts=True
        )
        positions = np.arange(len(hashes))
        last_positions = np.zeros_like(counts)
        np.maximum.at(last_positions, inverse, positions)
        # One occurrence per batch goes to its hash's bucket. The rest are known duplicates, salted to avoid skew.
        bucket_ids = (
            hashes.to_numpy() % lots + last_positions[inverse] - positions
        ) % lots

        order = np.argsort(bucket_ids)
        starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
        offsets, parent_indices = pa.array(
            np.append(starts, len(order)), pa.int32()
        ), parent_indices.take(order)
        sorted_cols = {
            key: hashes.take(order) if key == name else batch[key].take(parent_indices)
            for key in batch.column_names
        }
        sorted_cols["_repeated"] = pa.array((counts > 1)[inverse[order]])
        list_cols = {
            key: pa.ListArray.from_arrays(offsets, values)
            for key, values in sorted_cols.items()
        }
        yield pa.record_batch(list_cols | {"_lot": bucket_ids[order[starts]]})
