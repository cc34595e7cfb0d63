"""Helpers to split and coalesce Arrow batches, keeping task memory usage independent of the input batch size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType


def to_spark_type(arrow_type: pa.DataType) -> DataType:
    """Convert an Arrow type to a Spark type, so a task's output schema is declared only once."""
    return from_arrow_type(arrow_type)


def to_record_batch(
    rows: Sequence[tuple | dict], schema: pa.StructType
) -> pa.RecordBatch:
    """Build a record batch from `rows`, with one column per field of `schema`."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, schema))


def iter_values(column: pa.Array) -> Iterator:
    """Lazily convert the values of `column` to Python objects."""
    return (value.as_py() for value in column)


def iter_weighted_slices(
    column: pa.Array, weights: np.ndarray, target_weight: int
) -> Iterator[pa.Array]:
    """Yield consecutive non-empty slices of `column` whose `weights` sum to roughly `target_weight`."""
    slice_ids = (np.cumsum(weights) - weights) // target_weight
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(column)]):
        yield column[start:end]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.StructArray]:
    """Yield slices of `batches` with roughly `target_bytes` bytes in the `text` column."""
    for batch in batches:
        yield from iter_weighted_slices(
            batch.to_struct_array(),
            pc.binary_length(batch["text"]).to_numpy(),
            target_bytes,
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of roughly `target_rows` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
