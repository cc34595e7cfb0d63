"""Calling an outside service for every row, from the executors, with bounded concurrency and rate, and retries."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from stridebook.operators.ordering import number_rows
from stridebook.session import staged


@dataclass(frozen=True)
class CallPolicy:
    """How hard a service may be pressed.

    Attributes:
        connections: calls in flight across the whole cluster. A task keeps several open if need be.
        attempts: tries per row before its error is recorded.
        first_pause_s: wait before the second try; it doubles with every further one.
        calls_per_second: the service's rate limit, of which each connection gets an equal part; None for no limit.
        rows_per_commit: results are stored after so many rows, so a stop repeats no more calls than that.
    """

    connections: int = 8
    attempts: int = 3
    first_pause_s: float = 1.0
    calls_per_second: float | None = None
    rows_per_commit: int = 50_000


def foreach_chunk(
    rows: DataFrame,
    order: Sequence[str],
    size: int,
    handle: Callable[[DataFrame], object],
) -> None:
    """Compute `rows` once, and give them to `handle` in `order`, at most `size` at a time."""
    with staged(rows) as backlog:
        count = backlog.count()
        if count <= size:
            handle(backlog)
            return
        with staged(number_rows(backlog, order, "_place")) as numbered:
            for first in range(1, count + 1, size):
                handle(
                    numbered.where(col("_place").between(first, first + size - 1)).drop(
                        "_place"
                    )
                )


def call_per_row(
    rows: DataFrame,
    service: Callable[..., Mapping[str, object] | None],
    arguments: Sequence[str],
    answer: Mapping[str, DataType],
    policy: CallPolicy,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add the fields of the service's `answer`, the `attempts` made, and the last `error` of a call that failed.

    `service` gets the `arguments` columns of one row; each task starts its rows' calls in `order`. A failing
    call never fails the task. The calls happen whenever the result is computed, so write it exactly once. A task
    that is lost and retried repeats its calls.
    """
    added = {**answer, "attempts": IntegerType(), "error": StringType()}
    added_schema = StructType([StructField(name, kind) for name, kind in added.items()])
    added_arrow = to_arrow_schema(added_schema)
    pauses = [0.0] + [
        policy.first_pause_s * 2**retry for retry in range(policy.attempts - 1)
    ]
    least_interval_s = (
        policy.connections / policy.calls_per_second if policy.calls_per_second else 0.0
    )
    tasks = min(policy.connections, rows.sparkSession.sparkContext.defaultParallelism)
    threads = policy.connections // tasks

    def ask(values: tuple) -> dict[str, object]:
        for attempt, pause in enumerate(pauses, start=1):
            if pause:
                time.sleep(pause)
            free_at = time.monotonic() + least_interval_s
            try:
                return {**(service(*values) or {}), "attempts": attempt}
            except Exception as error:
                failure = f"{type(error).__name__}: {error}"
            finally:
                if (wait := free_at - time.monotonic()) > 0:
                    time.sleep(wait)
        return {"attempts": len(pauses), "error": failure}

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                calls = zip(*[batch.column(name).to_pylist() for name in arguments])
                answers = pa.RecordBatch.from_pylist(
                    list(pool.map(ask, calls)), added_arrow
                )
                yield pa.RecordBatch.from_arrays(
                    batch.columns + answers.columns,
                    batch.schema.names + added_arrow.names,
                )

    queues = rows.repartition(tasks, arguments[0])
    if order:
        queues = queues.sortWithinPartitions(*order)
    return queues.mapInArrow(
        ask_all, StructType(rows.schema.fields + added_schema.fields)
    )
