"""Deduplicate, filter and upsert rows by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, LongType

_BUCKET_BITS = [62, 32, 24, 16, 8, 2]
_MAX_BUCKETS = 100


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order_col` for each key, plus any extra per-key `aggregates`.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(
        df, key_cols, lambda row: max_by(row, order_col), aggregates
    )


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the lowest `order_col` for each key."""
    return _deduplicate_by_key(df, key_cols, lambda row: min_by(row, order_col), ())


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all rows of `updates_df`, plus the rows of `target_df` whose key has no update."""
    return (
        target_df.join(updates_df.select(*key_cols), list(key_cols), "left_anti")
        .unionByName(updates_df)
        .select(*target_df.columns)
    )


def with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean `flag_col` indicating whether each row's key exists in `lookup_df`."""
    existing_keys = (
        lookup_df.select(join_key).distinct().withColumn(flag_col, lit(True))
    )
    return df.join(existing_keys, join_key, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def build_key_range_filter(df: DataFrame, key_col: str) -> Column:
    """Build a range predicate that covers the values of `key_col` in `df`. The ranges are computed eagerly.

    Literal ranges can be pushed down and checked against Parquet statistics, skipping most of a table whose ids or
    dates increase over time. Keys are bucketed at the finest granularity that fits the bucket limit, so an old id
    among recent ones adds its own range instead of everything in between. String keys get a single range.
    """
    key_type = df.schema[key_col].dataType
    numeric_key = {
        LongType(): col(key_col),
        DateType(): unix_date(key_col).cast("long"),
    }.get(key_type, lit(0))
    bucketed_df = df.select(
        key_col, explode(lit(_BUCKET_BITS)).alias("bits"), numeric_key.alias("number")
    ).dropna()
    bucket_bounds = bucketed_df.groupBy(
        "bits", expr("shiftright(number, bits)").alias("bucket")
    ).agg(F.min(key_col), F.max(key_col))
    bucket_rows = (
        bucket_bounds.orderBy(desc("bits"), "bucket").limit(_MAX_BUCKETS).collect()
    )
    complete_level_rows = (
        bucket_rows
        if len(bucket_rows) < _MAX_BUCKETS
        else [row for row in bucket_rows if row.bits > bucket_rows[-1].bits]
    )

    ranges: dict[int, tuple] = {}
    for _, bucket, min_key, max_key in (
        row for row in complete_level_rows if row.bits == complete_level_rows[-1].bits
    ):
        ranges[bucket] = (ranges.pop(bucket - 1, [min_key])[0], max_key)
    return reduce(
        or_, [col(key_col).between(*bounds) for bounds in ranges.values()], lit(False)
    )


def change_kind(in_target: Column, in_updates: Column) -> Column:
    """Classify the result of an upsert for a key as 'updated', 'inserted' or 'kept'."""
    return when(~in_updates, "kept").when(in_target, "updated").otherwise("inserted")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned_df = union_all(aggregate_dfs)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    select_row: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name not in key_cols])
    deduplicated_df = df.groupBy(*key_cols).agg(
        select_row(value_struct).alias("_row"), *aggregates
    )
    return deduplicated_df.select(
        *["_row.*" if name == "_row" else name for name in deduplicated_df.columns]
    )
