"""A many-to-one join that handles key skew by broadcasting the lookup table or salting hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from stridebook.session import shuffle_partitions

# Keys with at least this fraction of the rows are salted. Milder skew is left to Spark's adaptive skew join.
HOT_KEY_SHARE = 0.01
# Salts are hash-partitioned, so use several per partition to even out collisions.
SALTS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    and_on: Sequence[str] = (),
    counts: str | None = None,
) -> DataFrame:
    """Left-join `df` to `lookup_df`, which must be unique on `join_key` plus any extra join columns in `and_on`.

    If `lookup_df` is within the session's broadcast threshold, it is broadcast and `df` is not shuffled. Otherwise,
    rows with a hot or null key are salted across the shuffle partitions, and only the lookup rows for hot keys are
    replicated. `spread_by` names a column that varies within a key, such as the row id. The salt is derived from its
    hash, so partitioning is deterministic across task retries.

    Detecting hot keys takes two extra scans of the join key in `df`. If that is expensive, set `counts` to a column
    of `lookup_df` that holds the row count for each key; keys missing from `lookup_df` are then assumed to be rare.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), [join_key, *and_on], "left")

    hot_keys = (
        _get_hot_keys_from_counts(lookup_df, join_key, counts)
        if counts
        else _detect_hot_keys(df, join_key)
    )
    num_salts = _salts_per_key(
        join_key, hot_keys, SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    salted_lookup_df = lookup_df.filter(col(join_key).isNotNull()).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [join_key, *and_on, "_salt"], "left").drop(
        "_salt"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for `table` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def _detect_hot_keys(df: DataFrame, join_key: str) -> list[tuple[object, float]]:
    """Return the hot keys in `df` as (key, fraction of rows) pairs."""
    # freqItems returns at most 1 / HOT_KEY_SHARE candidates, including false positives, so verify with exact counts.
    candidate_keys = [
        value
        for value in df.freqItems([join_key], HOT_KEY_SHARE).first()[0]
        if value is not None
    ]
    key_counts = (
        df.groupBy(when(col(join_key).isin(candidate_keys), col(join_key)))
        .count()
        .collect()
    )
    total = sum(count for _, count in key_counts)
    return [
        (value, count / total)
        for value, count in key_counts
        if count >= HOT_KEY_SHARE * total
    ]


def _get_hot_keys_from_counts(
    lookup_df: DataFrame, join_key: str, counts: str
) -> list[tuple[object, float]]:
    """Return at most 1 / HOT_KEY_SHARE hot keys as (key, fraction of rows) pairs, using precomputed `counts`."""
    counts_df = lookup_df.select(join_key, counts).filter(col(counts) > 0)
    total = counts_df.agg(F.sum(counts)).first()[0] or 0
    return [
        (value, count / total)
        for value, count in counts_df.filter(
            col(counts) >= HOT_KEY_SHARE * total
        ).collect()
    ]


def _salts_per_key(
    join_key: str, hot_keys: Sequence[tuple[object, float]], max_salts: int
) -> Column:
    """Return each key's salt count: `max_salts` for null, proportional to frequency for hot keys, and 1 otherwise."""
    num_salts = when(col(join_key).isNull(), max_salts)
    for value, fraction in hot_keys:
        if value is not None:
            num_salts = num_salts.when(
                col(join_key) == lit(value), math.ceil(max_salts * fraction)
            )
    return num_salts.otherwise(1)
