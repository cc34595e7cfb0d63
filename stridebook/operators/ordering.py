"""Ranks and running aggregates that never sort a whole table, or a whole group, in one task.

A plain window sends each of its partitions to a single task. Here the rows are range-partitioned on the full
sort order instead, so a skewed group spans many partitions. Each partition runs its own window, and groups that
cross a partition boundary get their preceding aggregate from a carry-over table with at most one row per partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from stridebook.session import materialize, shuffle_partitions

Order = Sequence[Column | str]


def top_n(rows: DataFrame, n: int, order: Order, rank_col: str) -> DataFrame:
    """Return the first `n` rows with a 1-based rank. Each task keeps only its local top `n` rows."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def number_rows(rows: DataFrame, order: Order, rank_col: str) -> DataFrame:
    """Add a consecutive global row number, starting at 1."""
    counted = sum_before(rows.withColumn("_one", lit(1)), [], order, "_one", rank_col)
    return counted.withColumn(rank_col, col(rank_col) + 1).drop("_one")


def sum_before(
    rows: DataFrame, group: Sequence[str], order: Order, value: str, result: str
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of the group; 0 for its first row."""

    def add(carry_over: Column, local_sum: Column) -> Column:
        return coalesce(carry_over, lit(0)) + coalesce(local_sum, lit(0))

    return _with_running_aggregate(rows, group, order, value, result, F.sum, add)


def max_before(
    rows: DataFrame, group: Sequence[str], order: Order, value: str, result: str
) -> DataFrame:
    """Add the maximum `value` over the preceding rows of the group; null for its first row."""
    return _with_running_aggregate(rows, group, order, value, result, F.max, greatest)


def previous_value(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, result: str
) -> DataFrame:
    """Add the `value` of the previous row in the group, like `lag`. `order` must be ascending and unique."""
    keyed = rows.withColumn("_placed", struct(*order, value))
    lagged = max_before(keyed, group, order, "_placed", result)
    return lagged.withColumn(result, col(result)[value]).drop("_placed")


def _with_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    value: str,
    result: str,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_slice", spark_partition_id()
    )
    if not group:
        partitioned = partitioned.withColumn("_whole_table", lit(True))
        group = ["_whole_table"]
    # Range boundaries come from a random sample; materialize so both branches below see the same partition ids.
    partitioned = materialize(partitioned)
    frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*group).orderBy("_slice").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(*frame)
    )

    # Only a partition's first group can start in an earlier one, so this table has at most one row per partition.
    carry_over = (
        partitioned.groupBy("_slice", *group)
        .agg(agg_fn(value).alias("_total"))
        .select(
            "_slice",
            *group,
            agg_fn("_total").over(preceding_partitions).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
        .select(struct("_slice", *group).alias("_continued"), "_carried")
    )
    return (
        partitioned.repartitionById(shuffle_partitions(rows.sparkSession), "_slice")
        .withColumn("_local", agg_fn(value).over(preceding_rows))
        .join(
            broadcast(carry_over), struct("_slice", *group) == col("_continued"), "left"
        )
        .select(*rows.columns, combine_fn(col("_carried"), col("_local")).alias(result))
    )
