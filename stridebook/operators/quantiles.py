"""Deterministic histogram-based quantiles. Unlike sketches, they do not depend on merge order."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, log, when

RELATIVE_BIN_WIDTH = 0.002


def log_bin(value: Column) -> Column:
    """Return the log-scale histogram bin of a positive, finite value; null otherwise."""
    is_valid = (value > 0) & (value < math.inf)
    return when(is_valid, floor(log(value) / RELATIVE_BIN_WIDTH + 0.5))


def histogram_quantiles(
    histogram: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles per group from a histogram with columns `bin` (see `log_bin`) and `count`.

    Returns `count` and one column per entry of `probabilities`, each within half a bin of the exact quantile. The
    window runs over a group's bins rather than its rows, so its size is bounded by the range of a double.
    """
    group_window = Window.partitionBy(*keys)
    cumulative = histogram.filter(col("bin").isNotNull()).withColumns(
        {
            "_reached": F.sum("count").over(group_window.orderBy("bin")),
            "_total": F.sum("count").over(group_window),
        }
    )

    def estimate_quantile(probability: float) -> Column:
        first_bin = F.min(
            when(col("_reached") >= col("_total") * probability, col("bin"))
        )
        return exp(first_bin * RELATIVE_BIN_WIDTH)

    quantiles = [
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)
