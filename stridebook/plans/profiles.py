"""Profile newly loaded raw data from the sites before it is cleaned."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from stridebook.functions.cleaning import DATE_NULL_TOKENS, clean_date
from stridebook.functions.text import NULL_TOKENS, has_value


def value_counts(raw: DataFrame, column: str) -> DataFrame:
    """Return the count and share of rows for each distinct raw value in a column, including null."""
    grouped = raw.groupBy(
        lit(column).alias("column_name"), F.col(column).alias("raw_value")
    )
    total_rows = raw.agg(count("*")).scalar()
    return grouped.agg(count("*").alias("nb")).withColumn(
        "share", F.col("nb") / total_rows
    )


def profile_columns(
    raw: DataFrame,
    columns: Iterable[str],
    cleaners: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Count each column's null, blank, unparseable (nulled by its cleaner) and usable values in a single scan."""

    def profile_column(name: str) -> Column:
        col, cleaner = F.col(name), cleaners.get(name)
        populated_count = count_if(
            has_value(col, DATE_NULL_TOKENS if cleaner is clean_date else NULL_TOKENS)
        )
        usable_count = count(cleaner(col)) if cleaner else populated_count
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("nb_rows"),
            (count("*") - count(col)).alias("nb_null"),
            (count(col) - populated_count).alias("nb_blank"),
            (populated_count - usable_count).alias("nb_unreadable"),
            usable_count.alias("nb_usable"),
        )

    return raw.agg(array(*map(profile_column, columns)).alias("columns")).select(
        inline("columns")
    )
