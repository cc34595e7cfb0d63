"""Materialize the intermediate results of a long job and clean up each step's shuffle files."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from stridebook.session import materialize, staged

STAGING_SPARK_CONF = {
    # Delete shuffle files once a step is written, so executors only need enough disk for the job's largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default batch of 10,000 rows is large for text data, and the JVM and Python each hold several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to the cluster's shared storage, where they survive executor loss, and read them back."""
    with _use_staging_conf(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stage_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a large, short-lived result like `stage`, deleting its files when the context exits."""
    with ExitStack() as stack:
        with _use_staging_conf(rows.sparkSession):
            staged_df = stack.enter_context(staged(rows))
        yield staged_df


@contextmanager
def _use_staging_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in STAGING_SPARK_CONF}
    try:
        for key, value in STAGING_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
