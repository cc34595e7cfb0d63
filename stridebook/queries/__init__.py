"""Named queries: functions of a session and a warehouse folder that return one DataFrame.

A query never changes the warehouse. One that stands for a job or a stream runs it for real in a sandbox, a working
copy in the cluster's scratch space, and shows what came of it; that is the way to preview a run.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stridebook.queries import (
    activity,
    audits,
    benefits,
    cleaning,
    dashboards,
    loading,
    messages,
    operations,
    planning,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    cleaning,
    benefits,
    dashboards,
    activity,
    quality,
    messages,
    streams,
    operations,
    planning,
    audits,
)


def catalog() -> dict[str, Query]:
    """Every query by name, topic by topic."""
    return {
        name: member
        for topic in TOPICS
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }
