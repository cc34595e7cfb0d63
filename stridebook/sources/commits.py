"""Atomic commits on top of plain Spark output folders.

Each write goes to a new versioned subfolder, such as `00000007.append.1f2e3d4c`, which is renamed with a `.done`
suffix once Spark finishes. Batch and streaming readers see only committed folders. Commits are immutable, so an
interrupted write is invisible, active readers keep their files, and a job can overwrite the table it is reading.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stridebook.sources import files

# Commits of new rows that add to or replace all existing rows. Streaming readers consume these.
APPEND = "append"
REPLACE = "replace"
# A commit holding the updated state of all existing rows, which streaming readers have already processed.
REWRITE = "rewrite"
DONE_SUFFIX = ".done"


@dataclass(frozen=True)
class Commit:
    """A completed write. `kind` indicates whether it appends to, replaces or rewrites earlier commits."""

    kind: str
    path: str


def list_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """Return the completed commits in `folder`, oldest first."""
    return [
        Commit(path.split(".")[-3], path)
        for path in files.glob_paths(spark, f"{folder}/[0-9]*.*.*{DONE_SUFFIX}")
    ]


@contextmanager
def committed(spark: SparkSession, folder: str, kind: str) -> Iterator[str]:
    """Yield a staging path and commit it on success. A random suffix keeps concurrent appends from colliding."""
    latest = list_commits(spark, folder)[-1:]
    version = int(files.basename(latest[0].path).partition(".")[0]) + 1 if latest else 1
    staging_path = f"{folder}/{version:08d}.{kind}.{uuid.uuid4().hex[:8]}"
    yield staging_path
    files.rename(spark, staging_path, staging_path + DONE_SUFFIX)
