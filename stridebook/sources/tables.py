"""Read and write a Parquet table: overwrite, append, insert-if-absent and upsert by key."""

import hashlib
import json
import logging
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    lit,
    regexp_extract,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType

from stridebook.errors import InputError
from stridebook.operators.keyed import union_all, upsert, build_key_range_filter
from stridebook.session import staged
from stridebook.sources import files
from stridebook.sources.commits import (
    APPEND,
    DONE_SUFFIX,
    REPLACE,
    REWRITE,
    Commit,
    committed,
    list_commits,
)
from stridebook.sources.schemas import TableSpec, get_table_spec

CommitMetadata = Mapping[str, object]
Record = Mapping[str, object]

# Partition column for tables whose spec sets `by_month_of`. Holds the month as yyyy-MM.
PARTITION_COLUMN = "part"
DRY_RUN_SAMPLE_ROWS = 10
_METADATA_FILE = "_note.json"
_ABSORBED_PATHS_FILE = "_absorbed.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSnapshot:
    """A table's data paths at a point in time: source paths (`delivered`) and commit or partition folders (`written`)."""

    delivered: list[str]
    written: list[str]

    @property
    def paths(self) -> list[str]:
        """All data paths, oldest first."""
        return self.delivered + self.written


class Table:
    """A table made up of the source files at `<name>.parquet` and the commits under `<name>/`.

    `folders` lists the warehouses that the table is inherited from, oldest first; writes go to the last one only.
    Concurrent appends are safe; replacing, rewriting, merging or inserting by key requires a single writer.

    A full-table write records the source files it absorbs (supersedes), so files that arrive later are still read.
    A commit can also include metadata (see `note`), which becomes visible atomically with its rows. Incremental jobs
    use it to track how much of their input has been processed.
    """

    def __init__(self, spark: SparkSession, name: str, folders: Sequence[str]) -> None:
        self.spark = spark
        self.name = name
        self.layout = get_table_spec(name)
        self._folders = [f"{folder}/{name}" for folder in folders]

    def exists(self) -> bool:
        """Return whether the table has any source paths or commits."""
        return bool(self._delivery_paths() or self._commits())

    def read(self, **extra_columns: DataType) -> DataFrame:
        """Read the current snapshot with the declared schema. Later writes do not affect the returned DataFrame.

        `extra_columns` adds columns that only some commits have; they are null in the other rows.
        """
        return self.read_paths(self._contents().paths, **extra_columns)

    def read_or_empty(self) -> DataFrame:
        """Like `read`, with no rows for a table that does not exist yet."""
        return self.read() if self.exists() else self.read_paths([])

    def read_paths(
        self, paths: Collection[str], **extra_columns: DataType
    ) -> DataFrame:
        """Like `read`, but limited to the given files or folders."""
        schema = TableSpec(self.layout.key, self.layout.columns | extra_columns).schema
        if not paths:
            return self.spark.createDataFrame(
                to_arrow_schema(schema).empty_table(), schema
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def read_months(
        self, start_month: str | None = None, end_month: str = "9999-12"
    ) -> DataFrame:
        """Like `read`, but prune partitions outside an inclusive range of months, formatted like '2025-06'.

        `start_month` defaults to the latest partition. Source files are unpartitioned and are always read.
        """
        paths = self._contents().paths
        unpartitioned_df = self.read_paths(
            [path for path in paths if not _parse_partition_value(path)]
        )
        if not (partition_paths := list(filter(_parse_partition_value, paths))):
            return unpartitioned_df
        schema = TableSpec(
            self.layout.key, self.layout.columns | {PARTITION_COLUMN: StringType()}
        ).schema
        # Without this option Spark rejects partitions under multiple root paths, and each commit has its own root.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        partitioned_df = reader.parquet(
            *sorted({path.rpartition("/")[0] for path in partition_paths})
        )
        in_range = col(PARTITION_COLUMN).between(
            start_month or max(map(_parse_partition_value, partition_paths)), end_month
        )
        return unpartitioned_df.unionByName(
            partitioned_df.where(in_range).drop(PARTITION_COLUMN)
        )

    def read_as_stored(self) -> DataFrame:
        """Read the current snapshot with the schema inferred from its files."""
        return self._as_stored(self._contents())

    def read_stream(self, max_files_per_batch: int) -> DataFrame:
        """Stream source, appended and reloaded rows from the last full reload onward, with the declared schema."""
        # By default Spark would ignore a new file whose modification time is more than a week old.
        options = {
            "maxFilesPerTrigger": max_files_per_batch,
            "maxFileAge": "36500d",
            "recursiveFileLookup": True,
        }
        reader = self.spark.readStream.schema(self.layout.schema).options(**options)
        suffixes = (
            ".parquet",
            f"/*.{APPEND}.*{DONE_SUFFIX}",
            f"/*.{REPLACE}.*{DONE_SUFFIX}",
        )
        globs = _merge_globs_by_file_system(
            self.spark,
            [folder + suffix for folder in self._folders for suffix in suffixes],
        )

        commits = self._commits()
        active_commits = _commits_since_last(commits, REPLACE)
        stale_paths = [
            commit.path for commit in commits[: len(commits) - len(active_commits)]
        ]
        stale_paths += self._absorbed(active_commits) if self.last_reload() else []
        path = url_decode(F.replace("_metadata.file_path", lit("+"), lit("%2B")))
        file_or_commit = regexp_extract(
            path, rf"^[^:]+:(?://[^/]*)?(.*\{DONE_SUFFIX}(?=/)|.*)", 1
        )
        is_current = (
            ~file_or_commit.isin(["/" + _split_root(path)[1] for path in stale_paths])
            if stale_paths
            else lit(True)
        )
        return union_all(reader.parquet(glob).where(is_current) for glob in globs)

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. Only the incoming key range is scanned."""
        return (
            df.join(self._keys_around(df), list(self.layout.key), "left_anti")
            if self.exists()
            else df
        )

    def note(self) -> CommitMetadata:
        """Return the latest commit's metadata, or an empty mapping if it has none."""
        return self._side_file(self._commits()[-1:], _METADATA_FILE)

    def version(self) -> str:
        """Return a fingerprint that changes whenever the table is written or receives new source data."""
        path_versions = [
            f"{path}@{files.get_modification_time(self.spark, path)}"
            for path in self._contents().paths
        ]
        return hashlib.sha256(" ".join(path_versions).encode()).hexdigest()

    def last_reload(self) -> str | None:
        """Return the name of the latest replace commit, or None if the table was never replaced."""
        return next(
            (
                files.basename(commit.path)
                for commit in self._commits()[::-1]
                if commit.kind == REPLACE
            ),
            None,
        )

    def superseded_paths(self) -> list[str]:
        """Return this warehouse's commit paths outside the current snapshot, which a retention policy can expire."""
        active_paths = {commit.path for commit in self._current()}
        return [
            commit.path
            for commit in list_commits(self.spark, self._folders[-1])
            if commit.path not in active_paths
        ]

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> int:
        """Overwrite the table with `df`, conformed to the declared schema. Return the number of rows written."""
        return self._write(self._conform(df), REPLACE, metadata)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        metadata: CommitMetadata | None = None,
    ) -> int:
        """Rewrite the table by applying `transform`. Source files that arrive during the rewrite remain visible."""
        source_files = self._delivered_files()
        return self._write(
            self._conform(
                transform(self.read_paths(self._contents(source_files).paths))
            ),
            REWRITE,
            metadata,
            source_files,
        )

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> int:
        """Append `df` and return the number of rows written."""
        return self._write(self._conform(df), APPEND, metadata)

    def copy_from(self, df: DataFrame, mode: str) -> int:
        """Overwrite or append with `df` without enforcing the schema, keeping any undeclared columns."""
        return self._write(df, mode)

    def insert_absent(self, df: DataFrame) -> int:
        """Deduplicate `df` by key and insert the rows with new keys. Existing rows are never updated."""
        return self.append(self.absent(df.dropDuplicates(list(self.layout.key))))

    def insert_mostly_new(self, df: DataFrame) -> int:
        """Like `insert_absent`, for wide rows with rare duplicates: full rows are shuffled only if a key repeats."""
        keys = df.select(*self.layout.key)
        if self.exists():
            keys = keys.union(self._keys_around(df))
        duplicate_keys = keys.groupBy(*self.layout.key).count().where(col("count") > 1)
        return self.append(df) if duplicate_keys.isEmpty() else self.insert_absent(df)

    def merge(
        self, updates_df: DataFrame, metadata: CommitMetadata | None = None
    ) -> int:
        """Upsert `updates_df`, which must have unique keys, by rewriting the table. Return the upserted row count."""
        with staged(self._conform(updates_df)) as staged_df:
            if not (count := staged_df.count()):
                # An empty append commits the metadata without rewriting existing rows.
                return self.append(staged_df, metadata)
            self.rewrite(
                lambda existing_df: upsert(existing_df, staged_df, self.layout.key),
                metadata,
            )
        return count

    def compact(self) -> int:
        """Compact the current snapshot into a single commit, for tables with many small appends."""
        source_files = self._delivered_files()
        return self._write(
            self._as_stored(self._contents(source_files)),
            REWRITE,
            self.note(),
            source_files,
        )

    def write_records(self, records: Sequence[Record], mode: str = APPEND) -> None:
        """Write a few bookkeeping records from the driver. Runs no Spark job, so it works even without executors."""
        buffer = pa.BufferOutputStream()
        pq.write_table(self._arrow(records), buffer)
        with committed(self.spark, self._folders[-1], mode) as path:
            files.create(
                self.spark, f"{path}/records.parquet", buffer.getvalue().to_pybytes()
            )
            self._write_side_files(path, mode, None, None)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        metadata: CommitMetadata | None = None,
        source_files: dict[str, int] | None = None,
    ) -> int:
        if self.layout.by_month_of:
            month = date_format(col(self.layout.by_month_of).cast("date"), "yyyy-MM")
            df = df.withColumn(PARTITION_COLUMN, coalesce(month, lit("0000-00")))
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        with committed(self.spark, self._folders[-1], mode) as path:
            writer.parquet(
                path,
                partitionBy=(
                    PARTITION_COLUMN if PARTITION_COLUMN in df.columns else None
                ),
            )
            self._write_side_files(path, mode, metadata, source_files)
        return observation.get["rows"]

    def _write_side_files(
        self,
        path: str,
        mode: str,
        metadata: CommitMetadata | None,
        source_files: dict[str, int] | None,
    ) -> None:
        absorbed_files = (
            self._delivered_files() if mode == REPLACE else source_files or {}
        )
        # Use relative paths for files in the same warehouse so that the warehouse can be moved.
        absorbed_files = {
            file.removeprefix(_get_warehouse_root(path)): size
            for file, size in absorbed_files.items()
        }
        for name, content in (
            (_METADATA_FILE, metadata),
            (_ABSORBED_PATHS_FILE, absorbed_files),
        ):
            if content:
                files.create(self.spark, f"{path}/{name}", json.dumps(content).encode())

    def _side_file(self, commits: Sequence[Commit], name: str) -> dict:
        return (
            json.loads(files.read_text(self.spark, f"{commits[0].path}/{name}") or "{}")
            if commits
            else {}
        )

    def _absorbed(self, active_commits: Sequence[Commit]) -> dict[str, int]:
        if not active_commits or active_commits[0].kind not in (REPLACE, REWRITE):
            return {}
        root = _get_warehouse_root(active_commits[0].path)
        manifest = self._side_file(active_commits, _ABSORBED_PATHS_FILE)
        return {
            root + file if file.startswith(f"{self.name}.parquet") else file: size
            for file, size in manifest.items()
        }

    def _keys_around(self, df: DataFrame) -> DataFrame:
        return (
            self.read()
            .where(build_key_range_filter(df, self.layout.key[0]))
            .select(*self.layout.key)
        )

    def _as_stored(self, snapshot: TableSnapshot) -> DataFrame:
        non_empty_paths = [
            path
            for path in snapshot.written
            if files.glob_paths(self.spark, f"{path}/*.parquet")
        ]
        dfs = [
            self.spark.read.parquet(*paths, mergeSchema=True)
            for paths in (snapshot.delivered, non_empty_paths)
            if paths
        ]
        return union_all(dfs) if dfs else self.read_paths([])

    def _contents(self, source_files: dict[str, int] | None = None) -> TableSnapshot:
        """Resolve the current snapshot, using the `source_files` listing if given and a fresh listing otherwise."""
        active_commits = self._current()
        absorbed_files = self._absorbed(active_commits)
        if source_files is None and not absorbed_files:
            source_paths = self._delivery_paths()
            if not (source_paths or active_commits):
                raise InputError(f"table '{self.name}' does not exist")
        else:
            source_files = (
                self._delivered_files() if source_files is None else source_files
            )
            if modified_paths := [
                path
                for path, size in source_files.items()
                if absorbed_files.get(path, size) != size
            ]:
                raise InputError(
                    f"'{modified_paths[0]}' was altered after a job had taken it in; deliver changes as new files"
                )
            source_paths = [path for path in source_files if path not in absorbed_files]
        return TableSnapshot(source_paths, self._written_paths(active_commits))

    def _written_paths(self, active_commits: Sequence[Commit]) -> list[str]:
        partitions: dict[str, list[str]] = {}
        commit_glob = "*" if self.layout.by_month_of else f"*.{REWRITE}.*"
        for folder in {commit.path.rpartition("/")[0] for commit in active_commits}:
            for path in files.glob_paths(
                self.spark, f"{folder}/{commit_glob}{DONE_SUFFIX}/{PARTITION_COLUMN}=*"
            ):
                partitions.setdefault(path.rpartition("/")[0], []).append(path)
        return [
            path
            for commit in active_commits
            for path in partitions.get(commit.path, [commit.path])
        ]

    def _commits(self) -> list[Commit]:
        return [
            commit
            for folder in self._folders
            for commit in list_commits(self.spark, folder)
        ]

    def _current(self) -> list[Commit]:
        active_commits = _commits_since_last(self._commits(), REPLACE, REWRITE)
        if unsupported := [
            commit.path
            for commit in active_commits
            if commit.kind not in (APPEND, REPLACE, REWRITE)
        ]:
            raise InputError(
                f"'{unsupported[0]}' is of an unknown kind; compact the table with the version that wrote it"
            )
        return active_commits

    def _delivery_paths(self) -> list[str]:
        return [
            f"{folder}.parquet"
            for folder in self._folders
            if files.exists(self.spark, f"{folder}.parquet")
        ]

    def _delivered_files(self) -> dict[str, int]:
        return {
            file: size
            for path in self._delivery_paths()
            for file, size in files.get_file_sizes(self.spark, path).items()
        }

    def _conform(self, df: DataFrame) -> DataFrame:
        columns = self.layout.columns.items()
        return df.selectExpr(
            *[
                f"cast({name} as {data_type.simpleString()}) as {name}"
                for name, data_type in columns
            ]
        )

    def _arrow(self, records: Sequence[Record]) -> pa.Table:
        return pa.Table.from_pylist(list(records), to_arrow_schema(self.layout.schema))


class DryRunTable(Table):
    """A table that logs writes instead of committing them. Downstream steps can still read the pending rows."""

    def __init__(self, spark: SparkSession, name: str, folders: Sequence[str]) -> None:
        super().__init__(spark, name, folders)
        self._pending: DataFrame | None = None

    def exists(self) -> bool:
        return self._pending is not None or super().exists()

    def read(self, **extra_columns: DataType) -> DataFrame:
        return super().read(**extra_columns) if self._pending is None else self._pending

    def read_months(
        self, start_month: str | None = None, end_month: str = "9999-12"
    ) -> DataFrame:
        return (
            super().read_months(start_month, end_month)
            if self._pending is None
            else self._pending
        )

    def read_as_stored(self) -> DataFrame:
        return super().read_as_stored() if self._pending is None else self._pending

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        metadata: CommitMetadata | None = None,
    ) -> int:
        return self.replace(transform(self.read_or_empty()))

    def merge(
        self, updates_df: DataFrame, metadata: CommitMetadata | None = None
    ) -> int:
        self.rewrite(
            lambda existing_df: upsert(
                existing_df, self._conform(updates_df), self.layout.key
            )
        )
        return updates_df.count()

    def write_records(self, records: Sequence[Record], mode: str = APPEND) -> None:
        self._hold(
            self.spark.createDataFrame(self._arrow(records), self.layout.schema), mode
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        metadata: CommitMetadata | None = None,
        source_files: dict[str, int] | None = None,
    ) -> int:
        self._hold(df, mode)
        count = df.count()
        logger.info(
            "dry run: would %s '%s' with %d rows of %s",
            mode,
            self.name,
            count,
            ", ".join(df.columns),
        )
        if logger.isEnabledFor(logging.INFO):
            for row in df.take(DRY_RUN_SAMPLE_ROWS):
                logger.info(
                    "dry run:   %s", " | ".join(f"{value!s:.40}" for value in row)
                )
        return count

    def _hold(self, df: DataFrame, mode: str) -> None:
        self._pending = (
            self.read_or_empty().unionByName(df, allowMissingColumns=True)
            if mode == APPEND
            else df
        )


def _commits_since_last(commits: list[Commit], *kinds: str) -> list[Commit]:
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.kind in kinds),
            default=0,
        ) :
    ]


def _get_warehouse_root(commit_path: str) -> str:
    return commit_path.rsplit("/", 2)[0] + "/"


def _parse_partition_value(path: str) -> str | None:
    column, _, value = files.basename(path).partition("=")
    return value if column == PARTITION_COLUMN else None


def _split_root(path: str) -> tuple[str, str]:
    return re.fullmatch(r"([^:]+:(?://[^/]*)?/)(.*)", path).groups()


def _merge_globs_by_file_system(
    spark: SparkSession, patterns: Sequence[str]
) -> list[str]:
    """Merge patterns into one glob per file system, since each glob becomes a streaming source with its own log."""
    by_root: dict[str, list[str]] = {}
    for pattern in patterns:
        root, relative_glob = _split_root(files.qualify_path(spark, pattern))
        by_root.setdefault(root, []).append(relative_glob)
    return [
        root + "{" + ",".join(relative_globs) + "}"
        for root, relative_globs in by_root.items()
    ]
