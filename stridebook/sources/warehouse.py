"""The warehouse: a folder of tables that every job reads from and writes to."""

import copy
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from stridebook.errors import ConfigurationError, InputError
from stridebook.parameters import Parameters
from stridebook.session import create_scratch_folder, staged
from stridebook.sources import files
from stridebook.sources.tables import DryRunTable, Table

_PARENT_FILE = "_parent"


class Warehouse:
    """A collection of tables in a folder on shared storage.

    Upstream systems land source data as `<name>.parquet`, a file or a folder of files, which is never modified. Jobs
    write next to it. A warehouse created by `branch` inherits all of its parent's tables without copying them.

    With `dry_run`, jobs compute and log their output without writing it.
    """

    def __init__(self, spark: SparkSession, folder: str, dry_run: bool = False) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))
        self.dry_run = dry_run
        self._tables: dict[str, Table] = {}
        self._substitutes: dict[str, str] = {}
        self._lineage = [self.folder]
        while parent := files.read_text(spark, f"{self._lineage[0]}/{_PARENT_FILE}"):
            self._lineage.insert(0, parent)

    def branch(self, folder: str) -> "Warehouse":
        """Open a zero-copy branch in `folder` that reads this warehouse's tables and isolates its own writes."""
        child = Warehouse(self.spark, folder, self.dry_run)
        ancestors = child._lineage[:-1]
        if child.folder in self._lineage or ancestors not in ([], self._lineage):
            raise ConfigurationError(
                f"{child.folder} cannot become a working copy of {self.folder}"
            )
        if not (ancestors or self.dry_run):
            files.create(
                self.spark, f"{child.folder}/{_PARENT_FILE}", self.folder.encode()
            )
        child._lineage = [*self._lineage, child.folder]
        return child

    def sandbox(self) -> "Warehouse":
        """Create a branch in the cluster's scratch space for testing a job. It is deleted when the application ends."""
        return self.branch(create_scratch_folder(self.spark, "sandbox"))

    def substituting(self, **overrides: str) -> "Warehouse":
        """Return a view of this warehouse that maps the given table names to other tables with the same spec."""
        view = copy.copy(self)
        view._substitutes = self._substitutes | overrides
        return view

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        name = self._substitutes.get(name, name)
        table_cls = DryRunTable if self.dry_run else Table
        return self._tables.setdefault(name, table_cls(self.spark, name, self._lineage))

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def read_filled(self, name: str) -> DataFrame:
        """Read a required table, raising `InputError` if it is empty."""
        df = self.read(name)
        if df.isEmpty():
            raise InputError(
                f"table '{name}' is empty; load it before running this job"
            )
        return df

    def staged(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Materialize `df` once for a `with` block that writes it to several targets. No-op in a dry run."""
        return nullcontext(df) if self.dry_run else staged(df)

    def parameters(self) -> Parameters:
        """Load the current parameters from the `config` table."""
        return Parameters.read(self.table("config").read_or_empty())
