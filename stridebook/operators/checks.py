"""Declarative data quality checks, evaluated with one aggregation per table.

A check defines a table, the rows in scope and a failure condition. Conditions are Spark SQL strings, so checks can
be stored in a JSON file (see `build_checks`). A condition that evaluates to null never counts as a match or a failure.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from stridebook.errors import ConfigurationError
from stridebook.operators.keyed import union_all, with_exists_flag
from stridebook.operators.lookup import lookup_join

BLOCKING = "BLOQUANT"
WARNING = "WARNING"


@dataclass(frozen=True, kw_only=True)
class Check:
    """Base class for data quality checks. Severity is configured up front and does not depend on the result."""

    name: str
    table: str
    column: str | None = None
    severity: str = WARNING

    def __post_init__(self) -> None:
        if self.severity not in (BLOCKING, WARNING):
            raise ConfigurationError(
                f"check '{self.name}': severity must be {BLOCKING} or {WARNING}"
            )

    def population(self) -> Column:
        """Return a predicate that selects the rows in scope for this check."""
        return lit(True)

    def violation(self) -> Column:
        """Return the failure condition for rows in scope."""
        return lit(False)

    def fails(self) -> Column:
        """Return a predicate that selects rows that are in scope and violate the check."""
        return self.population() & self.violation()

    def passes(self, total: Column, failures: Column) -> Column:
        """Return whether the check passes, given the number of rows in scope and the number of failures."""
        return failures == 0


@dataclass(frozen=True, kw_only=True)
class RowCount(Check):
    """Check that the table has at least `minimum` rows."""

    minimum: int = 1

    def passes(self, total: Column, failures: Column) -> Column:
        return total >= self.minimum


@dataclass(frozen=True, kw_only=True)
class ColumnCheck(Check):
    """Base class for checks on the non-null values of a single column."""

    column: str = field()

    def population(self) -> Column:
        return col(self.column).isNotNull()


@dataclass(frozen=True, kw_only=True)
class ValidValues(ColumnCheck):
    """Check that every value is one of `values`."""

    values: Sequence[object]

    def violation(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True, kw_only=True)
class ForbiddenPattern(ColumnCheck):
    """Check that no value contains a match for the regular expression `pattern`."""

    pattern: str

    def violation(self) -> Column:
        return col(self.column).rlike(self.pattern)


@dataclass(frozen=True, kw_only=True)
class Bounds(ColumnCheck):
    """Check that every value is between `minimum` and `maximum`, inclusive. Both bounds are optional."""

    minimum: object = None
    maximum: object = None

    def violation(self) -> Column:
        return (col(self.column) < self.minimum) | (col(self.column) > self.maximum)


@dataclass(frozen=True, kw_only=True)
class FailingRows(Check):
    """Check that no row matching `among` also matches `condition`."""

    condition: str
    among: str = "true"

    def population(self) -> Column:
        return expr(self.among)

    def violation(self) -> Column:
        return expr(self.condition)


@dataclass(frozen=True, kw_only=True)
class ForeignKey(ColumnCheck):
    """Check that every value exists in `parent_column` of `parent_table`. Counts distinct values, not rows."""

    parent_table: str
    parent_column: str

    def violation(self) -> Column:
        return ~col("_has_parent")

    def distinct_keys(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the distinct keys with a `_has_parent` flag. Deduplicating first avoids join skew from hot keys."""
        parent_keys = tables[self.parent_table].select(
            col(self.parent_column).alias(self.column)
        )
        return with_exists_flag(
            tables[self.table].select(self.column).distinct(),
            parent_keys,
            self.column,
            "_has_parent",
        )

    def unknown_keys(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the keys that are missing from the parent table."""
        return self.distinct_keys(tables).filter(self.fails())

    def mark_rows(
        self, df: DataFrame, unknown_keys: DataFrame, row_id: str
    ) -> DataFrame:
        """Join `unknown_keys` to `df` so `fails` can be evaluated per row. They are usually few enough to broadcast."""
        return lookup_join(df, unknown_keys, self.column, spread_by=row_id)


CHECK_KINDS = {
    "row_count": RowCount,
    "valid_values": ValidValues,
    "forbidden_pattern": ForbiddenPattern,
    "bounds": Bounds,
    "failing_rows": FailingRows,
    "known_key": ForeignKey,
}


def build_checks(check_configs: Iterable[Mapping[str, object]]) -> list[Check]:
    """Build checks from config mappings: `kind` selects a class in `CHECK_KINDS`, and the other entries set its fields."""
    checks = []
    for config in check_configs:
        kwargs = dict(config)
        try:
            checks.append(CHECK_KINDS[kwargs.pop("kind")](**kwargs))
        except (KeyError, TypeError) as error:
            raise ConfigurationError(
                f"cannot read check {config!r}: {error}"
            ) from error
    return checks


def get_required_tables(checks: Iterable[Check]) -> set[str]:
    """Return the names of the tables needed to evaluate `checks`."""
    return {
        name
        for check in checks
        for name in (check.table, getattr(check, "parent_table", check.table))
    }


def evaluate(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check: `regle`, `table_cible`, `colonne`, `severite`, `nb_total`, `nb_echecs`, `resultat`."""
    if len({check.name for check in checks}) < len(checks):
        raise ConfigurationError(
            "every check needs a name of its own, or one outcome could hide another"
        )
    checks_by_table: dict[str, list[Check]] = {}
    results = []
    for check in checks:
        if isinstance(check, ForeignKey):
            results.append(
                _aggregate_check_results(check.distinct_keys(tables), [check])
            )
        else:
            checks_by_table.setdefault(check.table, []).append(check)
    return union_all(
        results
        + [
            _aggregate_check_results(tables[name], table_checks)
            for name, table_checks in checks_by_table.items()
        ]
    )


def failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each failing row once per failed row-level check, with the check name in `regle`. Uses a single scan."""
    failed_check_names = array(*[when(check.fails(), check.name) for check in checks])
    has_failure = greatest(lit(False), *[check.fails() for check in checks])
    return (
        df.filter(has_failure)
        .withColumn("regle", explode(failed_check_names))
        .filter(col("regle").isNotNull())
    )


def _aggregate_check_results(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    def build_result_struct(check: Check) -> Column:
        total = count_if(check.population())
        failures = count_if(check.fails())
        return struct(
            lit(check.name).alias("regle"),
            lit(check.table).alias("table_cible"),
            lit(check.column).cast("string").alias("colonne"),
            lit(check.severity).alias("severite"),
            total.alias("nb_total"),
            failures.alias("nb_echecs"),
            check.passes(total, failures).alias("resultat"),
        )

    return df.agg(array(*map(build_result_struct, checks)).alias("outcomes")).select(
        inline("outcomes")
    )
