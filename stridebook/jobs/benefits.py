"""Publish the gold `benefits` table with a full recompute or an incremental refresh."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, when

from stridebook.errors import StridebookError
from stridebook.functions.times import days, timestamp_literal, format_month_partition
from stridebook.jobs.run_log import Run, logged_run
from stridebook.parameters import Parameters
from stridebook.plans import gold, staff_reports
from stridebook.sources import files
from stridebook.sources.warehouse import Warehouse


def publish_benefits(
    warehouse: Warehouse,
    run_date: date,
    params_version: str | None = None,
    run_id: str | None = None,
) -> Run:
    """Fully recompute `benefits` with the current parameters and verify the written row count.

    `params_version` overrides the version name from the parameter table.
    """
    with logged_run(warehouse, "etl_gold", "compute benefits", run_id) as run:
        employees = warehouse.read_filled("employees")
        activities = warehouse.read_filled("activities")
        params = warehouse.parameters()
        params = replace(params, params_version=params_version or params.params_version)
        run.rows = warehouse.table("benefits").replace(
            gold.build_benefits(employees, activities, params, run_date)
        )

        totals = warehouse.read("benefits").agg(*staff_reports.benefit_totals()).first()
        if totals.nb_salaries != run.rows:
            raise StridebookError(
                f"table 'benefits' holds {totals.nb_salaries} rows, but {run.rows} were written"
            )
        run.details = {
            "nb_eligible_prime": totals.nb_eligible_prime,
            "nb_eligible_be": totals.nb_eligible_be,
            "cout_total_primes": totals.cout_primes,
            "params_version": params.params_version,
        }
    return run


def publish_benefits_as_of(
    warehouse: Warehouse, cutoff: datetime | None, run_date: date
) -> Run:
    """Rebuild `benefits` from the activities recorded before `cutoff`, or from all activities if it is None.

    The table metadata tracks the processed activity files, and `counted_activities` stores the start times within
    the period, partitioned by month, so that `refresh_benefits` can continue incrementally.
    """
    with logged_run(warehouse, "etl_gold", "closing") as run:
        params = warehouse.parameters()
        activities = warehouse.read("activities")
        is_before_cutoff = gold.is_recorded_before(cutoff) if cutoff else lit(True)
        activity_count, latest_start, partial_files = activities.agg(
            count_if(is_before_cutoff),
            F.max(when(is_before_cutoff, col("date_debut"))),
            collect_set(when(~is_before_cutoff, col("_metadata.file_path"))),
        ).first()
        lineage = SourceLineage(
            basis=_get_input_version(warehouse, params),
            newest=latest_start and latest_start.isoformat(),
            files=_get_file_sizes(warehouse, activities.inputFiles()),
            unfinished=_get_file_sizes(warehouse, partial_files),
            closing=cutoff and cutoff.isoformat(),
        )
        counted = warehouse.table("counted_activities")
        counted.replace(
            activities.filter(is_before_cutoff & _is_in_period(latest_start, params)),
            asdict(lineage),
        )
        baseline = gold.init_benefits(warehouse.read("employees"), params)
        benefits = gold.apply_activity_deltas(
            baseline, counted.read(), counted.read_paths([]), params, run_date
        )
        run.rows = warehouse.table("benefits").replace(benefits, asdict(lineage))
        run.details = {
            "closing": cutoff,
            "nb_activities": activity_count,
            "params_version": params.params_version,
        }
    return run


def refresh_benefits(warehouse: Warehouse, run_date: date) -> Run:
    """Incrementally update `benefits` from new activity files and the month partitions expiring from the period.

    The result matches a full recompute, even with late-arriving or backdated rows. Falls back to a full recompute
    if the employees, the parameters or a previously processed activity file have changed.
    """
    target, counted, source = map(
        warehouse.table, ("benefits", "counted_activities", "activities")
    )
    params = warehouse.parameters()
    metadata = target.note()
    current_files = _get_file_sizes(warehouse, source.read().inputFiles())
    previous = (
        SourceLineage(**metadata) if metadata and metadata == counted.note() else None
    )
    if not (
        previous
        and previous.newest
        and previous.basis == _get_input_version(warehouse, params)
        and previous.is_part_of(current_files)
    ):
        return publish_benefits_as_of(warehouse, None, run_date)

    unprocessed = source.read_paths(current_files.keys() - previous.files.keys())
    if previous.unfinished:
        is_since_cutoff = ~gold.is_recorded_before(
            datetime.fromisoformat(previous.closing)
        )
        unprocessed = unprocessed.union(
            source.read_paths(previous.unfinished).filter(is_since_cutoff)
        )

    with logged_run(warehouse, "etl_gold", "refresh") as run, warehouse.staged(
        unprocessed.select(*counted.layout.columns)
    ) as new_activities:
        old_end = datetime.fromisoformat(previous.newest)
        run.rows, latest_start = new_activities.agg(
            count("*"), F.max("date_debut")
        ).first()
        new_end = max(old_end, latest_start or old_end)
        expiring_months = counted.read_months(
            *[
                format_month_partition(_get_period_start(end, params))
                for end in (old_end, new_end)
            ]
        )
        expired = expiring_months.filter(
            _is_in_period(old_end, params) & ~_is_in_period(new_end, params)
        )
        added = new_activities.filter(_is_in_period(new_end, params))

        # A failure between the two writes leaves their metadata out of sync, so the next refresh does a full recompute.
        lineage = asdict(
            SourceLineage(previous.basis, new_end.isoformat(), current_files, {}, None)
        )
        counted.append(added, lineage)
        target.rewrite(
            lambda benefits: gold.apply_activity_deltas(
                benefits, added, expired, params, run_date
            ),
            lineage,
        )
        run.details = {
            "nb_new_activities": run.rows,
            "params_version": params.params_version,
        }
    return run


@dataclass(frozen=True)
class SourceLineage:
    """The inputs a gold table was computed from. Files are path-to-size mappings and timestamps are ISO strings.

    Attributes:
        basis: version identifier for the employees table and the parameters.
        newest: latest activity start time counted, which marks the end of the period.
        files: source files of the activity log.
        unfinished: partially processed files, in which only rows recorded before `closing` are counted.
    """

    basis: str
    newest: str | None
    files: dict[str, int]
    unfinished: dict[str, int]
    closing: str | None

    def is_part_of(self, current_files: dict[str, int]) -> bool:
        """Check that every processed file still exists with the same size."""
        return self.files.items() <= current_files.items()


def _get_input_version(warehouse: Warehouse, params: Parameters) -> str:
    return f"{warehouse.table('employees').version()} {params}"


def _get_file_sizes(warehouse: Warehouse, uris: Iterable[str]) -> dict[str, int]:
    """Return file sizes by path for the given Spark file URIs, listing each folder only once."""
    names_by_folder: dict[str, set[str]] = {}
    for folder, _, name in (unquote(uri).rpartition("/") for uri in uris):
        names_by_folder.setdefault(folder, set()).add(name)
    return {
        path: size
        for folder, names in names_by_folder.items()
        for path, size in files.get_file_sizes(warehouse.spark, folder).items()
        if files.basename(path) in names
    }


def _get_period_start(end: datetime, params: Parameters) -> datetime:
    return end - timedelta(
        days=max(0, min(params.fenetre_activites_j, (end - datetime.min).days))
    )


def _is_in_period(end: datetime | None, params: Parameters) -> Column:
    return (
        col("date_debut") >= timestamp_literal(end) - days(params.fenetre_activites_j)
        if end
        else lit(False)
    )
