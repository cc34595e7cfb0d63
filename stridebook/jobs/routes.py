"""Jobs that populate and purge the route cache."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from stridebook.jobs.run_log import Run, logged_run
from stridebook.operators.remote import CallPolicy, call_per_row, foreach_chunk
from stridebook.plans import routes
from stridebook.sources.services import RouteService
from stridebook.sources.warehouse import Warehouse


def fill_route_cache(
    warehouse: Warehouse,
    run_time: datetime,
    service: RouteService | None = None,
    policy: CallPolicy = CallPolicy(),
) -> Run:
    """Append the uncached routes required by the HR extract. Existing cache entries are never modified.

    `service` is called once per missing route. Responses are committed in chunks, so an interrupted job repeats at
    most one chunk of calls. If there is no service, this is a dry run, or calls keep failing, the route falls back to
    a deterministic estimate, flagged in `provenance`.
    """
    with _cache_fill_context(warehouse, run_time) as (run, missing_df, write_routes):
        if service and not warehouse.dry_run:
            request_columns = ("adresse_origine", "adresse_dest", "mode_transport")
            response_schema = dict.fromkeys(routes.DISTANCE_COLUMNS, DoubleType())
            fetch_routes = partial(
                call_per_row,
                service=service,
                arguments=request_columns,
                answer=response_schema,
                policy=policy,
            )
            foreach_chunk(
                missing_df,
                ["adresse_hash"],
                policy.rows_per_commit,
                lambda chunk: write_routes(fetch_routes(chunk)),
            )
        else:
            write_routes(missing_df)
    return run


def replay_route_responses(warehouse: Warehouse, run_time: datetime) -> Run:
    """Fill the cache like `fill_route_cache`, using recorded `route_responses` instead of calling the service."""
    with _cache_fill_context(warehouse, run_time) as (run, missing_df, write_routes):
        write_routes(
            missing_df.join(
                routes.parse_latest_responses(warehouse.read("route_responses")),
                "adresse_hash",
                "left",
            )
        )
    return run


def purge_route_cache(warehouse: Warehouse, estimates_too: bool = False) -> Run:
    """Evict driving and transit routes. With `estimates_too`, also evict estimates so the next fill refetches them."""

    def evict_routes(cache_df: DataFrame) -> DataFrame:
        retained_df = routes.drop_motorised_routes(cache_df)
        return (
            retained_df.filter(~col("provenance").eqNullSafe(routes.ESTIMATE))
            if estimates_too
            else retained_df
        )

    with logged_run(warehouse, "route_cache", "purge") as run:
        run.rows = warehouse.table("route_cache").rewrite(evict_routes)
    return run


@contextmanager
def _cache_fill_context(
    warehouse: Warehouse, run_time: datetime
) -> Iterator[tuple[Run, DataFrame, Callable[[DataFrame], None]]]:
    """Yield the logged run, the uncached routes, and a callback that caches routes and updates the run metrics."""
    cache_table = warehouse.table("route_cache")

    def write_routes(responses_df: DataFrame) -> None:
        with warehouse.staged(
            routes.build_cache_entries(responses_df, run_time)
        ) as entries_df:
            run.rows += cache_table.append(entries_df)
            run.details["nb_estimated"] += entries_df.filter(
                col("provenance") == routes.ESTIMATE
            ).count()
        run.details["nb_answered"] = run.rows - run.details["nb_estimated"]

    with logged_run(warehouse, "route_cache", "fill") as run:
        run.rows, run.details = 0, {"nb_answered": 0, "nb_estimated": 0}
        commutes_df = routes.extract_commutes(warehouse.read("raw_rh"))
        yield run, routes.find_uncached_routes(
            commutes_df, cache_table.read_or_empty(), warehouse.parameters().office
        ), write_routes
