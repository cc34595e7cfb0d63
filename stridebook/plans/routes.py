"""Look up commute distances in the route cache and identify uncached routes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from stridebook.functions import commutes
from stridebook.functions.cleaning import clean_commute
from stridebook.functions.numbers import nan_as_null
from stridebook.functions.text import has_value, strip
from stridebook.functions.times import timestamp_literal
from stridebook.operators.keyed import earliest_per_key, latest_per_key
from stridebook.operators.lookup import lookup_join

DISTANCE_COLUMNS = {
    "distance_km": "distance_bureau_km",
    "lat_origine": "coords_lat",
    "lng_origine": "coords_lng",
}

# Source of the distance for routes added by a job. Routes supplied with the input data have a null provenance.
FROM_SERVICE = "service"
ESTIMATE = "estimate"


def extract_commutes(raw_rh: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the `id`, home address, cleaned commute mode and any `extra_cols` from the raw HR rows."""
    commute_mode = clean_commute(col("mode_deplacement")).alias("mode_deplacement")
    return raw_rh.select("id", "adresse_domicile", commute_mode, *extra_cols)


def filter_active_commuters(employees: DataFrame) -> DataFrame:
    """Return the walkers and cyclists with an address, the only employees who need a route."""
    return employees.filter(_needs_route())


def with_cached_distance(
    employees: DataFrame, route_cache: DataFrame, office: str
) -> DataFrame:
    """Add `adresse_hash`, the cached distance and coordinates, and `cache_status`.

    Only walkers and cyclists can earn the bonus, so only they are looked up, with status 'no_address', 'miss' or
    'hit'. Everyone else is 'skipped'. `employees` must have `id`, `adresse_domicile` and a cleaned commute mode.
    """
    distance_cols = [
        nan_as_null(col(source)).alias(target)
        for source, target in DISTANCE_COLUMNS.items()
    ]
    cache_entries = route_cache.select(
        col("id").alias("route_id"), "adresse_hash", *distance_cols
    )
    routes = earliest_per_key(cache_entries, ["adresse_hash"], "route_id")
    status = (
        when(col("route_id").isNotNull(), "hit")
        .when(col("adresse_hash").isNotNull(), "miss")
        .when(col("mode_deplacement").isin(*commutes.ACTIVE_COMMUTES), "no_address")
        .otherwise("skipped")
    )
    keyed = employees.withColumn(
        "adresse_hash", when(_needs_route(), _route_key(office))
    )
    return (
        lookup_join(keyed, routes, "adresse_hash", spread_by="id")
        .withColumn("cache_status", status)
        .drop("route_id")
    )


def get_route_provenance(route_cache: DataFrame) -> DataFrame:
    """Return one row per cached route with its distance, coordinates and provenance: 'cache', 'service' or 'estimate'."""
    cache_entries = route_cache.select(
        "id", "adresse_hash", "mode_transport", *DISTANCE_COLUMNS, "provenance"
    )
    return (
        earliest_per_key(cache_entries, ["adresse_hash"], "id")
        .drop("id")
        .fillna({"provenance": "cache"})
    )


def with_provenance(
    employees: DataFrame, route_cache: DataFrame, office: str
) -> DataFrame:
    """Add each employee's route `provenance` from `get_route_provenance`, or 'none' if no route matches."""
    route_provenance = get_route_provenance(route_cache).select(
        "adresse_hash", "provenance"
    )
    keyed = employees.withColumn(
        "adresse_hash", when(_needs_route(), _route_key(office))
    )
    return lookup_join(keyed, route_provenance, "adresse_hash", spread_by="id").fillna(
        {"provenance": "none"}
    )


def find_uncached_routes(
    employees: DataFrame, route_cache: DataFrame, office: str
) -> DataFrame:
    """Return the required routes missing from the cache, deduplicated across employees who share an address."""
    required_routes = (
        filter_active_commuters(employees)
        .groupBy(
            _route_key(office).alias("adresse_hash"),
            _transport().alias("mode_transport"),
        )
        .agg(F.min(strip(col("adresse_domicile"))).alias("adresse_origine"))
        .withColumn("adresse_dest", lit(office))
    )
    return required_routes.join(route_cache, "adresse_hash", "left_anti")


def parse_latest_responses(route_responses: DataFrame) -> DataFrame:
    """Extract the distance and coordinates from the route service's latest response for each `adresse_hash`.

    The distance comes from the first route, provided the call succeeded and the route's status is 'OK'. The
    coordinates come from the first place.
    """
    route = get("elements", 0)
    place = get("places", 0)
    distance_km = F.round(route["meters"].cast("decimal(22,0)") / 1000, 2).cast(
        "double"
    )
    parsed = route_responses.dropna(subset=["origin", "destination", "mode"]).select(
        "response_id",
        commutes.build_route_key(col("origin"), col("destination"), col("mode")).alias(
            "adresse_hash"
        ),
        when(col("error").isNull() & (route["status"] == "OK"), distance_km).alias(
            "distance_km"
        ),
        place["lat"].alias("lat_origine"),
        place["lng"].alias("lng_origine"),
    )
    return latest_per_key(parsed, ["adresse_hash"], "response_id").drop("response_id")


def build_cache_entries(routes: DataFrame, cached_at: datetime) -> DataFrame:
    """Convert routes to cache rows, falling back to estimates for missing distances or coordinates."""
    home_address = col("adresse_origine")
    estimates = {
        "distance_km": commutes.estimate_distance_km(
            home_address, col("mode_transport")
        ),
        "lat_origine": commutes.estimate_latitude(home_address),
        "lng_origine": commutes.estimate_longitude(home_address),
    }
    input_cols = [name for name in estimates if name in routes.columns]
    distance_cols = estimates | {
        name: coalesce(nan_as_null(col(name)), estimates[name]) for name in input_cols
    }
    # The hash is the key; the id is derived from it so that no counter has to be shared between tasks or runs.
    metadata_cols = {
        "id": shiftrightunsigned(xxhash64("adresse_hash"), 1),
        "cached_at": timestamp_literal(cached_at),
    }
    is_measured = (
        nan_as_null(col("distance_km")).isNotNull()
        if "distance_km" in input_cols
        else lit(False)
    )
    return routes.withColumns(
        distance_cols
        | metadata_cols
        | {"provenance": when(is_measured, FROM_SERVICE).otherwise(ESTIMATE)}
    )


def flag_added_routes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per cached route with its distance and coordinates, flagging those `added` by a cache fill."""
    output_cols = ["adresse_hash", "mode_transport", *DISTANCE_COLUMNS]
    added = after.join(before, "adresse_hash", "left_anti")
    existing = earliest_per_key(
        before.select("id", *output_cols), ["adresse_hash"], "id"
    )
    return existing.select(*output_cols, lit(False).alias("added")).union(
        added.select(*output_cols, lit(True))
    )


def drop_motorised_routes(route_cache: DataFrame) -> DataFrame:
    """Filter out driving and transit routes, which no rule uses."""
    travel_mode = col("mode_transport")
    return route_cache.filter(
        travel_mode.isNull() | ~travel_mode.isin(*commutes.MOTORISED_TRAVEL_MODES)
    )


def compare_cache_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count routes per travel mode in two cache snapshots, and flag the modes expected in the cache."""
    snapshots = before.withColumn("is_before", lit(True)).unionByName(
        after.withColumn("is_before", lit(False))
    )
    travel_mode = col("mode_transport")
    return (
        snapshots.groupBy(travel_mode)
        .agg(
            count_if("is_before").alias("nb_before"),
            count_if(~col("is_before")).alias("nb_after"),
        )
        .withColumn(
            "expected",
            travel_mode.isNotNull() & travel_mode.isin(*commutes.ACTIVE_TRAVEL_MODES),
        )
    )


def _needs_route() -> Column:
    return col("mode_deplacement").isin(*commutes.ACTIVE_COMMUTES) & has_value(
        col("adresse_domicile")
    )


def _transport() -> Column:
    return commutes.get_travel_mode(col("mode_deplacement"))


def _route_key(office: str) -> Column:
    return commutes.build_route_key(col("adresse_domicile"), lit(office), _transport())
