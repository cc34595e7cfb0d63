"""Commute modes, route cache keys, and fallback estimates for unknown routes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    concat,
    get,
    lit,
    lower,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

from stridebook.functions.text import fill_template, literal_map, recode, strip

ON_FOOT = "marche_running"
BICYCLE = "velo_trottinette"
PUBLIC_TRANSPORT = "transports_commun"
VEHICLE = "vehicule"
ACTIVE_COMMUTES = (ON_FOOT, BICYCLE)
MOTORISED_COMMUTES = (PUBLIC_TRANSPORT, VEHICLE)

# Maps commute modes to the travel modes used by route services.
TRAVEL_MODES = {
    ON_FOOT: "walking",
    BICYCLE: "bicycling",
    PUBLIC_TRANSPORT: "transit",
    VEHICLE: "driving",
}
ACTIVE_TRAVEL_MODES = tuple(
    TRAVEL_MODES[commute_mode] for commute_mode in ACTIVE_COMMUTES
)
MOTORISED_TRAVEL_MODES = tuple(
    TRAVEL_MODES[commute_mode] for commute_mode in MOTORISED_COMMUTES
)

# Commute distance distribution by travel mode: (min km, max km, probability in steps of 0.01).
DISTANCE_BANDS = {
    "walking": ((0, 2, 0.4), (2, 8, 0.3), (8, 20, 0.2), (20, 60, 0.1)),
    "bicycling": ((0, 10, 0.3), (10, 25, 0.3), (25, 50, 0.25), (50, 100, 0.15)),
}
_SAMPLING_SLOTS = 100

# Bounding box, in degrees, for estimated home coordinates.
LATITUDES = (43.3, 44.1)
LONGITUDES = (3.5, 4.7)


def get_travel_mode(commute_mode: Column) -> Column:
    """Map a cleaned commute mode to the route service's travel mode, defaulting to 'driving'."""
    return recode(commute_mode, TRAVEL_MODES, default=TRAVEL_MODES[VEHICLE])


def build_route_key(home: Column, office: Column, travel_mode: Column) -> Column:
    """Build a route's cache key, ignoring case and surrounding whitespace in the addresses."""
    route = fill_template(
        "{home}|{office}|{transport}",
        home=_normalise_address(home),
        office=_normalise_address(office),
        transport=travel_mode,
    )
    return sha2(route, 256)


def estimate_distance_km(address: Column, travel_mode: Column) -> Column:
    """Sample a plausible distance from the travel mode's bands, deterministically for each home address."""
    weighted_bands = literal_map(
        {mode: _build_weighted_bands(bands) for mode, bands in DISTANCE_BANDS.items()}
    )[travel_mode]
    band = get(
        weighted_bands,
        (_hash_to_uniform(address, "band") * _SAMPLING_SLOTS).cast("int"),
    )
    return F.round(
        band[0] + _hash_to_uniform(address, "distance") * (band[1] - band[0]), 1
    )


def estimate_latitude(address: Column) -> Column:
    """Derive a deterministic latitude within `LATITUDES` from a hash of the address."""
    return _interpolate_degrees(_hash_to_uniform(address, "latitude"), *LATITUDES)


def estimate_longitude(address: Column) -> Column:
    """Derive a deterministic longitude within `LONGITUDES` from a hash of the address."""
    return _interpolate_degrees(_hash_to_uniform(address, "longitude"), *LONGITUDES)


def _normalise_address(address: Column) -> Column:
    return lower(strip(address))


def _hash_to_uniform(address: Column, salt: str) -> Column:
    """Hash an address to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(
        xxhash64(lit(salt), _normalise_address(address)), 11
    ) / float(2**53)


def _build_weighted_bands(bands: tuple[tuple[int, int, float], ...]) -> Column:
    """Build a sampling array that repeats each band's bounds in proportion to its probability."""
    return concat(
        *[
            array_repeat(lit([min_km, max_km]), round(weight * _SAMPLING_SLOTS))
            for min_km, max_km, weight in bands
        ]
    )


def _interpolate_degrees(fraction: Column, low: float, high: float) -> Column:
    return F.round(low + fraction * (high - low), 6)
