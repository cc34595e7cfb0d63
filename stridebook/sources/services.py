"""Routing and chat service clients. They run on executors; any callable with the same signature can replace them."""

import json
import sys
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark import cloudpickle

# Called with origin, destination and transport mode. Returns distance_km, lat_origine and lng_origine, or raises.
RouteService = Callable[[str, str, str], Mapping[str, float | None]]
# Called with a message's key and its JSON payload. Raises unless the service accepted the message.
ChatService = Callable[[str, str], None]

# The only response that means the chat service accepted a message.
SUCCESS_STATUS = 200
SUCCESS_BODY = "ok"
# Any other response body is truncated to this length in the delivery log.
MAX_ERROR_BODY_CHARS = 200


@dataclass(frozen=True)
class HttpRouteService:
    """Routing API client. `GET url?origin=&destination=&mode=` must return `{"distance_m":, "lat":, "lng":}`."""

    url: str = field(repr=False)
    timeout_s: float = 10.0
    open_url: Callable = urllib.request.urlopen

    def __call__(
        self, origin: str, destination: str, transport: str
    ) -> dict[str, float | None]:
        query = urllib.parse.urlencode(
            {"origin": origin, "destination": destination, "mode": transport}
        )
        request = urllib.request.Request(
            self.url + ("&" if "?" in self.url else "?") + query
        )
        with self.open_url(request, timeout=self.timeout_s) as response:
            body = json.load(response)
        latitude, longitude = (
            None if body.get(name) is None else float(body[name])
            for name in ("lat", "lng")
        )
        return {
            "distance_km": round(body["distance_m"] / 1000, 2),
            "lat_origine": latitude,
            "lng_origine": longitude,
        }


@dataclass(frozen=True)
class Webhook:
    """Incoming chat webhook client. Sends the key as `Idempotency-Key` so duplicate requests can be detected."""

    url: str = field(repr=False)
    timeout_s: float = 10.0
    open_url: Callable = urllib.request.urlopen

    def __call__(self, key: str, payload: str) -> None:
        headers = {
            "Content-Type": "application/json; charset=utf-8",
            "Idempotency-Key": key,
        }
        request = urllib.request.Request(self.url, payload.encode(), headers)
        with self.open_url(request, timeout=self.timeout_s) as response:
            status = response.status
            body = response.read().decode(errors="replace")
        if (status, body) != (SUCCESS_STATUS, SUCCESS_BODY):
            raise ConnectionError(f"HTTP {status}: {body[:MAX_ERROR_BODY_CHARS]}")


# Pickle the clients by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
