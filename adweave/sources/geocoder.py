"""Reverse-geocoding client that limits concurrency and request rate to stay within the quota."""

import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

MAX_CONCURRENT_CALLS = 4
CALLS_PER_SECOND = 20


@dataclass(frozen=True)
class Geocoder:
    """HTTP client. ``url`` needs ``{long}`` and ``{lat}`` placeholders and may hold the API key."""

    url: str = field(repr=False)
    callers: int = MAX_CONCURRENT_CALLS
    calls_per_second: float = CALLS_PER_SECOND
    timeout_seconds: float = 10

    def __post_init__(self):
        if not ("{long}" in self.url and "{lat}" in self.url):
            raise ValueError("the geocoder's URL must hold {long} and {lat}")
        if self.callers < 1 or self.calls_per_second <= 0:
            raise ValueError(
                "the geocoder needs at least one caller and a positive pace"
            )

    def ask(self, coordinates: DataFrame) -> DataFrame:
        """Return each ``req_long`` and ``req_lat`` with its response ``body``, null on failure.

        Every action on the result calls the service again, so materialize it before use.
        """
        url, timeout = self.url, self.timeout_seconds
        min_interval = self.callers / self.calls_per_second

        def fetch_body(longitude: str, latitude: str) -> str | None:
            next_request_time = time.monotonic() + min_interval
            try:
                with urlopen(
                    url.format(long=longitude, lat=latitude), timeout=timeout
                ) as response:
                    return response.read().decode("utf-8", errors="replace")
            except (OSError, HTTPException):
                return None
            finally:
                time.sleep(max(0.0, next_request_time - time.monotonic()))

        def geocode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(
                    body=list(map(fetch_body, batch.req_long, batch.req_lat))
                )

        return (
            coordinates.select("req_long", "req_lat")
            .repartition(self.callers, "req_long", "req_lat")
            .mapInPandas(
                geocode_batches, "req_long string, req_lat string, body string"
            )
        )
