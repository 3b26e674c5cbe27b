"""Polling the current-weather service once per location and landing the replies.

The poll list is a DataFrame, so the requests spread over executors with
``mapInPandas``; each task sends the requests of its partition through a
*transport*, a picklable callable that takes a pandas frame of location rows
and returns their ``status`` and ``body``.  The HTTP transport bounds its
own request rate and keeps the API key out of every returned value.  Replies
are landed once, so retries of later steps never refetch.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame

from stratus.sources.schemas import PAYLOADS

Transport = Callable[[pd.DataFrame], pd.DataFrame]

# ingest_seq of a fetched reply: run id in the high bits, location in the low 32.
SEQ_SHIFT = 32


class HttpTransport:
    """Sends one GET per location row (``city``, ``country_code``).

    Network failures become status-0 rows whose body names the error class,
    never the URL or the key.
    """

    def __init__(self, endpoint: str, api_key: str, timeout: float = 10.0, max_per_second: float = 10.0):
        if not api_key:
            raise ValueError("an API key is required")
        if not endpoint:
            raise ValueError("the current-weather endpoint URL is required")
        self._key = api_key
        self.endpoint = endpoint
        self.timeout = timeout
        self.max_per_second = max_per_second

    def __repr__(self) -> str:
        return f"HttpTransport(endpoint={self.endpoint!r})"

    def _url(self, city: str, country: str | None) -> str:
        q = city.strip() if not country else f"{city.strip()},{country.strip()}"
        return f"{self.endpoint}?{urllib.parse.urlencode({'q': q, 'appid': self._key})}"

    def __call__(self, rows: pd.DataFrame) -> pd.DataFrame:
        statuses, bodies = [], []
        gap = 1.0 / self.max_per_second if self.max_per_second else 0.0
        for city, country in zip(rows["city"], rows["country_code"]):
            started = time.monotonic()
            try:
                with urllib.request.urlopen(self._url(city, country), timeout=self.timeout) as resp:
                    statuses.append(int(resp.status))
                    bodies.append(resp.read().decode("utf-8", errors="replace"))
            except urllib.error.HTTPError as err:
                statuses.append(int(err.code))
                bodies.append(err.read().decode("utf-8", errors="replace"))
            except Exception as err:
                statuses.append(0)
                bodies.append(json.dumps({"error": type(err).__name__}))
            wait = gap - (time.monotonic() - started)
            if wait > 0:
                time.sleep(wait)
        return pd.DataFrame({"status": statuses, "body": bodies})


def fetch_payloads(locations: DataFrame, transport: Transport, run_id: int, partitions: int | None = None) -> DataFrame:
    """One request per row of ``locations`` (``location_ord, city,
    country_code`` and any columns the transport reads); returns landed rows
    ``ingest_seq, location_ord, fetched_at, status, body``.

    ``ingest_seq`` is ``run_id * 2^32 + location_ord``: unique per run and
    growing with runs.  ``partitions`` sets how many tasks share the requests.
    """
    shift = SEQ_SHIFT

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            replies = transport(rows.reset_index(drop=True))
            now = pd.Timestamp(datetime.now(timezone.utc))
            yield pd.DataFrame(
                {
                    "ingest_seq": (run_id << shift) + rows["location_ord"].astype("int64").to_numpy(),
                    "location_ord": rows["location_ord"].astype("int64").to_numpy(),
                    "fetched_at": [now] * len(rows),
                    "status": replies["status"].astype("int32").to_numpy(),
                    "body": replies["body"].to_numpy(),
                }
            )

    source = locations.filter(locations["location_ord"].isNotNull() & locations["city"].isNotNull())
    if partitions:
        source = source.repartition(partitions, "location_ord")
    return source.mapInPandas(fetch, PAYLOADS)


def land_payloads(fetched: DataFrame, landing: str, run_id: int) -> DataFrame:
    """Write one run's replies to ``landing/run_id=<run_id>`` (a rerun of the
    run replaces it) and return them as written."""
    path = f"{landing.rstrip('/')}/run_id={run_id}"
    fetched.write.mode("overwrite").parquet(path)
    return fetched.sparkSession.read.schema(PAYLOADS).parquet(path)
