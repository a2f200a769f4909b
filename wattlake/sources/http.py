"""Remote fetches as a distributed stage.

Requests are rows of a DataFrame; ``mapInPandas`` runs the fetcher on the
executors, a batch of requests at a time, and returns one row per request with
its status and content.  The fetcher is a plain function ``url -> (status,
bytes)`` so tests and other transports can replace HTTP.  The number of
partitions caps how many requests run at once.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "request_id bigint, url string, status int, content binary, error string"
TIMEOUT_SECONDS = 120

Fetcher = Callable[[str], tuple[int, bytes]]


def http_get(url: str) -> tuple[int, bytes]:
    """GET a URL; HTTP errors return their status, network errors raise."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as resp:
            return int(resp.status), resp.read()
    except urllib.error.HTTPError as err:
        return int(err.code), b""


def fetch(requests: DataFrame, fetcher: Fetcher = http_get, concurrency: int = 16) -> DataFrame:
    """Fetch every ``(request_id, url)`` row; network failures give a null
    status and the error text."""

    def run(batches):
        for batch in batches:
            out = []
            for rid, url in zip(batch["request_id"], batch["url"]):
                try:
                    status, content = fetcher(url)
                    out.append((rid, url, status, content, None))
                except Exception as exc:  # reported per request
                    out.append((rid, url, None, None, f"{type(exc).__name__}: {exc}"[:500]))
            yield pd.DataFrame(out, columns=["request_id", "url", "status", "content", "error"])

    return requests.select("request_id", "url").repartition(concurrency).mapInPandas(run, FETCH_SCHEMA)
