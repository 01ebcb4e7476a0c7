"""Fetching keyed JSON documents from a remote API on the executors.

The caller supplies ``fetch(url) -> (status, body, error)``; it runs inside
``mapInPandas`` tasks, so the number of partitions caps the number of concurrent
requests. Task retries repeat a fetch, which is why results are landed (written) before
anything reads them, and why ingestion always picks among landed responses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

FETCHED_SCHEMA = ("entity_id bigint, key bigint, url string, status int, body string, error string, "
                  "fetched_at timestamp_ntz")

Fetch = Callable[[str], tuple[int | None, str | None, str | None]]


def fetch_payloads(urls: DataFrame, fetch: Fetch, partitions: int = 8) -> DataFrame:
    """One landed-response row per planned URL (``entity_id``, ``key``, ``url``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for entity, key, url in pdf[["entity_id", "key", "url"]].itertuples(index=False):
                try:
                    status, body, error = fetch(url)
                except Exception as exc:
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append((entity, key, url, status, body, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=["entity_id", "key", "url", "status", "body", "error", "fetched_at"])

    return urls.select("entity_id", "key", "url").repartition(partitions).mapInPandas(run, FETCHED_SCHEMA)
