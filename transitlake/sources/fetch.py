"""Fetching feed snapshots over HTTP, as a distributed step.

A DataFrame of enabled feeds is fetched with ``mapInArrow``: each task
fetches the feeds of its partition, retrying a failed request once after a
pause, and emits one fetch-log row per attempt — the same layout as the
stored fetch log, so ``operators.publish.resolve_fetches`` picks the
snapshot and the rest of the publishing pipeline is unchanged.  A feed whose
two attempts fail yields two failed rows and no snapshot; the other feeds
are unaffected.  Every request has a timeout.

The fetcher is injectable (tests pass a fake): it takes a URL and returns
``(http_status, body)`` or raises an exception for a request error.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S

Fetcher = Callable[[str], tuple[int, bytes]]

RETRY_WAIT_SECONDS = 5.0
TIMEOUT_SECONDS = 30.0


def http_fetcher(timeout: float = TIMEOUT_SECONDS) -> Fetcher:
    """GET with a timeout; HTTP error statuses are returned with their body."""
    def fetch(url: str) -> tuple[int, bytes]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.read()
    return fetch


def _attempt(fetcher: Fetcher, url: str) -> tuple[int | None, str | None, bytes | None]:
    try:
        status, body = fetcher(url)
    except Exception as exc:  # a request error: no response at all
        return None, f"{type(exc).__name__}: {exc}", None
    error = f"{status} Error for url: {url}" if status >= 400 else None
    return status, error, body


def _fetch_batches(fetcher: Fetcher, poll_ts: dt.datetime, retry_wait: float,
                   sleep: Callable[[float], None]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {name: [] for name in S.FEED_RESPONSE.fieldNames()}
            for feed_id, url in zip(batch.column("feed_id").to_pylist(), batch.column("url").to_pylist()):
                for attempt in (1, 2):
                    status, error, body = _attempt(fetcher, url)
                    fetched = dt.datetime.now(dt.timezone.utc)
                    for name, value in (("response_id", None), ("feed_id", feed_id), ("url", url),
                                        ("poll_ts", poll_ts), ("attempt", attempt),
                                        ("fetched_ts", fetched), ("http_status", status),
                                        ("error", error), ("body", body)):
                        cols[name].append(value)
                    if error is None or attempt == 2:
                        break
                    sleep(retry_wait)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols["response_id"], pa.int64()), pa.array(cols["feed_id"], pa.int64()),
                 pa.array(cols["url"], pa.string()),
                 pa.array(cols["poll_ts"], pa.timestamp("us", tz="UTC")),
                 pa.array(cols["attempt"], pa.int32()),
                 pa.array(cols["fetched_ts"], pa.timestamp("us", tz="UTC")),
                 pa.array(cols["http_status"], pa.int32()), pa.array(cols["error"], pa.string()),
                 pa.array(cols["body"], pa.binary())],
                names=S.FEED_RESPONSE.fieldNames())
    return run


def fetch_feeds(sources: DataFrame, fetcher: Fetcher | None = None,
                poll_ts: dt.datetime | None = None, retry_wait: float = RETRY_WAIT_SECONDS,
                sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every enabled feed once for one poll; returns fetch-log rows.

    ``response_id`` is a hash of feed, poll and attempt.  Feeds are spread one
    per partition so slow feeds do not hold each other up.
    """
    fetcher = fetcher or http_fetcher()
    poll_ts = poll_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    enabled = sources.filter(F.col("enabled")).select("feed_id", "url")
    n = max(1, enabled.count())
    return (enabled.repartitionByRange(n, "feed_id")
            .mapInArrow(_fetch_batches(fetcher, poll_ts, retry_wait, sleep), S.FEED_RESPONSE)
            .withColumn("response_id", F.xxhash64("feed_id", "poll_ts", "attempt")))
