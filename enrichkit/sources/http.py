"""Fetching response bodies over HTTP on the executors.

``fetch_pages`` takes a DataFrame of requests (one URL per row) and fetches
them inside the tasks that hold them, so requests spread over the cluster
instead of running one after another on the driver.  Each fetch has a
timeout and a bounded number of retries with back-off; a failure is
recorded on its row (status NULL, ``error`` set) instead of failing the
job.  Fetching is not repeatable, so land the result (for instance with
:func:`enrichkit.sources.snapshot.write_snapshot`) before parsing it.
"""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = ("url string, http_status int, content_type string, body string, "
                "fetched_at timestamp, error string")


def _fetch_one(url: str, timeout: float, retries: int, backoff: float):
    last = None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                raw = resp.read()
                status = getattr(resp, "status", None) or 200
                ctype = resp.headers.get("Content-Type") if resp.headers else None
                return status, ctype, raw.decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            if e.code < 500 and e.code != 429:
                return e.code, e.headers.get("Content-Type") if e.headers else None, body, None
            last = (e.code, e.headers.get("Content-Type") if e.headers else None, body, None)
        except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as e:
            last = (None, None, None, f"{type(e).__name__}: {e}")
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    return last


def _fetcher(url_col: str, timeout: float, retries: int, backoff: float):
    def run(batches):
        for pdf in batches:
            out = {"url": [], "http_status": [], "content_type": [], "body": [],
                   "fetched_at": [], "error": []}
            for url in pdf[url_col]:
                status, ctype, body, err = _fetch_one(url, timeout, retries, backoff)
                out["url"].append(url)
                out["http_status"].append(status)
                out["content_type"].append(ctype)
                out["body"].append(body)
                out["fetched_at"].append(datetime.now(timezone.utc))
                out["error"].append(err)
            frame = pd.DataFrame(out)
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame
    return run


def fetch_pages(requests: DataFrame, url_col: str = "url", timeout: float = 30.0,
                retries: int = 3, backoff: float = 0.5, parallelism: int | None = None) -> DataFrame:
    """Fetch every URL of ``requests``; one output row per input row.

    ``parallelism`` spreads the requests over that many tasks (a shuffle of
    the small request table only); by default the input partitioning is
    kept.  Other columns of ``requests`` are joined back by URL by callers
    that need them.
    """
    reqs = requests.select(F.col(url_col).alias(url_col))
    if parallelism:
        reqs = reqs.repartition(parallelism)
    return reqs.mapInPandas(_fetcher(url_col, timeout, retries, backoff), FETCH_SCHEMA)


def fetch_and_land(requests: DataFrame, out_path: str, url_col: str = "url", **options) -> DataFrame:
    """Fetch every URL of ``requests`` once, land the raw bodies as Parquet at
    ``out_path`` and return the landed table (later reads never fetch again)."""
    fetch_pages(requests, url_col, **options).write.mode("overwrite").parquet(out_path)
    return requests.sparkSession.read.parquet(out_path)


# ---- the same fetcher as a Spark data source --------------------------------

class _UrlGroup(InputPartition):
    def __init__(self, urls):
        self.urls = urls


class HttpPagesReader(DataSourceReader):
    def __init__(self, options):
        self.urls = json.loads(options.get("urls", "[]"))
        self.groups = max(1, int(options.get("partitions", "8")))
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff", "0.5"))

    def partitions(self):
        n = min(self.groups, max(1, len(self.urls)))
        return [_UrlGroup(self.urls[i::n]) for i in range(n)]

    def read(self, partition):
        for url in partition.urls:
            status, ctype, body, err = _fetch_one(url, self.timeout, self.retries, self.backoff)
            yield (url, status, ctype, body, datetime.now(timezone.utc), err)


class HttpPages(DataSource):
    """``spark.read.format("http_pages").option("urls", json_list).load()``.

    Each input partition fetches its share of the URLs on an executor.  Use it
    for a list of endpoints known up front; for URLs held in a table use
    :func:`fetch_pages`.
    """

    @classmethod
    def name(cls):
        return "http_pages"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return HttpPagesReader(self.options)


def scan_http(spark, urls, partitions: int = 8, timeout: float = 30.0, retries: int = 3) -> DataFrame:
    """Fetch ``urls`` through the ``http_pages`` data source (registered on first use)."""
    spark.dataSource.register(HttpPages)
    return (spark.read.format("http_pages").option("urls", json.dumps(list(urls)))
            .option("partitions", str(partitions)).option("timeout", str(timeout))
            .option("retries", str(retries)).load())
