"""Fetch a paged REST API in parallel into the page log.

A Python Data Source: pages ``1..max_pages`` are split into ranges, one input
partition per range, and each partition fetches its pages on an executor,
retrying a page that failed or is no JSON array ``retries`` times.  Every request becomes one row of the
page log (``source_pages`` schema), failures included, so the serial paging
outcome (closing page, records below it) is decided afterwards by
:func:`brewlake.sources.paged.page_fetch_stats` over the log.  Pages beyond the
closing page are fetched too (at most ``max_pages``); their rows are kept in
the log and ignored by the paging rule.

Options: ``base_url``, ``run_id``, ``max_pages``, ``per_page`` (200),
``retries`` (1), ``timeout`` seconds (30), ``pages_per_partition`` (5), ``headers``
(a JSON object, added to ``Accept`` and ``User-Agent``), and ``url_template`` (``{base_url}?page={page}&per_page={per_page}``).  Any URL
scheme ``urllib`` opens works, ``file://`` included.
"""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from brewlake.sources.tables import SOURCE_PAGES

DEFAULT_TEMPLATE = "{base_url}?page={page}&per_page={per_page}"
DEFAULT_HEADERS = {"Accept": "application/json", "User-Agent": "brewlake"}


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


def request_id(run_id: str, page: int, attempt: int) -> int:
    """A stable 56-bit id for one request of a run."""
    digest = hashlib.blake2b(f"{run_id}:{page}:{attempt}".encode(), digest_size=7).digest()
    return int.from_bytes(digest, "big")


def fetch_once(url: str, timeout: float, headers: dict[str, str] | None = None) -> tuple[int | None, str | None, str | None]:
    """(http_status, error, body) of one GET; status is 200 for a readable
    non-HTTP URL, None on timeouts and unreachable URLs."""
    import socket
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers or {}), timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            status = getattr(resp, "status", None) or 200
            return status, (None if status == 200 else f"HTTP {status}"), body
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, f"HTTP {exc.code}", body
    except (socket.timeout, TimeoutError):
        return None, f"timeout after {timeout:g}s", None
    except (urllib.error.URLError, OSError) as exc:
        return None, f"request failed: {exc}", None


def _is_array(body: str | None) -> bool:
    """Whether a body can be read; one that cannot is worth another try."""
    try:
        return isinstance(json.loads(body or ""), list)
    except ValueError:
        return False


class PagedRestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base_url = options["base_url"]
        self.run_id = options["run_id"]
        self.per_page = int(options.get("per_page", 200))
        self.max_pages = int(options["max_pages"])
        self.retries = int(options.get("retries", 1))
        self.timeout = float(options.get("timeout", 30))
        self.step = max(1, int(options.get("pages_per_partition", 5)))
        self.template = options.get("url_template", DEFAULT_TEMPLATE)
        self.headers = DEFAULT_HEADERS | json.loads(options.get("headers", "{}"))

    def partitions(self):
        return [PageRange(p, min(p + self.step - 1, self.max_pages)) for p in range(1, self.max_pages + 1, self.step)]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            url = self.template.format(base_url=self.base_url, page=page, per_page=self.per_page)
            for attempt in range(1, self.retries + 2):
                status, error, body = fetch_once(url, self.timeout, self.headers)
                yield (
                    request_id(self.run_id, page, attempt), self.run_id, "api", self.base_url, page, self.per_page,
                    self.max_pages, attempt, status, error, body, datetime.now(timezone.utc),
                )
                if status == 200 and _is_array(body):
                    break


class PagedRestDataSource(DataSource):
    """``spark.read.format("paged_rest")``: one page-log row per request."""

    @classmethod
    def name(cls):
        return "paged_rest"

    def schema(self):
        return SOURCE_PAGES

    def reader(self, schema):
        return PagedRestReader(self.options)


def fetch_pages(
    spark: SparkSession,
    base_url: str,
    run_id: str,
    max_pages: int,
    per_page: int = 200,
    retries: int = 1,
    timeout: float = 30.0,
    pages_per_partition: int = 5,
    url_template: str = DEFAULT_TEMPLATE,
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """The page-log rows of one fetch run, fetched in parallel."""
    spark.dataSource.register(PagedRestDataSource)
    return (
        spark.read.format("paged_rest")
        .option("base_url", base_url)
        .option("run_id", run_id)
        .option("per_page", per_page)
        .option("max_pages", max_pages)
        .option("retries", retries)
        .option("timeout", timeout)
        .option("pages_per_partition", pages_per_partition)
        .option("url_template", url_template)
        .option("headers", json.dumps(headers or {}))
        .load()
    )


def page_requests(runs: DataFrame) -> DataFrame:
    """One request per page, from 1 to ``max_pages``, of fetch ``runs`` (``run_id``,
    ``base_url``, ``per_page``, ``max_pages``)."""
    return runs.select("run_id", "base_url", F.explode(F.sequence(F.lit(1), F.col("max_pages").cast("int"))).alias("page"),
                       F.col("per_page").cast("int").alias("per_page"), F.col("max_pages").cast("int").alias("max_pages"))


def get_page(request: dict, attempt: int, headers: dict[str, str]) -> tuple[int | None, str | None, str | None]:
    """Ask the API for one page: HTTP status, error text and body."""
    return fetch_once(DEFAULT_TEMPLATE.format(**request), 30, headers)


def fetch_requests(requests: DataFrame, ask=get_page, retries: int = 1, headers: dict[str, str] | None = None) -> DataFrame:
    """The page-log rows of many runs' :func:`page_requests`, fetched in parallel.

    ``ask`` gets a request (all its columns), the number of the try from 1, and the
    headers; a page without a readable answer is tried again ``retries`` times.  Every
    try gives a row.  The result is fetched anew each time it is read: store it first."""
    sent = DEFAULT_HEADERS | (headers or {})
    schema = to_arrow_schema(SOURCE_PAGES)

    def fetch(batches):
        for batch in batches:
            for k in range(len(batch)):  # one at a time: bodies can be large
                request, rows = batch.slice(k, 1).to_pylist()[0], []
                for attempt in range(1, retries + 2):
                    status, error, body = ask(request, attempt, sent)
                    run, page = request["run_id"], request["page"]
                    values = (request_id(run, page, attempt), run, "api", request["base_url"], page, request["per_page"],
                              request["max_pages"], attempt, status, error, body, datetime.now(timezone.utc))
                    rows.append(dict(zip(schema.names, values, strict=True)))
                    if status == 200 and _is_array(body):
                        break
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = 4 * requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(tasks, "run_id", "page").mapInArrow(fetch, SOURCE_PAGES)


def append_page_log(pages: DataFrame, path: str) -> None:
    """Append fetched rows to a stored page log (fetch once, replay many times)."""
    pages.write.mode("append").parquet(path)


def read_page_log(spark: SparkSession, path: str) -> DataFrame:
    """A stored page log."""
    return spark.read.schema(SOURCE_PAGES).parquet(path)
