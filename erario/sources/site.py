"""Fetch pages from the report site."""

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.frames import extend, project
from erario.operators.ordered import POSITION, OrderedGroups
from erario.schemas import PAGES, to_ddl
from erario.sources.scratch import scratch_space
from erario.sources.tables import ParquetTable

_PAGES_PER_BATCH = 100
# Transient 4xx statuses that are retried in addition to server errors.
_RETRYABLE_STATUSES = (
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_EARLY,
    HTTPStatus.TOO_MANY_REQUESTS,
)


class Response(NamedTuple):
    """An HTTP response, with its ``Retry-After`` delay in seconds, if any."""

    status: int
    body: str
    retry_after: float = 0.0


# Any callable that fetches a URL, e.g. plain HTTP, a client with a proxy or custom certificates, or a browser.
Transport = Callable[[str], Response]


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit and retry settings. At most ``connections / pause_seconds`` requests are sent per second."""

    connections: int = 4
    pause_seconds: float = 0.5
    attempts: int = 4
    backoff_seconds: float = 2.0
    max_wait_seconds: float = 300.0
    urls_per_commit: int = 10_000


def http_get(url: str, timeout_seconds: float = 60.0) -> Response:
    """Send an HTTP GET request with ``urllib``. This is the default transport."""
    request = urllib.request.Request(url, headers={"User-Agent": "erario"})
    try:
        response = urllib.request.urlopen(request, timeout=timeout_seconds)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        body = response.read().decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )
        retry_after = response.headers.get("Retry-After", "")
        return Response(
            response.status or HTTPStatus.OK,
            body,
            float(retry_after) if retry_after.isdigit() else 0.0,
        )


def fetch_pages(
    requests: DataFrame,
    landing_path: str,
    policy: FetchPolicy = FetchPolicy(),
    transport: Transport = http_get,
    since: datetime | None = None,
) -> DataFrame:
    """Fetch each distinct ``url`` that has no body in the landing table yet, and return that table.

    If ``since`` is set, pages fetched before it are fetched again. A URL that exhausts its retries is
    stored with a null body and retried in the next run. Pages are committed in batches (``wave``), so
    an interruption loses at most one batch. Each batch reads only its own partition of the work list,
    which holds its preassigned page ids.
    """
    spark = requests.sparkSession
    landing_table = ParquetTable(spark, landing_path, PAGES)
    fetched = landing_table.read().where("html IS NOT NULL")
    if since is not None:
        fetched = fetched.where(F.col("fetched_at") >= since)
    requested_urls = requests.select("url").where("url IS NOT NULL").distinct()
    pending_urls = extend(
        requested_urls.join(fetched.select("url").distinct(), "url", "left_anti"),
        crawl="0",
    )
    work_list = project(
        OrderedGroups.cut_all(pending_urls, ["crawl"], ["url"])
        .calculate(position=POSITION)
        .rows,
        "url",
        page_id=f"{landing_table.next_serial('page_id')}L + position - 1",
        wave=f"(position - 1) DIV {policy.urls_per_commit:d}",
    )
    with scratch_space(spark, "work-list") as folder:
        work_list.write.partitionBy("wave").parquet(folder)
        for wave in range(math.ceil(work_list.count() / policy.urls_per_commit)):
            urls = spark.read.schema("url STRING, page_id BIGINT").parquet(
                f"{folder}/wave={wave}"
            )
            partitioned = urls.repartition(policy.connections, "url")
            landing_table.append(
                partitioned.mapInArrow(
                    partial(_fetch_partition, policy, transport), to_ddl(PAGES)
                )
            )
    return landing_table.read()


def fetch_body(url: str, policy: FetchPolicy, transport: Transport) -> str | None:
    """Return the response body, retrying transient errors with exponential backoff, or None if all attempts fail."""
    wait_seconds = 0.0
    for attempt in range(policy.attempts):
        time.sleep(
            max(policy.pause_seconds, min(wait_seconds, policy.max_wait_seconds))
        )
        wait_seconds = policy.backoff_seconds * 2**attempt
        try:
            response = transport(url)
        except (OSError, HTTPException):
            continue
        if (
            response.status < HTTPStatus.INTERNAL_SERVER_ERROR
            and response.status not in _RETRYABLE_STATUSES
        ):
            return response.body
        wait_seconds = max(wait_seconds, response.retry_after)
    return None


def _fetch_partition(
    policy: FetchPolicy, transport: Transport, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        zip(PAGES, [pa.int64(), pa.string(), pa.timestamp("us", "UTC"), pa.string()])
    )
    for chunk in batched(
        (row for batch in batches for row in batch.to_pylist()), _PAGES_PER_BATCH
    ):
        for page in chunk:
            page.update(
                html=fetch_body(page["url"], policy, transport),
                fetched_at=datetime.now(UTC),
            )
        yield pa.RecordBatch.from_pylist(chunk, schema)
