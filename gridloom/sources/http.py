"""Fetch pages from the live HTTP API for multiple runs in parallel."""

import json
import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException, HTTPResponse
from typing import Any, NamedTuple
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.joins import join_lookup
from gridloom.sources.batch_log import BatchLog
from gridloom.sources.pages import pages_of
from gridloom.sources.tables import SCHEMAS

# The API's maximum page size, and the default page limit per run.
PAGE_LENGTH = 5000
MAX_PAGES = 10

# Placeholder status logged when no response is received.
NO_RESPONSE = 599
RETRYABLE_STATUSES = frozenset({408, 429, 500, 502, 503, 504, NO_RESPONSE})
# Carries the run id so that a request can be traced in the API's logs.
REQUEST_ID_HEADER = "X-request-id"

_PAGE_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "page_offset": pa.int32(),
        "received_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


class PageRequest(NamedTuple):
    """A request for one page of a run. ``run`` holds the run's full row, for transports that need extra columns."""

    run_id: int
    respondent: str
    frequency: str
    offset: int
    length: int
    run: dict[str, Any] | None = None


# Takes a page request and returns the HTTP status and response body.
Transport = Callable[[PageRequest], tuple[int, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """HTTP GET transport with a timeout and exponential backoff between retries.

    The API key is read from the executor's environment and redacted from responses that echo it, so
    it never appears in a query plan, a task closure or a stored page.
    """

    url: str
    key_variable: str = "GRIDLOOM_API_KEY"
    timeout_seconds: float = 30.0
    attempts: int = 4
    backoff_seconds: float = 1.0

    def __call__(self, page: PageRequest) -> tuple[int, str | None]:
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise RuntimeError(
                f"Set {self.key_variable} in the environment of the executors"
            )
        # Request one respondent's values, newest first.
        params = {
            "api_key": api_key,
            "frequency": page.frequency,
            "data[0]": "value",
            "facets[respondent][]": page.respondent,
            "offset": page.offset,
            "length": page.length,
            "sort[0][column]": "period",
            "sort[0][direction]": "desc",
        }
        http_request = request.Request(
            f"{self.url}?{urlencode(params)}",
            headers={REQUEST_ID_HEADER: str(page.run_id)},
        )
        status, body = self._get(http_request)
        for retry in range(self.attempts - 1):
            if status not in RETRYABLE_STATUSES:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            status, body = self._get(http_request)
        return status, body and body.replace(api_key, "***").replace(
            quote_plus(api_key), "***"
        )

    def open(self, http_request: request.Request) -> HTTPResponse:
        """Send a single request. Override this to use a proxy or a different client."""
        return request.urlopen(http_request, timeout=self.timeout_seconds)

    def _get(self, http_request: request.Request) -> tuple[int, str | None]:
        try:
            with self.open(http_request) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return NO_RESPONSE, None


def fetch_pages(
    runs: DataFrame, transport: Transport, connections: int = 8
) -> DataFrame:
    """Fetch each run's pages in order, stopping at a partial page, a failed page or the page limit.

    Runs are distributed over ``connections`` tasks, which limits the load on the API. The result is
    non-deterministic, so write it to storage before using it, as ``land_responses`` does.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                yield from _fetch_run_pages(run, transport)

    partitioned_runs = runs.repartitionByRange(
        connections, "run_id"
    ).sortWithinPartitions("run_id")
    return partitioned_runs.mapInArrow(fetch_partition, SCHEMAS["api_pages"])


def land_responses(
    runs: DataFrame, transport: Transport, log_path: str, connections: int = 8
) -> DataFrame:
    """Fetch and log the responses for ``runs``, and return the pages from each run's latest attempt.

    A run is fetched if it is not in the log or its latest attempt ended in a transient error. A retry
    restarts from the first page, because offsets shift as new hourly data arrives.
    """
    log = BatchLog(runs.sparkSession, log_path, f"{SCHEMAS['api_pages']}, attempt int")

    def get_latest_attempts() -> DataFrame:
        status = F.struct(
            "attempt",
            F.col("http_status").isin(*RETRYABLE_STATUSES).alias("is_unfinished"),
        )
        return (
            pages_of(runs, log.read())
            .groupBy("run_id")
            .agg(F.max(status).alias("last"))
            .select("run_id", "last.*")
        )

    pending_runs = runs.join(
        get_latest_attempts().filter("NOT is_unfinished"), "run_id", "left_anti"
    )
    if not pending_runs.isEmpty():
        attempt = log.next_batch()
        log.append(
            fetch_pages(pending_runs, transport, connections).withColumn(
                "attempt", F.lit(attempt)
            ),
            attempt,
        )
    latest_attempts = get_latest_attempts().drop("is_unfinished")
    return join_lookup(
        log.read(), latest_attempts, latest_attempts.columns, "left_semi"
    ).drop("attempt")


def _fetch_run_pages(
    run: dict[str, Any], transport: Transport
) -> Iterator[pa.RecordBatch]:
    page_length = run["page_length"]
    for page_no in range(run["max_pages"]):
        page = PageRequest(
            run["run_id"],
            run["respondent"],
            run["frequency"],
            page_no * page_length,
            page_length,
            run,
        )
        status, body = transport(page)
        received_at = datetime.now(UTC).replace(tzinfo=None)
        yield pa.record_batch(
            [[page.run_id], [page.offset], [received_at], [status], [body]],
            schema=_PAGE_SCHEMA,
        )
        if status >= 400 or _count_records(body) < page_length:
            return


def _count_records(body: str | None) -> int:
    try:
        records = json.loads(body)["response"]["data"]
    except (TypeError, KeyError, ValueError):
        return 0
    return len(records) if isinstance(records, list) else 0
