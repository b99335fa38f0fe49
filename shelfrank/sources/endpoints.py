"""HTTP client for calling the product endpoints from executors."""

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank import schemas
from shelfrank.runtime import get_shuffle_partitions
from shelfrank.sources.feed import FEED_KEYS, MAX_ATTEMPTS, REQUEST_KEY

HttpResponse = tuple[int | None, str | None]
Transport = Callable[[dict[str, Any], float], HttpResponse]


def http_get(call: dict[str, Any], timeout: float) -> HttpResponse:
    """GET ``call["url"]`` and return the status and body, or ``(None, None)`` for no response or a non-HTTP(S) URL."""
    if not call["url"].lower().startswith(("http://", "https://")):
        return None, None
    try:
        request = urllib.request.Request(
            call["url"],
            headers={"Accept": "application/json", "User-Agent": "shelfrank"},
        )
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, ValueError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class FeedClient:
    """Product feed client that retries with linear backoff, waiting ``n * backoff_seconds`` after attempt n.

    ``transport`` receives the request row, including the ``attempt`` number and any extra columns, and the timeout.
    Override it to add authentication or a proxy.
    """

    timeout_seconds: float = 30
    attempts: int = MAX_ATTEMPTS
    backoff_seconds: float = 2
    calls_per_task: int = 16
    transport: Transport = http_get
    pause: Callable[[float], None] = time.sleep

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return one response row per attempt for each ``url`` and ``polled_at``.

        Every evaluation resends the requests, so materialize the result.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schemas.RESPONSE_SCHEMA))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = 16 * self.calls_per_task
            with ThreadPoolExecutor(self.calls_per_task) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, chunk_size):
                        results = pool.map(
                            self.call, batch.slice(start, chunk_size).to_pylist()
                        )
                        yield pa.RecordBatch.from_pylist(
                            [row for rows in results for row in rows], arrow_schema
                        )

        num_partitions = get_shuffle_partitions(requests_df.sparkSession)
        return requests_df.repartition(num_partitions, *REQUEST_KEY).mapInArrow(
            fetch_partition, schemas.RESPONSE_SCHEMA
        )

    def call(self, request: dict[str, Any]) -> list[dict[str, Any]]:
        """Send a request, retrying until the response is usable or attempts are exhausted. Return all responses."""
        responses = []
        for attempt in range(1, self.attempts + 1):
            if responses:
                self.pause(self.backoff_seconds * len(responses))
            attempt_request = request | {"attempt": attempt}
            status, body = self.transport(attempt_request, self.timeout_seconds)
            responses.append(attempt_request | {"http_status": status, "body": body})
            if _is_usable_response(status, body):
                break
        return responses


def _is_usable_response(status: int | None, body: str | None) -> bool:
    """Validate a response to decide whether to retry. Mirrors the validation in :mod:`shelfrank.sources.feed`."""
    if status is None or body is None or not 200 <= status <= 299:
        return False
    try:
        payload = json.loads(body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return False
    match payload:
        case {"products": [_, *_] as products}:
            return all(
                isinstance(product, dict) and product.keys() >= set(FEED_KEYS)
                for product in products
            )
    return False


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")
