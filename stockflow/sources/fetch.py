"""Send requests to the data provider from the executors."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from stockflow.operators.skew import repartition_by_hash

# Takes a request's columns and the 1-based attempt number. Returns the status, the body and an
# optional response ID, or ``None`` if it has no data for the request. Raises an OSError, such as
# TimeoutError, if there is no response, and an HTTPException if the response is incomplete.
Source = Callable[[dict, int], tuple | None]

_OUTCOME_FIELDS = (
    "attempts int, http_status int, outcome string, body string, error string, "
    "fetched_at timestamp_ntz, fetch_id bigint"
)

# Requests per batch. A batch's response bodies are held in memory, and its retries share one delay.
_BATCH_SIZE = 500

# Array-of-structs column that holds the requests grouped into a single row.
REQUESTS_COLUMN = "requests"


@dataclass(frozen=True)
class Provider:
    """A source and its request settings. ``connections`` limits the number of concurrent requests.

    ``prepare`` adds any columns the source needs to the requests and distributes them across tasks.
    It may group requests with the same added values into one row, under ``REQUESTS_COLUMN``.
    """

    source: Source
    max_attempts: int = 2
    wait_seconds: float = 5.0
    connections: int | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self):
        if self.max_attempts < 1 or self.wait_seconds < 0:
            raise ValueError("make at least one attempt, and wait zero seconds or more")


def fetch_all(
    requests: DataFrame,
    keys: Sequence[str],
    provider: Provider,
    *,
    bundled: bool = False,
) -> DataFrame:
    """Send each request to ``provider`` and return its ``keys`` with the last attempt's result.

    ``outcome`` is ``ok`` (status below 400), ``bad_status``, ``exhausted`` (no response to any
    attempt), ``unknown`` (the source has no data for it) or ``error`` (any other exception).
    Only connection errors are retried, and failed requests stay in the output. Every action on
    the result resends the requests, so write it to storage first.

    If ``bundled``, the keys are returned in ``REQUESTS_COLUMN`` instead. Every request is still
    sent, but those in a batch with the same response and response ID share the first one's row.
    """
    source = provider.source
    max_attempts = provider.max_attempts
    retry_delay = provider.wait_seconds
    is_prepared = provider.prepare is not None
    key_fields = requests.select(*keys).schema
    request_fields = (
        [StructField(REQUESTS_COLUMN, ArrayType(key_fields))] if bundled else key_fields
    )
    schema = StructType([*request_fields, *StructType.fromDDL(_OUTCOME_FIELDS)])
    arrow_schema = to_arrow_schema(schema)

    def send_request(request: dict, attempt: int) -> dict:
        try:
            response = source(request, attempt)
            outcome = (
                "unknown"
                if response is None
                else "ok" if response[0] < 400 else "bad_status"
            )
            result = dict(
                zip(("http_status", "body", "fetch_id"), response or ()),
                outcome=outcome,
            )
        except Exception as error:
            outcome = (
                "exhausted" if isinstance(error, (OSError, HTTPException)) else "error"
            )
            result = {"outcome": outcome, "error": repr(error)}
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        return {key: request[key] for key in keys} | dict(
            result, attempts=attempt, fetched_at=now
        )

    def fetch_batch(batch: list[dict]) -> list[dict]:
        results = [send_request(request, 1) for request in batch]
        for attempt in range(2, max_attempts + 1):
            retry_indices = [
                i
                for i, result in enumerate(results)
                if result["outcome"] == "exhausted"
            ]
            if retry_indices:
                time.sleep(retry_delay)
            for i in retry_indices:
                results[i] = send_request(batch[i], attempt)
        return results

    def iter_requests(record_batch: pa.RecordBatch) -> Iterator[dict]:
        for start in range(0, record_batch.num_rows, _BATCH_SIZE):
            rows = record_batch.slice(start, _BATCH_SIZE)
            if not (is_prepared and REQUESTS_COLUMN in rows.schema.names):
                yield from rows.to_pylist()
                continue
            for shared_values, group in zip(
                rows.drop_columns(REQUESTS_COLUMN).to_pylist(), rows[REQUESTS_COLUMN]
            ):
                for request in pa.RecordBatch.from_struct_array(
                    group.values
                ).to_pylist():
                    yield request | shared_values

    def group_by_response(results: list[dict]) -> list[dict]:
        rows = {}
        for i, result in enumerate(results):
            response_key = tuple(
                map(result.get, ("fetch_id", "http_status", "body", "attempts"))
            )
            row = rows.setdefault(
                i if response_key[0] is None else response_key, result
            )
            row.setdefault(REQUESTS_COLUMN, []).append(
                {key: result[key] for key in keys}
            )
        return list(rows.values())

    def fetch_partition(record_batches):
        for pending_requests in map(iter_requests, record_batches):
            while batch := list(islice(pending_requests, _BATCH_SIZE)):
                results = fetch_batch(batch)
                rows = group_by_response(results) if bundled else results
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    if provider.prepare:
        requests = provider.prepare(requests)
    elif not provider.connections:
        requests = repartition_by_hash(requests, *keys)
    if provider.connections:
        partition_columns = (
            [REQUESTS_COLUMN] if REQUESTS_COLUMN in requests.columns else keys
        )
        requests = requests.repartition(provider.connections, *partition_columns)
    return requests.mapInArrow(fetch_partition, schema)


def url_source(
    template: str, timeout: float = 30.0, opener=urllib.request.urlopen
) -> Source:
    """Build a source that GETs ``template``, filling fields like ``{ticker}`` from the request."""

    def http_get(request: dict, attempt: int) -> tuple[int, str]:
        values = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in request.items()
        }
        try:
            response = opener(template.format(**values), timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")

    return http_get
