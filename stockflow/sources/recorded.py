"""Providers that replay recorded responses, so a job can run without calling the real provider.

Each request is joined to its few candidate responses, so a source needs no shared state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_sort, collect_list, struct

from stockflow.operators.latest import top_n_per_key
from stockflow.operators.ordered import asof_join
from stockflow.operators.skew import (
    collect_rows_by_key,
    repartition_by_hash,
    find_skewed_keys,
    salted_join,
)
from stockflow.sources.fetch import REQUESTS_COLUMN, Provider
from stockflow.workspace import materialize

_RESPONSE_COLUMNS = ("http_status", "body", "fetch_id")

# Approximate maximum number of requests grouped with a single copy of their response.
_REQUESTS_PER_TASK = 5_000


def _make_replay_source():
    """Build a source that replays a request's ``recorded`` responses in order.

    The returned function is serialized to tasks by value.
    """

    def replay(request: dict, attempt: int) -> tuple | None:
        if request["recorded"] is None:
            return None
        for response in request["recorded"][attempt - 1 : attempt]:
            if response["http_status"] is not None:
                return tuple(response[name] for name in _RESPONSE_COLUMNS)
        raise ConnectionError("no answer was recorded")

    return replay


def make_sequential_replay_provider(
    responses: DataFrame, keys: Sequence[str], max_attempts: int = Provider.max_attempts
) -> Provider:
    """Build a provider that replays the responses matching on ``keys``, one per attempt."""
    first_responses = top_n_per_key(
        responses, keys, max_attempts, "fetched_at", "fetch_id"
    )
    sorted_responses = array_sort(
        collect_list(struct("position", *_RESPONSE_COLUMNS))
    ).alias("recorded")
    recorded = first_responses.groupBy(*keys).agg(sorted_responses)

    def prepare(requests: DataFrame) -> DataFrame:
        return repartition_by_hash(requests, *keys).join(recorded, list(keys), "left")

    return Provider(
        _make_replay_source(), max_attempts, wait_seconds=0, prepare=prepare
    )


def make_time_based_replay_provider(
    responses: DataFrame, keys: Sequence[str], time_column: str
) -> Provider:
    """Build a provider that replays the first response fetched at or after the request time."""

    def prepare(requests: DataFrame) -> DataFrame:
        join_inputs = materialize(requests), responses.select(
            *keys, "fetched_at", "fetch_id"
        )
        joined = asof_join(
            *join_inputs,
            keys,
            time_column,
            "fetched_at",
            forward=True,
            tie_break="fetch_id",
        )
        matched = materialize(joined.select(*requests.columns, "fetch_id"))
        skewed_keys = materialize(
            find_skewed_keys(matched, ["fetch_id"], _REQUESTS_PER_TASK)
        )
        recorded = responses.select(
            "fetch_id", array(struct(*_RESPONSE_COLUMNS)).alias("recorded")
        )
        grouped = collect_rows_by_key(
            matched, ["fetch_id"], REQUESTS_COLUMN, skewed_keys
        )
        # Force a sort-merge join: payloads compress so well they look small enough to broadcast.
        return salted_join(
            grouped, recorded, ["fetch_id"], "left", skewed_keys, hint="merge"
        )

    return Provider(_make_replay_source(), max_attempts=1, prepare=prepare)
