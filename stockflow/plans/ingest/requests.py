"""Jobs that fetch daily prices and persist the request outcomes."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.sinks.table import publish
from stockflow.sources.fetch import Provider, fetch_all
from stockflow.sources.recorded import make_sequential_replay_provider
from stockflow.sources.tables import read_table
from stockflow.workspace import scratch_dir

_REQUEST_KEYS = ("run_date", "ticker")


def fetch_daily_prices(requests: DataFrame, provider: Provider, path: str) -> DataFrame:
    """Fetch each ``(run_date, ticker)`` and publish a table of all outcomes, including failures."""
    return publish(fetch_all(requests, _REQUEST_KEYS, provider), path)


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded daily responses through the retry policy; return one outcome per request."""
    responses = read_table(spark, data_dir, "daily_responses")
    requests = responses.select(*_REQUEST_KEYS).distinct()
    provider = make_sequential_replay_provider(responses, _REQUEST_KEYS)
    outcomes = fetch_daily_prices(requests, provider, scratch_dir(spark, "outcomes"))
    return outcomes.select(*_REQUEST_KEYS, "attempts", "http_status", "outcome", "body")
