"""Tests for provider requests. All providers and URLs are fake; no network calls are made."""

import io
import time
import urllib.error
from functools import partial
from http.client import IncompleteRead

import pytest

from stockflow.config import StreamConfig
from stockflow.sinks.streams import run_streams
from stockflow.sources.fetch import Provider, fetch_all, url_source
from stockflow.sources.tables import read_table
from stockflow.streaming.polling import start_intraday_requests, start_news_requests
from tests.tables import MONDAY, TUESDAY, timestamp_at, append_table_file, row_counts


def make_stub_provider(body):
    return Provider(lambda request, attempt: (200, body))


def test_retries_only_connection_errors_and_returns_all_keys(spark):
    def stub_source(request, attempt):
        key = request["key"]
        if key == "down" or (key == "flaky" and attempt < 3):
            raise TimeoutError(key)
        if key == "cut":
            raise IncompleteRead(b"half a body")
        return {"sound": (304, ""), "flaky": (200, "data"), "refused": (429, "later")}[
            key
        ]

    keys = ["sound", "flaky", "refused", "down", "cut", "bug"]
    requests_df = spark.createDataFrame([(key,) for key in keys], ["key"])
    provider = Provider(stub_source, max_attempts=3, wait_seconds=0.5, connections=1)
    responses_df = fetch_all(requests_df, ["key"], provider)
    start_time = time.monotonic()
    assert set(
        row_counts(responses_df, "key", "attempts", "http_status", "outcome", "body")
    ) == {
        ("sound", 1, 304, "ok", ""),
        ("flaky", 3, 200, "ok", "data"),
        ("refused", 1, 429, "bad_status", "later"),
        ("down", 3, None, "exhausted", None),
        ("cut", 3, None, "exhausted", None),
        ("bug", 1, None, "error", None),
    }
    assert time.monotonic() - start_time >= 1


def test_provider_requires_at_least_one_attempt():
    with pytest.raises(ValueError):
        Provider(url_source("https://prices.example"), max_attempts=0)


def test_url_source_encodes_values_and_returns_http_error_responses():
    def raise_not_found(url, timeout):
        raise urllib.error.HTTPError(
            url, 404, "Not Found", {}, io.BytesIO(url.encode())
        )

    source = url_source(
        "https://prices.example/?symbol={ticker}", opener=raise_not_found
    )
    assert source({"ticker": "A+&B"}, 1) == (
        404,
        "https://prices.example/?symbol=A%2B%26B",
    )


def test_streaming_requests_cover_daily_watch_lists_and_tracked_messages(
    spark, tmp_path
):
    append_table_file(
        tmp_path,
        "watch_lists",
        [(1, MONDAY, "A\nB\nA"), (2, MONDAY, "A"), (1, TUESDAY, "C")],
    )
    values = [b"A", b'{"ticker": "A"}', b"C", None]
    messages = [
        (n, "events", 0, None, value, timestamp_at(MONDAY), 0)
        for n, value in enumerate(values)
    ]
    append_table_file(tmp_path, "topic_messages", messages)
    config = StreamConfig.replay(spark, str(tmp_path))
    run_streams(
        partial(start_news_requests, spark, config, make_stub_provider("news")),
        partial(
            start_intraday_requests, spark, config, make_stub_provider("bars"), MONDAY
        ),
    )

    news_df = read_table(spark, str(tmp_path), "news_responses")
    assert row_counts(news_df, "ticker", "body") == {("A", "news"): 1}
    intraday_df = read_table(spark, str(tmp_path), "intraday_responses")
    assert row_counts(intraday_df, "board_id", "ticker") == {
        (1, "A"): 1,
        (1, "B"): 1,
        (2, "A"): 1,
    }
    assert sorted(row_counts(intraday_df, "round_id").values()) == [1, 2]
