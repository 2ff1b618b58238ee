"""Test jobs that fetch and write data. All providers are fakes, so no network calls are made."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from stockflow.config import StreamConfig
from stockflow.sinks.streams import run_streams
from stockflow.sinks.table import VersionedTable
from stockflow.sources import recorded
from stockflow.sources.fetch import Provider
from stockflow.sources.tables import read_table, table_path
from stockflow.streaming import on_demand, prices
from stockflow.streaming.trading_day import trading_day_backfill
from tests.tables import (
    MONDAY,
    TUESDAY,
    article,
    timestamp_at,
    write_input_tables,
    news_payload,
    price_csv,
    ranking_page,
    row_counts,
)


def make_message(offset, ticker, timestamp):
    return (offset, "t", 0, None, ticker.encode(), timestamp, 0)


def stop(*args):
    raise RuntimeError("stopped")


def test_tracked_messages_match_first_response_at_or_after_message_time(
    spark, tmp_path
):
    response_specs = [(1, 0, 200), (2, 0, 200), (3, 1, 503), (4, 5, 200)]
    responses = [
        (
            n,
            "A",
            timestamp_at(MONDAY, minute),
            status,
            news_payload(article("u", f"T{n}")),
        )
        for n, minute, status in response_specs
    ]
    messages = [make_message(n, "A", timestamp_at(MONDAY, n)) for n in (0, 1, 2, 2, 6)]
    messages += [
        make_message(7, "B", timestamp_at(MONDAY)),
        make_message(8, "A", timestamp_at(MONDAY, -24 * 60)),
    ]
    tables = {"topic_messages": messages, "news_responses": responses}
    data_dir = write_input_tables(tmp_path, watch_lists=[(1, MONDAY, "A\nA")], **tables)
    news_df = on_demand.news_on_demand_stream(spark, data_dir)
    assert row_counts(news_df, "msg_offset", "fetch_id", "ticker") == {
        (0, 1, "T1"): 1,
        (2, 4, "T4"): 2,
    }


@pytest.mark.parametrize("connections", [None, 2])
def test_fetches_per_distinct_message_and_stores_shared_response_once(
    spark, tmp_path, connections
):
    messages = [
        make_message(n, "A", timestamp_at(MONDAY, n)) for n in (*range(40), 3, 3, 5)
    ]
    response = (
        9,
        "A",
        timestamp_at(MONDAY, 40),
        200,
        news_payload(article("u", "X", "Y")),
    )
    tables = {"topic_messages": messages, "news_responses": [response]}
    data_dir = write_input_tables(tmp_path, watch_lists=[(1, MONDAY, "A")], **tables)
    config = StreamConfig.replay(spark, data_dir, output=str(tmp_path / "output"))
    responses_df = read_table(spark, data_dir, "news_responses")
    provider = recorded.make_time_based_replay_provider(
        responses_df, ["ticker"], "msg_time"
    )
    call_count = spark.sparkContext.accumulator(0)
    replay = provider.source

    def count_and_replay(request, attempt):
        call_count.add(1)
        return replay(request, attempt)

    counting_provider = replace(
        provider, source=count_and_replay, connections=connections
    )
    run_streams(
        partial(on_demand.start_news_on_demand, spark, config, counting_provider)
    )
    actual = row_counts(
        on_demand.read_requested_news(spark, config), "msg_offset", "fetch_id", "ticker"
    )
    assert actual == {
        (n, 9, ticker): {3: 3, 5: 2}.get(n, 1) for n in range(40) for ticker in "XY"
    }
    assert call_count.value == 40
    stored_df = VersionedTable.open(
        spark, f"{config.output}/news_answers/batch_id=0"
    ).read()
    assert stored_df.count() == 1 and len(stored_df.first().requests) == 40
    assert list(Path(config.output).glob("requested_news/*/*.csv.gz"))


def test_responses_are_deduplicated_only_when_fetch_id_and_body_match(spark, tmp_path):
    messages = [make_message(n, "A", timestamp_at(MONDAY)) for n in range(5)]
    tables = {"watch_lists": [(1, MONDAY, "A")], "topic_messages": messages}
    config = StreamConfig.replay(spark, write_input_tables(tmp_path, **tables))
    body_x, body_y = (news_payload(article("u", ticker)) for ticker in "XY")
    responses = [
        (200, body_x, 1),
        (200, body_y, 1),
        (200, body_x, 1),
        (200, body_x),
        (200, body_x),
    ]
    provider = Provider(
        lambda request, attempt: responses[request["msg_offset"]], connections=1
    )
    run_streams(partial(on_demand.start_news_on_demand, spark, config, provider))
    news_df = on_demand.read_requested_news(spark, config)
    assert row_counts(news_df, "msg_offset", "ticker") == dict.fromkeys(
        enumerate("XYXXX"), 1
    )
    assert sorted(row_counts(news_df, "fetch_id").values()) == [1, 1, 3]


def test_restart_between_fetch_and_write_reuses_first_response(
    spark, tmp_path, monkeypatch
):
    tables = {
        "watch_lists": [(1, MONDAY, "A")],
        "topic_messages": [make_message(0, "A", timestamp_at(MONDAY))],
    }
    config = StreamConfig.replay(spark, write_input_tables(tmp_path, **tables))

    def run_news_stream(ticker):
        body = news_payload(article("u", ticker))
        provider = Provider(lambda request, attempt: (200, body))
        run_streams(partial(on_demand.start_news_on_demand, spark, config, provider))

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(on_demand, "write_batch_folder", stop)
        run_news_stream("FIRST")
    for _ in range(2):
        run_news_stream("LATER")
    assert row_counts(on_demand.read_requested_news(spark, config), "ticker") == {
        ("FIRST",): 1
    }


@pytest.fixture
def collect(spark, tmp_path):
    body = price_csv("x", "y") + "\nshort,line"

    def fake_fetch(request, attempt):
        if request["ticker"] == "FLAKY" and attempt == 1:
            raise TimeoutError
        status = {"A": 200, "FLAKY": 200, "MOVED": 304, "DOWN": 503}.get(
            request["ticker"]
        )
        return status and (status, body)

    watch_lists = [
        (1, MONDAY, "A\n A\nUNKNOWN"),
        (2, MONDAY, "MOVED\nFLAKY"),
        (3, MONDAY, "FLAKY\nDOWN"),
    ]
    path = table_path(
        write_input_tables(tmp_path / "data", watch_lists=watch_lists), "watch_lists"
    )
    providers = [Provider(fake_fetch)] * 2
    return partial(
        prices.collect_prices, spark, *providers, path, str(tmp_path), retry_wait=0
    )


def test_polls_run_on_interval_when_no_schedule_is_given(collect, monkeypatch):
    def run_two_polls(start, timeout):
        assert timeout == 57_600
        query = start()
        while len(query.recentProgress) < 2 and not query.awaitTermination(0.1):
            pass
        query.stop()

    monkeypatch.setattr(prices, "run_streams", run_two_polls)
    tasks_df = collect(MONDAY, poll_interval="1 second").filter("board_id = 1")
    assert set(row_counts(tasks_df, "round_id", "rows_written")) >= {
        (0, 3),
        (1, 4),
        (2, 4),
    }


def test_backfill_reports_dates_processed_so_far(spark, tmp_path):
    days = list(enumerate((MONDAY, TUESDAY, TUESDAY)))
    data_dir = write_input_tables(
        tmp_path,
        ranking_pages=[
            (n, n, day, timestamp_at(day), 200, ranking_page("A", "B"))
            for n, day in days
        ],
        topic_messages=[
            make_message(n, ticker, timestamp_at(day))
            for n, day in days
            for ticker in "AZ"
        ],
        intraday_responses=[
            (n, n, n, day, "B", timestamp_at(day), 200 + n // 2, "") for n, day in days
        ],
    )
    assert sorted(
        map(tuple, trading_day_backfill(spark, data_dir, TUESDAY).collect())
    ) == [
        (1, TUESDAY, 4, 2, 1),
        (2, MONDAY, 2, 1, 1),
        (2, TUESDAY, 4, 2, 1),
    ]
    with pytest.raises(ValueError):
        trading_day_backfill(spark, data_dir, "2024-02-30")
