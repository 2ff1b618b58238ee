"""Test the market session, its parameter validation, and the end-to-end trading day pipeline."""

import logging
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stockflow.config import REQUIRED_PARAMS, StreamConfig
from stockflow.schemas import TABLE_SCHEMAS
from stockflow.sources.broker import Subscription, from_kafka_records
from stockflow.sources.fetch import Provider
from stockflow.sources.tables import empty, table_path
from stockflow.streaming import intraday, news
from stockflow.streaming.session import run_session
from stockflow.streaming.trading_day import run_trading_day
from tests.tables import (
    MONDAY,
    TUESDAY,
    article,
    timestamp_at,
    append_table_file,
    write_input_tables,
    movers_payload,
    news_payload,
    price_csv,
    ranking_page,
    row_counts,
)


def make_poll_response(fetch_id, round_id, ticker, status=200):
    return (
        fetch_id,
        round_id,
        1,
        MONDAY,
        ticker,
        timestamp_at(MONDAY),
        status,
        price_csv(1, 2, 3),
    )


@pytest.fixture
def params(tmp_path):
    """Return session parameters with A and B on the ranking page but only A on the manual watch list."""
    data_dir = write_input_tables(
        tmp_path / "data",
        ranking_pages=[
            (1, 1, MONDAY, timestamp_at(MONDAY), 200, ranking_page("A", "B"))
        ],
        watch_lists=[(1, MONDAY, "A")],
        daily_responses=[
            (1, MONDAY, "B", timestamp_at(MONDAY), 200, price_csv(1, 2, 3, 4))
        ],
        movers_responses=[
            (1, 1, MONDAY, timestamp_at(MONDAY), 200, movers_payload("Z"))
        ],
        news_responses=[
            (1, "B", timestamp_at(MONDAY), 200, news_payload(article("u", *"VWXYZ")))
        ],
        topic_messages=[
            (n, "events", 0, None, b"ABC"[n : n + 1], timestamp_at(MONDAY), 0)
            for n in range(3)
        ],
        intraday_responses=[
            make_poll_response(1, 1, "A"),
            make_poll_response(2, 1, "C", 503),
            make_poll_response(3, 2, "A"),
        ],
    )
    return {
        "checkpoint": str(tmp_path / "checkpoint"),
        "output": str(tmp_path / "output"),
        "server": table_path(data_dir, "topic_messages"),
        "topics": "events",
        "starting_offset": "earliest",
        "format": "csv",
        "output_mode": "update",
        "timeout": "600",
        "ticker_lists": table_path(data_dir, "watch_lists"),
        "data_dir": data_dir,
        "drain": "true",
    }


@pytest.mark.parametrize("name", REQUIRED_PARAMS)
def test_rejects_missing_parameter(params, name):
    with pytest.raises(ValueError, match=f"missing parameters: {name}"):
        StreamConfig.from_params({**params, name: ""})


@pytest.mark.parametrize(
    "wrong",
    [
        {"output_mode": "overwrite"},
        {"format": "xml"},
        {"timeout": "0"},
        {"topics": " , "},
        {"starting_offset": "oldest"},
        {"starting_offset": '{"events": 5}'},
        {"starting_offset": '{"events": {"0": "5"}}'},
        {"starting_offset": '{"events": {"0": -3}}'},
    ],
)
def test_rejects_invalid_parameter(params, wrong):
    with pytest.raises(ValueError):
        StreamConfig.from_params({**params, **wrong})


def test_ignores_unknown_parameters_and_defaults_to_one_minute_refresh(params):
    config = StreamConfig.from_params({**params, "colour": "red", "drain": None})
    assert config.trigger(config.refresh_interval) == {"processingTime": "1 minute"}
    assert config.trigger() is None


def test_kafka_source_builds_options_and_converts_records(spark):
    subscription = Subscription("one.example:9092,two.example:9092", "a, b", "earliest")
    assert (
        subscription.is_broker
        and not Subscription("hdfs://host:8020/messages").is_broker
    )
    assert subscription.kafka_options() == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }
    records_df = spark.sql(
        "SELECT X'6B' AS key, X'41' AS value, 'a' AS topic, 2 AS partition, 7L AS offset, "
        "TIMESTAMP '2024-03-04 10:00:00Z' AS timestamp, 0 AS timestampType"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == empty(spark, TABLE_SCHEMAS["topic_messages"]).dtypes
    assert tuple(messages_df.first()) == (
        7,
        "a",
        2,
        b"k",
        b"A",
        datetime(2024, 3, 4, 10),
        0,
    )


def test_restarted_session_accounts_for_all_input(spark, params, caplog):
    with caplog.at_level(logging.INFO, "stockflow"):
        summary_df = run_session(spark, params)
    assert params["server"] in caplog.text and "earliest" not in caplog.text
    assert set(row_counts(summary_df)) == {
        ("news", MONDAY, 3, 1),
        ("intraday", MONDAY, 3, 2),
    }

    append_table_file(
        params["data_dir"],
        "topic_messages",
        [(0, "events", 0, None, b"A", timestamp_at(MONDAY), 0)],
    )
    append_table_file(
        params["data_dir"], "intraday_responses", [make_poll_response(4, 2, "A", 201)]
    )
    summary_df = run_session(spark, params)
    assert set(row_counts(summary_df)) == {
        ("news", MONDAY, 4, 2),
        ("intraday", MONDAY, 4, 1),
    }


def test_timeout_stops_both_streams_and_restart_completes_processing(spark, params):
    start_time = time.monotonic()
    run_session(spark, {**params, "drain": None, "timeout": 1})
    assert time.monotonic() - start_time < 60
    assert spark.streams.active == []
    summary_df = run_session(spark, params)
    assert set(row_counts(summary_df)) == {
        ("news", MONDAY, 3, 1),
        ("intraday", MONDAY, 3, 2),
    }


@pytest.mark.parametrize(
    ("module", "step"), [(news, "look_up"), (intraday, "tally_polls")]
)
def test_session_fails_when_either_stream_fails(
    spark, params, monkeypatch, module, step
):
    monkeypatch.setattr(module, step, lambda *args: 1 / 0)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_session(spark, {**params, "drain": None})
    assert spark.streams.active == []


def test_trading_day_uses_refreshed_ticker_lists_and_is_idempotent(spark, params):
    for _ in range(2):
        stages_df = run_trading_day(spark, StreamConfig.from_params(params), [MONDAY])
        assert set(
            row_counts(stages_df, "stage", "inputs", "accepted", "rows_written")
        ) == {
            ("ticker_lists", 1, 1, 2),
            ("daily_bars", 1, 1, 4),
            ("movers", 1, 1, 1),
            ("news", 3, 2, 5),
            ("intraday", 3, 2, 6),
        }


@pytest.mark.parametrize("first", [MONDAY, TUESDAY])
def test_running_one_date_does_not_consume_input_for_other_dates(spark, params, first):
    data_dir = params["data_dir"]
    config = StreamConfig.from_params(params)
    append_table_file(
        data_dir,
        "ranking_pages",
        [(2, 1, TUESDAY, timestamp_at(TUESDAY), 200, ranking_page("B"))],
    )
    append_table_file(
        data_dir,
        "topic_messages",
        [(9, "events", 0, None, b"B", timestamp_at(TUESDAY), 0)],
    )
    append_table_file(
        data_dir,
        "intraday_responses",
        [(9, 9, 1, TUESDAY, "B", timestamp_at(TUESDAY), 200, price_csv(1))],
    )
    assert set(row_counts(run_trading_day(spark, config, [first]), "run_date")) == {
        (first,)
    }

    stages_df = run_trading_day(spark, config, [TUESDAY, MONDAY])
    assert set(row_counts(stages_df.filter("stage IN ('news', 'intraday')"))) == {
        (MONDAY, "news", 3, 2, 5),
        (MONDAY, "intraday", 3, 2, 6),
        (TUESDAY, "news", 1, 1, 5),
        (TUESDAY, "intraday", 1, 1, 1),
    }
    assert news.read_sentiment(spark, config).count() == 10
    assert intraday.read_intraday(spark, config).count() == 7
    with pytest.raises(ValueError, match="always or never with run dates"):
        run_session(spark, config)


def test_run_dates_reuse_parsed_news_and_load_ticker_lists_once(
    spark, params, monkeypatch
):
    data_dir = params["data_dir"]
    parsed_ids = []
    load_calls = []
    original_read_answers = news.read_answers
    original_lists = StreamConfig.lists

    def spy_read_answers(responses_df, *args):
        parsed_ids.extend(row.fetch_id for row in responses_df.collect())
        return original_read_answers(responses_df, *args)

    def append_news_response(fetch_id, ticker, mention):
        payload = news_payload(article("u", mention))
        append_table_file(
            data_dir,
            "news_responses",
            [(fetch_id, ticker, timestamp_at(MONDAY), 200, payload)],
        )

    monkeypatch.setattr(news, "read_answers", spy_read_answers)
    monkeypatch.setattr(
        StreamConfig,
        "lists",
        lambda *args: load_calls.append(1) or original_lists(*args),
    )
    append_table_file(data_dir, "watch_lists", [(1, TUESDAY, "A\nB")])
    messages = [
        (n, "events", 0, None, ticker, timestamp_at(TUESDAY), 0)
        for n, ticker in [(8, b"A"), (9, b"B")]
    ]
    append_table_file(data_dir, "topic_messages", messages)
    append_news_response(2, "A", "OLD")
    run_session(spark, {**params, "run_dates": [MONDAY]})
    append_news_response(3, "A", "NEW")
    run_session(spark, {**params, "run_dates": [TUESDAY]})

    sentiment_df = news.read_sentiment(spark, StreamConfig.from_params(params))
    assert row_counts(sentiment_df, "ticker") == {
        (ticker,): 1 for ticker in ["OLD", "NEW", *"VWXYZ"]
    }
    assert sorted(parsed_ids) == [1, 2, 3]
    assert len(load_calls) == 2


def test_reads_news_files_with_special_characters_in_name(spark, params):
    news_dir = Path(table_path(params["data_dir"], "news_responses"))
    existing_files = set(news_dir.iterdir())
    response = (2, "A", None, 200, news_payload(article("u", "X")))
    append_table_file(params["data_dir"], "news_responses", [response])
    (new_file,) = set(news_dir.iterdir()) - existing_files
    new_file.rename(news_dir / "late + 100%25 [1].parquet")
    run_session(spark, params)
    sentiment_df = news.read_sentiment(spark, StreamConfig.from_params(params))
    assert row_counts(sentiment_df, "ticker") == {("X",): 1}


def test_trading_day_fetches_all_data_from_providers(spark, params, tmp_path):
    # Canned responses for fake, in-process providers.
    bodies = {
        "ranking_pages": ranking_page("A", "B"),
        "daily_responses": price_csv(1, 2),
        "movers_responses": movers_payload("Z"),
        "news_responses": news_payload(article("u", *"XYZ")),
        "intraday_responses": price_csv(1),
    }
    providers = {
        name: Provider(lambda *_, body=body: (200, body))
        for name, body in bodies.items()
    }
    config = StreamConfig.from_params(
        {**params, "data_dir": tmp_path / "nothing_landed"}
    )
    stages_df = run_trading_day(
        spark, config, [MONDAY], providers, spark.range(1).toDF("board_id")
    )
    expected = {
        "ticker_lists": 2,
        "daily_bars": 4,
        "movers": 1,
        "news": 6,
        "intraday": 2,
    }
    assert dict(stages_df.select("stage", "rows_written").collect()) == expected
