"""Test that stream results are unaffected by micro-batch boundaries, restarts and replays."""

import gzip
import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from stockflow.catalog import STREAMS
from stockflow.config import StreamConfig
from stockflow.formats import BUILT_IN_FORMATS
from stockflow.schemas import RAW_BAR_COLUMNS
from stockflow.sinks.files import write_batch
from stockflow.sinks.streams import run_streams, write_stream
from stockflow.sources.folders import read_files
from stockflow.sources.tables import stream_table
from stockflow.streaming import (
    activity,
    archive,
    fetch_delay,
    intraday,
    news,
    quotes,
    sentiment,
)
from tests.comparison import evaluate
from tests.tables import (
    MONDAY,
    article,
    timestamp_at,
    append_table_file,
    write_input_tables,
    news_payload,
    price_csv,
    row_counts,
)

MESSAGES = "topic_messages"
POLLS = "intraday_responses"
NEWS = "news_responses"

# Stream name -> (reference definition, output reader, tables that arrive incrementally).
CASES = {
    "news": ("news_sentiment_stream", news.read_sentiment, [MESSAGES]),
    "intraday": ("intraday_bars_stream", intraday.read_intraday, [POLLS]),
    "mentions": ("stream_new_mentions", sentiment.read_new_mentions, [NEWS]),
    "fetch_delays": ("stream_fetch_delay", fetch_delay.DELAYS.read, [MESSAGES, NEWS]),
    "leaderboard": (
        "stream_leaderboard_complete",
        sentiment.LEADERBOARD.read,
        ["news_sentiment"],
    ),
    "live_candles": ("stream_live_candles", quotes.CANDLES.read, [POLLS]),
    "message_bursts": ("stream_message_bursts", activity.BURSTS.read, [MESSAGES]),
    "message_windows": ("stream_message_windows", activity.WINDOWS.read, [MESSAGES]),
    "price_alerts": ("stream_price_alerts", quotes.ALERTS.read, [POLLS]),
    "quotes": ("stream_latest_quote", quotes.QUOTES.read, [POLLS]),
    "sentiment_counts": (
        "stream_sentiment_counts_update",
        sentiment.COUNTS.read,
        ["news_sentiment"],
    ),
}


@pytest.fixture
def config(spark, tmp_path):
    paths = {name: str(tmp_path / name) for name in ("checkpoint", "output")}
    return StreamConfig.replay(spark, write_input_tables(tmp_path / "data"), **paths)


def drain(spark, config, stream_name):
    run_streams(partial(STREAMS[stream_name], spark, config))


def delete_last_commit(config):
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and commit."""
    last_commit = max(
        Path(config.checkpoint).glob("**/commits/[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_message(offset, ticker="A", partition=0, topic="events"):
    return (offset, topic, partition, None, ticker.encode(), timestamp_at(MONDAY), 0)


def make_poll_response(fetch_id, round_id, status=200):
    return (
        fetch_id,
        round_id,
        1,
        MONDAY,
        "A",
        timestamp_at(MONDAY),
        status,
        price_csv(timestamp_at(MONDAY)),
    )


@pytest.mark.parametrize(("fmt", "mode"), [("json", "append"), ("parquet", "update")])
def test_news_lookup_uses_latest_response_and_reports_failures(
    spark, config, fmt, mode
):
    config = replace(config, format=fmt, output_mode=mode)
    append_table_file(config.data_dir, "watch_lists", [(1, MONDAY, "A")])
    for n, (status, label) in enumerate(
        [(200, "Bullish"), (503, "Lost"), (200, "Bearish")]
    ):
        payload = news_payload(article("u", "B", label=label))
        append_table_file(
            config.data_dir, NEWS, [(n, "A", timestamp_at(MONDAY), status, payload)]
        )
        append_table_file(
            config.data_dir,
            MESSAGES,
            [make_message(n), make_message(n, "B", partition=1)],
        )
        drain(spark, config, "news")
    expected = {("B", "2024-03-04", label): 1 for label in ("Bullish", "Bearish")}
    assert row_counts(news.read_sentiment(spark, config)) == expected
    errors_df = news.read_lookups(spark, config).dropna(subset="problem")
    assert row_counts(errors_df, "batch_id", "ticker", "problem") == {
        (1, "A", "bad_status"): 1
    }


@pytest.mark.parametrize(
    ("dialect", "pattern", "unpack"),
    [({}, "*.csv.gz", gzip.decompress), ({"compression": "none"}, "*.csv", bytes)],
)
def test_sentiment_csv_is_gzipped_unless_overridden(
    spark, config, dialect, pattern, unpack
):
    config = replace(config, csv=dialect)
    append_table_file(config.data_dir, "watch_lists", [(1, MONDAY, "A")])
    append_table_file(
        config.data_dir,
        NEWS,
        [(1, "A", timestamp_at(MONDAY), 200, news_payload(article("u", "B")))],
    )
    append_table_file(config.data_dir, MESSAGES, [make_message(n) for n in range(400)])
    drain(spark, config, "news")
    assert row_counts(news.read_sentiment(spark, config)) == {
        ("B", "2024-03-04", "Bullish"): 400
    }
    contents = [
        file.read_bytes() for file in Path(config.output, "news").rglob(pattern)
    ]
    assert b"".join(map(unpack, contents)).count(b"B,2024-03-04,Bullish\n") == 400
    assert (sum(map(len, contents)) < 800) == (not dialect)


def test_pending_messages_are_processed_when_news_arrives(spark, config):
    append_table_file(config.data_dir, "watch_lists", [(1, MONDAY, "A")])
    payload = news_payload(article("u", "B"))
    batches = [
        (MESSAGES, [make_message(1), make_message(2, "Z")], 0),
        (MESSAGES, [make_message(3)], 0),
        (
            NEWS,
            [
                (n, ticker, timestamp_at(MONDAY), 200, payload)
                for n, ticker in enumerate("AZ")
            ],
            2,
        ),
        (NEWS, [(2, "A", timestamp_at(MONDAY, 1), 200, payload)], 2),
    ]
    for table, rows, expected_count in batches:
        append_table_file(config.data_dir, table, rows)
        drain(spark, config, "news")
        assert news.read_sentiment(spark, config).count() == expected_count
        delete_last_commit(config)


def test_update_mode_writes_only_changed_keys_and_keeps_state_on_disk(spark, config):
    for tickers in ("ABC", "BB"):
        mentions = [
            (ticker, MONDAY, "Neutral", timestamp_at(MONDAY)) for ticker in tickers
        ]
        append_table_file(config.data_dir, "news_sentiment", mentions)
        drain(spark, config, "sentiment_counts")
    latest_batch_dir = max(Path(config.output, sentiment.COUNTS.name).iterdir())
    assert row_counts(
        spark.read.parquet(str(latest_batch_dir)), "ticker", "mentions"
    ) == {("B", 3): 1}
    assert list(Path(config.checkpoint).rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize("fmt", BUILT_IN_FORMATS)
def test_late_failure_rolls_back_poll_round_even_if_interrupted(
    spark, config, monkeypatch, fmt
):
    config = replace(config, format=fmt)
    append_table_file(config.data_dir, "watch_lists", [(1, MONDAY, "A")])
    append_table_file(
        config.data_dir,
        POLLS,
        [make_poll_response(1, round_id=1), make_poll_response(2, round_id=2)],
    )
    drain(spark, config, "intraday")
    assert row_counts(intraday.read_intraday(spark, config), "round_id") == {
        (1,): 1,
        (2,): 1,
    }

    original_publish = intraday._publish

    def truncate_partition_and_fail(config, bars_df):
        if bars_df.filter("batch_id = 0").isEmpty():
            return original_publish(config, bars_df)
        partition_dir = f"{config.output}/intraday/run_date={MONDAY}/batch_id=0"
        write_batch(bars_df.limit(0), partition_dir, fmt, "overwrite")
        raise RuntimeError("stopped")

    append_table_file(
        config.data_dir, POLLS, [make_poll_response(3, round_id=1, status=None)]
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(intraday, "_publish", truncate_partition_and_fail)
        drain(spark, config, "intraday")
    drain(spark, config, "intraday")
    assert row_counts(intraday.read_intraday(spark, config), "round_id") == {(2,): 1}


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_rollback_job_count_does_not_grow_with_batch_count(spark, config, fmt):
    def count_rollback_jobs(num_batches):
        paths = {
            name: f"{getattr(config, name)}{num_batches}"
            for name in ("output", "checkpoint")
        }
        run_config = replace(config, format=fmt, **paths)
        # Even batches contain only a failed round; odd batches also contain a successful one.
        rounds_df = (
            spark.range(2 * num_batches)
            .filter("id % 4 != 1")
            .selectExpr(
                "id AS round_id", f"DATE '{MONDAY}' AS run_date", "id DIV 2 AS batch_id"
            )
        )
        column_exprs = (f"'x' AS {name}" for name in ("ticker", *RAW_BAR_COLUMNS))
        intraday._publish(run_config, rounds_df.selectExpr("*", *column_exprs))
        audit_df = rounds_df.selectExpr("*", "1 AS listed")
        failed_df = rounds_df.filter("round_id % 2 = 0")
        spark.sparkContext.setJobGroup(run_config.output, "taking back")
        intraday._roll_back_failed_rounds(
            spark, run_config, audit_df, failed_df.select("round_id"), num_batches
        )
        job_count = len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(run_config.output)
        )
        remaining_rounds = row_counts(
            intraday.read_intraday(spark, run_config), "round_id"
        )
        assert remaining_rounds == {(n,): 1 for n in range(3, 2 * num_batches, 4)}
        return job_count

    assert count_rollback_jobs(30) <= count_rollback_jobs(2)


@pytest.mark.parametrize(
    ("start", "first_delivery"),
    [
        ("earliest", {(0, 1), (0, 5), (1, 3), (2, 4)}),
        ("latest", set()),
        ('{"events": {"0": 2, "1": -2, "2": -1}}', {(0, 5), (1, 3)}),
    ],
)
def test_checkpoint_overrides_starting_offset(spark, config, start, first_delivery):
    config = replace(config, topics="events, alerts", starting_offset=start)
    initial_messages = [
        make_message(1),
        make_message(5),
        make_message(3, partition=1),
        make_message(4, partition=2),
    ]
    append_table_file(
        config.data_dir,
        MESSAGES,
        [*initial_messages, make_message(9, topic="events_2")],
    )
    drain(spark, config, "archive")
    append_table_file(
        config.data_dir,
        MESSAGES,
        [make_message(6), make_message(0, partition=7, topic="alerts")],
    )
    for restart_offset in ("latest", "earliest"):
        drain(spark, replace(config, starting_offset=restart_offset), "archive")
    delivered = row_counts(
        archive.read_archive(spark, config), "msg_partition", "msg_offset"
    )
    assert delivered == dict.fromkeys(first_delivery | {(0, 6), (7, 0)}, 1)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("update", {(0, 1), (1, 1), (0, 2)}), ("complete", {(0, 2), (1, 1)})],
)
def test_writes_aggregates_to_files_in_update_and_complete_modes(
    spark, config, mode, expected
):
    counts_df = (
        stream_table(spark, config.data_dir, MESSAGES).groupBy("msg_partition").count()
    )
    sink_args = (config.output, config.checkpoint, "csv", mode)
    for rows in ([make_message(1), make_message(1, partition=1)], [make_message(2)]):
        append_table_file(config.data_dir, MESSAGES, rows)
        run_streams(
            partial(write_stream, counts_df, *sink_args, trigger=config.trigger())
        )
    output_df = read_files(
        spark, config.output, "csv", "msg_partition int, count bigint"
    )
    assert row_counts(output_df) == dict.fromkeys(expected, 1)
