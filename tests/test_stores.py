"""Test persisted tables across job interruptions, reruns and incremental loads."""

from datetime import date
from decimal import Decimal

import pytest
from stockflow.plans.stores.daily_bars import daily_table, upsert_daily_bars
from stockflow.plans.stores.minute_bars import upsert_minute_bars
from stockflow.plans.stores.sentiment import append_sentiment, sentiment_store
from stockflow.sources.tables import read_table
from tests.tables import (
    MONDAY,
    TUESDAY,
    article,
    timestamp_at,
    append_table_file,
    write_input_tables,
    news_payload,
    price_csv,
    row_counts,
)


def corrupt_files(files):
    """Corrupt the files so that any later attempt to read them fails."""
    assert [file.write_bytes(b"spoilt for the test") for file in files]


def test_incremental_run_skips_processed_responses(spark, tmp_path):
    data_dir = tmp_path / "data"
    write_input_tables(data_dir)
    for n, day in enumerate((MONDAY, TUESDAY), start=1):
        append_table_file(
            data_dir,
            "intraday_responses",
            [(n, n, 1, day, "A", timestamp_at(day), 200, price_csv(timestamp_at(day)))],
        )
        append_table_file(
            data_dir,
            "news_responses",
            [(n, "A", timestamp_at(day), 200, news_payload(article("u", "A")))],
        )
        assert (
            upsert_minute_bars(spark, str(data_dir), str(tmp_path / "bars")).count()
            == n
        )
        assert (
            append_sentiment(spark, str(data_dir), str(tmp_path / "sentiment")).count()
            == n
        )
        corrupt_files(data_dir.glob("*_responses.parquet/*"))


def test_daily_upsert_skips_unaffected_month_partitions(spark, tmp_path):
    existing_bars = [
        ("A", day, *[Decimal(1)] * 4, 5, timestamp_at(MONDAY))
        for day in (date(2023, 5, 2), MONDAY)
    ]
    data_dir = write_input_tables(tmp_path / "data", daily_bars=existing_bars)
    path = tmp_path / "table"
    upsert_daily_bars(spark, data_dir, str(path))
    corrupt_files(path.glob("*/month=2023-05-01/*.parquet"))
    append_table_file(
        data_dir,
        "daily_responses",
        [(1, TUESDAY, "A", timestamp_at(TUESDAY), 200, price_csv(MONDAY))],
    )
    upsert_daily_bars(spark, data_dir, str(path))
    march_df = daily_table(spark, str(path)).read().filter("month = '2024-03-01'")
    assert row_counts(march_df, "volume", "changed_on") == {(100, TUESDAY): 1}


def test_append_sentiment_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    def make_response(fetch_id, ticker):
        return (
            fetch_id,
            ticker,
            timestamp_at(MONDAY),
            200,
            news_payload(article("u", ticker)),
        )

    data_dir = write_input_tables(
        tmp_path / "data", news_responses=[make_response(5, "A")]
    )
    store_path = str(tmp_path / "store")
    initial_files = append_sentiment(spark, data_dir, store_path).inputFiles()
    append_table_file(
        data_dir, "news_responses", [make_response(1, "A"), make_response(2, "B")]
    )
    for _ in range(2):
        sentiment_df = append_sentiment(spark, data_dir, store_path)
        assert row_counts(sentiment_df, "ticker") == {("A",): 2, ("B",): 1}
        assert set(initial_files) <= set(sentiment_df.inputFiles())

    with pytest.raises(ValueError, match="differ"):
        sentiment_store(spark, store_path).append(
            read_table(spark, data_dir, "minute_bars")
        )
