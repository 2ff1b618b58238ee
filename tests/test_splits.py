"""Test that stock splits are distinguished from crashes and bad closes, using synthetic prices."""

from datetime import timedelta
from decimal import Decimal

import pytest

from stockflow.feeds import history
from stockflow.plans.market.splits import adjust_for_splits, split_adjusted_closes
from tests.comparison import assert_matches_definition
from tests.tables import MONDAY, timestamp_at, write_input_tables

# Ticker -> (sessions as (open, close, volume), expected split-adjusted closes).
CASES = {
    "THREE_FOR_ONE": ([(90, 90, 100), (30, 30, 300), (30, 31, 300)], [30, 30, 31]),
    "THREE_FOR_TWO": ([(90, 90, 100), (60, 60, 150)], [60, 60]),
    "ONE_FOR_TEN": ([(12, 12, 1000), (120, 120, 100)], [120, 120]),
    "TWICE": ([(80, 80, 100), (40, 40, 200), (10, 10, 800)], [10, 10, 10]),
    "CRASH": ([(100, 100, 100), (51, 51, 100)], [100, 51]),
    "BAD_CLOSE": ([(30, 30, 100), (30, 300, 100), (30, 30, 1000)], [30, 300, 30]),
    "BAD_OPENS": (
        [(8, 8, 10), (0, 8, 10), (None, 4, 20), (4, 4, 20), (4, None, 20)],
        [4] * 4,
    ),
}


@pytest.fixture
def data_dir(tmp_path):
    def to_decimal(value):
        return None if value is None else Decimal(value)

    bars = [
        (
            ticker,
            MONDAY + timedelta(n),
            to_decimal(open_),
            None,
            None,
            to_decimal(close),
            volume,
            timestamp_at(MONDAY),
        )
        for ticker, (sessions, _) in CASES.items()
        for n, (open_, close, volume) in enumerate(sessions)
    ]
    return write_input_tables(tmp_path, daily_bars=bars)


def test_adjusts_for_splits_but_not_bad_closes_or_crashes(spark, data_dir):
    adjusted_df = split_adjusted_closes(spark, data_dir)
    rows = sorted(adjusted_df.collect())
    for ticker, (_, closes) in CASES.items():
        assert [
            row.adjusted_close for row in rows if row.ticker == ticker
        ] == pytest.approx(closes)
    assert [row.adjusted_volume for row in rows if row.ticker == "TWICE"] == [800] * 3
    assert [row[3::3] for row in rows if row.ticker == "CRASH"] == [
        (None, None),
        (None, 2),
    ]
    assert_matches_definition(adjusted_df, "split_adjusted_closes", data_dir)


def test_every_price_step_is_a_split_without_volume_confirmation(spark, data_dir):
    rows = adjust_for_splits(
        history.daily_bars(spark, data_dir), confirm_by_volume=False
    ).collect()
    assert all(row.split_ratio == row.price_step for row in rows)
