"""Test how watch list calculations are partitioned across tasks."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql.functions import spark_partition_id

from stockflow.plans.market import portfolios
from tests.tables import MONDAY, timestamp_at, write_input_tables, row_counts


def test_value_at_risk_limits_watch_lists_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(portfolios, "_RETURNS_PER_TASK", 40, raising=False)
    bars = [
        (
            ticker,
            MONDAY + timedelta(days=n - 3),
            *[Decimal(close)] * 4,
            100,
            timestamp_at(MONDAY),
        )
        for ticker, closes in {"A": (8, 4, 4), "B": (4, 4, 8)}.items()
        for n, close in enumerate(closes)
    ]
    watch_lists = [(board_id, MONDAY, "A\nB") for board_id in range(300)]
    data_dir = write_input_tables(tmp_path, daily_bars=bars, watch_lists=watch_lists)
    risk_df = portfolios.watch_list_value_at_risk(spark, data_dir, [95])
    assert row_counts(risk_df.drop("board_id")) == {(MONDAY, 95, 2, 2, 0.25, 0.25): 300}
    lists_per_task = row_counts(risk_df.select(spark_partition_id().alias("task")))
    assert max(lists_per_task.values()) <= 30
