"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from stockflow.operators.skew import ensure_min_parallelism
from stockflow.plans.stores.minute_bars import upsert_minute_bars
from stockflow.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_ensure_min_parallelism_repartitions_only_when_needed(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=parallelism)
    assert ensure_min_parallelism(df, "id") is df
    assert (
        ensure_min_parallelism(df.coalesce(1), "id").rdd.getNumPartitions()
        == parallelism
    )
