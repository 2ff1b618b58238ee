"""SparkSession creation and configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_settings_lock = threading.RLock()


def get_session(job_name: str) -> SparkSession:
    """Get or create the session for a CLI job. Cluster settings come from ``spark-submit``."""
    return SparkSession.builder.appName(f"stockflow {job_name}").getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply Spark config defaults without overriding values set by the user."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
