"""Streaming writers and query lifecycle helpers."""

import math
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockflow.formats import check_format, write_options
from stockflow.operators.columns import union_all
from stockflow.session import default_settings, is_local
from stockflow.sinks.files import write_batch

OUTPUT_MODES = ("append", "update", "complete")

Trigger = Mapping[str, object] | None

_POLL_SECONDS = 0.2
_MIN_CLUSTER_PARTITIONS = 200

# Defaults for all streaming queries. A query keeps the settings it was started with.
_QUERY_SETTINGS = {
    # State never expires here, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A small Parquet file holds many payloads, so it is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Let AQE coalesce a small batch into few tasks and files, even when it is cached.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def validate_output_mode(mode: str) -> str:
    """Return ``mode`` if it is supported, otherwise raise ``ValueError``."""
    if mode not in OUTPUT_MODES:
        raise ValueError(
            f"unknown output mode {mode!r}; choose one of {', '.join(OUTPUT_MODES)}"
        )
    return mode


def _query_settings(spark: SparkSession) -> AbstractContextManager:
    # The state partition count is fixed at first start, so leave room for the cluster to scale.
    cores = spark.sparkContext.defaultParallelism
    partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    return default_settings(
        spark, {**_QUERY_SETTINGS, "spark.sql.shuffle.partitions": partitions}
    )


def _build_stream_writer(
    df: DataFrame, checkpoint: str, output_mode: str, trigger: Trigger
) -> DataStreamWriter:
    writer = df.writeStream.outputMode(validate_output_mode(output_mode))
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger) if trigger else writer


def for_each_batch(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``handle`` must be idempotent, as batches can be replayed."""
    with _query_settings(df.sparkSession):
        return (
            _build_stream_writer(df, checkpoint, output_mode, trigger)
            .foreachBatch(handle)
            .start()
        )


def start_multi_stream_query(
    inputs: Sequence[DataFrame],
    handle: Callable[..., None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start one query over several streams; ``handle`` gets a batch per input, then the batch id.

    The inputs share a checkpoint, so they are committed and replayed together.
    """
    tagged = (df.select(struct("*").alias(f"input_{i}")) for i, df in enumerate(inputs))

    def dispatch_batch(batch: DataFrame, batch_id: int) -> None:
        parts = [
            batch.filter(col(name).isNotNull()).select(f"{name}.*")
            for name in batch.columns
        ]
        handle(*parts, batch_id)

    return for_each_batch(
        union_all(tagged), dispatch_batch, checkpoint, output_mode, trigger
    )


def write_batch_folder(
    batch: DataFrame,
    batch_id: int,
    path: str,
    fmt: str,
    options: Mapping[str, str] | None = None,
) -> str:
    """Write a micro-batch to its own directory and return the path. A replay overwrites it."""
    batch_dir = f"{path}/batch_id={batch_id}"
    write_batch(batch, batch_dir, fmt, "overwrite", options)
    return batch_dir


def write_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "csv",
    output_mode: str = "append",
    options: Mapping[str, str] | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start writing a stream to files with exactly-once semantics, in any output mode.

    Spark's file sink is append-only, so update mode writes each batch's changed rows to a separate
    directory, and complete mode overwrites ``<path>/snapshot=current`` with each batch.
    """
    check_format(fmt)
    if output_mode == "append":
        writer = _build_stream_writer(df, checkpoint, output_mode, trigger).format(fmt)
        with _query_settings(df.sparkSession):
            return writer.options(**write_options(fmt, options)).start(path)

    def write_micro_batch(batch: DataFrame, batch_id: int) -> None:
        if output_mode == "update":
            write_batch_folder(batch, batch_id, path, fmt, options)
        else:
            write_batch(batch, f"{path}/snapshot=current", fmt, "overwrite", options)

    return for_each_batch(df, write_micro_batch, checkpoint, output_mode, trigger)


def process_available_input(
    df: DataFrame, handle: Callable[[DataFrame], None], checkpoint: str
) -> None:
    """Call ``handle`` on each micro-batch of new input since the last checkpoint, then stop."""
    trigger = {"availableNow": True}
    run_streams(
        lambda: for_each_batch(
            df, lambda batch, _: handle(batch), checkpoint, trigger=trigger
        )
    )


def run_streams(
    *query_factories: Callable[[], StreamingQuery], timeout: float = math.inf
) -> None:
    """Start queries and run them concurrently until all terminate or ``timeout`` seconds elapse.

    Any query failure, at startup or later, is propagated. All queries are always stopped on exit.
    """
    deadline = time.monotonic() + timeout
    with ExitStack() as cleanup:
        running = []
        for start_query in query_factories:
            running.append(start_query())
            cleanup.callback(running[-1].stop)
        while running and time.monotonic() < deadline:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
