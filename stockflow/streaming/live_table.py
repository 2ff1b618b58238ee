"""Shared helpers for streams that incrementally update a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import StreamConfig
from stockflow.sinks.streams import for_each_batch, run_streams
from stockflow.sinks.table import VersionedTable

StreamStarter = Callable[[SparkSession, StreamConfig], StreamingQuery]


@dataclass(frozen=True)
class LiveTable:
    """A table at ``<output>/<name>``, whose stream checkpoints to ``<checkpoint>/<name>``."""

    name: str
    schema: str
    keys: Sequence[str] = ()
    partition_by: str | None = None

    def open(self, spark: SparkSession, config: StreamConfig) -> VersionedTable:
        """Return the underlying versioned table."""
        path = f"{config.output}/{self.name}"
        return VersionedTable(spark, path, self.schema, self.keys, self.partition_by)

    def read(self, spark: SparkSession, config: StreamConfig) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.open(spark, config).read()

    def feed(
        self,
        stream: DataFrame,
        config: StreamConfig,
        apply_batch: Callable[[VersionedTable, DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start calling ``apply_batch(table, batch)`` per micro-batch; it must be idempotent."""
        table = self.open(stream.sparkSession, config)
        checkpoint = config.checkpoint_of(self.name)
        return for_each_batch(
            stream,
            lambda batch, _: apply_batch(table, batch),
            checkpoint,
            output_mode,
            config.trigger(),
        )

    def replay(
        self, spark: SparkSession, data_dir: str, start: StreamStarter
    ) -> DataFrame:
        """Stream everything in ``data_dir`` through ``start`` and return the final table."""
        config = StreamConfig.replay(spark, data_dir)
        run_streams(lambda: start(spark, config))
        return self.read(spark, config)
