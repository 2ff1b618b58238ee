"""Configuration for the streaming jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow import filesystem
from stockflow.formats import FAST_GZIP, check_format, csv_options
from stockflow.sinks.streams import Trigger, validate_output_mode
from stockflow.sources.broker import ALL_TOPICS, Subscription, stream_messages
from stockflow.sources.tables import parse_date, stream_table, table_path
from stockflow.sources.ticker_lists import read_lists
from stockflow.workspace import scratch_dir

# Trading session length from pre-market open to after-hours close: 16 hours.
SESSION_SECONDS = 57_600

# Partition directory key that separates sessions by run date.
SESSION = "session"

REQUIRED_PARAMS = {
    "checkpoint": "folder for the streams' progress",
    "output": "folder to write to",
    "server": "Kafka brokers as host:port, or the path of message files",
    "topics": "comma-separated topics, or *",
    "starting_offset": "earliest, latest, or JSON offsets per topic and partition",
    "format": "csv, json, parquet or avro",
    "output_mode": "update, append or complete",
    "timeout": f"seconds until the streams stop; a whole session is {SESSION_SECONDS}",
    "ticker_lists": "the morning batch's list folder, or a .parquet table of lists",
}
OPTIONAL_PARAMS = {
    "data_dir": "folder of the landed tables; default: <output>/landing",
    "refresh_interval": "how often intraday bars are handled; default: 1 minute",
    "drain": "true to stop once everything present has been read",
    "max_files": "most input files per batch",
}


@dataclass(frozen=True)
class StreamConfig:
    """Source, sink and trigger settings for streaming queries.

    Each stream uses its own subdirectory of ``checkpoint`` and ``output``. ``data_dir`` contains
    the landing tables. With ``drain``, a stream stops after processing all available input.
    The starting offset can be very long, so it is excluded from ``repr`` to keep it out of logs.

    ``run_dates`` limits the news and intraday streams to the input and ticker lists for those
    dates. Each date gets its own checkpoint, so dates can be run in any order or combination.
    """

    checkpoint: str
    output: str
    data_dir: str
    server: str
    ticker_lists: str
    topics: str = ALL_TOPICS
    starting_offset: str = field(default="latest", repr=False)
    format: str = "csv"
    output_mode: str = "update"
    timeout: float = SESSION_SECONDS
    refresh_interval: str = "1 minute"
    drain: bool = False
    max_files: int | None = None
    csv: Mapping[str, str] = field(default_factory=dict)
    run_dates: Sequence[date | str] | None = None

    def __post_init__(self):
        check_format(self.format)
        validate_output_mode(self.output_mode)
        self.subscription()
        for run_date in self.run_dates or ():
            parse_date(run_date)
        if not self.timeout > 0:
            raise ValueError(f"the timeout must be positive, got {self.timeout}")

    @classmethod
    def from_params(cls, params: Mapping[str, object]) -> "StreamConfig":
        """Build a config from job parameters, ignoring unknown ones.

        Raises ``ValueError`` if a required parameter is missing. ``data_dir`` defaults to
        ``<output>/landing``; ``csv.<setting>`` sets the CSV dialect.
        """
        provided = {
            name: value for name, value in params.items() if value not in (None, "")
        }
        missing = [name for name in REQUIRED_PARAMS if name not in provided]
        if missing:
            raise ValueError(f"missing parameters: {', '.join(missing)}")
        settings = {name: str(provided[name]) for name in REQUIRED_PARAMS}
        dates = provided.get("run_dates")
        settings.update(
            timeout=float(provided["timeout"]),
            data_dir=str(provided.get("data_dir", f"{provided['output']}/landing")),
            refresh_interval=str(
                provided.get("refresh_interval", cls.refresh_interval)
            ),
            drain=str(provided.get("drain")).lower() == "true",
            max_files=int(provided.get("max_files", 0)) or None,
            csv=csv_options(provided),
            run_dates=dates.split(",") if isinstance(dates, str) else dates,
        )
        return cls(**settings)

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str, **overrides) -> "StreamConfig":
        """Build a config that replays all of ``data_dir`` once into a new scratch directory."""
        scratch_path = scratch_dir(spark, "replay")
        settings = {
            "checkpoint": f"{scratch_path}/checkpoint",
            "output": f"{scratch_path}/output",
            "data_dir": data_dir,
            "server": table_path(data_dir, "topic_messages"),
            "ticker_lists": table_path(data_dir, "watch_lists"),
            "starting_offset": "earliest",
            "timeout": float("inf"),
            "drain": True,
        }
        return cls(**{**settings, **overrides})

    @property
    def format_options(self) -> Mapping[str, str]:
        """Writer options for the configured format."""
        return self.csv if self.format == "csv" else {}

    @property
    def compressed_options(self) -> Mapping[str, str]:
        """Same as :attr:`format_options`, but CSV compression defaults to gzip."""
        return {**FAST_GZIP, **self.csv} if self.format == "csv" else {}

    def subscription(self) -> Subscription:
        """Return the broker subscription settings."""
        return Subscription(self.server, self.topics, self.starting_offset)

    def sessions(self) -> list["StreamConfig"]:
        """Return one config per distinct run date, or ``[self]`` if ``run_dates`` is unset."""
        if self.run_dates is None:
            return [self]
        dates = sorted(set(map(parse_date, self.run_dates)))
        return [replace(self, run_dates=[run_date]) for run_date in dates]

    def in_session(self, name: str) -> str:
        """Return the session's subdirectory for ``name``, given a config from :meth:`sessions`."""
        if self.run_dates is None:
            return name
        if len(self.run_dates) != 1:
            raise ValueError(
                "a stream serves one run date or all; start one for each session"
            )
        return f"{name}/{SESSION}={parse_date(self.run_dates[0])}"

    def session_stream(self, spark: SparkSession, name: str) -> str:
        """Return this session's stream name, raising if another checkpoint covers its input."""
        checkpoint_dir = self.checkpoint_of(name)
        if self.run_dates is None:
            has_overlap = bool(
                filesystem.list_partition_values(spark, checkpoint_dir, SESSION)
            )
        else:
            has_overlap = filesystem.exists(spark, f"{checkpoint_dir}/offsets")
        if has_overlap:
            raise ValueError(
                f"{checkpoint_dir} must be used either always or never with run dates"
            )
        return self.in_session(name)

    def checkpoint_of(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream."""
        return f"{self.checkpoint}/{stream_name}"

    def trigger(self, interval: str | None = None) -> Trigger:
        """Return ``availableNow`` if draining, else an ``interval`` trigger or Spark's default."""
        if self.drain:
            return {"availableNow": True}
        return {"processingTime": interval} if interval else None

    def messages(self, spark: SparkSession, stream_name: str) -> DataFrame:
        """Read the subscribed messages as the source for the given stream."""
        checkpoint_dir = self.checkpoint_of(stream_name)
        return stream_messages(
            spark, self.subscription(), checkpoint_dir, self.max_files
        )

    def lists(self, spark: SparkSession) -> DataFrame:
        """Read the ticker lists for the run dates, treating missing or unreadable ones as empty."""
        return read_lists(
            spark, self.ticker_lists, self.run_dates, skip_unreadable=True
        )

    def landed(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a landing table as a streaming DataFrame."""
        return stream_table(spark, self.data_dir, table, self.max_files)
