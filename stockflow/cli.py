"""The command line: one subcommand for each kind of job. ``stockflow --help`` lists them."""

import argparse
import logging
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockflow.catalog import REPORTS, STORES, STREAMS
from stockflow.config import OPTIONAL_PARAMS, REQUIRED_PARAMS, StreamConfig
from stockflow.formats import CSV_SETTINGS, FORMATS, csv_options
from stockflow.plans.ingest.collect import ingest_morning_inputs
from stockflow.plans.ingest.daily_bars import ingest_daily_bars
from stockflow.plans.ingest.morning import run_morning_batch
from stockflow.plans.ingest.movers import ingest_movers
from stockflow.plans.ingest.movers_archive import rerun_date
from stockflow.plans.ingest.ticker_lists import ingest_ticker_lists, lists_path
from stockflow.schemas import TABLE_SCHEMAS
from stockflow.session import get_session
from stockflow.sinks.files import write_batch
from stockflow.sinks.streams import run_streams
from stockflow.sources.fetch import Provider, url_source
from stockflow.sources.tables import parse_date, read_table
from stockflow.streaming.on_demand import start_news_on_demand
from stockflow.streaming.polling import start_intraday_requests, start_news_requests
from stockflow.streaming.prices import collect_prices
from stockflow.streaming.session import run_session
from stockflow.streaming.trading_day import run_trading_day

Arguments = argparse.Namespace

# The summaries that are printed have a few rows per date.
_SUMMARY_ROWS = 1_000

_MORNING_FEEDS = {
    "ranking": "ranking_pages",
    "daily": "daily_responses",
    "movers": "movers_responses",
}
_LIVE_FEEDS = {"news": "news_responses", "intraday": "intraday_responses"}
_FEEDS = _MORNING_FEEDS | _LIVE_FEEDS


def _build_providers(args: Arguments) -> dict[str, Provider]:
    """A provider for each response table whose address is given."""
    urls = {table: vars(args).get(f"{feed}_url") for feed, table in _FEEDS.items()}
    # Expanding $NAME here keeps an API key out of the process list and the scheduler's logs.
    sources = {
        table: url_source(os.path.expandvars(url)) for table, url in urls.items() if url
    }
    policy = (args.attempts, args.wait, args.connections)
    return {table: Provider(source, *policy) for table, source in sources.items()}


def _create_boards_df(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.createDataFrame([(board,) for board in args.boards], "board_id bigint")


def _collect(spark: SparkSession, args: Arguments) -> None:
    """Request a date's ranking pages, daily prices and movers, and land the responses."""
    ingest_morning_inputs(
        _create_boards_df(spark, args),
        args.run_date,
        _build_providers(args),
        args.data_dir,
    )


def _morning(spark: SparkSession, args: Arguments) -> None:
    """Write ticker lists, daily bars and movers from the landed responses."""
    locations = (args.data_dir, args.output, args.run_dates)
    lists = args.ticker_lists or lists_path(args.output)
    tasks = {
        "all": partial(run_morning_batch, spark, *locations),
        "ticker_lists": partial(ingest_ticker_lists, spark, *locations),
        "daily_bars": partial(
            ingest_daily_bars, spark, args.data_dir, lists, *locations[1:]
        ),
        "movers": partial(ingest_movers, spark, *locations),
    }
    runs = tasks[args.task]()
    outcome = [name for name in ("run_date", "task", "failure") if name in runs.columns]
    runs.groupBy(*outcome).count().orderBy(*outcome).show(_SUMMARY_ROWS)


def _rerun(spark: SparkSession, args: Arguments) -> None:
    """Repair one date of the raw movers archive."""
    rerun_date(spark, args.data_dir, args.output, args.execution_date)


def _store(spark: SparkSession, args: Arguments) -> None:
    """Build or update a stored table."""
    STORES[args.name](spark, args.data_dir, args.output)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a report, a model's predictions or an input table as files."""
    if args.name in REPORTS:
        rows = REPORTS[args.name](spark, args.data_dir)
    else:
        rows = read_table(spark, args.data_dir, args.name)
    options = csv_options(vars(args)) if args.format == "csv" else {}
    write_batch(rows, args.output, args.format, args.mode, options)


def _poll(spark: SparkSession, args: Arguments) -> None:
    """Keep requesting intraday bars and the news that messages call for, and land them."""
    config = replace(args.config, run_dates=[args.run_date])
    news, bars = map(_build_providers(args).get, _LIVE_FEEDS.values())
    run_streams(
        partial(start_news_requests, spark, config, news),
        partial(start_intraday_requests, spark, config, bars, args.run_date),
        timeout=config.timeout,
    )


def _prices(spark: SparkSession, args: Arguments) -> None:
    """Request and write a date's daily bars, then poll its minute bars until the timeout."""
    providers = map(
        _build_providers(args).get, ("daily_responses", "intraday_responses")
    )
    pace = {
        "retry_wait": args.wait,
        "poll_interval": args.poll_interval,
        "timeout": args.timeout,
    }
    tasks = collect_prices(
        spark, *providers, args.ticker_lists, args.output, args.run_date, **pace
    )
    totals = {"*": "count", "failed_ticker": "count", "rows_written": "sum"}
    tasks.groupBy("feed").agg(totals).show()


def _demand(spark: SparkSession, args: Arguments) -> None:
    """Request the news of every tracked message and append the sentiment of that very answer."""
    start = partial(
        start_news_on_demand,
        spark,
        args.config,
        _build_providers(args)["news_responses"],
    )
    run_streams(start, timeout=args.config.timeout)


def _session(spark: SparkSession, args: Arguments) -> None:
    """Run the news and intraday streams together until the timeout."""
    ledger = run_session(spark, args.config, _build_providers(args))
    ledger.orderBy("run_date", "feed").show(_SUMMARY_ROWS)


def _day(spark: SparkSession, args: Arguments) -> None:
    """Run the morning batch, then a session on the lists that it wrote."""
    boards = _create_boards_df(spark, args) if args.ranking_url else None
    stages = run_trading_day(
        spark, args.config, args.run_dates, _build_providers(args), boards
    )
    stages.orderBy("run_date", "stage").show(_SUMMARY_ROWS)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run any of the streams, side by side, until the timeout."""
    starts = (partial(STREAMS[name], spark, args.config) for name in args.names)
    run_streams(*starts, timeout=args.config.timeout)


def _add_locations(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder to write to")


def _add_run_dates(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-dates", nargs="+", type=parse_date, help="default: all landed dates"
    )


def _add_csv_dialect(parser: argparse.ArgumentParser) -> None:
    dialect = parser.add_argument_group("CSV dialect")
    for setting in CSV_SETTINGS:
        dialect.add_argument(f"--csv.{setting}", metavar="VALUE")


def _add_stream_params(parser: argparse.ArgumentParser) -> None:
    for name, meaning in {**REQUIRED_PARAMS, **OPTIONAL_PARAMS}.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=meaning)
    _add_csv_dialect(parser)


def _add_run_date(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--run-date", required=True, type=parse_date)


def _add_boards(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--boards", nargs="+", type=int, default=[1])


def _add_request_args(
    parser: argparse.ArgumentParser, feeds: Iterable[str], required: bool
) -> None:
    for feed in feeds:
        parser.add_argument(
            f"--{feed}-url",
            required=required,
            help="may hold {ticker}, {board_id} and $VARIABLES",
        )
    parser.add_argument("--attempts", type=int, default=Provider.max_attempts)
    parser.add_argument(
        "--wait", type=float, default=Provider.wait_seconds, help="seconds"
    )
    parser.add_argument(
        "--connections", type=int, help="most requests open at once, per feed"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stockflow", description="Stock prices and news on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Describe the reports, stored tables and streams.")

    def command(run: Callable, *adders: Callable) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, allow_abbrev=False
        )
        subparser.set_defaults(run=run)
        for add in adders:
            add(subparser)
        return subparser

    collect = command(_collect, _add_run_date, _add_boards)
    collect.add_argument(
        "--data-dir", required=True, help="folder to land the responses in"
    )
    _add_request_args(collect, _MORNING_FEEDS, required=True)

    morning = command(_morning, _add_locations, _add_run_dates)
    tasks = ("all", "ticker_lists", "daily_bars", "movers")
    morning.add_argument("--task", choices=tasks, default="all")
    morning.add_argument(
        "--ticker-lists", help="for --task daily_bars; default: <output>/tickers"
    )

    rerun = command(_rerun, _add_locations)
    rerun.add_argument("--execution-date", required=True, type=parse_date)

    command(_store, _add_locations).add_argument("name", choices=STORES)

    export = command(_export, _add_locations, _add_csv_dialect)
    export.add_argument("name", choices=[*REPORTS, *TABLE_SCHEMAS], metavar="name")
    export.add_argument("--format", choices=FORMATS, default="parquet")
    export.add_argument(
        "--mode", choices=("errorifexists", "append"), default="errorifexists"
    )

    _add_request_args(
        command(_poll, _add_stream_params, _add_run_date), _LIVE_FEEDS, required=True
    )
    _add_request_args(
        command(_demand, _add_stream_params, _add_run_dates), ["news"], required=True
    )

    prices = command(_prices, _add_run_date)
    prices.add_argument("--output", required=True, help=REQUIRED_PARAMS["output"])
    prices.add_argument(
        "--ticker-lists", required=True, help=REQUIRED_PARAMS["ticker_lists"]
    )
    prices.add_argument("--poll-interval", default=StreamConfig.refresh_interval)
    prices.add_argument(
        "--timeout", type=float, default=StreamConfig.timeout, help="seconds"
    )
    _add_request_args(prices, ["daily", "intraday"], required=True)

    session = command(_session, _add_stream_params, _add_run_dates)
    _add_request_args(session, _LIVE_FEEDS, required=False)
    day = command(_day, _add_stream_params, _add_run_dates, _add_boards)
    _add_request_args(day, _FEEDS, required=False)
    command(_stream, _add_stream_params).add_argument(
        "names", nargs="+", choices=STREAMS
    )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Read and check a command line, before any cluster is asked for.

    The streaming commands ignore unknown parameters, as schedulers tend to add their own.
    """
    parser = _build_parser()
    args, unknown = parser.parse_known_args(argv)
    if "checkpoint" in args:
        if args.command == "day" and args.output:
            args.ticker_lists = lists_path(args.output)
        if len({not vars(args).get(f"{feed}_url") for feed in _MORNING_FEEDS}) > 1:
            parser.error("give the addresses of all three morning feeds or of none")
        try:
            args.config = StreamConfig.from_params(vars(args))
        except ValueError as error:
            parser.error(str(error))
    elif unknown:
        parser.error(f"unrecognized arguments: {' '.join(unknown)}")
    return args


def _print_catalog() -> None:
    for command, jobs in {
        "export": REPORTS,
        "store": STORES,
        "stream": STREAMS,
    }.items():
        print(f"\nstockflow {command} NAME")
        for name, job in jobs.items():
            print(f"  {name:29}{job.__doc__.splitlines()[0].replace('``', '')}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the command line names."""
    args = parse_arguments(argv)
    if args.command == "list":
        _print_catalog()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stockflow").setLevel(logging.INFO)
    args.run(get_session(args.command), args)
