"""Run a job or a named query from the command line: ``python -m tickloom --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import Any, NamedTuple, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import tickloom
from tickloom.catalog import named_queries
from tickloom.learning.anomalies import detect_anomalies
from tickloom.learning.confirmation import train_confirmation_model
from tickloom.learning.segments import train_segment_model
from tickloom.learning.volatility import train_volatility_model
from tickloom.operators.markup import html_elements
from tickloom.plans.bitcoin import extract as bitcoin
from tickloom.plans.chains.compare import store_address_sketches
from tickloom.plans.chains.extract_all import extract_sources
from tickloom.plans.ethereum import extract as ethereum
from tickloom.plans.ethereum.activity import store_name_directory
from tickloom.plans.ethereum.network import trace_funds
from tickloom.plans.feed.typed_tables import load_typed_tables
from tickloom.plans.market.archive import load_quotes, update_snapshot
from tickloom.plans.market.repair import repair_archive
from tickloom.plans.monitoring.dashboards import chart, chart_store
from tickloom.plans.monitoring.exposition import export_current_values
from tickloom.plans.monitoring.serving import run_monitoring
from tickloom.plans.monitoring.store import collect_samples, downsample, regular_samples
from tickloom.plans.polls.decode import decode_spot_responses, load_price_history
from tickloom.plans.polls.producer import run_producer
from tickloom.plans.topics.replay import backfill_changes, store_gauge_readings
from tickloom.session import build_session
from tickloom.sources import tables, topics
from tickloom.sources.keyed_table import read_output
from tickloom.sources.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from tickloom.streaming.bitcoin import (
    read_confirmations,
    start_confirmations,
    start_detail_matches,
)
from tickloom.streaming.end_to_end import run_price_chain, start_monitored_chain
from tickloom.streaming.feed import start_sections, start_sessions
from tickloom.streaming.metrics import (
    start_batch_totals,
    start_consumer,
    start_metrics_job,
)
from tickloom.streaming.producer import (
    start_counters,
    start_error_rates,
    start_monitored_producer,
    start_producer,
)
from tickloom.streaming.quotes import read_changes, start_candles, start_changes
from tickloom.streaming.ticks import (
    read_distinct_messages,
    start_archive,
    start_deduplication,
    start_minute_totals,
    start_move_alerts,
)


class JobInput(NamedTuple):
    """A job's DataFrame input: the table that defines its schema, and whether it is read as a stream."""

    table: str
    is_stream: bool = False

    def open(
        self, spark: SparkSession, location: str, batch_size: int | None
    ) -> DataFrame:
        schema = TABLE_SCHEMAS[self.table]
        is_topic = schema == MESSAGE_SCHEMA
        if not self.is_stream:
            return (
                topics.read_messages(spark, location)
                if is_topic
                else tables.read_parquet(spark, location, schema)
            )
        if is_topic:
            return topics.stream_messages(spark, location, batch_size)
        return tables.stream_parquet(spark, location, schema, batch_size)


class Job(NamedTuple):
    """A job function and its DataFrame inputs. Its other parameters become CLI options of the same name."""

    run: Callable[..., Any]
    inputs: dict[str, JobInput]


def _batch_job(func: Callable[..., Any], **inputs: str) -> Job:
    return Job(func, {name: JobInput(table) for name, table in inputs.items()})


def _streaming_job(func: Callable[..., Any], **inputs: str) -> Job:
    return Job(
        func,
        {
            name: JobInput(table, is_stream=table != "watchlist")
            for name, table in inputs.items()
        },
    )


JOBS = {
    "price-chain": _batch_job(
        run_price_chain, spot="spot_responses", history="history_responses"
    ),
    "live-chain": _streaming_job(start_monitored_chain, spot="spot_responses"),
    "producer": _batch_job(
        run_producer, spot="spot_responses", history="history_responses"
    ),
    "live-producer": _streaming_job(
        start_producer, spot="spot_responses", watchlist="watchlist"
    ),
    "monitored-producer": _streaming_job(
        start_monitored_producer, spot="spot_responses", watchlist="watchlist"
    ),
    "metrics-job": _streaming_job(start_metrics_job, ticks="tick_messages"),
    "consumer": _streaming_job(start_consumer, messages="metric_messages"),
    "decode-spot": _batch_job(
        decode_spot_responses, responses="spot_responses", watchlist="watchlist"
    ),
    "load-history": _batch_job(load_price_history, responses="history_responses"),
    "load-quotes": _batch_job(load_quotes, quotes="price_quotes"),
    "repair-quotes": _batch_job(
        repair_archive, quotes="price_quotes", responses="history_responses"
    ),
    "update-snapshot": _batch_job(update_snapshot, quotes="price_quotes"),
    "live-changes": _streaming_job(start_changes, quotes="price_quotes"),
    "show-changes": _batch_job(read_changes),
    "live-candles": _streaming_job(start_candles, quotes="price_quotes"),
    "backfill-ticks": _batch_job(backfill_changes, messages="tick_messages"),
    "decode-metrics": _batch_job(store_gauge_readings, messages="metric_messages"),
    "archive-topics": _streaming_job(
        start_archive, ticks="tick_messages", metrics="metric_messages"
    ),
    "dedup-ticks": _streaming_job(start_deduplication, ticks="tick_messages"),
    "show-distinct-ticks": _batch_job(read_distinct_messages),
    "batch-totals": _streaming_job(start_batch_totals, ticks="tick_messages"),
    "minute-totals": _streaming_job(start_minute_totals, ticks="tick_messages"),
    "move-alerts": _streaming_job(start_move_alerts, ticks="tick_messages"),
    "extract-all": _batch_job(
        extract_sources,
        lists="btc_list_responses",
        responses="btc_tx_responses",
        pages="eth_pages",
        frames="feed_frames",
    ),
    "extract-bitcoin": _batch_job(
        bitcoin.extract_transactions,
        lists="btc_list_responses",
        responses="btc_tx_responses",
    ),
    "validate-lists": _batch_job(bitcoin.extract_summaries, lists="btc_list_responses"),
    "validate-details": _batch_job(
        bitcoin.validate_details, responses="btc_tx_responses"
    ),
    "load-bitcoin": _batch_job(bitcoin.load_transactions, responses="btc_tx_responses"),
    "match-details": _streaming_job(
        start_detail_matches, lists="btc_list_responses", responses="btc_tx_responses"
    ),
    "confirmations": _streaming_job(start_confirmations, responses="btc_tx_responses"),
    "show-confirmations": _batch_job(read_confirmations),
    "extract-ethereum": _batch_job(ethereum.extract_transactions, pages="eth_pages"),
    "load-ethereum": _batch_job(ethereum.load_transactions, pages="eth_pages"),
    "name-directory": _batch_job(store_name_directory, pages="eth_pages"),
    "trace-funds": _batch_job(trace_funds, pages="eth_pages"),
    "sketch-addresses": _batch_job(
        store_address_sketches, responses="btc_tx_responses", pages="eth_pages"
    ),
    "find-elements": _batch_job(html_elements, pages="pages"),
    "feed-sections": _streaming_job(start_sections, frames="feed_frames"),
    "feed-sessions": _streaming_job(start_sessions, frames="feed_frames"),
    "feed-tables": _batch_job(load_typed_tables, frames="feed_frames"),
    "counters": _streaming_job(start_counters, log="producer_log"),
    "error-rates": _streaming_job(start_error_rates, log="producer_log"),
    "collect-samples": _batch_job(
        collect_samples,
        samples="metric_samples",
        log="producer_log",
        ticks="tick_messages",
        metrics="metric_messages",
    ),
    "monitor": _batch_job(
        run_monitoring,
        samples="metric_samples",
        log="producer_log",
        ticks="tick_messages",
        metrics="metric_messages",
    ),
    "resample": _batch_job(regular_samples, samples="metric_samples"),
    "downsample": _batch_job(downsample, samples="metric_samples"),
    "chart": _batch_job(chart, samples="metric_samples"),
    "chart-store": _batch_job(chart_store),
    "export-metrics": _batch_job(export_current_values, samples="metric_samples"),
    "train-confirmation": _batch_job(
        train_confirmation_model, responses="btc_tx_responses"
    ),
    "train-volatility": _batch_job(train_volatility_model, quotes="price_quotes"),
    "train-segments": _batch_job(train_segment_model, pages="eth_pages"),
    "detect-anomalies": _batch_job(detect_anomalies, samples="metric_samples"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the command, and print or save its result."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:28}{_docstring_summary(query)}")
        return
    inputs = JOBS[args.command].inputs if args.command in JOBS else {}
    if missing_flags := [
        _to_cli_flag(name) for name in inputs if not (getattr(args, name) or args.data)
    ]:
        parser.error(f"give --data, or else {' and '.join(missing_flags)}")
    result = _run_job(
        SparkSession.getActiveSession() or build_session(f"tickloom {args.command}"),
        args,
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(result)
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, plus ``list``, ``query`` and ``show``."""
    parser = argparse.ArgumentParser(prog="tickloom", description=tickloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, description: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=description or summary
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder, not the screen",
        )
        return subparser

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = add_command("query", "Run a named query over a data folder.")
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the input tables"
    )
    add_command("show", "Read a table that a job has written.").add_argument("path")
    for name, job in JOBS.items():
        subparser = add_command(
            name, _docstring_summary(job.run), inspect.getdoc(job.run)
        )
        if job.inputs:
            subparser.add_argument(
                "--data",
                metavar="FOLDER",
                help="holds the input tables not given one by one",
            )
        if any(source.is_stream for source in job.inputs.values()):
            subparser.add_argument(
                "--batch-size",
                type=int,
                help="files, or a broker's messages, per micro-batch [all]",
            )
        hints = get_type_hints(job.run)
        for param in inspect.signature(job.run).parameters.values():
            if source := job.inputs.get(param.name):
                subparser.add_argument(
                    _to_cli_flag(param.name),
                    metavar="PATH",
                    help=f"in place of {source.table}",
                )
            elif param.name != "spark":
                subparser.add_argument(
                    _to_cli_flag(param.name),
                    **_argparse_kwargs(hints[param.name], param.default),
                )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> Any:
    if args.command == "query":
        return named_queries()[args.name](spark, args.data)
    if args.command == "show":
        return read_output(spark, args.path)
    job = JOBS[args.command]
    available_args = vars(args) | {"spark": spark}
    job_kwargs = {
        name: available_args[name] for name in inspect.signature(job.run).parameters
    }
    for name, source in job.inputs.items():
        location = job_kwargs[name] or tables.table_path(args.data, source.table)
        job_kwargs[name] = source.open(
            spark, location, available_args.get("batch_size")
        )
    return job.run(**job_kwargs)


def _argparse_kwargs(hint: Any, default: Any) -> dict[str, Any]:
    if isinstance(hint, UnionType):
        hint = get_args(hint)[0]
    if hint is bool:
        return {"action": "store_true"}
    is_required = default is inspect.Parameter.empty
    base_kwargs = (
        {"required": True}
        if is_required
        else {"default": default, "help": f"[{default}]"}
    )
    if get_origin(hint) is Sequence:
        return {
            "type": _get_type_parser(get_args(hint)[0]),
            "nargs": "+",
            **base_kwargs,
        }
    return {"type": _get_type_parser(hint), **base_kwargs}


def _get_type_parser(arg_type: type) -> Callable[[str], Any]:
    return {datetime: _parse_timestamp, date: date.fromisoformat}.get(
        arg_type, arg_type
    )


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _docstring_summary(func: Callable[..., Any]) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
