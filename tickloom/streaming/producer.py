"""Streaming tick producer and the jobs that compute producer monitoring metrics."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MINUTE, lookback_bounds, period_start
from tickloom.operators import series
from tickloom.operators.asof import lookback_price, filter_to_lookback
from tickloom.operators.documents import is_http_ok, parse_responses
from tickloom.operators.picking import latest_by_key
from tickloom.operators.polls import parse_spot_prices
from tickloom.operators.quotes import watched
from tickloom.operators.ticks import encode_ticks
from tickloom.sources import topics
from tickloom.sources.folders import write_batch
from tickloom.sources.keyed_table import KeyedTable, read_output
from tickloom.sources.quarantine import quarantine_path, to_quarantine_records
from tickloom.sources.schemas import TABLE_SCHEMAS
from tickloom.sources.scratch import cached, create_scratch_dir
from tickloom.sources.tables import read_dates, read_table, stream_table, table_path
from tickloom.streaming.run_log import RunLog
from tickloom.streaming.runner import (
    AVAILABLE_NOW,
    start_foreach_batch,
    start_deduplicated_foreach_batch,
)


def start_producer(
    spot: DataFrame,
    watchlist: DataFrame,
    history_path: str,
    destination: str,
    output: str,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish one tick per poll, joining its watchlist prices to the historical quotes from a day earlier.

    The history is re-read for every batch, so it may grow while the job runs. If it is partitioned by date, only
    the partitions in the batch's lookback range are read. The prices used for the ticks are written to ``prices``.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        prices = _store_and_enrich_prices(
            batch_df, batch_id, watchlist, history_path, output
        )
        topics.write_message_batch(encode_ticks(prices), destination, batch_id, output)

    return start_foreach_batch(spot, publish_batch, output, trigger)


def start_monitored_producer(
    spot: DataFrame,
    watchlist: DataFrame,
    history_path: str,
    destination: str,
    output: str,
    name: str = "producer",
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start the streaming producer with run logging and metrics.

    Fetch and send durations are recorded in ``log``, polls that produce no tick are quarantined, and
    ``monitor/counters`` is updated from the log after each batch.
    """
    log = RunLog(spot.sparkSession, output, name)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with log.until_death(batch_id), cached(batch_df):
            start_time = time.monotonic()
            prices = _store_and_enrich_prices(
                batch_df, batch_id, watchlist, history_path, output
            )
            successful_polls = prices.select("poll_id", "ts").distinct()
            rejected = _get_failed_polls(
                batch_df.join(successful_polls, "poll_id", "anti")
            )
            quarantined = write_batch(rejected, quarantine_path(output), batch_id)
            failed_polls = quarantined.select(
                col("document_id").cast("long").alias("poll_id"), "ts", "reason"
            )
            log.fetched(
                failed_polls.unionByName(successful_polls, allowMissingColumns=True),
                start_time,
                batch_id,
            )
            send_ticks = partial(
                topics.write_message_batch,
                encode_ticks(prices),
                destination,
                batch_id,
                output,
            )
            log.send(successful_polls, send_ticks, batch_id)
            start_counters(log.stream(), f"{output}/monitor").awaitTermination()

    return start_foreach_batch(spot, publish_batch, output, trigger)


def _get_failed_polls(polls: DataFrame) -> DataFrame:
    reason = (
        when(~is_http_ok(), "http").when(isnull("doc"), "json").otherwise("no_price")
    )
    return to_quarantine_records(
        parse_responses(polls).withColumn("error", reason),
        "poll",
        "poll_id",
        "fetched_at",
        "body",
    )


def _store_and_enrich_prices(
    polls: DataFrame,
    batch_id: int,
    watchlist: DataFrame,
    history_path: str,
    output: str,
) -> DataFrame:
    """Write and return a batch's watchlist prices, enriched with each pair's price from a day earlier."""
    with cached(watched(parse_spot_prices(polls), watchlist)) as spot_prices:
        lookback_ranges = spot_prices.select(
            lookback_bounds("ts").alias("range")
        ).select("range.*")
        history = read_dates(
            polls.sparkSession,
            history_path,
            TABLE_SCHEMAS["price_quotes"],
            lookback_ranges,
        )
        enriched = lookback_price(
            spot_prices, watched(filter_to_lookback(history, spot_prices), watchlist)
        )
        return write_batch(
            enriched.drop("ref_seq", "ref_ts"), f"{output}/prices", batch_id
        )


def start_counters(
    log: DataFrame, output: str, by: str = "instance", trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain sent and failed message counts and stage timings in ``counters``, per ``instance`` or ``producer``."""
    table = KeyedTable(log.sparkSession, f"{output}/counters", [by])

    def sum_counters(counters: DataFrame) -> DataFrame:
        return counters.groupBy(by).agg(
            *(F.sum(name).alias(name) for name in counters.drop(by).columns)
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.groupBy(by).agg(
                *series.delivery_counts(), *series.stage_timings()
            ),
            sum_counters,
            batch_id,
        )

    entries = log.select("seq", "ts", by, "stage", "ok", "duration_s")
    return start_deduplicated_foreach_batch(
        entries, "seq", "ts", merge_batch, output, trigger
    )


def start_error_rates(
    log: DataFrame,
    output: str,
    window_s: int = 30 * MINUTE,
    slide_s: int = 5 * MINUTE,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each producer's sliding-window send error rate in ``rates``."""
    if window_s % slide_s:
        raise ValueError("window_s must be a multiple of slide_s")
    keys = ["producer", "window_start"]
    table = KeyedTable(
        log.sparkSession, f"{output}/rates", keys, time="window_start", hourly=True
    )

    def compute_error_rates(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(*keys).agg(
            F.sum("sent").alias("sent"), F.sum("errors").alias("errors")
        )
        return totals.withColumn(
            "error_rate", col("errors") / (col("sent") + col("errors"))
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per slide interval to avoid replicating individual sends across the overlapping windows.
        slide_counts = batch_df.groupBy(
            "producer", period_start("ts", slide_s).alias("ts")
        ).agg(count_if("ok").alias("sent"), count_if(~col("ok")).alias("errors"))
        window = F.window("ts", f"{window_s} seconds", f"{slide_s} seconds")
        table.merge(
            slide_counts.withColumn("window_start", window["start"]),
            compute_error_rates,
            batch_id,
        )

    sends = log.filter((col("stage") == series.SEND) & col("ok").isNotNull()).select(
        "seq", "ts", "producer", "ok"
    )
    return start_deduplicated_foreach_batch(
        sends, "seq", "ts", merge_batch, output, trigger
    )


def _run_producer(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery] = start_producer,
) -> str:
    output = create_scratch_dir(spark, "live-producer")
    spot = stream_table(spark, data_dir, "spot_responses")
    watchlist = read_table(spark, data_dir, "watchlist")
    start_query(
        spot, watchlist, table_path(data_dir, "price_quotes"), f"{output}/ticks", output
    ).awaitTermination()
    return output


def _compute_counters(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    output = create_scratch_dir(spark, "counters")
    start_counters(
        stream_table(spark, data_dir, "producer_log"), output, by
    ).awaitTermination()
    return read_output(spark, f"{output}/counters")


def stream_watchlist_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices published by the streaming producer."""
    return read_output(spark, f"{_run_producer(spark, data_dir)}/prices").drop(
        "batch_id"
    )


def stream_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages published by the streaming producer."""
    messages = topics.read_messages(spark, f"{_run_producer(spark, data_dir)}/ticks")
    return messages.select(
        col("offset_no").alias("poll_id"), "ts", col("payload").cast("string")
    )


def stream_monitored_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming producer's log entries for each poll's fetch and final send attempt."""
    entries = RunLog(
        spark, _run_producer(spark, data_dir, start_monitored_producer)
    ).read()
    attempts = entries.filter(isnotnull("poll_id")).select(
        "poll_id", "stage", "ts", "ok", "reason", "duration_s"
    )
    return latest_by_key(attempts, ["poll_id", "stage"], ["ok"])


def stream_producer_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters for each producer instance (one process run)."""
    return _compute_counters(spark, data_dir, "instance")


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters for each producer, accumulated across restarts."""
    return _compute_counters(spark, data_dir, "producer")


def stream_send_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's send error rate over a 30-minute sliding window."""
    output = create_scratch_dir(spark, "error-rates")
    start_error_rates(
        stream_table(spark, data_dir, "producer_log"), output
    ).awaitTermination()
    return read_output(spark, f"{output}/rates")
