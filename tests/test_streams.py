"""Test that streaming results are unaffected by late, out-of-order data and a restart before every micro-batch."""

from __future__ import annotations

from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from tests import payloads
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    append_parquet_file,
    read_input_table,
    split_randomly,
    stated,
    tuples,
)
from tickloom.operators import feed as frames
from tickloom.operators.candles import finalize_candles
from tickloom.sources.keyed_table import read_output
from tickloom.sources.schemas import TABLE_SCHEMAS
from tickloom.sources.tables import read_table, stream_parquet, table_path
from tickloom.sources.topics import MESSAGE_ID, read_messages, stream_messages
from tickloom.streaming import bitcoin, feed, metrics, producer, quotes, ticks

NUM_BATCHES = 3


@pytest.fixture
def replay(spark, odd_dir, tmp_path, output):
    """Provide a function that runs a streaming job on the edge-case tables and returns a reader for its outputs.

    The second batch's checkpoint commit is deleted to simulate a crash between the write and the commit.
    """

    def run_job(start_query, *tables):
        splits = {
            name: split_randomly(read_input_table(odd_dir, name), NUM_BATCHES)
            for name in tables
        }
        for batch_id in range(NUM_BATCHES):
            paths = {
                name: append_parquet_file(
                    tmp_path / name, name, tuples(splits[name][batch_id])
                )
                for name in tables
            }
            streams = [
                stream_parquet(spark, path, TABLE_SCHEMAS[name])
                for name, path in paths.items()
            ]
            start_query(*streams, output=output).awaitTermination()
            if batch_id == 1:
                for name in ("1", ".1.crc"):
                    Path(output, "_checkpoint", "commits", name).unlink()
        return lambda table: read_output(spark, f"{output}/{table}").drop("batch_id")

    return run_job


@pytest.fixture
def check(odd_dir):
    def assert_matches_sql(statement, result):
        expected = stated(statement, odd_dir)
        assert_same_table(result.select(*expected.column_names), expected)

    return assert_matches_sql


def test_metrics_job(spark, replay, odd_dir, output, capsys):
    read_sink = replay(
        partial(metrics.start_metrics_job, destination=f"{output}/topic"),
        "tick_messages",
    )
    published = read_messages(spark, f"{output}/topic")
    assert tuples(published, *MESSAGE_ID) == tuples(
        stated("drop_empty_metrics", odd_dir), *MESSAGE_ID
    )
    basket_totals = {
        (partition, offset): total
        for partition, offset, total in tuples(stated("basket_total", odd_dir))
    }
    batches = [
        tuples(split, *MESSAGE_ID)
        for split in split_randomly(
            read_input_table(odd_dir, "tick_messages"), NUM_BATCHES
        )
    ]
    expected = [
        (len(batch), sum(basket_totals[message_id] for message_id in batch))
        for batch in batches
    ]
    assert_rows(tuples(read_sink("totals"), "ticks", "total_usd"), expected)
    assert capsys.readouterr().out.count("btc_diff: float") == NUM_BATCHES + 1


def test_consumer(replay, check, odd_dir):
    read_sink = replay(metrics.start_consumer, "metric_messages")
    check("stream_latest_values", read_sink("gauges"))
    num_received = read_input_table(odd_dir, "metric_messages").num_rows
    assert (
        read_sink("quarantine").count()
        == num_received - read_sink("gauges").first().updates
        > 0
    )


def test_continuous_producer(spark, replay, check, odd_dir, output):
    start_query = partial(
        producer.start_producer,
        watchlist=read_table(spark, odd_dir, "watchlist"),
        history_path=table_path(odd_dir, "price_quotes"),
        destination=f"{output}/topic",
    )
    prices = replay(start_query, "spot_responses")("prices")
    check("stream_watchlist_ticks", prices)
    assert tuples(read_messages(spark, f"{output}/topic"), "offset_no") == sorted(
        set(tuples(prices, "poll_id"))
    )


def test_counters(replay, check):
    read_sink = replay(producer.start_counters, "producer_log")
    check("stream_producer_counters", read_sink("counters"))


def test_error_rates(replay, check):
    read_sink = replay(producer.start_error_rates, "producer_log")
    check("stream_send_error_rate", read_sink("rates"))


def test_late_history_updates_price_changes(spark, replay, check, output):
    replay(quotes.start_changes, "price_quotes")
    check("stream_lookback_changes", quotes.read_changes(spark, output))


def test_candles(replay, check):
    read_sink = replay(quotes.start_candles, "price_quotes")
    check("stream_price_candles", finalize_candles(read_sink("candles")))


def test_deduplication(spark, replay, check, odd_dir, output):
    stored = replay(ticks.start_deduplication, "tick_messages")("messages")
    check("stream_dedup_ticks", ticks.read_distinct_messages(spark, output))
    dedup_key = ("partition_no", "ts", "payload")
    assert tuples(stored, *dedup_key) == list(
        dict.fromkeys(tuples(read_input_table(odd_dir, "tick_messages"), *dedup_key))
    )


def test_minute_totals(replay, check):
    check(
        "stream_window_totals",
        replay(ticks.start_minute_totals, "tick_messages")("totals"),
    )


def test_each_alert_emits_one_notification(replay, check):
    read_sink = replay(ticks.start_move_alerts, "tick_messages")
    check("stream_move_alerts", read_sink("alerts"))
    key = ("asset", "direction", "hour_start")
    assert tuples(read_sink("notices"), *key) == tuples(read_sink("alerts"), *key)


def test_archive(spark, replay, odd_dir, output):
    replay(ticks.start_archive, "tick_messages", "metric_messages")
    sent = [
        row
        for name in ("tick_messages", "metric_messages")
        for row in tuples(read_input_table(odd_dir, name))
    ]
    assert Counter(
        tuples(ticks.read_archive(spark, output).drop("topic", "day"))
    ) == Counter(sent)


def test_detail_matches(replay, check):
    read_sink = replay(
        bitcoin.start_detail_matches, "btc_list_responses", "btc_tx_responses"
    )
    check("stream_btc_detail_matches", read_sink("matches"))


def test_confirmations(spark, replay, check, output):
    replay(bitcoin.start_confirmations, "btc_tx_responses")
    check("stream_btc_confirmations", bitcoin.read_confirmations(spark, output))


def test_late_frames_merge_sessions(replay, check):
    read_sink = replay(feed.start_sessions, "feed_frames")
    check("stream_feed_sessions", read_sink("sessions"))


def test_only_requested_sections_are_written(spark, replay, odd_dir):
    read_sink = replay(partial(feed.start_sections, wanted=["a", ""]), "feed_frames")
    validated = frames.validate_frames(
        read_table(spark, odd_dir, "feed_frames").distinct()
    )
    assert tuples(read_sink("sections")) == [
        row for row in tuples(frames.sections(validated)) if row[1] in ("a", "")
    ]
    assert tuples(read_sink("quarantine")) == tuples(frames.rejected_frames(validated))


def test_minute_totals_include_tick_arriving_a_month_late(spark, tmp_path, output):
    topic = tmp_path / "topic"
    tick = payloads.tick(bitcoin=(5, 1))
    append_parquet_file(
        topic, "tick_messages", [(0, 0, at(), tick), (1, 0, at(days=30), tick)]
    )
    query = ticks.start_minute_totals(
        stream_messages(spark, str(topic)), output, trigger="0 seconds"
    )
    try:
        query.processAllAvailable()
        append_parquet_file(
            topic, "tick_messages", [(2, 0, at(), tick), (3, 0, at(days=30), tick)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(read_output(spark, f"{output}/totals")) == [
        (at(), 2, 10.0),
        (at(days=30), 2, 10.0),
    ]


def test_batch_totals_aggregate_ticks_per_micro_batch(replay, odd_dir):
    basket_totals = {
        (partition, offset): total
        for partition, offset, total in tuples(stated("basket_total", odd_dir))
    }
    expected = []
    for batch in split_randomly(
        read_input_table(odd_dir, "tick_messages"), NUM_BATCHES
    ):
        rows = tuples(batch, "ts", *MESSAGE_ID)
        expected.append(
            (
                len(rows),
                sum(basket_totals[row[1:]] for row in rows),
                rows[0][0],
                rows[-1][0],
            )
        )
    assert_rows(
        tuples(replay(metrics.start_batch_totals, "tick_messages")("totals")), expected
    )


def test_batch_totals_history_covers_all_stored_ticks(spark, data_dir):
    basket_totals = [
        total for (total,) in tuples(stated("basket_total", data_dir), "total_usd")
    ]
    counts, totals = zip(
        *tuples(metrics.stream_batch_totals(spark, data_dir), "ticks", "total_usd")
    )
    assert (sum(counts), sum(totals)) == (
        len(basket_totals),
        pytest.approx(sum(basket_totals)),
    )
