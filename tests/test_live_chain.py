"""Tests for the monitored producers and the streaming pipeline that updates the chart store."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests import payloads
from tests.support import (
    assert_same_table,
    at,
    append_parquet_file,
    read_input_table,
    split_randomly,
    stated,
    strict_json,
    tuples,
)
from tickloom.plans.monitoring.dashboards import PANELS, query_panels
from tickloom.sources import topics
from tickloom.sources.keyed_table import read_output
from tickloom.sources.schemas import TABLE_SCHEMAS
from tickloom.sources.tables import read_table, stream_parquet, table_path
from tickloom.streaming.end_to_end import read_chart_store, start_monitored_chain
from tickloom.streaming.producer import start_monitored_producer
from tickloom.streaming.run_log import RunLog


@pytest.fixture
def polled(spark, tmp_path):
    """Provide a function that appends spot responses and returns a stream over all responses written so far."""
    table = "spot_responses"
    return lambda rows: stream_parquet(
        spark, append_parquet_file(tmp_path / table, table, rows), TABLE_SCHEMAS[table]
    )


def refuse(*_):
    raise ConnectionError


def test_chart_store_is_unaffected_by_out_of_order_polls(
    spark, polled, odd_dir, output
):
    for batch in split_randomly(read_input_table(odd_dir, "spot_responses"), 2):
        history = table_path(odd_dir, "history_responses")
        start_monitored_chain(
            polled(tuples(batch)), history, f"{output}/ticks", output
        ).awaitTermination()
    store = read_chart_store(spark, output).selectExpr(
        "job", "metric", "ts sample_ts", "sample_value"
    )
    assert_same_table(store, stated("stream_monitored_chain", odd_dir))


def test_new_poll_rewrites_only_its_partition_and_panels_show_failed_send(
    spark, polled, tmp_path, output, monkeypatch
):
    body = payloads.history([0, 100])
    calls = [
        (poll_id, at(), asset, "usd", 200, body)
        for poll_id in range(4)
        for asset in ("bitcoin", "ethereum")
    ]
    history = append_parquet_file(
        tmp_path / "history",
        "history_responses",
        [(i, *call) for i, call in enumerate(calls)],
    )
    times = [at(-60), at(days=1), at(days=2), at(90, days=2)]
    polls = [
        (poll_id, ts, 200, '{"bitcoin": {"usd": 110}, "ethereum": {"usd": 50}}')
        for poll_id, ts in enumerate(times)
    ]

    def run_pipeline(spot_stream):
        start_monitored_chain(
            spot_stream, history, f"{output}/ticks", output
        ).awaitTermination()
        return set(read_chart_store(spark, output).inputFiles())

    initial_files = run_pipeline(polled(polls[:3]))
    spot_stream = polled(polls[3:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(topics, "write_message_batch", refuse)
        run_pipeline(spot_stream)
    assert {
        re.search("day=(.*?)/", path)[1]
        for path in run_pipeline(spot_stream) - initial_files
    } == {"2025-03-03"}

    panels = tuples(
        query_panels(read_chart_store(spark, output), PANELS),
        "ts",
        "panel",
        "metric",
        "sample_value",
    )
    latest = {
        (panel, metric): value
        for ts, panel, metric, value in panels
        if ts == at(120, days=2)
    }
    assert len(latest) == 9
    assert (latest["diff", "btc_diff"], latest["result", "total_usd"]) == (10, 160)
    assert (
        latest["sent", "messages_sent_total"],
        latest["errors", "errors_sending_total"],
    ) == (4, 1)


def test_producer_logs_each_poll_once_when_failed_send_is_retried(
    spark, polled, odd_dir, output, monkeypatch
):
    def run_producer(spot_stream):
        inputs = read_table(spark, odd_dir, "watchlist"), table_path(
            odd_dir, "price_quotes"
        )
        start_monitored_producer(
            spot_stream, *inputs, f"{output}/ticks", output
        ).awaitTermination()

    first_batch, second_batch = map(
        tuples, split_randomly(read_input_table(odd_dir, "spot_responses"), 2)
    )
    run_producer(polled(first_batch))
    spot_stream = polled(second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(topics, "write_message_batch", refuse)
        run_producer(spot_stream)
    run_producer(spot_stream)

    priced_poll_ids = {
        poll_id
        for (poll_id,) in tuples(stated("stream_watchlist_ticks", odd_dir), "poll_id")
    }
    fetch_failures = {
        poll_id: (
            "http"
            if status != 200
            else "no_price" if isinstance(strict_json(body), dict) else "json"
        )
        for poll_id, _, status, body in first_batch + second_batch
        if poll_id not in priced_poll_ids
    }
    failed_send_ids = priced_poll_ids & {poll_id for poll_id, *_ in second_batch}
    expected = [
        *(
            (poll_id, stage, True, None)
            for poll_id in priced_poll_ids
            for stage in ("fetch", "send")
        ),
        *(
            (poll_id, "fetch", False, reason)
            for poll_id, reason in fetch_failures.items()
        ),
        *((poll_id, "send", False, "send") for poll_id in failed_send_ids),
        (None, "uptime", False, "ConnectionError"),
    ]
    log = RunLog(spark, output).read()
    assert Counter(tuples(log, "poll_id", "stage", "ok", "reason")) == Counter(expected)
    assert len(set(tuples(log, "instance"))) == 3 and min(
        tuples(log, "duration_s")
    ) >= (0,)
    assert tuples(
        topics.read_messages(spark, f"{output}/ticks"), "offset_no"
    ) == sorted(zip(priced_poll_ids))
    assert read_output(spark, f"{output}/quarantine").count() == len(fetch_failures)
    counters = tuples(
        read_output(spark, f"{output}/monitor/counters"),
        "messages_sent_total",
        "errors_sending_total",
    )
    assert list(map(sum, zip(*counters))) == [
        len(priced_poll_ids),
        len(failed_send_ids),
    ]
