"""Tests for the price pipeline (polls to ticks to metric messages): payload contents and rerun behavior."""

from __future__ import annotations

import json
import math

import pytest

from tests import payloads
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    frame,
    records,
    stated,
    tuples,
)
from tickloom.catalog import named_queries
from tickloom.operators import metrics, ticks
from tickloom.plans.polls import producer
from tickloom.plans.polls.decode import decode_spot_responses
from tickloom.plans.topics.replay import backfill_changes
from tickloom.plans.topics.stages import preview
from tickloom.sources import topics
from tickloom.sources.keyed_table import read_output
from tickloom.sources.tables import read_tables
from tickloom.streaming.end_to_end import run_price_chain
from tickloom.streaming.metrics import stream_tick_metrics

BOTH_PRICES = '{"bitcoin": {"usd": 110}, "ethereum": {"usd": 50}}'


def polls(spark, *poll_ids):
    return frame(
        spark,
        "spot_responses",
        [(poll_id, at(poll_id), 200, BOTH_PRICES) for poll_id in poll_ids],
    )


def make_history_responses(spark, *poll_ids):
    requests = [
        (poll_id, at(poll_id), asset, "usd")
        for poll_id in poll_ids
        for asset in ticks.TICK_ASSETS
    ]
    body = payloads.history([0, 100])
    return frame(
        spark,
        "history_responses",
        [(i, *request, 200, body) for i, request in enumerate(requests)],
    )


def test_published_ticks_contain_only_current_and_reference_prices(spark, data_dir):
    published = producer.publish_ticks(spark, data_dir)
    assert_same_table(published.drop("payload"), stated("published_prices", data_dir))
    for _, _, *prices, payload in tuples(published):
        assert json.loads(payload) == json.loads(
            payloads.tick(bitcoin=prices[:2], ethereum=prices[2:])
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [("encode_ticks", "attach_reference"), ("stream_ticks", "stream_watchlist_ticks")],
)
def test_each_poll_produces_one_message_with_all_prices(
    spark, data_dir, query, statement
):
    expected = {}
    for row in records(stated(statement, data_dir)):
        prices = expected.setdefault((row["poll_id"], row["ts"]), {}).setdefault(
            row["asset"], {}
        )
        for key, price in (
            (row["currency"], row["price"]),
            (f"{row['currency']}_yesterday", row["ref_price"]),
        ):
            prices[key] = (
                price if price is None or math.isfinite(price) else json.dumps(price)
            )
    messages = tuples(named_queries()[query](spark, data_dir))
    assert len(messages) == len(expected)
    assert {
        (poll_id, ts): json.loads(payload) for *_, poll_id, ts, payload in messages
    } == expected


def test_currency_price_takes_precedence_over_colliding_reference_key(spark):
    schema = "poll_id long, ts timestamp, asset string, currency string, price double, ref_price double"
    prices = frame(
        spark,
        schema,
        [(1, at(), "a", "usd", 1.0, 2.0), (1, at(), "a", "usd_yesterday", 3.0, None)],
    )
    ((payload,),) = tuples(ticks.encode_ticks(prices), "payload")
    assert json.loads(payload) == {
        "a": {"usd": 1, "usd_yesterday": 3, "usd_yesterday_yesterday": None}
    }


@pytest.mark.parametrize(
    "query", ["encode_metrics", "write_messages", "stream_metrics"]
)
def test_metric_messages_list_non_null_metrics_in_order(spark, odd_dir, query):
    decoded = []
    for *envelope, payload in tuples(named_queries()[query](spark, odd_dir)):
        message = json.loads(payload)
        assert list(message) == [
            name for name in metrics.GAUGES if message.get(name) is not None
        ]
        assert all(value == "NaN" or math.isfinite(value) for value in message.values())
        decoded.append(
            (
                *envelope,
                *(
                    float(message[name]) if name in message else None
                    for name in metrics.GAUGES
                ),
            )
        )
    assert_rows(decoded, tuples(stated("drop_empty_metrics", odd_dir)))


def test_streamed_metrics_round_trip(spark, data_dir):
    assert_same_table(
        stream_tick_metrics(spark, data_dir).drop("payload"),
        stated("drop_empty_metrics", data_dir),
    )


def test_preview_returns_earliest_messages(spark, odd_dir):
    earliest = tuples(stated("drop_empty_metrics", odd_dir), *topics.MESSAGE_ORDER)[
        : topics.PREVIEW_ROWS
    ]
    assert tuples(preview(spark, odd_dir), *topics.MESSAGE_ORDER) == earliest


@pytest.mark.parametrize(
    ("price_type", "diff"), [("float", 0.0078125), ("double", pytest.approx(0.01))]
)
def test_float_prices_lose_cent_precision(spark, price_type, diff):
    message = frame(
        spark,
        "tick_messages",
        [(0, 0, at(), payloads.tick(bitcoin=(100_898.12, 100_898.11)))],
    )
    derived = metrics.derive_metrics(ticks.decode_ticks(message, price_type=price_type))
    assert tuples(derived, "btc_diff", "eth_diff") == [(diff, None)]


def test_rerun_publishes_only_new_polls_and_clears_quarantine(spark, output):
    topic = f"{output}/ticks"
    quarantine = f"{output}/quarantine"
    producer.run_producer(
        polls(spark, 1, 2), make_history_responses(spark, 1), topic, output
    )
    assert tuples(read_output(spark, quarantine), "document_id", "reason") == [
        ("2", "no bitcoin price for yesterday")
    ]
    producer.run_producer(
        polls(spark, 1, 2, 3), make_history_responses(spark, 1, 2, 3), topic, output
    )
    assert tuples(topics.read_messages(spark, topic), "offset_no") == [(1,), (2,), (3,)]
    assert read_output(spark, quarantine).isEmpty()
    assert tuples(read_output(spark, f"{output}/reports"), "messages_sent_total") == [
        (1,),
        (2,),
    ]


def test_failed_send_is_reported(spark, output, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    monkeypatch.setattr(topics, "write_messages", raise_connection_error)
    with pytest.raises(ConnectionError):
        producer.run_producer(
            polls(spark, 1), make_history_responses(spark, 1), f"{output}/ticks", output
        )
    assert tuples(
        read_output(spark, f"{output}/reports"),
        "messages_sent_total",
        "errors_sending_total",
    ) == [(0, 1)]


def test_pipeline_resumes_with_late_polls(spark, odd_dir, output):
    spot, history = read_tables(spark, odd_dir, "spot_responses", "history_responses")
    run_price_chain(spot.filter("poll_id >= 60"), history, output)
    assert_same_table(
        run_price_chain(spot, history, output), stated("prices_end_to_end", odd_dir)
    )
    num_ticks = stated("published_prices", odd_dir).num_rows
    assert tuples(read_output(spark, f"{output}/consumer/gauges"), "updates") == [
        (num_ticks,)
    ] * len(metrics.GAUGES)


def test_invalid_spot_price_is_quarantined_without_affecting_valid_prices(
    spark, output
):
    body = '{"bitcoin": {"usd": 1, "eur": "n/a"}, "note": 5, "empty": {}}'
    responses = frame(
        spark,
        "spot_responses",
        [(1, at(), 200, body), (2, at(), 429, "slow"), (3, at(), 200, "{}")],
    )
    quotes = decode_spot_responses(responses, frame(spark, "watchlist", []), output)
    assert tuples(quotes) == [(1, "bitcoin", "usd", at(), 1.0, False)]
    rejected = tuples(
        read_output(spark, f"{output}/quarantine"), "document_id", "position", "content"
    )
    assert rejected == [
        ("1", "bitcoin/eur", b'"n/a"'),
        ("1", "note", b"5"),
        ("2", None, b"slow"),
    ]


def test_backfill_accepts_arbitrary_asset_names(spark, output):
    message = frame(
        spark,
        "tick_messages",
        [(0, 0, at(), payloads.tick(**{"a.b": (3, 2), "A.B": (5, 5)}))],
    )
    changes = backfill_changes(message, output, ["a.b", "A.B", "absent"])
    assert tuples(changes, "asset", "diff", "total_usd") == [
        ("A.B", 0, 8),
        ("a.b", 1, 8),
        ("absent", None, 8),
    ]
