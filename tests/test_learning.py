"""Tests comparing the models with their baselines on holdout data."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from tests.support import at, frame, records, stated, tuples
from tickloom.catalog import named_queries
from tickloom.learning.anomalies import detect_anomalies
from tickloom.learning.confirmation import train_confirmation_model
from tickloom.learning.segments import (
    BEHAVIOUR_COLUMNS,
    assign_segments,
    learn_address_segments,
    train_segment_model,
)
from tickloom.learning.training import HOLDOUT_S, load_model
from tickloom.learning.volatility import train_volatility_model
from tickloom.sources.keyed_table import read_output
from tickloom.sources.tables import read_table


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def held_out(examples):
    """Return the sorted rows in the trailing holdout window, dropping the leading timestamp column."""
    latest_ts = max(row[0] for row in examples)
    return sorted(
        row[1:] for row in examples if (latest_ts - row[0]).total_seconds() < HOLDOUT_S
    )


def test_confirmation_model_beats_base_rate_baseline(spark, large_dir, output):
    predictions = train_confirmation_model(
        read_table(spark, large_dir, "btc_tx_responses"), output
    )
    waits = tuples(
        stated("stream_btc_confirmations", large_dir),
        "first_seen",
        "txid",
        "fee_rate",
        "wait_seconds",
    )
    examples = [(*row[:3], row[3] <= 1_200) for row in waits if None not in row]
    assert tuples(predictions, "txid", "fee_rate", "fast") == held_out(examples)
    label, probability = np.array(tuples(predictions, "fast", "probability")).T
    (report,) = records(read_output(spark, f"{output}/reports"))
    assert ((0 <= probability) & (probability <= 1)).all()
    assert report["squared_error"] == pytest.approx(np.mean((label - probability) ** 2))
    assert report["squared_error"] < report["squared_error_of_share"]
    assert report["auc"] >= report["auc_of_fee_rate"] - 0.03


def test_volatility_forecast_beats_both_naive_forecasts(spark, sample_dir, output):
    forecasts = train_volatility_model(
        read_table(spark, sample_dir, "price_quotes"), output
    )
    returns = tuples(stated("hourly_returns", sample_dir))
    examples = [
        (curr[2], curr[0], curr[2])
        for prev, curr in zip(returns, returns[1:])
        if prev[:2] == curr[:2] == (curr[0], "usd")
        and (curr[2] - prev[2]).total_seconds() == 3_600
    ]
    assert tuples(forecasts, "asset", "hour_start") == held_out(examples)
    abs_returns = {
        (asset, hour): abs(value)
        for asset, currency, hour, value in returns
        if currency == "usd"
    }
    for asset, ts, actual, previous in tuples(
        forecasts, "asset", "hour_start", "actual", "previous"
    ):
        assert (actual, previous) == pytest.approx(
            (abs_returns[asset, ts], abs_returns[asset, ts - timedelta(hours=1)])
        )
    actual, previous, forecast = np.array(
        tuples(forecasts, "actual", "previous", "forecast")
    ).T
    assert (forecast >= 0).all()
    assert np.abs(forecast - actual).mean() < min(
        np.abs(previous - actual).mean(), actual.mean()
    )


def test_forecast_has_no_leakage_from_target_hour(spark, output):
    rng = random.Random(6)
    quotes = [
        (hour, at(hours=hour), "a", "usd", rng.uniform(1, 1.1)) for hour in range(120)
    ]

    def compute_forecasts(last_price):
        df = frame(
            spark,
            "price_quotes",
            [*quotes, (120, at(hours=120), "a", "usd", last_price)],
        )
        return tuples(train_volatility_model(df, output), "hour_start", "forecast")

    assert compute_forecasts(1.0) == compute_forecasts(50.0)


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, large_dir, output
):
    assignments = train_segment_model(read_table(spark, large_dir, "eth_pages"), output)
    rows = np.array(tuples(assignments, *BEHAVIOUR_COLUMNS, "segment"))
    features = np.log1p(np.abs(rows[:, :-1]))
    segment = rows[:, -1].astype(int)
    assert set(segment) == set(range(5))
    centroids = np.array([features[segment == k].mean(axis=0) for k in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() >= 0.95
    assert ((features - centroids[segment]) ** 2).sum() <= 0.5 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert tuples(
        assign_segments(load_model(spark, output), assignments.drop("segment"))
    ) == tuples(assignments)


def test_segments_do_not_depend_on_shuffle_partition_count(
    spark, sample_dir, configure
):
    expected = tuples(learn_address_segments(spark, sample_dir), "address", "segment")
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        tuples(learn_address_segments(spark, sample_dir), "address", "segment")
        == expected
    )


def test_detects_injected_anomalies_and_ignores_drift_and_counter_resets(spark, output):
    rng = random.Random(7)
    samples = []
    for step in range(1_000):
        values = {
            "scrape_duration_seconds": (
                5.0 if step in (10, 500, 900) else rng.uniform(0.01, 0.02)
            ),
            "errors_sending_total": float(step % 800 + (500 if step >= 950 else 0)),
            "total_usd": (
                math.nan if step == 990 else 1_000 + 5 * step + rng.uniform(-1, 1)
            ),
        }
        samples += [
            (at(minutes=10 * step), "job", "old", *value) for value in values.items()
        ]
    samples.append((at(minutes=9_990), "job", "new", "scrape_duration_seconds", 3.0))
    anomalies = detect_anomalies(
        frame(spark, "metric_samples", [(i, *row) for i, row in enumerate(samples)]),
        output,
    )
    assert tuples(anomalies, "ts", "instance", "metric") == [
        *(
            (at(minutes=minute), "old", "scrape_duration_seconds")
            for minute in (100, 5_000, 9_000)
        ),
        (at(minutes=9_500), "old", "errors_sending_total"),
        (at(minutes=9_990), "new", "scrape_duration_seconds"),
    ]


def test_detects_spike_in_metric_with_short_history(spark, output):
    durations = [0.011, 0.013, 0.012, 4.0, 0.010, 0.014, 0.012]
    samples = [
        (i, at(minutes=i), "job", "new", "scrape_duration_seconds", value)
        for i, value in enumerate(durations)
    ]
    assert tuples(
        detect_anomalies(frame(spark, "metric_samples", samples), output), "ts"
    ) == [(at(minutes=3),)]


@pytest.mark.parametrize(
    "name", [name for name in named_queries() if name.startswith("learn_")]
)
def test_models_handle_edge_cases_and_empty_input(spark, odd_dir, empty_dir, name):
    assert all(None not in row for row in tuples(named_queries()[name](spark, odd_dir)))
    assert named_queries()[name](spark, empty_dir).isEmpty()
