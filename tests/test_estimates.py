"""Test that sketch estimates stay within their error bounds, including on inputs that exceed sketch capacity."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.support import group_rows_by, stated, strict_json, tuples
from tickloom.operators.quantiles import approx_quantiles
from tickloom.plans.bitcoin.fees import approx_fee_rate_bands
from tickloom.plans.chains.compare import (
    estimate_addresses_between,
    approx_active_addresses,
    store_address_sketches,
)
from tickloom.plans.ethereum.activity import (
    approx_busy_recipients,
    find_frequent_recipients,
)
from tickloom.plans.monitoring.producers import approx_stage_latency
from tickloom.sources.tables import read_tables


def assert_quantiles(result, observations, quantiles, slack):
    """Assert that each estimate has a rank error of at most ``slack``. Observations are ``(*group_keys, value)``."""
    groups = group_rows_by(observations, lambda row: row[:-1])
    estimates = {row[:-4]: row[-4:] for row in tuples(result)}
    assert estimates.keys() == groups.keys()
    for key, (n, *values) in estimates.items():
        observed = [row[-1] for row in groups[key]]
        assert n == len(observed)
        for quantile, value in zip(quantiles, values, strict=True):
            assert value in observed
            assert sum(x < value for x in observed) <= (quantile + slack) * n
            assert sum(x <= value for x in observed) >= (quantile - slack) * n


def active_addresses(data_dir):
    for fetched_at, vin, vout in tuples(
        stated("btc_valid_details", data_dir), "fetched_at", "vin", "vout"
    ):
        for tx_output in [
            *(strict_json(tx_input)["prevout"] for tx_input in vin),
            *map(strict_json, vout),
        ]:
            if tx_output.get("scriptpubkey_address") is not None:
                yield "bitcoin", fetched_at.date(), tx_output["scriptpubkey_address"]
    for fetched_at, *addresses in tuples(
        stated("eth_lowered_sightings", data_dir), "fetched_at", "from_id", "to_id"
    ):
        yield from (("ethereum", fetched_at.date(), address) for address in addresses)


def test_stage_latency(spark, data_dir):
    log = tuples(stated("distinct_log", data_dir), "producer", "stage", "duration_s")
    finite_rows = [
        row for row in log if row[2] is not None and abs(row[2]) < float("inf")
    ]
    assert_quantiles(
        approx_stage_latency(spark, data_dir),
        finite_rows,
        (0.5, 0.95, 0.99),
        slack=0.005,
    )


def test_fee_rate_bands(spark, data_dir):
    first_seen = {}
    entries = tuples(
        stated("btc_summaries", data_dir),
        "fetched_at",
        "response_id",
        "pos",
        "txid",
        "fee",
        "vsize",
    )
    for fetched_at, _, _, txid, fee, vsize in entries:
        if vsize > 0:
            first_seen.setdefault(
                txid,
                (fetched_at.replace(minute=0, second=0, microsecond=0), fee / vsize),
            )
    assert_quantiles(
        approx_fee_rate_bands(spark, data_dir),
        first_seen.values(),
        (0.1, 0.5, 0.9),
        slack=0.01,
    )


def test_quantiles_of_a_large_group(spark):
    ((n, *estimates),) = tuples(
        approx_quantiles(spark.range(1_000_000), [], "id", (50, 99))
    )
    assert estimates == pytest.approx([0.5 * n, 0.99 * n], abs=0.001 * n)


def test_active_addresses(spark, data_dir):
    daily_addresses = set(active_addresses(data_dir))
    expected = []
    for chain, day in sorted({row[:2] for row in daily_addresses}):
        cumulative = [
            (d, address) for c, d, address in daily_addresses if c == chain and d <= day
        ]
        counts = sum(d == day for d, _ in cumulative), len(
            {address for _, address in cumulative}
        )
        expected.append(
            (chain, day, *(pytest.approx(count, rel=0.05, abs=2) for count in counts))
        )
    assert tuples(approx_active_addresses(spark, data_dir)) == expected


def test_stored_sketches_support_date_range_queries(spark, sample_dir, output):
    daily_addresses = set(active_addresses(sample_dir))
    _, start_date, _, end_date, *_ = sorted({day for _, day, _ in daily_addresses})
    exact_counts = Counter(
        chain
        for chain, _ in {
            (chain, address)
            for chain, day, address in daily_addresses
            if start_date <= day <= end_date
        }
    )
    sketches = store_address_sketches(
        *read_tables(spark, sample_dir, "btc_tx_responses", "eth_pages"), output
    )
    assert dict(
        tuples(estimate_addresses_between(sketches, start_date, end_date))
    ) == pytest.approx(dict(exact_counts), rel=0.05)


def test_frequent_recipients(spark, data_dir):
    exact_counts = Counter(
        address
        for (address,) in tuples(stated("eth_transaction_upsert", data_dir), "to_id")
    )
    estimates = tuples(approx_busy_recipients(spark, data_dir))
    assert {
        address
        for address, n in exact_counts.items()
        if n >= 0.01 * exact_counts.total()
    } <= {row[0] for row in estimates}
    for address, estimated_count, total in estimates:
        assert total == exact_counts.total()
        assert exact_counts[address] >= 0.005 * total
        assert estimated_count == pytest.approx(
            exact_counts[address], abs=0.0025 * total
        )


def test_frequent_recipients_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    recipient = (
        when(row_id % 100 == 0, "busy")
        .when(row_id % 250 == 1, "not quite")
        .otherwise(row_id.cast("string"))
    )
    estimates = tuples(
        find_frequent_recipients(
            spark.range(1_000_000).select(recipient.alias("to_id"))
        )
    )
    assert estimates == [("busy", pytest.approx(10_000, abs=2_500), 1_000_000)]
