"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, timestamp_micros

from tickloom.catalog import named_queries
from tickloom.operators.asof import lookback_price
from tickloom.operators.series import counters_after_each_send
from tickloom.operators.sliding import with_trailing_stats

# The JVM does not JIT-compile methods larger than this.
MAX_JIT_METHOD_BYTES = 8_000

JOINS_AND_WINDOWS = [
    "lookback_changes",
    "multi_horizon_returns",
    "rolling_price_range",
    "max_drawdown",
    "asset_correlations",
    "top_movers",
    "poll_price_changes",
    "btc_lookup_details",
    "btc_address_balances",
    "topic_offset_audit",
    "resample_series",
    "counter_increases",
]
DECODERS = [
    "encode_metrics",
    "decode_metrics",
    "price_history",
    "btc_summaries",
    "btc_transactions",
    "feed_sections",
]


@pytest.fixture
def plan(spark, sample_dir, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(name, mode="formatted"):
        with contextlib.redirect_stdout(io.StringIO()) as stdout:
            named_queries()[name](spark, sample_dir).explain(mode)
        return stdout.getvalue()

    return explain


@pytest.mark.parametrize("name", JOINS_AND_WINDOWS)
def test_plan_has_no_cartesian_broadcast_single_partition_or_python_nodes(plan, name):
    assert not re.findall("Cartesian|Broadcast|SinglePartition|Python", plan(name))


@pytest.mark.parametrize("name", DECODERS)
def test_json_is_parsed_once_and_codegen_stays_under_jit_limit(plan, name):
    # feed_sections has a second, conditional parse for frames with numbers that would lose precision.
    assert plan(name).count("parseJson") == 1 + (name == "feed_sections")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))))
        < MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "name", ["html_find_elements", "eth_address_activity", "eth_page_audit"]
)
def test_pages_are_parsed_once(plan, name):
    assert plan(name, "simple").count("MapInArrow") == 1


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        (
            "dashboard_panels",
            ["In(metric", "GreaterThanOrEqual(ts", "LessThanOrEqual(ts"],
        ),
        ("top_movers", ["EqualTo(currency,usd)", "GreaterThan(price,0.0)"]),
        ("running_counters", ["EqualTo(stage,send)"]),
    ],
)
def test_filters_are_pushed_down(plan, name, filters):
    pushed_filters = "".join(re.findall("PushedFilters: .*", plan(name)))
    assert [predicate for predicate in filters if predicate not in pushed_filters] == []


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: lookback_price(df, df),
        lambda df: with_trailing_stats(df, ["asset"], "ts", "price", 86_400).select(
            "trailing.max"
        ),
        counters_after_each_send,
    ],
)
@pytest.mark.parametrize(
    "gap", [6_000_000, 5, 0], ids=["over a week", "within a second", "at one instant"]
)
def test_single_series_is_distributed_across_partitions(
    spark, configure, operator, gap
):
    configure("spark.sql.adaptive.enabled", "false")
    constants = {
        "asset": "a",
        "currency": "usd",
        "price": 1.0,
        "instance": "i",
        "stage": "send",
        "ok": True,
    }
    df = spark.range(100_000).select(
        col("id").alias("seq"), timestamp_micros(col("id") * gap).alias("ts")
    )
    result = operator(
        df.withColumns({name: lit(value) for name, value in constants.items()})
    )
    partitions = (
        result.groupBy(spark_partition_id())
        .agg(count("*"), count(result.columns[-1]))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partitions) < 25_000
