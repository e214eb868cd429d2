"""Encode and decode metric messages: sparse JSON objects with each asset's 24-hour difference, return and growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from tickloom.functions.prices import price_changes
from tickloom.functions.variants import as_number
from tickloom.operators.documents import (
    accepted,
    with_pushdown_barrier,
    parse_documents,
)
from tickloom.operators.ticks import TICK_ASSETS
from tickloom.sources.quarantine import to_quarantine_records
from tickloom.sources.topics import MESSAGE_ID, message_id

# Gauge name prefix for each asset, and the gauge names in message field order.
SYMBOLS = {"bitcoin": "btc", "ethereum": "eth"}
GAUGES = (
    "btc_diff",
    "btc_performance",
    "btc_growth",
    "eth_diff",
    "eth_performance",
    "eth_growth",
)

# JSON does not support non-finite numbers, so messages encode them as strings.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def derive_metrics(ticks: DataFrame) -> DataFrame:
    """Compute the six metrics for each decoded tick. A metric is null if a price it needs is missing."""
    prices = col("prices")
    metric_cols = [
        change.alias(f"{SYMBOLS[asset]}_{name}")
        for i, asset in enumerate(TICK_ASSETS)
        for name, change in price_changes(
            prices[i]["price"], prices[i]["ref_price"]
        ).items()
    ]
    return ticks.select(*MESSAGE_ID, "ts", *metric_cols)


def drop_empty_metrics(metrics: DataFrame, names: Sequence[str] = GAUGES) -> DataFrame:
    """Drop rows where every metric is null. Unlike ``dropna``, this treats NaN as a valid value."""
    return metrics.filter(coalesce(*names).isNotNull())


def encode_metrics(metrics: DataFrame, names: Sequence[str] = GAUGES) -> DataFrame:
    """Serialize the non-null metrics to a JSON ``payload`` column.

    32-bit floats are serialized at full precision so they parse back to the same value as a float or a double.
    """
    return metrics.withColumn(
        "payload", to_json(struct(*(col(n).cast("double").alias(n) for n in names)))
    )


def metric_messages(ticks: DataFrame) -> DataFrame:
    """Build a message for each decoded tick with at least one non-null metric."""
    return encode_metrics(drop_empty_metrics(derive_metrics(ticks)))


def validate_metrics(messages: DataFrame, names: Sequence[str] = GAUGES) -> DataFrame:
    """Parse each message into one column per metric (null if absent), setting ``error`` if it is invalid."""
    members = {name: col("doc")[name] for name in names}
    parsed = parse_documents(
        messages, "payload", ", ".join(f"`{name}` variant" for name in names)
    )
    typed = with_pushdown_barrier(
        parsed,
        **{
            name: as_number(value, spelled=_NON_FINITE)
            for name, value in members.items()
        },
    )
    type_errors = [
        when(col(n).isNull() & value.isNotNull(), f"{n} is no number")
        for n, value in members.items()
    ]
    return typed.select(
        *MESSAGE_ID,
        "ts",
        *names,
        "payload",
        coalesce("error", *type_errors).alias("error"),
    )


def unpivot_metrics(metrics: DataFrame, names: Sequence[str] = GAUGES) -> DataFrame:
    """Unpivot to one row per metric. A missing metric resets its gauge to 0 and is flagged as ``defaulted``."""
    id_cols = [name for name in metrics.columns if name not in names]
    return metrics.unpivot(id_cols, list(names), "metric", "sample_value").withColumns(
        {
            "sample_value": coalesce("sample_value", lit(0.0)),
            "defaulted": col("sample_value").isNull(),
        }
    )


def gauge_readings(validated: DataFrame, names: Sequence[str] = GAUGES) -> DataFrame:
    """Return the gauge readings from valid messages. Rejected messages produce none, not even default zeros."""
    readings = unpivot_metrics(accepted(validated).drop("payload"), names)
    return readings.select(*MESSAGE_ID, "metric", "ts", "sample_value", "defaulted")


def decode_metrics(messages: DataFrame, names: Sequence[str] = GAUGES) -> DataFrame:
    """Decode metric messages into a long-format table of gauge readings."""
    return gauge_readings(validate_metrics(messages, names), names)


def rejected_metrics(validated: DataFrame) -> DataFrame:
    """Return the invalid messages as quarantine records."""
    return to_quarantine_records(validated, "metrics", message_id(), "ts", "payload")
