"""Encode and decode tick messages: ``{"bitcoin": {"usd": 1, "usd_yesterday": 2}, "ethereum": {...}}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    inline,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform_values,
)

from tickloom.functions.prices import basket_total, price_performance
from tickloom.functions.variants import as_number
from tickloom.operators.documents import with_pushdown_barrier, parse_documents
from tickloom.operators.quotes import USD
from tickloom.sources.topics import MESSAGE_ID

# Default assets in a tick, and the suffix of the JSON field that holds the reference price.
TICK_ASSETS = ("bitcoin", "ethereum")
YESTERDAY_SUFFIX = "_yesterday"
USD_PRICES_SCHEMA = f"map<string,struct<{USD}:variant,{USD}{YESTERDAY_SUFFIX}:variant>>"
POLL_PARTITION = 0


def poll_message_columns(tick: Column) -> list[Column]:
    """Return the message columns for a poll, with ``tick`` serialised as the JSON payload.

    The poll ID is used as the offset, so a message keeps the same identity across restarts.
    """
    return [
        lit(POLL_PARTITION).cast("long").alias("partition_no"),
        col("poll_id").alias("offset_no"),
        col("ts"),
        to_json(tick).alias("payload"),
    ]


def encode_ticks(prices: DataFrame) -> DataFrame:
    """Encode each poll's rows as one message. Each group is bounded by the size of its source response.

    If a currency name collides with another currency's reference price field, the current price takes precedence.
    """

    def collect_sorted_entries(key_col: str, value_col: str) -> Column:
        return sort_array(collect_list(struct(key_col, value_col)))

    poll_key = ["poll_id", "ts"]
    price_fields = create_map(
        "currency", "price", concat("currency", lit(YESTERDAY_SUFFIX)), "ref_price"
    )
    return (
        prices.repartition("poll_id")
        .select(
            *poll_key, "asset", posexplode(price_fields).alias("age", "member", "price")
        )
        .groupBy(*poll_key, "asset", "member")
        .agg(min_by("price", "age").alias("price"))
        .groupBy(*poll_key, "asset")
        .agg(collect_sorted_entries("member", "price").alias("members"))
        .groupBy(*poll_key)
        .agg(
            map_from_entries(collect_sorted_entries("asset", "members")).alias("assets")
        )
        .select(
            *poll_message_columns(
                transform_values("assets", lambda _, entries: map_from_entries(entries))
            )
        )
    )


def decode_ticks(
    messages: DataFrame, assets: Sequence[str] = TICK_ASSETS, price_type: str = "double"
) -> DataFrame:
    """Decode each message into a row with ``total_usd`` and a ``prices`` array of ``(asset, price, ref_price)``.

    Prices that are not JSON numbers become null. Malformed messages are kept, with ``error`` set.
    ``price_type="float"`` casts prices to 32 bits to match the live metrics.
    """

    def extract_asset_prices(asset: str) -> Column:
        quote = col("doc")[asset]
        return struct(
            lit(asset).alias("asset"),
            as_number(quote[USD]).cast(price_type).alias("price"),
            as_number(quote[USD + YESTERDAY_SUFFIX])
            .cast(price_type)
            .alias("ref_price"),
        )

    parsed = parse_documents(messages, "payload", USD_PRICES_SCHEMA)
    ticks = with_pushdown_barrier(
        parsed, prices=array(*map(extract_asset_prices, assets))
    )
    total = basket_total(*(col("prices")[i]["price"] for i in range(len(assets))))
    return ticks.select(
        *MESSAGE_ID, "ts", "payload", "prices", total.alias("total_usd"), "error"
    )


def wide_price_columns(assets: Sequence[str] = TICK_ASSETS) -> list[Column]:
    """Return the wide-format ``<asset>_usd`` and ``<asset>_usd_yesterday`` columns of ticks decoded for ``assets``."""
    return [
        col("prices")[i][field].alias(f"{asset}_{USD}{suffix}")
        for i, asset in enumerate(assets)
        for field, suffix in (("price", ""), ("ref_price", YESTERDAY_SUFFIX))
    ]


def ticks_by_asset(ticks: DataFrame) -> DataFrame:
    """Explode decoded ticks into long format, with one row per message and asset."""
    return ticks.select(*MESSAGE_ID, "ts", inline("prices"), "total_usd")


def tick_returns(messages: DataFrame) -> DataFrame:
    """Compute the 24-hour ``performance`` per tick and asset where the current and reference prices are positive."""
    return (
        ticks_by_asset(decode_ticks(messages))
        .filter((col("price") > 0) & (col("ref_price") > 0))
        .select(
            *MESSAGE_ID,
            "ts",
            "asset",
            price_performance(col("price"), col("ref_price")).alias("performance"),
        )
    )


def batch_total(
    ticks: DataFrame, *group_cols: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Count ticks and sum their basket totals per group. The sum is 0 when there are no ticks."""
    measures = {
        "ticks": count("*"),
        "total_usd": coalesce(F.sum("total_usd"), lit(0.0)),
        **extra_aggs,
    }
    return ticks.groupBy(*group_cols).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
