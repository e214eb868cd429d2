"""Parse stored price API responses into spot prices per poll and price histories per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    get,
    posexplode,
    timestamp_millis,
    to_json,
    try_variant_get,
    when,
)

from tickloom.functions.variants import as_integer, as_number, as_object
from tickloom.operators.documents import (
    RESPONSE_ORDER,
    accepted,
    with_pushdown_barrier,
    parse_responses,
)
from tickloom.operators.picking import latest_by_key
from tickloom.operators.quotes import PAIR

POLL_PAIR_KEY = ["poll_id", *PAIR]

_MAX_TIMESTAMP_MS = 253_402_300_799_999


def validate_spot_prices(responses: DataFrame) -> DataFrame:
    """Return one row per valid price in the responses and one ``error`` row per parse failure.

    An error is scoped to a response, an asset or a single price and does not affect other records.
    ``content`` holds the invalid JSON.
    """
    parsed = parse_responses(responses).withColumn(
        "body", when(col("error").isNotNull(), col("body"))
    )
    assets = parsed.select("*", explode_outer("doc").alias("asset", "prices"))
    prices_by_currency = as_object(col("prices"))
    raw_prices = assets.select(
        "*", explode_outer(prices_by_currency).alias("currency", "cell")
    )
    error = (
        when(col("asset").isNull(), col("error"))
        .when(
            col("currency").isNull(),
            when(prices_by_currency.isNull(), "the asset's prices are no object"),
        )
        .when(col("price").isNull(), "the price is no JSON number")
    )
    content = coalesce(to_json("cell"), to_json("prices"), "body")
    return (
        with_pushdown_barrier(raw_prices, price=as_number(col("cell")))
        .withColumn("error", error)
        .filter(col("price").isNotNull() | col("error").isNotNull())
        .withColumn("content", when(col("error").isNotNull(), content))
        .select(
            *POLL_PAIR_KEY, col("fetched_at").alias("ts"), "price", "error", "content"
        )
    )


def parse_spot_prices(responses: DataFrame) -> DataFrame:
    """Return ``(poll_id, asset, currency, ts, price)`` for every numeric price in a valid spot response."""
    return (
        validate_spot_prices(responses)
        .filter(col("price").isNotNull())
        .drop("error", "content")
    )


def parse_history_points(responses: DataFrame) -> DataFrame:
    """Explode each valid response's ``prices`` with their positions. Invalid timestamps and prices are null."""
    valid = accepted(parse_responses(responses, "struct<prices:array<array<variant>>>"))
    entries = valid.select("*", posexplode("doc.prices").alias("pos", "entry"))
    points = with_pushdown_barrier(
        entries, millis=as_integer(get("entry", 0)), price=as_number(get("entry", 1))
    )
    ts = when(col("millis").between(0, _MAX_TIMESTAMP_MS), timestamp_millis("millis"))
    return points.select(
        "response_id", "pos", *PAIR, ts.alias("ts"), "price", "fetched_at"
    )


def first_price(responses: DataFrame) -> DataFrame:
    """Return the ``ref_price`` per poll and pair: the first entry, by position, of the latest valid response.

    If that entry has no price, the result is null; there is no fallback to other entries or earlier attempts.
    """
    ref_price = as_number(try_variant_get("doc.prices", "$[0][1]", "variant"))
    valid = accepted(
        parse_responses(
            responses.filter(col("poll_id").isNotNull()), "struct<prices:variant>"
        )
    )
    attempts = valid.select(
        *POLL_PAIR_KEY, *RESPONSE_ORDER, ref_price.alias("ref_price")
    )
    return latest_by_key(attempts, POLL_PAIR_KEY, RESPONSE_ORDER).drop(*RESPONSE_ORDER)


def attach_reference(prices: DataFrame, ref_prices: DataFrame) -> DataFrame:
    """Left join each spot price to the ``ref_price`` for the same poll and pair."""
    return prices.join(ref_prices, POLL_PAIR_KEY, "left")
