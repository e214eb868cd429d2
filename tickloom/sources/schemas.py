"""Schemas for the input tables and the Bitcoin documents they contain."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickloom.functions.variants import OPTIONAL_FIELD_METADATA

MESSAGE_SCHEMA = "offset_no long, partition_no long, ts timestamp, payload binary"

# The first column of each table is its row identifier. In a topic, it is unique only within a partition.
TABLE_SCHEMAS = {
    "price_quotes": "seq long, ts timestamp, asset string, currency string, price double",
    "watchlist": "asset string, currency string",
    "spot_responses": "poll_id long, fetched_at timestamp, http_status int, body string",
    "history_responses": (
        "response_id long, poll_id long, fetched_at timestamp, asset string, currency string,"
        " http_status int, body string"
    ),
    "tick_messages": MESSAGE_SCHEMA,
    "metric_messages": MESSAGE_SCHEMA,
    "btc_list_responses": "response_id long, fetched_at timestamp, http_status int, body string",
    "btc_tx_responses": "response_id long, txid string, fetched_at timestamp, http_status int, body string",
    "eth_pages": "page_id long, url string, fetched_at timestamp, http_status int, html string",
    "pages": "page_id long, url string, html string",
    "feed_frames": "frame_id long, connection_id long, received_at timestamp, payload string",
    "producer_log": (
        "seq long, ts timestamp, producer string, instance string, stage string, ok boolean, duration_s double"
    ),
    "metric_samples": "seq long, ts timestamp, job string, instance string, metric string, sample_value double",
}

_INTEGER = LongType()
_STRING = StringType()
_BOOLEAN = BooleanType()


def _non_nullable_struct(**fields: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in fields.items()
        ]
    )


# Schemas for a Bitcoin explorer API's JSON documents. Fields appended with `add` are optional.
BTC_SUMMARY = _non_nullable_struct(
    txid=_STRING, fee=_INTEGER, vsize=_INTEGER, value=_INTEGER
)

BTC_OUTPUT = _non_nullable_struct(
    value=_INTEGER,
    scriptpubkey=_STRING,
    scriptpubkey_asm=_STRING,
    scriptpubkey_type=_STRING,
).add("scriptpubkey_address", _STRING)

BTC_INPUT = _non_nullable_struct(
    txid=_STRING,
    vout=_INTEGER,
    prevout=BTC_OUTPUT,
    scriptsig=_STRING,
    scriptsig_asm=_STRING,
    is_coinbase=_BOOLEAN,
    sequence=_INTEGER,
).add("witness", ArrayType(_STRING), metadata=OPTIONAL_FIELD_METADATA)

BTC_STATUS = (
    _non_nullable_struct(confirmed=_BOOLEAN)
    .add("block_height", _INTEGER)
    .add("block_time", _INTEGER)
    .add("block_hash", _STRING)
)

BTC_TRANSACTION = _non_nullable_struct(
    txid=_STRING,
    version=_INTEGER,
    locktime=_INTEGER,
    size=_INTEGER,
    weight=_INTEGER,
    fee=_INTEGER,
    vin=ArrayType(BTC_INPUT),
    vout=ArrayType(BTC_OUTPUT),
    status=BTC_STATUS,
)
