"""Raw explorer cell text alongside parsed values, for checking the parsing rules after a site redesign.

These queries cover every data row, including those the extractor rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions import text
from tickloom.operators import ethereum
from tickloom.sources.tables import read_table


def drop_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell count of every row except each page's header."""
    return _read_raw_fields(spark, data_dir, "width")


def sender_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sender label and its parsed name, if any."""
    label = col("from_name")
    return _read_raw_fields(
        spark,
        data_dir,
        label.alias("shown"),
        text.sender_name(label, col("from_id")).alias("name"),
    )


def recipient_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw recipient label and its parsed name, if any."""
    label = col("to_name")
    return _read_raw_fields(
        spark, data_dir, label.alias("shown"), text.recipient_name(label).alias("name")
    )


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount, including its unit, and the parsed number."""
    amount = col("amount")
    return _read_raw_fields(
        spark,
        data_dir,
        amount.alias("shown"),
        text.parse_amount(amount).alias("amount"),
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw USD value, including its currency symbol and separators, and the parsed number."""
    value = col("value_usd")
    return _read_raw_fields(
        spark,
        data_dir,
        value.alias("shown"),
        text.parse_money(value).alias("value_usd"),
    )


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw block number and fee with their parsed values."""
    block, fee = col("blockno"), col("fee")
    parsed_cols = [
        text.parse_integer(block).alias("blockno"),
        text.parse_number(fee).alias("fee"),
    ]
    return _read_raw_fields(
        spark,
        data_dir,
        block.alias("shown_block"),
        fee.alias("shown_fee"),
        *parsed_cols,
    )


def _read_raw_fields(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    raw_fields = ethereum.extract_raw_fields(read_table(spark, data_dir, "eth_pages"))
    return raw_fields.filter(col("pos").isNotNull()).select("page_id", "pos", *columns)
