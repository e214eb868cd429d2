"""Validated inputs for the Bitcoin reports.

The named queries parse these rows from the raw responses in a data directory. The reports accept validated
rows from any source, so a deployment can validate once and run them on the table written by ``validate-details``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bitcoin
from tickloom.sources.tables import read_table


def read_valid_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid detail responses from ``data_dir`` as nested rows."""
    return bitcoin.parse_valid_details(read_table(spark, data_dir, "btc_tx_responses"))


def read_valid_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid list entries from ``data_dir``."""
    return bitcoin.summaries(read_table(spark, data_dir, "btc_list_responses"))
