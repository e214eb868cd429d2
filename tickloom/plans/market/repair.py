"""Backfill gaps in the quotes with prices from stored history responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.functions.clock import HOUR, period_index
from tickloom.operators.quotes import PAIR, clean_quotes, filter_valid_quotes
from tickloom.operators.resample import explode_range
from tickloom.plans.market.quality import find_gaps
from tickloom.plans.polls.decode import latest_points, parse_valid_points
from tickloom.sources.folders import append_new_rows, read_folders
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.scratch import create_scratch_dir
from tickloom.sources.tables import read_tables


def repair_archive(quotes: DataFrame, responses: DataFrame, output: str) -> DataFrame:
    """Append valid quotes and the history points inside their gaps to ``repaired``, with lineage columns.

    Only new rows are appended, so reruns are idempotent. ``to_fetch`` lists the gaps that still exceed the tolerance.
    """
    spark = quotes.sparkSession
    points = _filter_points_in_gaps(
        find_gaps(quotes),
        filter_valid_quotes(latest_points(parse_valid_points(responses))),
    )
    prices = _with_lineage(clean_quotes(quotes), "quote", "seq").union(
        _with_lineage(points, "history", "response_id")
    )
    append_new_rows(prices, f"{output}/repaired", "ts", [*PAIR, "ts", "source_id"])
    archive = read_folders(spark, [f"{output}/repaired"], prices.schema).select(
        prices.columns
    )
    # Ongoing gaps extend to the latest input quote, even if that quote is invalid and so not in the archive.
    with_max_ts = archive.unionByName(
        quotes.agg(F.max("ts").alias("ts")), allowMissingColumns=True
    )
    KeyedTable(spark, f"{output}/to_fetch").overwrite(find_gaps(with_max_ts))
    return archive


def _filter_points_in_gaps(gaps: DataFrame, points: DataFrame) -> DataFrame:
    """Keep points strictly inside a gap for their pair. Gaps exceed an hour, so each join key matches at most two."""
    gap_hours = explode_range(
        gaps, period_index("gap_start", HOUR), period_index("gap_end", HOUR), "hour"
    )
    candidates = points.withColumn("hour", period_index("ts", HOUR)).join(
        gap_hours, [*PAIR, "hour"]
    )
    return candidates.filter("gap_start < ts AND ts < gap_end")


def _with_lineage(prices: DataFrame, source: str, id_column: str) -> DataFrame:
    return prices.select(
        *PAIR,
        "ts",
        lit(source).alias("source"),
        col(id_column).alias("source_id"),
        "price",
    )


def repair_quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the quote archive from the history responses and return the result."""
    inputs = read_tables(spark, data_dir, "price_quotes", "history_responses")
    return repair_archive(*inputs, create_scratch_dir(spark, "repair"))
