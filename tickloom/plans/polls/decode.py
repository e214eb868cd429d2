"""Build spot quotes and a merged price history from stored price API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from tickloom.operators import polls
from tickloom.operators.documents import RESPONSE_ORDER, accepted
from tickloom.operators.picking import latest_by_key
from tickloom.operators.quotes import PAIR
from tickloom.sources.folders import replace_date_partitions
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.quarantine import to_quarantine_records, replace_quarantine
from tickloom.sources.scratch import cached, create_scratch_dir
from tickloom.sources.tables import read_table, read_tables, split_by_range

_POINT_KEY = ["ts", *PAIR]
_REVISION_ORDER = [*RESPONSE_ORDER, "pos"]


def decode_spot_responses(
    responses: DataFrame, watchlist: DataFrame, output: str
) -> DataFrame:
    """Write one quote per valid spot price, flag watchlist pairs, and quarantine invalid records."""
    watched_pairs = watchlist.distinct().withColumn("watched", lit(True))
    position = when(col("asset").isNotNull(), concat_ws("/", *PAIR))
    input_times = responses.select("fetched_at")
    with cached(polls.validate_spot_prices(responses)) as validated:
        rejected = to_quarantine_records(
            validated, "spot", "poll_id", "ts", "content", position
        )
        replace_quarantine(rejected, output, input_times)
        quotes = (
            accepted(validated)
            .join(watched_pairs, PAIR, "left")
            .fillna({"watched": False})
        )
        output_df = quotes.select(*polls.POLL_PAIR_KEY, "ts", "price", "watched")
        return replace_date_partitions(output_df, f"{output}/quotes", "ts", input_times)


def parse_valid_points(responses: DataFrame) -> DataFrame:
    """Parse history points, keeping those with a non-null timestamp and price."""
    return polls.parse_history_points(responses).filter(
        col("ts").isNotNull() & col("price").isNotNull()
    )


def latest_points(points: DataFrame) -> DataFrame:
    """Deduplicate points by pair and timestamp, keeping the one from the latest response."""
    return latest_by_key(points, _POINT_KEY, _REVISION_ORDER)


def load_price_history(responses: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of history responses into the price history, with later responses taking precedence.

    Each point records its source response, so loads are idempotent and can run in any order.
    """
    table = KeyedTable(
        responses.sparkSession, f"{output}/history", _POINT_KEY, time="ts"
    )
    table.merge(parse_valid_points(responses), latest_points)
    return table.read().select(*PAIR, "ts", "price", "response_id")


def spot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one quote per poll, asset and currency, with a watchlist flag."""
    responses, watchlist = read_tables(spark, data_dir, "spot_responses", "watchlist")
    return decode_spot_responses(
        responses, watchlist, create_scratch_dir(spark, "spot")
    )


def price_history_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every history response entry with its position, including invalid entries."""
    return polls.parse_history_points(
        read_table(spark, data_dir, "history_responses")
    ).drop("fetched_at")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped prices from each history response."""
    return parse_valid_points(read_table(spark, data_dir, "history_responses"))


def price_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all history responses in batches and return the resulting price history."""
    output = create_scratch_dir(spark, "price-history")
    for batch in split_by_range(
        read_table(spark, data_dir, "history_responses"), col("response_id")
    ):
        history = load_price_history(batch, output)
    return history
