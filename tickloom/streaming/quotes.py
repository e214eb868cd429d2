"""Streaming jobs that handle late, duplicate and out-of-order quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    lookback_bounds,
    period_index,
    period_start,
)
from tickloom.operators.asof import lookback_price, filter_to_lookback
from tickloom.operators.candles import (
    quotes_to_candles,
    finalize_candles,
    merge_candles,
)
from tickloom.operators.picking import latest_by_key
from tickloom.operators.quotes import PAIR, filter_valid_quotes, with_price_changes
from tickloom.sources.folders import write_batch
from tickloom.sources.keyed_table import KeyedTable, read_output
from tickloom.sources.scratch import materialize, create_scratch_dir
from tickloom.sources.tables import stream_table
from tickloom.streaming.batch_log import (
    BatchLog,
    get_period_bounds,
    collect_periods,
    shift_periods,
)
from tickloom.streaming.runner import (
    AVAILABLE_NOW,
    start_foreach_batch,
    start_deduplicated_foreach_batch,
)


def start_changes(
    quotes: DataFrame, output: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Compute 24-hour price changes against the stream's own ``history``, revising them when late quotes arrive.

    Each batch appends rows for its new quotes, plus revisions for stored quotes whose lookback range overlaps
    an hour with new data for the same pair. The output is append-only. A match can only be replaced by an
    earlier one, so no retractions are needed. See :func:`read_changes`.
    """
    history = BatchLog(quotes.sparkSession, f"{output}/history", "ts")

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        new_quotes = history.append_unseen(batch_df, ["seq"], batch_id)
        new_periods = history.periods(batch_id)
        dependent_periods = shift_periods(new_periods, DAY - HOUR, DAY + 1)
        affected = _find_lookback_dependents(
            history.earlier(new_quotes, dependent_periods, batch_id), new_quotes
        )
        probes = new_quotes.withColumn("revised", lit(False)).unionByName(
            affected.withColumn("revised", lit(True))
        )
        probe_periods = new_periods | collect_periods(affected, "ts")
        lookback_periods = shift_periods(probe_periods, -DAY - 1, HOUR - DAY)
        reference_quotes = history.earlier(
            new_quotes, lookback_periods, batch_id
        ).unionByName(new_quotes)
        candidates = filter_to_lookback(
            reference_quotes,
            get_period_bounds(batch_df.sparkSession, probe_periods, "ts"),
        )
        matched = lookback_price(probes, candidates).filter(col("ref_seq").isNotNull())
        write_batch(
            with_price_changes(matched.drop("ref_ts")), f"{output}/changes", batch_id
        )

    return start_foreach_batch(
        quotes.filter(col("price").isNotNull()), append_changes, output, trigger
    )


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest price change for each quote. Only the small set of revisions needs deduplicating."""
    change_log = read_output(spark, f"{output}/changes")
    # Materialize the revisions so Spark has size statistics to decide whether to broadcast them.
    revisions = materialize(
        latest_by_key(change_log.filter("revised"), ["seq"], ["batch_id"])
    )
    unrevised = change_log.filter(~col("revised")).join(revisions, "seq", "left_anti")
    return unrevised.unionByName(revisions).drop("revised", "batch_id")


def start_candles(
    quotes: DataFrame,
    output: str,
    window_s: int = 5 * MINUTE,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``candles`` for every pair, merging each quote into its window exactly once."""
    table = KeyedTable(
        quotes.sparkSession,
        f"{output}/candles",
        [*PAIR, "window_start"],
        "window_start",
        hourly=True,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_candles = quotes_to_candles(
            batch_df, period_start("ts", window_s).alias("window_start")
        )
        table.merge(
            partial_candles,
            lambda candles: merge_candles(candles, "window_start"),
            batch_id,
        )

    return start_deduplicated_foreach_batch(
        filter_valid_quotes(quotes), "seq", "ts", merge_batch, output, trigger
    )


def _find_lookback_dependents(
    stored_quotes: DataFrame, new_quotes: DataFrame
) -> DataFrame:
    # A one-hour range containing a timestamp starts in either the same hourly bucket or the previous one.
    hour = period_index("ts", HOUR)
    range_starts = new_quotes.select(
        *PAIR, explode(array(hour, hour - 1)).alias("hour")
    ).distinct()
    bucketed_quotes = stored_quotes.withColumn(
        "hour", period_index(lookback_bounds("ts")["lo"], HOUR)
    )
    return bucketed_quotes.join(range_starts, [*PAIR, "hour"], "left_semi").drop("hour")


def stream_lookback_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour price change for every streamed quote that has a reference price."""
    output = create_scratch_dir(spark, "live-changes")
    start_changes(
        stream_table(spark, data_dir, "price_quotes"), output
    ).awaitTermination()
    return read_changes(spark, output)


def stream_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute candles for the streamed quotes."""
    output = create_scratch_dir(spark, "live-candles")
    start_candles(
        stream_table(spark, data_dir, "price_quotes"), output
    ).awaitTermination()
    return finalize_candles(read_output(spark, f"{output}/candles"))
