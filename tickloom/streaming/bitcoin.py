"""Streaming jobs that match Bitcoin transaction list entries to their details and track confirmations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import DAY, MINUTE, period_index, seconds_between
from tickloom.operators import bitcoin
from tickloom.operators.confirmations import (
    to_confirmation_state,
    merge_progress,
    waits,
)
from tickloom.sources.folders import write_batch
from tickloom.sources.keyed_table import read_output
from tickloom.sources.scratch import cached, create_scratch_dir
from tickloom.sources.tables import stream_table
from tickloom.streaming.batch_log import BatchLog, collect_periods, shift_periods
from tickloom.streaming.runner import AVAILABLE_NOW, start_foreach_batch


def start_detail_matches(
    lists: DataFrame,
    responses: DataFrame,
    output: str,
    within_s: int = 10 * MINUTE,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join list entries to valid details fetched within ``within_s`` seconds and append the pairs to ``matches``.

    A stream-stream join would either drop rows behind its watermark or keep every row in executor
    state. Instead, both sides are appended to one log, and a pair is written by the batch that completes it.
    """
    if not 0 < within_s <= DAY:
        raise ValueError("within_s must be positive and at most a day")
    entries = bitcoin.summaries(lists).select(
        "txid", "response_id", "fetched_at", "pos"
    )
    details = bitcoin.parse_valid_details(responses).select(
        "txid", "response_id", "fetched_at", "fee", "confirmed"
    )
    log = BatchLog(lists.sparkSession, f"{output}/sightings", "fetched_at")

    def write_matches(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            periods = collect_periods(batch_df, "fetched_at")
            new_df = log.append(batch_df, periods, batch_id).withColumn(
                "is_new", lit(True)
            )
        existing_df = log.earlier(
            batch_df, shift_periods(periods, -within_s, within_s), batch_id
        ).withColumn("is_new", lit(False))
        write_batch(
            _self_join_sightings(new_df.unionByName(existing_df), within_s),
            f"{output}/matches",
            batch_id,
        )

    return start_foreach_batch(
        entries.unionByName(details, allowMissingColumns=True),
        write_matches,
        output,
        trigger,
    )


def _self_join_sightings(sightings: DataFrame, within_s: int) -> DataFrame:
    """Return new entry-detail pairs. The join key includes the period to avoid row explosion on frequent ``txid`` values."""
    period = period_index("fetched_at", within_s)
    entries = (
        sightings.filter(col("pos").isNotNull())
        .withColumn("period", period)
        .alias("entry")
    )
    candidate_periods = explode(sequence(period - 1, period + 1))
    details = (
        sightings.filter(col("pos").isNull())
        .withColumn("period", candidate_periods)
        .alias("detail")
    )
    join_keys = ["txid", "period"]

    def join_details(entries_df: DataFrame, details_df: DataFrame) -> DataFrame:
        return entries_df.join(details_df, join_keys).select(
            col("entry.response_id").alias("list_response_id"),
            "entry.pos",
            col("detail.response_id").alias("detail_response_id"),
            "txid",
            col("entry.fetched_at").alias("listed_at"),
            col("detail.fetched_at").alias("detail_at"),
            "detail.fee",
            "detail.confirmed",
        )

    is_new = col("is_new")
    new_pairs = join_details(entries.filter(is_new), details).union(
        join_details(entries.filter(~is_new), details.filter(is_new))
    )
    return new_pairs.filter(
        F.abs(seconds_between("listed_at", "detail_at")) <= within_s
    )


def start_confirmations(
    responses: DataFrame, output: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Track the first and last valid response for each transaction in ``transactions``.

    State cannot be located by transaction ID, so batches do no lookups. Each one appends its own partial states,
    which compaction and :func:`read_confirmations` merge with the earlier ones.
    """
    state_log = _open_transaction_state_log(responses.sparkSession, output)

    def append_states(batch_df: DataFrame, batch_id: int) -> None:
        with cached(merge_progress(batch_df)) as batch_states:
            state_log.append(
                batch_states, collect_periods(batch_states, "first_seen"), batch_id
            )

    return start_foreach_batch(
        to_confirmation_state(bitcoin.parse_valid_details(responses)),
        append_states,
        output,
        trigger,
    )


def read_confirmations(spark: SparkSession, output: str) -> DataFrame:
    """Return the wait time of each transaction first seen as pending, as of the latest batch."""
    return waits(_open_transaction_state_log(spark, output).read())


def _open_transaction_state_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(
        spark, f"{output}/transactions", "first_seen", compact=merge_progress
    )


def stream_btc_detail_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list entries joined to the details fetched within ten minutes of them."""
    output = create_scratch_dir(spark, "detail-matches")
    lists, responses = (
        stream_table(spark, data_dir, name)
        for name in ("btc_list_responses", "btc_tx_responses")
    )
    start_detail_matches(lists, responses, output).awaitTermination()
    return read_output(spark, f"{output}/matches").drop("batch_id")


def stream_btc_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time of each transaction first seen as pending."""
    output = create_scratch_dir(spark, "confirmations")
    start_confirmations(
        stream_table(spark, data_dir, "btc_tx_responses"), output
    ).awaitTermination()
    return read_confirmations(spark, output)
