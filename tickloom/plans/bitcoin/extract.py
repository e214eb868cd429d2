"""Validate raw Bitcoin list and detail responses and write them as typed, nested rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    isnull,
    max_by,
    posexplode,
    struct,
)

from tickloom.functions.bitcoin import total_satoshis
from tickloom.operators import bitcoin
from tickloom.operators.documents import RESPONSE_ORDER, accepted
from tickloom.operators.picking import latest_by_key
from tickloom.plans.bitcoin.inputs import read_valid_details, read_valid_summaries
from tickloom.sources.folders import replace_date_partitions
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.quarantine import (
    append_quarantine,
    raise_if_rejected,
    replace_quarantine,
)
from tickloom.sources.scratch import cached, materialize, create_scratch_dir
from tickloom.sources.tables import read_table, read_tables, split_by_range


def resolve_lists(lists: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each list entry to its latest valid transaction. Unparseable lists are kept with their error."""
    return bitcoin.lookup_details(
        bitcoin.validate_lists(lists), bitcoin.parse_valid_details(responses)
    )


def listed_transactions(resolved: DataFrame) -> DataFrame:
    """Return the full transaction for each resolved entry, with its list response ID and position."""
    return accepted(resolved).select("response_id", "pos", "fetched_at", "transaction")


def extract_transactions(
    lists: DataFrame, responses: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write the full transaction for each list entry and quarantine unresolved entries.

    With ``strict``, any invalid list, entry or detail fails the job before it writes. Returns each entry's outcome.
    """
    if strict:
        raise_if_rejected(bitcoin.rejected_details(bitcoin.check_details(responses)))
    with cached(resolve_lists(lists, responses)) as resolved:
        replace_quarantine(
            bitcoin.rejected_entries(resolved),
            output,
            lists.select("fetched_at"),
            strict,
        )
        replace_date_partitions(
            listed_transactions(resolved),
            f"{output}/transactions",
            "fetched_at",
            lists.select("fetched_at"),
        )
        return materialize(_select_outcomes(resolved))


def extract_summaries(lists: DataFrame, output: str) -> DataFrame:
    """Quarantine unparseable lists and invalid entries, and return all entries with a ``valid`` flag."""
    validated = materialize(bitcoin.validate_lists(lists))
    replace_quarantine(
        bitcoin.rejected_entries(validated), output, lists.select("fetched_at")
    )
    return validated.filter(col("pos").isNotNull()).select(
        "response_id",
        "pos",
        "fetched_at",
        isnull("error").alias("valid"),
        "txid",
        "fee",
        "vsize",
        "value",
    )


def validate_details(
    responses: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write valid detail responses as nested rows, quarantine the rest, and return all validation results.

    With ``strict``, any invalid response fails the job before it writes.
    """
    fetch_times = responses.select("fetched_at")
    with cached(bitcoin.check_details(responses)) as validated:
        replace_quarantine(
            bitcoin.rejected_details(validated), output, fetch_times, strict
        )
        replace_date_partitions(
            bitcoin.accepted_details(validated),
            f"{output}/details",
            "fetched_at",
            fetch_times,
        )
        return materialize(
            validated.select(
                "response_id", "txid", "verdict", col("error").alias("reason")
            )
        )


def load_transactions(responses: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of detail responses into the transactions table, keeping the latest valid record per ``txid``."""
    table = KeyedTable(
        responses.sparkSession, f"{output}/transactions", ["txid"], time="fetched_at"
    )
    with cached(bitcoin.check_details(responses)) as validated:
        append_quarantine(bitcoin.rejected_details(validated), output)
        table.merge(
            bitcoin.accepted_details(validated),
            lambda df: latest_by_key(df, ["txid"], RESPONSE_ORDER),
        )
    return table.read()


def find_fetch_backlog(lists: DataFrame, responses: DataFrame) -> DataFrame:
    """The listed transactions that have no valid detail yet, with the attempts made to fetch one."""
    listings = (
        bitcoin.summaries(lists)
        .groupBy("txid")
        .agg(count("*").alias("listings"), F.min("fetched_at").alias("first_listed_at"))
    )
    attempts = (
        bitcoin.check_details(responses)
        .groupBy("txid")
        .agg(
            count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            max_by("http_status", struct(*RESPONSE_ORDER)).alias("last_status"),
            bool_or(isnull("error")).alias("fetched"),
        )
    )
    joined = listings.join(attempts, "txid", "left").fillna(
        {"attempts": 0, "fetched": False}
    )
    return joined.filter(~col("fetched")).drop("fetched")


def _select_outcomes(resolved: DataFrame) -> DataFrame:
    transaction = col("transaction")
    return resolved.filter(col("pos").isNotNull()).select(
        "response_id",
        "pos",
        "outcome",
        "txid",
        *(
            transaction[name].alias(name)
            for name in ("fee", "size", "weight", "confirmed")
        ),
        *_input_output_counts(transaction["vin"], transaction["vout"]),
        total_satoshis("transaction.vin.prevout.value").alias("input_value"),
        total_satoshis("transaction.vout.value").alias("output_value"),
    )


def _input_output_counts(vin: Column | str, vout: Column | str) -> list[Column]:
    return [array_size(vin).alias("inputs"), array_size(vout).alias("outputs")]


def _select_headers(details: DataFrame) -> DataFrame:
    return details.select("*", *_input_output_counts("vin", "vout")).drop(
        "stated_txid", "vin", "vout"
    )


def btc_extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction outcome and transaction totals for each list entry."""
    lists, responses = read_tables(
        spark, data_dir, "btc_list_responses", "btc_tx_responses"
    )
    return extract_transactions(lists, responses, create_scratch_dir(spark, "bitcoin"))


def btc_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from parseable lists, including invalid entries."""
    return extract_summaries(
        read_table(spark, data_dir, "btc_list_responses"),
        create_scratch_dir(spark, "bitcoin"),
    )


def btc_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid transaction summaries in list order."""
    return read_valid_summaries(spark, data_dir)


def btc_validate_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each detail response."""
    return validate_details(
        read_table(spark, data_dir, "btc_tx_responses"),
        create_scratch_dir(spark, "bitcoin"),
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail responses by validation result and rejection reason, with first and last seen times."""
    return (
        bitcoin.check_details(read_table(spark, data_dir, "btc_tx_responses"))
        .groupBy("verdict", col("error").alias("reason"))
        .agg(
            count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def btc_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one transaction row per valid detail response, including refetches."""
    return _select_headers(read_valid_details(spark, data_dir))


def default_witness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the witness items per input in each valid response. A missing witness field counts as 0."""
    tx_inputs = read_valid_details(spark, data_dir).select(
        "response_id", posexplode("vin.witness").alias("idx", "witness")
    )
    return tx_inputs.select(
        "response_id", "idx", array_size("witness").alias("witness_items")
    )


def btc_lookup_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid list entry with its matching detail response, if any."""
    resolved = resolve_lists(
        *read_tables(spark, data_dir, "btc_list_responses", "btc_tx_responses")
    )
    detail_id = col("transaction.response_id").alias("detail_response_id")
    return resolved.filter(col("txid").isNotNull()).select(
        "response_id", "pos", "txid", detail_id, "transaction.fee"
    )


def btc_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses in batches and return the final transactions table."""
    output = create_scratch_dir(spark, "bitcoin")
    for batch in split_by_range(
        read_table(spark, data_dir, "btc_tx_responses"), col("response_id")
    ):
        transactions = load_transactions(batch, output)
    return _select_headers(transactions)


def btc_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed transactions whose details still need to be fetched."""
    return find_fetch_backlog(
        *read_tables(spark, data_dir, "btc_list_responses", "btc_tx_responses")
    )
