"""Parse a Bitcoin block explorer's JSON into typed rows: recent transaction lists and transaction details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from tickloom.functions.bitcoin import fill_missing_witness
from tickloom.functions.variants import VARIANT_ARRAY_TYPE, to_variant_schema
from tickloom.operators.documents import (
    RESPONSE_ORDER,
    accepted,
    is_http_ok,
    parse_responses,
    validate_records,
)
from tickloom.operators.picking import latest_by_key
from tickloom.operators.skew import join_skewed_aggregate
from tickloom.sources.quarantine import to_quarantine_records
from tickloom.sources.schemas import BTC_SUMMARY, BTC_TRANSACTION


def validate_lists(responses: DataFrame) -> DataFrame:
    """Validate list responses, returning one row per entry and one with a null ``pos`` per unparseable list.

    Invalid rows have an ``error``, the offending JSON as ``content``, and null in all entry fields.
    """
    elements = parse_responses(responses, VARIANT_ARRAY_TYPE).select(
        "response_id",
        "fetched_at",
        "error",
        when(col("error").isNotNull(), col("body")).alias("body"),
        posexplode_outer("doc").alias("pos", "element"),
    )
    entries = elements.filter(col("pos").isNotNull() | col("error").isNotNull())
    validated = validate_records(
        entries.withColumn(
            "doc", col("element").try_cast(to_variant_schema(BTC_SUMMARY))
        ),
        BTC_SUMMARY,
    )
    content = when(col("error").isNotNull(), coalesce(to_json("element"), "body"))
    return validated.select(
        "response_id",
        "pos",
        "fetched_at",
        "record.*",
        "error",
        content.alias("content"),
    )


def summaries(responses: DataFrame) -> DataFrame:
    """Return the valid list entries with their positions."""
    return accepted(validate_lists(responses)).drop("content")


def rejected_entries(validated: DataFrame) -> DataFrame:
    """Return quarantine records for unparseable lists and invalid entries."""
    return to_quarantine_records(
        validated, "bitcoin", "response_id", "fetched_at", "content", position="pos"
    )


def check_details(responses: DataFrame) -> DataFrame:
    """Validate detail responses, adding a ``verdict`` and either a typed ``record`` or an ``error``."""
    verdict = (
        when(~is_http_ok(), "http")
        .when(col("doc").isNull(), "json")
        .when(col("error").isNotNull(), "schema")
        .otherwise("valid")
    )
    content = when(col("error").isNotNull(), col("body"))
    parsed = parse_responses(
        responses, to_variant_schema(BTC_TRANSACTION).simpleString()
    )
    return validate_records(parsed, BTC_TRANSACTION).select(
        *responses.drop("body").columns,
        "record",
        verdict.alias("verdict"),
        "error",
        content.alias("content"),
    )


def accepted_details(validated: DataFrame) -> DataFrame:
    """Return valid responses as nested rows. ``txid`` is the requested id and ``stated_txid`` the id in the body."""
    fields = [
        f"record.{name}"
        for name in BTC_TRANSACTION.names
        if name not in ("txid", "status")
    ]
    stated_txid = col("record.txid").alias("stated_txid")
    return (
        accepted(validated)
        .select(
            "txid", "response_id", "fetched_at", stated_txid, *fields, "record.status.*"
        )
        .withColumn("vin", fill_missing_witness(col("vin")))
    )


def rejected_details(validated: DataFrame) -> DataFrame:
    """Return quarantine records for failed and invalid responses."""
    return to_quarantine_records(
        validated, "bitcoin_detail", "response_id", "fetched_at", "content"
    )


def parse_valid_details(responses: DataFrame) -> DataFrame:
    """Return all valid detail responses. A transaction is often fetched repeatedly until it is confirmed."""
    return accepted_details(check_details(responses))


def transactions(valid_details: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from each transaction's latest valid response, plus its ``first_seen`` timestamp.

    Columns are projected before the shuffle, so scripts and witnesses are shuffled only when requested.
    """
    projected = valid_details.select("txid", *RESPONSE_ORDER, *columns)
    return latest_by_key(
        projected, ["txid"], RESPONSE_ORDER, first_seen=F.min("fetched_at")
    ).drop(*RESPONSE_ORDER)


def lookup_details(entries: DataFrame, valid_details: DataFrame) -> DataFrame:
    """Join each validated list entry to its latest detail as ``transaction``, setting ``error`` if there is none.

    Details are first deduplicated by id, so a hot key matches a single row.
    :func:`join_skewed_aggregate` allows that key's entries to be split across tasks.
    """
    latest = latest_by_key(valid_details, ["txid"], RESPONSE_ORDER)
    joined = join_skewed_aggregate(
        entries,
        latest.select("txid", struct("*").alias("transaction")),
        ["txid"],
        "left",
    )
    is_missing = col("error").isNull() & col("transaction").isNull()
    return joined.select(
        "response_id",
        "pos",
        "fetched_at",
        when(is_missing, "no_detail")
        .when(col("error").isNull(), "ok")
        .otherwise("bad_entry")
        .alias("outcome"),
        "txid",
        "transaction",
        when(is_missing, "no valid detail").otherwise(col("error")).alias("error"),
        when(is_missing, col("txid")).otherwise(col("content")).alias("content"),
    )


def spent_outputs() -> Column:
    """Build the ``spends`` column for :func:`transactions`, listing the output that each input references."""
    return transform(
        "vin",
        lambda tx_input: struct(
            tx_input["txid"].alias("spent_txid"),
            tx_input["vout"].alias("spent_idx"),
            tx_input["is_coinbase"].alias("is_coinbase"),
        ),
    ).alias("spends")


def payment_columns(output: Column) -> list[Column]:
    """Return an output's ``value``, ``address`` and ``script_type`` columns."""
    return [
        output["value"].alias("value"),
        output["scriptpubkey_address"].alias("address"),
        output["scriptpubkey_type"].alias("script_type"),
    ]


def addresses(outputs_column: str) -> Column:
    """Return the distinct addresses in an array of outputs: ``vout``, or ``vin.prevout`` for spent outputs."""
    return array_distinct(array_compact(f"{outputs_column}.scriptpubkey_address"))
