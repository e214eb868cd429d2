"""Tests that incremental loads produce the same tables however the input is batched, ordered or replayed."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_table,
    read_input_table,
    split_randomly,
    stated,
    tuples,
)
from tickloom.plans.bitcoin import extract as bitcoin
from tickloom.plans.ethereum import extract as ethereum
from tickloom.plans.ethereum.activity import store_name_directory
from tickloom.plans.market.archive import load_quotes, update_snapshot
from tickloom.plans.monitoring.store import collect_samples, downsample
from tickloom.plans.polls.decode import load_price_history
from tickloom.plans.topics.replay import backfill_changes, store_gauge_readings
from tickloom.sources.keyed_table import read_output
from tickloom.sources.tables import read_tables


def overlapping_loads(spark, data_dir, table):
    first_batch, second_batch = map(
        spark.createDataFrame, split_randomly(read_input_table(data_dir, table), 2)
    )
    return [first_batch, second_batch, first_batch]


@pytest.mark.parametrize(
    ("load", "table", "statement"),
    [
        (load_price_history, "history_responses", "price_history_upsert"),
        (update_snapshot, "price_quotes", "market_snapshot_upsert"),
        (ethereum.load_transactions, "eth_pages", "eth_transaction_upsert"),
    ],
)
def test_incremental_upserts_are_idempotent(
    spark, odd_dir, output, load, table, statement
):
    for batch in overlapping_loads(spark, odd_dir, table):
        stored = load(batch, output)
    assert_same_table(stored, stated(statement, odd_dir))


def test_transaction_and_quarantine_loads_are_idempotent(spark, odd_dir, output):
    for responses in overlapping_loads(spark, odd_dir, "btc_tx_responses"):
        stored = bitcoin.load_transactions(responses, output)
    expected = stated("btc_transaction_upsert", odd_dir)
    with_counts = stored.selectExpr("*", "size(vin) AS inputs", "size(vout) AS outputs")
    assert_same_table(with_counts.select(*expected.column_names), expected)
    invalid_ids = [
        (str(id_),)
        for id_, _, verdict in tuples(stated("btc_verdicts", odd_dir))
        if verdict != "valid"
    ]
    assert tuples(read_output(spark, f"{output}/quarantine"), "document_id") == sorted(
        invalid_ids
    )


def test_each_quote_is_archived_or_quarantined_exactly_once(spark, odd_dir, output):
    for quotes in overlapping_loads(spark, odd_dir, "price_quotes"):
        load_quotes(quotes, output)
    valid_quotes = stated("usable_quotes", odd_dir)
    assert_same_table(read_output(spark, f"{output}/archive").drop("day"), valid_quotes)
    invalid_ids = set(tuples(read_input_table(odd_dir, "price_quotes"), "seq")) - set(
        tuples(valid_quotes, "seq")
    )
    assert tuples(
        read_output(spark, f"{output}/quarantine").selectExpr("bigint(document_id)")
    ) == sorted(invalid_ids)


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (backfill_changes, ["tick_messages"], "backfill_tick_changes"),
        (store_gauge_readings, ["metric_messages"], "decode_metric_samples"),
        (downsample, ["metric_samples"], "downsample_metric_store"),
        (store_name_directory, ["eth_pages"], "eth_address_name_history"),
        (
            collect_samples,
            ["metric_samples", "producer_log", "tick_messages", "metric_messages"],
            "collect_metric_store",
        ),
    ],
)
def test_rerun_with_late_data_overwrites_previous_output(
    spark, odd_dir, output, job, tables, statement
):
    job(*(overlapping_loads(spark, odd_dir, table)[0] for table in tables), output)
    assert_same_table(
        job(*read_tables(spark, odd_dir, *tables), output), stated(statement, odd_dir)
    )
