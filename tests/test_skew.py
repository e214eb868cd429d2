"""Test that joins on a hot key get skew join optimization, even in a session without the library's settings."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, col, lit, struct, timestamp_seconds, when

from tickloom.operators import bitcoin, graph
from tickloom.plans.bitcoin.ledger import conflicting_spends
from tickloom.plans.bitcoin.network import address_clusters

ROWS = 5_000


@pytest.fixture
def rows(spark, configure):
    """Return sequential IDs, 90% of them with ``key`` 0, and lower the session's skew threshold to 1 KB."""
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # AQE splits a skewed partition by map task, and coalescing would leave tables this small with only one.
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    key = when(col("id") % 10 == 0, col("id")).otherwise(0)
    return spark.range(1, ROWS, numPartitions=4).withColumn("key", key)


@pytest.fixture
def split_by_step(monkeypatch):
    """Record the number of skew joins in each step of an iterative job."""
    counts = []
    original_advance = graph.IterationCheckpoint.advance

    def count_and_advance(checkpoint, df, **metrics):
        counts.append(count_skew_joins(df))
        return original_advance(checkpoint, df, **metrics)

    monkeypatch.setattr(graph.IterationCheckpoint, "advance", count_and_advance)
    return counts


def count_skew_joins(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("Join(skew=true)")


def with_transaction_details(df, spent_txid, *addresses):
    def make_output(address):
        return struct(address.cast("string").alias("scriptpubkey_address"))

    vin_fields = [
        spent_txid.cast("string").alias("txid"),
        lit(0).alias("vout"),
        lit(False).alias("is_coinbase"),
    ]
    return df.withColumns(
        {
            "txid": col("id").cast("string"),
            "response_id": col("id"),
            "fetched_at": timestamp_seconds("id"),
            "fee": col("id"),
            "confirmed": lit(True),
            "vin": array(
                *(
                    struct(*vin_fields, make_output(address).alias("prevout"))
                    for address in addresses
                )
            ),
            "vout": array(make_output(col("id"))),
        }
    )


def test_lookup_details_uses_skew_join_for_hot_txid(rows):
    entries = rows.selectExpr(
        "id response_id", "0 pos", "timestamp(id) fetched_at", "string(key) txid"
    )
    validated = entries.withColumns(
        dict.fromkeys(["error", "content"], lit(None).cast("string"))
    )
    assert (
        count_skew_joins(
            bitcoin.lookup_details(
                validated, with_transaction_details(rows, col("id"), col("id"))
            )
        )
        == 1
    )


def test_conflicting_spends_uses_skew_join_for_hot_outpoint(rows):
    assert (
        count_skew_joins(
            conflicting_spends(with_transaction_details(rows, col("key"), col("id")))
        )
        == 1
    )


def test_address_clusters_uses_skew_join_for_largest_cluster(rows):
    assert (
        count_skew_joins(
            address_clusters(
                with_transaction_details(rows, col("id"), col("id"), col("key"))
            )
        )
        == 1
    )


def test_connected_components_uses_skew_join_for_hub_with_lower_id_neighbours(
    rows, split_by_step
):
    graph.connected_components(
        rows.select((col("key") + ROWS).alias("src"), col("id").alias("dst"))
    )
    assert min(split_by_step[1:]) >= 1


def test_page_rank_uses_skew_join_for_high_out_degree_vertex(rows, split_by_step):
    graph.page_rank(
        rows.select(col("key").alias("src"), col("id").alias("dst")), tolerance=1e9
    )
    assert split_by_step == [0, 4]
