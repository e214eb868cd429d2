"""Reports on Bitcoin transaction fees and the mempool backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    timestamp_seconds,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
)

from tickloom.functions.bitcoin import fee_rate, total_satoshis, virtual_size
from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    next_grid_index,
    period_index,
    period_start,
)
from tickloom.operators import bitcoin
from tickloom.operators.documents import RESPONSE_ORDER
from tickloom.operators.picking import earliest
from tickloom.operators.quantiles import approx_quantiles, exact_median
from tickloom.operators.resample import explode_range
from tickloom.operators.running import RunningAggregate, with_running_aggregates
from tickloom.plans.bitcoin.inputs import read_valid_details, read_valid_summaries
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_table


def reconcile_fees(summaries: DataFrame, details: DataFrame) -> DataFrame:
    """Return transactions whose fee does not match inputs minus outputs, or the fee in one of their list entries."""
    implied_fee = try_subtract(
        total_satoshis("vin.prevout.value"), total_satoshis("vout.value")
    )
    listed_fees = summaries.groupBy("txid", col("fee").alias("listed_fee")).count()
    mismatch_count = when(col("listed_fee") != col("fee"), col("count"))
    return (
        bitcoin.transactions(details, "fee", implied_fee.alias("implied_fee"))
        .join(listed_fees, "txid", "left")
        .groupBy("txid", "fee", "implied_fee")
        .agg(
            zeroifnull(F.sum("count")).alias("listings"),
            zeroifnull(F.sum(mismatch_count)).alias("differing_listings"),
        )
        .filter(
            ~col("implied_fee").eqNullSafe(col("fee")) | (col("differing_listings") > 0)
        )
    )


def block_fees(details: DataFrame) -> DataFrame:
    """Aggregate confirmed transactions by block height: size, fees, fee rates and distinct block hash count."""
    weight = col("weight")
    confirmed_txs = materialize(
        bitcoin.transactions(
            details, "confirmed", "block_height", "block_hash", "fee", "weight"
        )
        .filter(col("confirmed") & col("block_height").isNotNull() & (weight > 0))
        .select(
            "block_height",
            "block_hash",
            "fee",
            "weight",
            fee_rate(col("fee"), weight).alias("rate"),
        )
    )
    block_stats = confirmed_txs.groupBy("block_height").agg(
        count("*").alias("transactions"),
        try_sum("fee").alias("total_fee"),
        try_sum(virtual_size(weight)).alias("total_vsize"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        count_distinct("block_hash").alias("hashes"),
    )
    return block_stats.join(
        exact_median(confirmed_txs, ["block_height"], "rate", "median_rate"),
        "block_height",
    ).select(
        "block_height",
        "transactions",
        "total_fee",
        "total_vsize",
        "min_rate",
        "median_rate",
        "max_rate",
        "hashes",
    )


def mempool_backlog(
    details: DataFrame, responses: DataFrame, step_s: int = 10 * MINUTE
) -> DataFrame:
    """Compute the count, weight and fees of pending transactions at each step in the time range of ``responses``.

    Each transaction emits a positive delta when first seen and a negative delta when mined. The backlog is
    the running sum of these deltas, so the cost does not depend on how long a transaction was pending.
    """
    block_time = col("block_time")
    mined_step = ceil(block_time / step_s)
    pending_intervals = (
        bitcoin.transactions(details, "confirmed", "block_time", "weight", "fee")
        .withColumn("seen_at", next_grid_index("first_seen", step_s))
        .filter(col("confirmed") & (col("seen_at") < mined_step))
    )
    measures = {
        "waiting": lit(1),
        "total_weight": col("weight"),
        "total_fee": col("fee"),
    }
    deltas = pending_intervals.withColumn("sign", explode(lit([1, -1]))).select(
        when(col("sign") > 0, col("seen_at")).otherwise(mined_step).alias("step"),
        *(
            (measure.cast("decimal(28,0)") * col("sign")).alias(name)
            for name, measure in measures.items()
        ),
    )
    bounds = responses.agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    grid = explode_range(
        bounds, next_grid_index("first", step_s), period_index("last", step_s), "step"
    )
    net_deltas = [F.sum(zeroifnull(name)).alias(name) for name in measures]
    step_deltas = (
        deltas.unionByName(
            grid.select("step", lit(True).alias("is_observed")),
            allowMissingColumns=True,
        )
        .groupBy("step")
        .agg(bool_or("is_observed").alias("is_observed"), *net_deltas)
    )
    running_sums = {name: RunningAggregate(F.sum, col(name)) for name in measures}
    return (
        with_running_aggregates(
            materialize(step_deltas),
            [],
            ["step"],
            running_sums,
            slice_no=floor(col("step") * (step_s / DAY)),
        )
        .filter("is_observed")
        .select(
            timestamp_seconds(col("step") * step_s).alias("sample_ts"),
            *(col(name).try_cast("long") for name in measures),
        )
    )


def fee_rate_bands(summaries: DataFrame) -> DataFrame:
    """Compute approximate hourly p10, p50 and p90 fee rates, counting each transaction once, when first listed."""
    entries = summaries.filter(col("vsize") > 0)
    rates = entries.select(
        "txid", *RESPONSE_ORDER, "pos", (col("fee") / col("vsize")).alias("rate")
    )
    first_listed = earliest(rates, ["txid"], [*RESPONSE_ORDER, "pos"])
    return approx_quantiles(
        first_listed,
        [period_start("fetched_at", HOUR).alias("hour_start")],
        "rate",
        (10, 50, 90),
    )


def btc_fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose reported fee fails reconciliation."""
    return reconcile_fees(
        read_valid_summaries(spark, data_dir), read_valid_details(spark, data_dir)
    )


def btc_block_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size and fee statistics for the observed transactions in each block."""
    return block_fees(read_valid_details(spark, data_dir))


def btc_waiting_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of unconfirmed transactions at ten-minute intervals."""
    return mempool_backlog(
        read_valid_details(spark, data_dir),
        read_table(spark, data_dir, "btc_tx_responses"),
    )


def approx_fee_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly fee rate percentiles for fee estimation."""
    return fee_rate_bands(read_valid_summaries(spark, data_dir))
