"""Incrementally update a chart store from the streaming price pipeline, rewriting only dates affected by new rows.

The ``minutes`` table has one row per minute with activity, holding the latest gauge values and the sums of the
other sampled metrics. Its size is bounded by the time range regardless of message volume, and all samples are
derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    desc,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MINUTE, next_grid_index, utc_day
from tickloom.operators.documents import accepted
from tickloom.operators.metrics import GAUGES, validate_metrics
from tickloom.operators.resample import explode_range
from tickloom.operators.running import last_present
from tickloom.operators.series import ERROR_COUNTER, SEND, SENT_COUNTER
from tickloom.operators.ticks import decode_ticks
from tickloom.plans.monitoring.store import (
    CONSUMER_JOB,
    METRICS_JOB,
    PRODUCER_JOB,
    DEFAULT_INSTANCE,
)
from tickloom.sources.folders import write_samples
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.topics import MESSAGE_ORDER
from tickloom.streaming.runner import AVAILABLE_NOW, start_foreach_batch

_TOTAL_GAUGE = "total_usd"
_COUNTERS = (SENT_COUNTER, ERROR_COUNTER)


def extract_gauge_updates(metric_messages: DataFrame) -> DataFrame:
    """Extract the six gauge values from each valid message, as input to :func:`start_sampler`."""
    return accepted(validate_metrics(metric_messages)).select(
        "ts", struct(*MESSAGE_ORDER, *GAUGES).alias("setting")
    )


def compute_basket_totals(ticks: DataFrame) -> DataFrame:
    """Compute each tick's basket total, which :func:`start_sampler` sums per minute into the total gauge."""
    basket_total = aggregate(
        "prices.price", lit(0.0), lambda total, price: total + zeroifnull(price)
    )
    return decode_ticks(ticks, price_type="float").select(
        "ts", basket_total.alias(_TOTAL_GAUGE)
    )


def extract_counter_increments(log: DataFrame) -> DataFrame:
    """Extract the sent and error counter increments from each logged send, as input to :func:`start_sampler`."""
    conditions = {SENT_COUNTER: col("ok"), ERROR_COUNTER: ~col("ok")}
    increments = (
        condition.cast("long").alias(name) for name, condition in conditions.items()
    )
    return log.filter(col("stage") == SEND).select("ts", *increments)


def start_sampler(
    metric_streams: Sequence[DataFrame],
    store_path: str,
    output: str,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write one-minute samples of ``metric_streams`` to ``store_path``, from the first gauge update to the last."""
    stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_streams
    )
    sum_cols = stream.drop("ts", "setting").columns
    table = KeyedTable(stream.sparkSession, f"{output}/minutes", ["minute"])

    def aggregate_by_minute(df: DataFrame) -> DataFrame:
        latest_exprs = (F.max(name).alias(name) for name in ("setting", "batch_id"))
        return df.groupBy("minute").agg(
            *latest_exprs, *(F.sum(name).alias(name) for name in sum_cols)
        )

    def update_samples(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long")),
            aggregate_by_minute,
            batch_id,
        )
        write_samples(
            _build_metric_samples(
                _resample_affected_dates(batch_id, table.read(), sum_cols), sum_cols
            ),
            store_path,
        )

    return start_foreach_batch(
        stream.withColumn("minute", next_grid_index("ts", MINUTE)),
        update_samples,
        output,
        trigger,
    )


def _resample_affected_dates(
    batch_id: int, minute_metrics: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Return the values at every ``sample_ts`` on the dates where the batch changed or added a sample.

    A gauge update affects samples until the next update, while a counter increment affects all later samples.
    A minute that extends the series also causes the preceding row to be forward-filled across the gap.
    """
    asc_window = Window.partitionBy(lit(0)).orderBy("minute")
    desc_window = Window.partitionBy(lit(0)).orderBy(desc("minute"))
    is_new = col("batch_id") == batch_id
    is_changed = (
        bool_or(is_new).over(asc_window) if set(sum_cols) & set(_COUNTERS) else is_new
    )
    running_aggs = {
        name: F.sum(name) if name in _COUNTERS else last_present(col(name))
        for name in ["setting", *sum_cols]
    }
    running_values = minute_metrics.select(
        "minute",
        *(
            agg_expr.over(asc_window).alias(name)
            for name, agg_expr in running_aggs.items()
        ),
        is_changed.alias("is_changed"),
        lead(is_new).over(asc_window).alias("holds_on"),
        lead("minute").over(asc_window).alias("next_minute"),
        F.max(when(isnotnull("setting"), col("minute")))
        .over(desc_window)
        .alias("last_minute"),
    ).filter("setting IS NOT NULL AND last_minute IS NOT NULL")
    grid = explode_range(
        running_values,
        col("minute"),
        least(col("next_minute") - 1, "last_minute"),
        "slot",
    )
    samples = grid.withColumn("sample_ts", timestamp_seconds(col("slot") * MINUTE))
    is_affected = col("is_changed") | (col("holds_on") & (col("slot") > col("minute")))
    day_window = Window.partitionBy(utc_day("sample_ts"))
    return samples.withColumn("redrawn", bool_or(is_affected).over(day_window)).filter(
        "redrawn"
    )


def _build_metric_samples(grid: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one labelled row per timestamp and metric. The producer uses the poll ID as the message offset."""

    def build_sample(job: str, metric: str, value: Column) -> Column:
        labels = {"job": job, "instance": DEFAULT_INSTANCE, "metric": metric}
        sample_value = zeroifnull(value.cast("double")).alias("sample_value")
        return struct(
            *(lit(label).alias(name) for name, label in labels.items()), sample_value
        )

    samples = [
        build_sample(CONSUMER_JOB, name, col("setting")[name]) for name in GAUGES
    ]
    samples += [
        build_sample(
            PRODUCER_JOB if name in _COUNTERS else METRICS_JOB, name, col(name)
        )
        for name in sum_cols
    ]
    return grid.select(
        "sample_ts", inline(array(*samples)), col("setting.offset_no").alias("poll_id")
    )
