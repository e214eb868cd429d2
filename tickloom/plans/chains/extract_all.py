"""Run the Bitcoin, Ethereum and feed extractors as a single job."""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, zeroifnull

from tickloom.operators import bitcoin, ethereum, feed
from tickloom.plans.bitcoin.extract import listed_transactions, resolve_lists
from tickloom.session import run_concurrently
from tickloom.sources.folders import replace_days_and_count
from tickloom.sources.keyed_table import read_output
from tickloom.sources.quarantine import quarantine_path, replace_quarantine
from tickloom.sources.scratch import cached, create_scratch_dir
from tickloom.sources.tables import read_tables


def extract_sources(
    lists: DataFrame,
    responses: DataFrame,
    pages: DataFrame,
    frames: DataFrame,
    output: str,
) -> DataFrame:
    """Write one table per source and a shared quarantine table, and return counts per source.

    Each table's partitions for the input dates are overwritten, so reruns are idempotent.
    """
    spark = lists.sparkSession
    with (
        cached(resolve_lists(lists, responses)) as btc_df,
        cached(ethereum.validate_pages(pages)) as eth_df,
        cached(feed.validate_frames(frames.distinct())) as feed_df,
    ):
        tables = {
            "bitcoin": (listed_transactions(btc_df), lists, "fetched_at"),
            "ethereum": (ethereum.accepted_rows(eth_df), pages, "fetched_at"),
            "feed": (feed.sections(feed_df), frames, "received_at"),
        }
        write_tasks = (
            partial(
                replace_days_and_count,
                valid_df,
                f"{output}/{name}",
                time_col,
                source_df.select(time_col),
            )
            for name, (valid_df, source_df, time_col) in tables.items()
        )
        record_counts = dict(zip(tables, run_concurrently(spark, write_tasks)))
        rejected = [
            bitcoin.rejected_entries(btc_df),
            ethereum.rejected_rows(eth_df),
            feed.rejected_frames(feed_df),
        ]
        timestamps = (
            lists.select("fetched_at")
            .union(pages.select("fetched_at"))
            .union(frames.select("received_at"))
        )
        replace_quarantine(reduce(DataFrame.union, rejected), output, timestamps)
        documents = {
            "bitcoin": lists,
            "ethereum": pages,
            "feed": feed_df.select("frame_id").distinct(),
        }
        report = _build_report(
            documents, record_counts, read_output(spark, quarantine_path(output))
        )
        # Collect the report (one row per source) while the parsed frames are still cached.
        return spark.createDataFrame(report.toArrow())


def _build_report(
    documents: dict[str, DataFrame],
    record_counts: dict[str, int],
    quarantine: DataFrame,
) -> DataFrame:
    input_dfs = [
        df.select(lit(source), lit(1)).toDF("source", "documents")
        for source, df in documents.items()
    ]
    stored_counts = pa.table(
        {"source": list(record_counts), "records": list(record_counts.values())}
    )
    error_flags = quarantine.select(
        "source",
        isnull("position").cast("int").alias("unreadable"),
        isnotnull("position").cast("int").alias("rejected"),
    )
    metric_dfs = [
        *input_dfs,
        quarantine.sparkSession.createDataFrame(stored_counts),
        error_flags,
    ]
    counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    metric_cols = ("documents", "unreadable", "records", "rejected")
    return counts.groupBy("source").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
    )


def extract_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all extractors and return accepted and rejected counts per source."""
    inputs = read_tables(
        spark,
        data_dir,
        "btc_list_responses",
        "btc_tx_responses",
        "eth_pages",
        "feed_frames",
    )
    return extract_sources(*inputs, create_scratch_dir(spark, "extract"))
