"""The Ethereum extractor: store the table rows of explorer pages as typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tickloom.operators import ethereum
from tickloom.sources.folders import replace_date_partitions
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.quarantine import replace_quarantine
from tickloom.sources.scratch import cached, create_scratch_dir
from tickloom.sources.tables import read_table, split_by_range


def extract_transactions(
    pages: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write the valid rows from the pages and quarantine the invalid ones.

    With ``strict``, any invalid row fails the job before anything is written.
    """
    timestamps = pages.select("fetched_at")
    with cached(ethereum.validate_pages(pages)) as validated:
        replace_quarantine(
            ethereum.rejected_rows(validated), output, timestamps, strict
        )
        return replace_date_partitions(
            ethereum.accepted_rows(validated),
            f"{output}/records",
            "fetched_at",
            timestamps,
        )


def load_transactions(pages: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of overlapping page snapshots into the transaction table, keyed by ``txid``."""
    table = KeyedTable(
        pages.sparkSession, f"{output}/transactions", ["txid"], time="first_seen"
    )
    table.merge(
        ethereum.normalize_transactions(ethereum.parse_observations(pages)),
        ethereum.merge_transactions,
    )
    return table.read().drop("page_id", "pos")


def audit_pages(pages: DataFrame) -> DataFrame:
    """Count the data rows on each page that are accepted, too short or otherwise malformed."""
    is_bad = col("error").isNotNull()
    is_short = col("width") < ethereum.ROW_WIDTH
    metrics = {
        "data_rows": lit(True),
        "accepted": ~is_bad,
        "short_rows": is_short,
        "malformed": is_bad & ~is_short,
    }
    counts = (
        ethereum.validate_pages(pages)
        .filter(col("pos").isNotNull())
        .groupBy("page_id")
        .agg(
            *(
                count_if(condition).cast("int").alias(name)
                for name, condition in metrics.items()
            )
        )
    )
    return (
        pages.select("page_id", "fetched_at", "http_status")
        .join(counts, "page_id", "left")
        .fillna(0, list(metrics))
    )


def eth_extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extractor and return the records it writes."""
    records = extract_transactions(
        read_table(spark, data_dir, "eth_pages"), create_scratch_dir(spark, "ethereum")
    )
    return records.drop("fetched_at")


def eth_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction observation with its fetch time, parsed directly from the pages."""
    return ethereum.parse_observations(read_table(spark, data_dir, "eth_pages"))


def eth_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pages in batches and return the resulting transaction table."""
    output = create_scratch_dir(spark, "ethereum")
    for batch in split_by_range(
        read_table(spark, data_dir, "eth_pages"), col("page_id")
    ):
        transactions = load_transactions(batch, output)
    return transactions


def eth_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsing statistics per page, an early indicator of blocked requests and layout changes."""
    return audit_pages(read_table(spark, data_dir, "eth_pages"))
