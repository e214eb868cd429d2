"""Parse typed Ethereum transactions from HTML snapshots of a block explorer's transaction list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, when

from tickloom.functions import text
from tickloom.operators.documents import accepted, with_pushdown_barrier
from tickloom.operators.markup import FieldLocator, Selector, extract_table_rows
from tickloom.operators.picking import latest_by_key
from tickloom.sources.quarantine import to_quarantine_records

# Maps each field to its cell in the explorer's table and, optionally, an element within that cell.
ROW_LAYOUT = {
    "txid": FieldLocator(1, Selector("a", "class", "myFnExpandBox_searchVal")),
    "method": FieldLocator(2),
    "blockno": FieldLocator(3),
    "age": FieldLocator(4),
    "from_id": FieldLocator(
        7, Selector("a", "title", "Copy Address"), attribute="data-clipboard-text"
    ),
    "from_name": FieldLocator(7, Selector("a")),
    "to_id": FieldLocator(
        9, Selector("a", "title", "Copy Address"), attribute="data-clipboard-text"
    ),
    "to_name": FieldLocator(9, Selector("a")),
    "amount": FieldLocator(10, Selector("span")),
    "value_usd": FieldLocator(10, Selector("span"), nth=1),
    "fee": FieldLocator(11),
}
ROW_WIDTH = max(locator.cell for locator in ROW_LAYOUT.values()) + 1

FIELDS = [
    "txid",
    "method",
    "blockno",
    "amount",
    "value_usd",
    "fee",
    "age",
    "from_id",
    "from_name",
    "to_id",
    "to_name",
]
OBSERVATION_ORDER = ["fetched_at", "page_id", "pos"]

_REQUIRED_FIELDS = [name for name in FIELDS if name not in ("from_name", "to_name")]


def drop_header_row(rows: DataFrame) -> DataFrame:
    """Drop the first ``tr`` of each page, regardless of its content or which table it belongs to."""
    return rows.filter(~col("pos").eqNullSafe(0))


def extract_raw_fields(pages: DataFrame) -> DataFrame:
    """Extract each data row's ``width`` and raw string fields. Missing fields are null.

    A page with no ``tr``, such as a blocked fetch, produces one row with a null ``pos``.
    """
    return drop_header_row(
        extract_table_rows(pages.select("page_id", "fetched_at", "html"), ROW_LAYOUT)
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Parse data rows into typed fields. Invalid rows and pages get an ``error`` and their raw ``content``."""
    parsed = with_pushdown_barrier(
        extract_raw_fields(pages).withColumn("shown", struct(*FIELDS)),
        blockno=text.parse_integer(col("blockno")),
        amount=text.parse_amount(col("amount")),
        value_usd=text.parse_money(col("value_usd")),
        fee=text.parse_number(col("fee")),
    )
    error = coalesce(
        when(isnull("pos"), "the page has no table rows"),
        when(col("width") < ROW_WIDTH, f"fewer than {ROW_WIDTH} cells"),
        *(
            when(isnull(name), f"{name} is missing or unreadable")
            for name in _REQUIRED_FIELDS
        ),
    )
    validated = parsed.withColumns(
        {
            "from_name": text.sender_name(col("from_name"), col("from_id")),
            "to_name": text.recipient_name(col("to_name")),
            "error": error,
            "content": when(error.isNotNull(), to_json("shown")),
        }
    )
    return validated.select(
        "page_id", "pos", *FIELDS, "fetched_at", "width", "error", "content"
    )


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows, timestamped with their page's fetch time."""
    return accepted(validated).drop("width", "content")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the invalid pages and rows as quarantine records."""
    return to_quarantine_records(
        validated, "ethereum", "page_id", "fetched_at", "content", position="pos"
    )


def parse_observations(pages: DataFrame) -> DataFrame:
    """Return the valid rows from all pages. Pages overlap, so a transaction can appear multiple times."""
    return accepted_rows(validate_pages(pages))


def normalize_transactions(observations: DataFrame) -> DataFrame:
    """Convert observations to the transaction table schema, lowercasing hashes and addresses."""
    return observations.withColumns(
        {name: text.lower_ascii(name) for name in ("txid", "from_id", "to_id")}
    ).select(
        *(name for name in _REQUIRED_FIELDS if name != "age"),
        col("fetched_at").alias("first_seen"),
        col("fetched_at").alias("last_seen"),
        "page_id",
        "pos",
    )


def merge_transactions(records: DataFrame) -> DataFrame:
    """Deduplicate by ``txid``, keeping the latest record and the earliest ``first_seen``."""
    merged = latest_by_key(
        records,
        ["txid"],
        ["last_seen", "page_id", "pos"],
        first_seen=F.min("first_seen"),
    )
    return merged.select(*records.columns)


def transactions(pages: DataFrame) -> DataFrame:
    """Return one row per transaction, based on its latest observation."""
    return merge_transactions(normalize_transactions(parse_observations(pages))).drop(
        "page_id", "pos"
    )
