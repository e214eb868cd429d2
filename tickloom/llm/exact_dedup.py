"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

A text's *key* is its hash, and a *bucket* holds keys with a common bit prefix. A bucket that exceeds its
capacity splits on the next bit. The *directory* has one slot per prefix at the global depth, and doubles
whenever a bucket's local depth exceeds it (Fagin et al., "Extendible Hashing", 1979). A skewed bucket
dominated by one text can't be reduced by splitting, so it chains overflow *pages* instead.

Each partition owns a range of pages, and therefore of keys. Hash collisions are resolved by comparing the
full text bytes, so correctness never depends on the hash. No task processes more than about one page of
duplicates of a text, and only one representative per page is compared across pages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.steps import (
    MaterializedTable,
    get_document_bytes,
    get_shuffle_partitions,
)

_KEY_BITS = 63
# Cap the directory at 2 ** 22 slots of three numbers each to bound its broadcast size.
_MAX_DEPTH = 22
_DEPTH_HEADROOM = 4
_ENTRY_BYTES = 64
_MAX_PAGE_BYTES = 64 * 2**20
_PAGES_PER_OWNER = 4


def find_exact_duplicates(
    docs_df: DataFrame, page_bytes: int | None = None, key_bits: int = _KEY_BITS
) -> DataFrame:
    """Group documents with byte-identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every document. Null text
    is treated as empty, and texts are compared in full regardless of length. Rows with a null ID are dropped,
    rows with the same ID count once, other columns are ignored, and empty input produces no rows.

    ``page_bytes`` is the size at which a bucket splits; the default gives a few pages per shuffle partition.
    Lowering ``key_bits`` causes more hash collisions. Neither parameter affects the result.
    """
    truncated_hash = shiftrightunsigned(xxhash64("text"), 64 - key_bits)
    entries_df = get_document_bytes(docs_df).withColumn(
        "key", shiftleft(truncated_hash, _KEY_BITS - key_bits)
    )
    entry_sizes = MaterializedTable(
        entries_df.select("key", (length("text") + _ENTRY_BYTES).alias("load")),
        total=F.sum("load"),
    )
    total_bytes = entry_sizes["total"] or 1
    shuffle_partitions = get_shuffle_partitions(docs_df.sparkSession)
    page_bytes = page_bytes or min(
        _MAX_PAGE_BYTES,
        math.ceil(total_bytes / (shuffle_partitions * _PAGES_PER_OWNER)),
    )
    depth_limit = min(
        _MAX_DEPTH, (total_bytes // page_bytes).bit_length() + _DEPTH_HEADROOM
    )
    buckets = MaterializedTable(
        split_buckets(entry_sizes.rows, page_bytes, depth_limit),
        depth=F.max("depth"),
        pages=F.sum("pages"),
    )
    entry_sizes.drop()

    global_depth = buckets["depth"] or 0
    num_pages = buckets["pages"] or 1
    num_partitions = max(
        shuffle_partitions, total_bytes // (_MAX_PAGE_BYTES * _PAGES_PER_OWNER)
    )
    slotted_df = entries_df.withColumn("slot", _key_prefix(lit(global_depth)))
    paged_df = (
        slotted_df.join(
            broadcast(build_hash_directory(buckets.rows, global_depth)), "slot"
        )
        .withColumn("page", col("first_page") + pmod(xxhash64("doc_id"), "pages"))
        .withColumn(
            "owner", floor(col("page") * num_partitions / num_pages).cast("int")
        )
    )
    index_df = MaterializedTable(
        _compare_within_pages(paged_df.repartitionById(num_partitions, "owner"))
    ).rows
    buckets.drop()

    keep_id = coalesce("keep_id", "head")
    return index_df.join(_compare_across_pages(index_df), "head", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", "copies").alias("group_size"),
        (col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
    )


def split_buckets(
    entry_sizes_df: DataFrame, page_bytes: int, depth_limit: int
) -> DataFrame:
    """Return ``depth``, ``prefix``, ``first_page`` and ``pages`` for each non-empty bucket after all splits.

    Splits are independent of insertion order, so the sizes of all prefixes are aggregated in one pass.
    A bucket is a leaf of the prefix tree: its parent splits but it does not.
    """
    agg_exprs = [
        F.sum("load").alias("load"),
        F.min("key").alias("key"),
        F.max("last_key").alias("last_key"),
    ]
    max_depth_df = (
        entry_sizes_df.withColumn("last_key", col("key"))
        .groupBy(_key_prefix(lit(depth_limit)))
        .agg(*agg_exprs)
    )
    all_depths_df = max_depth_df.withColumn(
        "depth", explode(sequence(lit(0), lit(depth_limit)))
    )
    prefixes_df = all_depths_df.groupBy(
        "depth", _key_prefix(col("depth")).alias("prefix")
    ).agg(*agg_exprs)

    def should_split(size_bytes: Column, first_key: Column, last_key: Column) -> Column:
        return (size_bytes > page_bytes) & (first_key < last_key)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = should_split(
        F.sum("load").over(sibling_window),
        F.min("key").over(sibling_window),
        F.max("last_key").over(sibling_window),
    )
    is_leaf = (col("depth") == depth_limit) | ~should_split(
        col("load"), col("key"), col("last_key")
    )
    preceding_window = (
        Window.partitionBy(lit(0))
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        prefixes_df.withColumn(
            "is_bucket", is_leaf & ((col("depth") == 0) | parent_splits)
        )
        .filter("is_bucket")
        .withColumn("pages", ceil(col("load") / page_bytes))
        .select(
            "depth",
            "prefix",
            zeroifnull(F.sum("pages").over(preceding_window)).alias("first_page"),
            "pages",
        )
    )


def build_hash_directory(buckets_df: DataFrame, global_depth: int) -> DataFrame:
    """Map each directory ``slot`` to its bucket's pages. A bucket spans ``2 ** (global_depth - depth)`` slots."""
    num_slots = call_function(
        "shiftleft", lit(1).cast("long"), global_depth - col("depth")
    )
    first_slot = col("prefix") * num_slots
    return buckets_df.select(
        explode(sequence(first_slot, first_slot + num_slots - 1)).alias("slot"),
        "first_page",
        "pages",
    )


def _key_prefix(depth: Column) -> Column:
    return call_function("shiftright", col("key"), _KEY_BITS - depth)


def _compare_within_pages(partitioned_df: DataFrame) -> DataFrame:
    """Map each document to its text's per-page representative (``head``). Only heads on chained pages retain text."""
    duplicate_window = Window.partitionBy("page", "owner", "key", "text")
    head_id = F.max("doc_id").over(duplicate_window)
    return partitioned_df.select(
        "page",
        "key",
        "doc_id",
        head_id.alias("head"),
        count("*").over(duplicate_window).alias("copies"),
        sha2("text", 256).alias("text_sha256"),
        when((col("pages") > 1) & (col("doc_id") == head_id), col("text")).alias(
            "text"
        ),
    )


def _compare_across_pages(index_df: DataFrame) -> DataFrame:
    """Merge duplicate groups across overflow pages. A text has at most one head per page, bounding ``collect_list``."""
    return (
        index_df.filter(col("text").isNotNull())
        .groupBy("key", "text")
        .agg(
            collect_list("head").alias("heads"),
            F.max("head").alias("keep_id"),
            F.sum("copies").alias("group_size"),
        )
        .select(explode("heads").alias("head"), "keep_id", "group_size")
    )
