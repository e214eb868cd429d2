"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents, repeated up to the epoch limit. A document's virtual finish
time is the source's cumulative word count, including that document, divided by the source's target weight.
Merging all queues by finish time keeps every segment of the stream close to the weights, so the stream can
be truncated at the budget (Demers et al., "Analysis and Simulation of a Fair Queueing Algorithm", 1989).

Both running totals are computed over range partitions of a global sort, so no source has to fit in a single
task, and the sources are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.steps import MaterializedTable, deduplicate_by_id, with_running_total

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_BROADCAST_BYTES = 16 * 2**20
_SOURCE_ROW_BYTES = 64


class MixResult(NamedTuple):
    """A mixed document stream and its per-document usage statistics."""

    stream: DataFrame
    """``doc_id``, ``epoch``, ``size`` and ``position`` (word offset in the stream) of every sampled document."""
    usage: DataFrame
    """For every document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``repeats`` and ``source``."""


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample ``budget_share`` of the corpus's words, allocated across sources by ``weight``.

    Each source is capped at ``max_epochs`` times its word count; any shortfall is redistributed to the others
    by weight. Documents are never split, so a source ends within about one document of its target, and the
    stream stops before the first document that would exceed the budget, regardless of its length. Ties in finish
    time go to the smaller id. The result depends on the rows and the ``seed``, not on partitioning or row order.

    A null source is treated like any other, and sources without a positive weight contribute nothing. A document
    with no words has size 0 and is not sampled. Rows with a null id are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input produces an empty mix.
    """
    word_count = (
        zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long").alias("size")
    )
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    doc_sizes = MaterializedTable(
        unique_docs.select("doc_id", "source", word_count), words=F.sum("size")
    )
    budget = budget_share * (doc_sizes["words"] or 0)
    sources = _with_targets(
        _compute_source_stats(doc_sizes.rows, weights), budget, max_epochs
    )

    sort_keys = ["source", xxhash64(lit(seed), "doc_id"), "doc_id"]
    queued_docs = _join_by_source(
        with_running_total(doc_sizes.rows, sort_keys, "size", "words_before"), sources
    )
    doc_sizes.drop()
    cumulative_words = (
        col("epoch") * col("source_size")
        + col("words_before")
        - col("source_start")
        + col("size")
    )
    finish_times = (
        queued_docs.filter((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .select(
            "doc_id",
            "epoch",
            "size",
            (cumulative_words / (col("target") / budget)).alias("finish"),
        )
    )
    stream = (
        with_running_total(
            finish_times, ["finish", "doc_id", "epoch"], "size", "position"
        )
        .filter(col("position") + col("size") <= budget)
        .drop("finish")
    )

    repeats = zeroifnull("count")
    usage = queued_docs.join(stream.groupBy("doc_id").count(), "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (repeats * col("size")).alias("taken"),
        repeats.alias("repeats"),
        "source",
    )
    return MixResult(stream, usage)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    indexed_sources = with_running_total(
        docs.select("source").distinct(), [asc_nulls_last("source")], lit(1), "place"
    )
    weight_index = (col("place") % len(cycle)).cast("int")
    return indexed_sources.select(
        "source",
        get(lit([float(weight) for weight in cycle]), weight_index).alias("weight"),
    )


def _compute_source_stats(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each source's ``source_size``, ``weight`` and ``source_start`` (total words in preceding sources)."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    clamped_weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    weighted_sources = _join_by_source(
        source_sizes,
        weights.groupBy("source").agg(F.max(clamped_weight).alias("weight")),
    ).fillna(0.0)
    row_bytes = zeroifnull(octet_length("source")) + _SOURCE_ROW_BYTES
    stats = MaterializedTable(
        with_running_total(weighted_sources, ["source"], "source_size", "source_start"),
        bytes=F.sum(row_bytes),
    )
    return (
        broadcast(stats.rows)
        if (stats["bytes"] or 0) <= _MAX_BROADCAST_BYTES
        else stats.rows
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources fill the budget."""
    weight = col("weight")
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        totals = sources.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, weight))
        )
        capped_words, uncapped_weight = totals.first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight


def _join_by_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    renamed_sources = sources.withColumnRenamed("source", "other")
    return df.join(
        renamed_sources, col("source").eqNullSafe(col("other")), "left"
    ).drop("other")
