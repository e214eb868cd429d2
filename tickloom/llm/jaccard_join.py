"""Exact Jaccard self-join on word shingles, using prefix filtering over token combinations.

Shingle frequencies are computed over the whole corpus. Documents with too many unique shingles cannot match
and are pruned, and documents with identical sets form one equivalence *class*. Classes are indexed by their
prefix signatures, those that share a signature become candidate pairs, and candidates are verified against
their sets. Shingles are compared by 64-bit hashes, which is the only approximation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.arrays import flatten_lists, slice_by_size
from tickloom.llm.fingerprints import count_fingerprints
from tickloom.llm.signatures import CLASS_LIMITS, prefix_signatures, shingle_sets
from tickloom.llm.steps import MaterializedTable, get_document_bytes
from tickloom.operators.graph import connected_components
from tickloom.operators.skew import join_skewed_aggregate

_POSTING_SCHEMA = (
    "signature long, doc_id long, size long, reach long, typicality double"
)
# A pair of class ids, followed by their component ids as the endpoints of an edge.
_CANDIDATE_COLUMNS = ("left_id", "right_id", "src", "dst")
_TOKENS_PER_BATCH = 2**18
# Pivot passes stop when few pairs remain per posting, or when a pass barely reduces the pair count.
_PAIRS_PER_POSTING = 4
_STALL_RATIO = 0.75


class JaccardJoin:
    """Find documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words is a single shingle.
    A null text, or one with no words, has an empty set and matches nothing. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are ignored, and empty input produces no rows.
    ``class_limits`` sets the frequency cutoffs above which tokens are combined; it doesn't affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        class_limits: tuple[int, ...] = CLASS_LIMITS,
    ) -> None:
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        shingler = partial(shingle_sets, words=words)
        self._sizes, eligible_docs = count_fingerprints(
            get_document_bytes(docs), shingler, least_share=self._threshold
        )

        # A set with a unique token has no exact duplicate, so only compare sets whose tokens all occur elsewhere.
        content_hash = unhex(sha2(col("fingerprints").cast("string"), 256)).alias(
            "content"
        )
        set_hashes = eligible_docs.rows.filter(
            size("fingerprints") == col("size")
        ).select("doc_id", content_hash)
        class_ids = set_hashes.groupBy("content").agg(F.min("doc_id").alias("class_id"))
        self._copies = MaterializedTable(
            join_skewed_aggregate(set_hashes, class_ids, ["content"])
            .filter("doc_id > class_id")
            .drop("content")
        ).rows
        self._sets = MaterializedTable(
            eligible_docs.rows.join(self._copies, "doc_id", "anti")
        ).rows
        eligible_docs.drop()

        build_postings = partial(
            _build_postings, threshold=self._threshold, class_limits=class_limits
        )
        self._postings = MaterializedTable(
            self._sets.mapInArrow(build_postings, _POSTING_SCHEMA)
        ).rows

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``class_id``, the smallest id with the same non-empty set."""
        return self._sizes.join(self._copies, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("class_id", "doc_id").alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return all similar class pairs (``left_id`` < ``right_id``) with their ``jaccard`` similarity.

        Output is quadratic in the size of a near-duplicate cluster. Use :meth:`components` unless you need the pairs.
        """
        id_cols = ("a.doc_id", "b.doc_id")
        pairs = _join_postings(self._postings, self._postings, ["signature"]).select(
            least(*id_cols), greatest(*id_cols)
        )
        return self._verified(pairs.toDF("left_id", "right_id").distinct())

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest connected id) and ``class_id``.

        Edges within a component are redundant, so those pairs are never generated. While it remains worthwhile,
        each class is verified against a single pivot, which merges a near-duplicate cluster with work linear
        in its size. A final pass then verifies all remaining candidate pairs.
        """
        labels = self.classes().withColumn("component", col("class_id"))
        postings = self._postings.withColumn("component", col("doc_id"))
        prev_pair_count = math.inf
        for iteration in count():
            pivot_score = (
                xxhash64("doc_id", lit(iteration)) if iteration else col("typicality")
            )
            signature_stats = MaterializedTable(
                _cross_component_signatures(postings, pivot_score),
                pairs=F.sum("pairs"),
                postings=F.sum("postings"),
            )
            if not signature_stats["rows"]:
                break
            active_postings = MaterializedTable(
                postings.join(signature_stats.rows, "signature").filter(
                    col("reach") >= col("least_size")
                )
            ).rows
            signature_stats.drop()
            should_use_pivots = (
                _PAIRS_PER_POSTING * signature_stats["postings"]
                < signature_stats["pairs"]
                < _STALL_RATIO * prev_pair_count
            )
            is_final_pass = iteration > 0 and not should_use_pivots
            merges = connected_components(
                self._verified(
                    _cross_component_candidates(active_postings)
                    if is_final_pass
                    else _pivot_candidates(active_postings)
                )
            )
            labels = _relabel_components(labels, merges)
            if is_final_pass:
                break
            postings = _relabel_components(
                active_postings.select(postings.columns), merges
            )
            prev_pair_count = signature_stats["pairs"]
        return labels.select(
            "doc_id", "n_shingles", col("component").alias("component_id"), "class_id"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates that meet the threshold. Only repeated tokens can overlap, so the stored sets suffice."""
        sets = self._sets.select("doc_id", struct("size", "fingerprints"))
        joined = candidates.join(sets.toDF("left_id", "left"), "left_id").join(
            sets.toDF("right_id", "right"), "right_id"
        )
        overlap = size(array_intersect("left.fingerprints", "right.fingerprints")).cast(
            "long"
        )
        union_size = col("left.size") + col("right.size") - overlap
        return joined.filter(self._reaches(overlap, union_size)).select(
            *candidates.columns, (overlap / union_size).alias("jaccard")
        )

    def _reaches(self, overlap: Column, union_size: Column) -> Column:
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )


def _build_postings(
    batches: Iterator[pa.RecordBatch],
    threshold: Fraction,
    class_limits: tuple[int, ...],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per signature of each set. Among near-duplicates, the original has the highest ``typicality``."""
    for batch in batches:
        (tokens, offsets), (counts, _) = flatten_lists(
            batch["fingerprints"]
        ), flatten_lists(batch["counts"])
        doc_ids = batch["doc_id"].to_numpy()
        sizes = batch["size"].to_numpy()
        for chunk in slice_by_size(sizes, _TOKENS_PER_BATCH):
            postings, typicalities = [], []
            for row in range(chunk.start, chunk.stop):
                token_slice = slice(offsets[row], offsets[row + 1])
                postings.append(
                    prefix_signatures(
                        tokens[token_slice],
                        counts[token_slice],
                        int(sizes[row]),
                        threshold,
                        class_limits,
                    )
                )
                typicalities.append(
                    np.log2(counts[token_slice], dtype=np.float64).sum() / sizes[row]
                )
            signatures, max_match_sizes = map(np.concatenate, zip(*postings))
            doc_indices = np.repeat(
                np.arange(len(postings)),
                [len(doc_signatures) for doc_signatures, _ in postings],
            )
            columns = [
                signatures,
                doc_ids[chunk][doc_indices],
                sizes[chunk][doc_indices],
                max_match_sizes,
                np.take(typicalities, doc_indices),
            ]
            yield pa.record_batch(
                columns, ["signature", "doc_id", "size", "reach", "typicality"]
            )


def _cross_component_signatures(postings: DataFrame, pivot_score: Column) -> DataFrame:
    """Return cross-component signatures with their ``pivot``, largest component (``major``) and estimated ``pairs``."""
    pivot = struct(pivot_score.alias("merit"), "doc_id", "component", "size", "reach")
    component_stats = postings.groupBy("signature", "component").agg(
        F.count("*").alias("members"),
        F.max(pivot).alias("pivot"),
        F.min("size").alias("least_size"),
    )
    posting_count = F.sum(col("members").cast("double"))
    return (
        component_stats.groupBy("signature")
        .agg(
            F.max("pivot").alias("pivot"),
            F.max(struct("members", "component"))["component"].alias("major"),
            F.min("least_size").alias("least_size"),
            posting_count.alias("postings"),
            ((posting_count - F.max("members")) * posting_count).alias("pairs"),
        )
        .filter("pairs > 0")
    )


def _pivot_candidates(postings: DataFrame) -> DataFrame:
    """Pair each class with the highest-scoring pivot from another component among its signatures."""
    pivot = col("pivot")
    eligible = postings.filter(
        (col("component") != pivot["component"])
        & _passes_length_filter(struct("size", "reach"), pivot)
    )
    best_pivots = eligible.groupBy("doc_id", "component").agg(
        F.max("pivot").alias("pivot")
    )
    return best_pivots.select(
        "doc_id", "pivot.doc_id", "component", "pivot.component"
    ).toDF(*_CANDIDATE_COLUMNS)


def _cross_component_candidates(postings: DataFrame) -> DataFrame:
    """Return all cross-component candidate pairs, without joining a signature's largest component to itself."""
    is_major = col("component") == col("major")
    joinable_flags = when(is_major, lit([False])).otherwise(lit([False, True]))
    smaller = postings.withColumn("in_major", is_major)
    larger = postings.withColumn("in_major", explode(joinable_flags))
    pairs = _join_postings(smaller, larger, ["signature", "in_major"]).filter(
        "a.component != b.component"
    )
    return (
        pairs.select("a.doc_id", "b.doc_id", "a.component", "b.component")
        .toDF(*_CANDIDATE_COLUMNS)
        .distinct()
    )


def _join_postings(
    smaller: DataFrame, larger: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join postings into pairs ``a`` and ``b`` that pass the length filter, where ``a`` is the smaller set.

    This requires ``reach >= size`` for ``a``. Heavily edited copies fail that, so they are never joined to each other.
    """
    a, b = (struct(f"{side}.size", f"{side}.doc_id", f"{side}.reach") for side in "ab")
    joined = (
        smaller.filter("reach >= size").alias("a").join(larger.alias("b"), join_keys)
    )
    return joined.filter((a < b) & _passes_length_filter(a, b))


def _passes_length_filter(left: Column, right: Column) -> Column:
    return (left["size"] <= right["reach"]) & (right["size"] <= left["reach"])


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF("component", "merged_into"), "component", "left")
    return joined.withColumn("component", coalesce("merged_into", "component")).select(
        df.columns
    )
