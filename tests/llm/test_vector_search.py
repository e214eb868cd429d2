from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import create_docs_df
from tickloom.llm.mtree import MTree, search_trees
from tickloom.llm.vector_search import VectorIndex, quantize


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scored = (
            (-sum(map(math.prod, zip(vectors[query_id], candidate))), vec_id)
            for vec_id, candidate in vectors.items()
        )
        ranked = sorted(hit for hit in scored if hit[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked, 1)
        )


def run_search(vectors, query_ids, k, page_size):
    hits, num_computations = MTree.build(
        np.arange(len(vectors)), vectors, page_size
    ).search(query_ids, vectors[query_ids], k)
    expected = brute_force_top_k(
        dict(enumerate(vectors.tolist())), query_ids.tolist(), k
    )
    actual = zip(
        query_ids[hits.queries].tolist(), hits.ids.tolist(), hits.scores.tolist()
    )
    assert list(actual) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    return num_computations


@pytest.mark.parametrize(
    "count, width, spread, page_size",
    [(1, 3, 5, 4), (7, 2, 1, 2), (300, 3, 2, 3), (500, 20, 900, 16)],
)
def test_mtree_matches_brute_force_with_ties_and_varying_norms(
    count, width, spread, page_size
):
    rng = np.random.default_rng(count)
    vectors = rng.integers(-spread, spread + 1, (count, width)) * rng.integers(
        3, size=(count, 1)
    )
    run_search(vectors, np.arange(0, count, 6), k=10, page_size=page_size)


def test_pruning_skips_most_computations_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 8))
    centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        centroids[rng.integers(40, size=4_000)] + rng.normal(0, 5, (4_000, 8))
    ).astype(np.int16)
    assert run_search(vectors, np.arange(20), k=10, page_size=16) < 20 * 4_000 / 4


def test_scores_are_exact_for_large_components():
    run_search(
        np.array([[1, 2], [2**55, 1], [2**55, 2], [-3, 1], [1, 1]]),
        np.array([0, 3]),
        k=2,
        page_size=2,
    )


@pytest.mark.parametrize("spread", [2, 500])
def test_cross_tree_pruning_preserves_tie_breaking(spread):
    vectors = np.random.default_rng(3).integers(-spread, spread + 1, (2_000, 3))
    query_ids = np.arange(0, 2_000, 100)
    # Ties are broken by lowest ID, so put the lowest IDs in the last tree.
    trees = [
        MTree.build(ids, vectors[ids], 8)
        for ids in np.split(np.arange(2_000), 10)[::-1]
    ]
    hits, num_computations = search_trees(trees, query_ids, vectors[query_ids], 10)
    expected = brute_force_top_k(
        dict(enumerate(vectors.tolist())), query_ids.tolist(), 10
    )
    assert list(zip(hits.ids.tolist(), hits.scores.tolist())) == [
        (vec_id, score) for *_, vec_id, score in expected
    ]
    assert num_computations < sum(
        tree.search(query_ids, vectors[query_ids], 10)[1] for tree in trees
    )


@pytest.mark.parametrize("grove_bytes", [1, 2**26])
def test_batched_index_search_handles_duplicate_and_invalid_rows(
    spark, configure, grove_bytes
):
    configure("spark.sql.shuffle.partitions", 3)
    rng = np.random.default_rng(2)
    valid_embeddings = dict(
        enumerate(
            [
                *rng.normal(size=(200, 6)).tolist(),
                *[[0.5] * 6] * 100,
                [],
                [3.0],
                [0.0] * 9,
            ],
            -50,
        )
    )
    invalid_rows = [
        (500, None),
        (510, [1.0, None]),
        (520, [math.nan]),
        (530, [-math.inf]),
        (None, [9.0] * 6),
    ]
    rows = [
        *valid_embeddings.items(),
        *list(valid_embeddings.items())[:30],
        *invalid_rows,
    ]
    embeddings_df = create_docs_df(spark, rows, "vec_id long, embedding array<double>")
    vectors_df = embeddings_df.withColumn("vector", quantize("embedding"))
    index = VectorIndex(vectors_df, tree_size=40, page_size=4)
    hits_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), block_size=12, grove_bytes=grove_bytes
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_embeddings.items()
    }
    assert sorted(hits_df.collect()) == list(
        brute_force_top_k(quantized, range(-50, 253, 10), k=10)
    )
