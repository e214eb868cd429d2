"""Tests comparing the iterative graph operators with in-memory reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.support import assert_rows, frame, stated, collect_task_metrics, tuples
from tickloom.operators import graph
from tickloom.plans.bitcoin.network import btc_spend_depth
from tickloom.plans.ethereum.network import eth_address_rank


def depths_and_origins(parents):
    """Compute each node's depth and origin in topological order; both are None in or downstream of a cycle."""
    resolved = {}
    while ready := [
        node
        for node in parents
        if node not in resolved and parents[node] <= resolved.keys()
    ]:
        for node in ready:
            depth = max(
                (resolved[parent][0] + 1 for parent in parents[node]), default=0
            )
            origins = [
                resolved[parent][1]
                for parent in parents[node]
                if resolved[parent][0] + 1 == depth
            ]
            resolved[node] = depth, min(origins, default=node)
    return {node: resolved.get(node, (None, None)) for node in parents}


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((450, leaf) for leaf in range(400, 500)),
        (999, 999),
    ]
    edges += [
        (rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(160)
    ] * 2
    component = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component[src] | component[dst]
        component |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in component.items()
        if node != min(members)
    ]
    assert_rows(
        tuples(graph.connected_components(frame(spark, "src long, dst long", edges))),
        expected,
    )


def test_longest_paths_through_chains_merges_and_cycles(spark):
    rng = random.Random(5)
    parents = {
        node: set(rng.sample(range(node), min(node, rng.randrange(3))))
        for node in range(80)
    }
    parents |= {node: {node - 1} for node in range(80, 600)}
    parents |= {700: {700}, 701: {702, 3}, 702: {703}, 703: {701}, 704: {703, 599}}
    rows = [(node, sorted(parent_ids)) for node, parent_ids in parents.items()]
    paths = graph.longest_paths(
        spark.createDataFrame(rows, "node long, parents array<long>")
    )
    assert_rows(
        tuples(paths),
        [(node, *result) for node, result in depths_and_origins(parents).items()],
    )


def test_longest_paths_converges_quickly_without_rewriting_finished_nodes(
    spark, monkeypatch
):
    iteration_metrics = []
    original_advance = graph.IterationCheckpoint.advance

    def spy_advance(checkpoint, df, **metrics):
        iteration_metrics.append(original_advance(checkpoint, df, **metrics))
        return iteration_metrics[-1]

    monkeypatch.setattr(graph.IterationCheckpoint, "advance", spy_advance)
    parents = {
        node: set(range(max(0, node - 2), node)) if node < 40 else set()
        for node in range(1_000)
    }
    rows = [(node, sorted(parent_ids)) for node, parent_ids in parents.items()]
    paths = graph.longest_paths(
        spark.createDataFrame(rows, "node long, parents array<long>")
    )
    assert_rows(
        tuples(paths),
        [(node, *result) for node, result in depths_and_origins(parents).items()],
    )
    assert sum(metrics["finished"] for metrics in iteration_metrics) == len(parents)
    assert len(iteration_metrics) < 15


def test_spend_depth_matches_ledger(spark, data_dir):
    parents = {
        txid: set()
        for (txid,) in tuples(stated("btc_transaction_upsert", data_dir), "txid")
    }
    for txid, spent_txid in tuples(
        stated("btc_ledger_entries", data_dir), "txid", "spent_txid"
    ):
        parents[txid] |= {spent_txid} & parents.keys()
    expected = [
        (txid, len(parents[txid]), *result)
        for txid, result in depths_and_origins(parents).items()
    ]
    assert_rows(tuples(btc_spend_depth(spark, data_dir)), expected)


def test_address_rank_solves_the_linear_system(spark, data_dir):
    edges = tuples(stated("eth_transaction_upsert", data_dir), "from_id", "to_id")
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    index = {address: i for i, address in enumerate(sorted(out_degree | in_degree))}
    n = len(index)
    transitions = np.tile(
        [0 if out_degree[address] else 1 / n for address in index], (n, 1)
    ).astype(float)
    for src, dst in edges:
        transitions[index[dst], index[src]] += 1 / out_degree[src]
    scores = np.linalg.solve(np.eye(n) - 0.85 * transitions, np.full(n, 0.15 / n))
    expected = [
        (a, pytest.approx(scores[i], rel=1e-8), in_degree[a], out_degree[a])
        for a, i in index.items()
    ]
    assert tuples(eth_address_rank(spark, data_dir)) == expected


def test_page_rank_driver_result_size_does_not_scale_with_graph_size(spark, configure):
    # Use one shuffle partition so both graphs run the same tasks; each task reports a few kilobytes of metrics.
    configure("spark.sql.shuffle.partitions", 1)

    def measure_result_size(num_nodes):
        endpoints = (
            pmod(xxhash64("id", lit(name)), lit(num_nodes)).alias(name)
            for name in ("src", "dst")
        )
        edges = spark.range(3 * num_nodes, numPartitions=2).select(*endpoints)
        return sum(
            collect_task_metrics(
                spark,
                lambda: graph.page_rank(edges, tolerance=1e9).count(),
                "resultSize",
            )
        )

    assert measure_result_size(20_000) < 1.5 * measure_result_size(200)


def test_two_node_rank_sink_adds_limited_page_rank_overhead(spark):
    rng = random.Random(6)
    base_edges = [(rng.randrange(95), rng.randrange(100)) for _ in range(600)]

    def measure_result_size(edge_rows):
        counts = np.zeros((np.max(edge_rows) + 1,) * 2)
        for src, dst in edge_rows:
            counts[dst, src] += 1
        transitions = counts / np.maximum(counts.sum(axis=0), 1)
        scores = np.linalg.solve(
            np.eye(len(transitions)) - 0.85 * transitions, np.ones(len(transitions))
        )
        edges = frame(spark, "src long, dst long", edge_rows)
        ranks = []
        sizes = collect_task_metrics(
            spark,
            lambda: ranks.extend(tuples(graph.page_rank(edges), "node", "score")),
            "resultSize",
        )
        assert_rows(ranks, enumerate((scores / scores.sum()).tolist()))
        return sum(sizes)

    assert measure_result_size(
        [*base_edges, (0, 100), (100, 101), (101, 100)]
    ) < 2 * measure_result_size(base_edges)


def test_page_rank_converges_quickly_with_short_sink_cycles(spark, monkeypatch):
    iteration_metrics = []
    original_advance = graph.IterationCheckpoint.advance

    def spy_advance(checkpoint, df, **metrics):
        iteration_metrics.append(original_advance(checkpoint, df, **metrics))
        return iteration_metrics[-1]

    monkeypatch.setattr(graph.IterationCheckpoint, "advance", spy_advance)
    rng = random.Random(7)
    edges = [(rng.randrange(950), node % 1_000) for node in range(6_000)]
    for cycle in ([1_000], [1_001, 1_002], [1_003, 1_004, 1_005]):
        edges += zip([0, *cycle], [*cycle, cycle[0]])
    counts = np.zeros((1_006, 1_006))
    for src, dst in edges:
        counts[dst, src] += 1
    transitions = counts / np.maximum(counts.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(transitions)) - 0.85 * transitions, np.ones(len(transitions))
    )
    ranks = graph.page_rank(frame(spark, "src long, dst long", edges))
    assert_rows(
        tuples(ranks, "node", "score"), enumerate((scores / scores.sum()).tolist())
    )
    assert len(iteration_metrics) < 15


def test_earliest_arrivals_requires_strictly_increasing_block_numbers(spark):
    edges = [
        *[("s", "a", 5), ("a", "same block", 5), ("a", "too early", 1), ("a", "s", 9)],
        *[
            ("s", "late", 9),
            ("s", "b", 1),
            ("b", "late", 2),
            ("late", "only by the detour", 3),
        ],
        *[("b", "tied", 7), ("a", "tied", 7)],
    ]
    arrivals = graph.earliest_arrivals(
        frame(spark, "src string, dst string, time long", edges), "s"
    )
    expected = [
        ("a", 5, "s"),
        ("b", 1, "s"),
        ("late", 2, "b"),
        ("only by the detour", 3, "late"),
        ("tied", 7, "a"),
    ]
    assert tuples(arrivals) == expected
