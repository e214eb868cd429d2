"""Graph algorithms implemented as iterative joins over ``(src, dst)`` edges.

Each algorithm runs to convergence and checkpoints its state to shared storage, so losing an executor
recomputes at most one step. A node's neighbours are only aggregated or joined, never collected in a
single task. Aggregations combine map-side. Each join either reads materialized tables or uses
:func:`join_skewed_aggregate`, so adaptive query execution can split partitions skewed by high-degree nodes.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
    zeroifnull,
)

from tickloom.operators.skew import join_skewed_aggregate
from tickloom.sources.scratch import (
    IterationCheckpoint,
    materialize,
    create_scratch_dir,
)

_RANK_ITERATIONS_PER_CHECKPOINT = 4
_ANDERSON_HISTORY_SIZE = 6
_MAX_DEPENDENCIES_TO_EXPAND = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected, directly or transitively, to a smaller node.

    ``component`` is the smallest node in the component, which has no row of its own. Uses the
    alternating large-star and small-star algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never adds edges and shortens long chains geometrically.
    """
    state = IterationCheckpoint(edges)
    larger = greatest("src", "dst").alias("node")
    smaller = least("src", "dst").alias("parent")
    parent_edges = (
        edges.filter(col("src") != col("dst")).select(larger, smaller).distinct()
    )
    num_changed = state.advance(parent_edges, moved=count("*"))["moved"]
    while num_changed:
        num_changed = state.advance(
            _small_star(_large_star(state.rows)), moved=count_if("moved")
        )["moved"]
    return state.rows.select("node", col("parent").alias("component"))


def _large_star(parent_edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    min_parents = (
        parent_edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return join_skewed_aggregate(parent_edges, min_parents, ["parent"], "left").select(
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        col("grandparent").isNotNull().alias("moved"),
    )


def _small_star(parent_edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and attach its other parents to that one."""
    min_parents = parent_edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    is_other_parent = col("parent") != col("lowest")
    return (
        join_skewed_aggregate(parent_edges, min_parents, ["node"])
        .groupBy(
            when(is_other_parent, col("parent")).otherwise(col("node")).alias("node"),
            col("lowest"),
        )
        .agg(bool_or(is_other_parent | col("moved")).alias("moved"))
        .withColumnRenamed("lowest", "parent")
    )


def longest_paths(nodes: DataFrame) -> DataFrame:
    """Given ``(node, parents)`` rows, return the ``depth`` and ``origin`` of each node's longest path from a root.

    Ties are broken by the smallest origin. Both columns are null for nodes on or downstream of a cycle.

    Each node tracks its unresolved ancestors as dependencies. An iteration merges in the results of newly resolved
    ancestors and applies pointer jumping to those with few dependencies, so chains and ladder graphs need far fewer
    iterations than they have levels. Resolved nodes are stored separately, so an iteration reads and writes only
    pending nodes and those resolved in the previous one. ``best`` negates the depth so ``min`` picks the longest path.
    """
    spark = nodes.sparkSession
    dependencies = transform(
        "parents", lambda parent: struct(parent.alias("ancestor"), lit(1).alias("hops"))
    )
    initial_path = struct(lit(0).alias("negated_depth"), col("node").alias("origin"))
    is_pending = size("waits") > 0
    count_exprs = {"open": count_if(is_pending), "finished": count_if(~is_pending)}
    longest_path = when(~is_pending, col("best"))
    output_cols = [
        "node",
        (-longest_path["negated_depth"]).alias("depth"),
        longest_path["origin"].alias("origin"),
    ]

    state = IterationCheckpoint(nodes)
    resolved_dir = create_scratch_dir(spark, "paths")
    counts = state.advance(
        nodes.select("node", dependencies.alias("waits"), initial_path.alias("best")),
        **count_exprs,
    )
    while counts["open"] and counts["finished"]:
        resolved = state.rows.filter(~is_pending)
        resolved.select(*output_cols).write.mode("append").parquet(resolved_dir)
        # This removes all dependencies on resolved nodes, so pointer jumping can't reach one that has left the state.
        pending = _expand_dependencies(state.rows.filter(is_pending), resolved)
        counts = state.advance(
            _expand_dependencies(
                pending, pending.filter(size("waits") <= _MAX_DEPENDENCIES_TO_EXPAND)
            ),
            **count_exprs,
        )
    remaining = state.rows.select(*output_cols)
    return spark.read.schema(remaining.schema).parquet(resolved_dir).union(remaining)


def _expand_dependencies(pending: DataFrame, expandable: DataFrame) -> DataFrame:
    """Replace each dependency on an ``expandable`` node with that node's partial result and its own dependencies.

    Only short lists may grow, so list size is bounded by the node's parent count or the square of the limit.
    """
    ancestors = expandable.select("node", "best", "waits").toDF(
        "ancestor", "above", "beyond"
    )
    ancestor_path = col("above")
    ancestor_deps = col("beyond")
    hops = col("hops")
    can_expand = ancestor_path.isNotNull() & (
        col("may_grow") | (size(ancestor_deps) <= 1)
    )
    # Distances double indefinitely on a cycle. They are never used there, so overflowing to null is safe.
    candidate_path = when(
        can_expand,
        ancestor_path.withField(
            "negated_depth", try_subtract(ancestor_path["negated_depth"], hops)
        ),
    )
    transitive_deps = transform(
        ancestor_deps, lambda dep: dep.withField("hops", try_add(dep["hops"], hops))
    )
    dependencies = when(can_expand, transitive_deps).otherwise(
        array(struct("ancestor", "hops"))
    )
    may_grow = (size("waits") <= _MAX_DEPENDENCIES_TO_EXPAND).alias("may_grow")
    exploded = pending.select("node", "best", may_grow, inline_outer("waits"))
    return (
        join_skewed_aggregate(exploded, ancestors, ["ancestor"], "left")
        .select(
            "node",
            least("best", candidate_path).alias("best"),
            inline_outer(dependencies),
        )
        .repartition("node")
        .groupBy("node", "ancestor")
        .agg(F.max("hops").alias("hops"), F.min("best").alias("best"))
        .groupBy("node")
        .agg(
            collect_list(when(isnotnull("ancestor"), struct("ancestor", "hops"))).alias(
                "waits"
            ),
            F.min("best").alias("best"),
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, ``links_in`` and ``links_out``. Parallel edges count separately.

    The score of dangling nodes (those without outgoing links) is redistributed across all nodes. It is
    measured at each checkpoint and held constant until the next, which does not change the fixed point.
    Iteration stops once no score's relative change over a checkpoint interval exceeds ``tolerance``.

    Scores converge slowly between sparsely connected subgraphs, and every iteration adds per-task overhead
    on the driver. Each interval therefore starts from a weighted combination of recent results (Anderson
    acceleration), which cancels both this slow drift and oscillation in short cycles. Long cycles and chains
    benefit little; their iteration count depends on ``damping`` and ``tolerance``.

    All joins are sort-merge joins. Without the hints, Spark broadcasts the scores or links when they are only
    a few megabytes, sending them through the driver again in each of dozens of iterations.
    """
    nodes, links = _index_graph(materialize(edges.groupBy("src", "dst").count()))
    scores = col("scores")
    residuals = col("moves")
    stat_exprs = {
        "nodes": count("*"),
        "total": F.sum(scores[0]),
        "idle": F.sum(when(col("is_idle"), scores[0]).otherwise(0.0)),
        "change": F.max(F.abs(col("before") / scores[0] - 1)),
        **{
            f"product_{lag}": F.sum(get(residuals, 0) * get(residuals, lag))
            for lag in range(_ANDERSON_HISTORY_SIZE)
        },
    }
    initial_cols = {
        "before": lit(math.inf),
        "scores": array(lit(1.0)),
        "moves": array().cast("array<double>"),
    }
    state = IterationCheckpoint(
        nodes.select("id", (col("links_out") == 0).alias("is_idle"))
    )
    history = [state.advance(state.rows.withColumns(initial_cols), **stat_exprs)]
    while history[0]["nodes"] and history[0]["change"] > tolerance:
        weights = _compute_anderson_weights(history[:-1], damping)
        total, dangling_mass = (
            sum(weight * stats[name] for weight, stats in zip(weights, history))
            for name in ("total", "idle")
        )
        weighted_score = sum(
            weight / total * scores[lag] for lag, weight in enumerate(weights)
        )
        # Weights may be negative, so early estimates can fall below zero.
        start_ranks = state.rows.withColumn(
            "before", greatest(weighted_score, lit(0.0))
        )
        base_score = (
            1 - damping + damping * max(dangling_mass / total, 0.0)
        ) / history[0]["nodes"]
        history.insert(
            0,
            state.advance(
                _run_rank_iterations(start_ranks, links, base_score, damping),
                **stat_exprs,
            ),
        )
    normalized_score = (scores[0] / lit(history[0]["total"])).alias("score")
    return nodes.join(state.rows.hint("merge"), "id").select(
        "node", normalized_score, "links_in", "links_out"
    )


def _run_rank_iterations(
    start_ranks: DataFrame, links: DataFrame, base_score: float, damping: float
) -> DataFrame:
    """Iterate from ``before`` for one checkpoint interval and prepend the results to ``scores`` and ``moves``.

    ``moves`` holds residuals: the score change divided by the square root of the score. With this scaling,
    propagating scores reduces the norm of the residual vector, even around high-degree nodes.
    """
    score = base_score + zeroifnull("inflow")
    start_score = col("before")
    inflows = start_ranks.select("id", (start_score - base_score).alias("inflow"))
    for _ in range(_RANK_ITERATIONS_PER_CHECKPOINT):
        contributions = join_skewed_aggregate(
            links, inflows.hint("merge"), ["id"], "left"
        )
        inflows = (
            contributions.groupBy("target")
            .agg(F.sum(damping * score * col("share")))
            .toDF("id", "inflow")
        )
    latest_values = {"scores": score, "moves": (score - start_score) / sqrt(score)}
    history_cols = {
        name: F.slice(array_prepend(name, value), 1, _ANDERSON_HISTORY_SIZE)
        for name, value in latest_values.items()
    }
    # A left join would push a filter down to the last iteration's links and prevent shuffle reuse.
    return (
        start_ranks.join(inflows.hint("merge"), "id", "full")
        .withColumns(history_cols)
        .drop("inflow")
    )


def _compute_anderson_weights(
    history: list[dict[str, float]], damping: float
) -> list[float]:
    """Compute weights for recent results, newest first, that sum to 1 and minimize the combined residual.

    Implements the acceleration from Anderson, "Iterative Procedures for Nonlinear Integral Equations" (1965).
    Each ``history`` entry holds the inner products of one checkpoint's residual with itself and earlier residuals.
    Unless the latest residual clearly has the smallest norm, only the latest result is used, which always converges.
    """
    squared_norms = [stats["product_0"] for stats in history]
    if len(history) < 2 or squared_norms[0] >= damping * min(squared_norms[1:]):
        return [1.0]
    lags = range(min(len(history), _ANDERSON_HISTORY_SIZE))
    gram_matrix = np.array(
        [[history[min(i, j)][f"product_{abs(i - j)}"] for j in lags] for i in lags]
    )
    scale = gram_matrix.diagonal() ** -0.5
    # The regularization term keeps the matrix nonsingular when the residuals are collinear.
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(lags)), scale
    )
    return (weights / weights.sum()).tolist()


def _index_graph(edge_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes with a numeric ``id`` and degrees, and links with their ``share`` of the source's out-degree.

    Every iteration shuffles the IDs, and a number is much smaller than an address. The IDs are
    materialized before use so that task retries cannot change them.
    """
    endpoints = array(
        struct(
            col("src").alias("node"),
            lit(0).alias("links_in"),
            col("count").alias("links_out"),
        ),
        struct(
            col("dst").alias("node"),
            col("count").alias("links_in"),
            lit(0).alias("links_out"),
        ),
    )
    degree_exprs = [F.sum(name).alias(name) for name in ("links_in", "links_out")]
    node_degrees = (
        edge_counts.select(inline(endpoints)).groupBy("node").agg(*degree_exprs)
    )
    nodes = materialize(node_degrees.withColumn("id", monotonically_increasing_id()))
    links = (
        edge_counts.join(nodes.withColumnRenamed("node", "src").hint("merge"), "src")
        .join(nodes.select("node", "id").toDF("dst", "target").hint("merge"), "dst")
        .select("id", "target", (col("count") / col("links_out")).alias("share"))
    )
    return nodes, materialize(links)


def earliest_arrivals(edges: DataFrame, source: Column | str) -> DataFrame:
    """Return each reachable ``node``'s earliest arrival ``time`` from ``source`` and its predecessor ``via``.

    Edge ``time`` values must be strictly increasing along a path. Each iteration propagates only from
    nodes whose arrival time improved in the previous one.
    """
    eligible_edges = edges.filter(col("dst") != source)
    arrival_cols = [
        col("dst").alias("node"),
        struct("time", col("src").alias("via")).alias("arrival"),
    ]
    first_hops = (
        eligible_edges.filter(col("src") == source)
        .select(*arrival_cols)
        .groupBy("node")
        .agg(F.min("arrival").alias("arrival"))
    )
    state = IterationCheckpoint(edges)
    num_improved = state.advance(
        first_hops.withColumn("improved", lit(True)), count=count("*")
    )["count"]
    while num_improved:
        arrivals = state.rows.withColumn("reached_at", col("arrival.time"))
        frontier = arrivals.filter("improved").select(
            col("node").alias("src"), "reached_at"
        )
        candidates = (
            eligible_edges.join(frontier, "src")
            .filter(col("time") > col("reached_at"))
            .select(*arrival_cols)
        )
        min_arrival = F.min("arrival")
        updated_arrivals = (
            arrivals.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                min_arrival.alias("arrival"),
                (~min_arrival["time"].eqNullSafe(F.min("reached_at"))).alias(
                    "improved"
                ),
            )
        )
        num_improved = state.advance(updated_arrivals, count=count_if("improved"))[
            "count"
        ]
    return state.rows.select("node", "arrival.*")
