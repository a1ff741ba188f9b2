"""Graph algorithms as iterative joins on ``(src, dst)`` edges with non-negative integer node ids.

Node ids can be 64-bit for `connected_components`, but must fit in 32 bits elsewhere.

Intermediate results are checkpointed to shared scratch space. This truncates lineage, tolerates
executor loss and gives Spark accurate sizes for the node tables: it broadcasts small ones, which
avoids shuffling the edges, and falls back to skew-aware shuffle joins for larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.forests import spanning_stars
from tillbook.runtime import cached
from tillbook.storage.scratch import ScratchSpace, materialize

# Number of joins chained into one Spark query between checkpoints.
STEPS_PER_CHECKPOINT = 4
RANK_ITERATIONS_PER_CHECKPOINT = 5

# Beyond this depth, the search is assumed to be following long chains and switches to shortcuts.
DEEP_HOPS = 32

# Maximum number of node scores the driver collects and broadcasts, summed over all iterations.
MAX_BROADCAST_NODES = 2_000_000

# Nodes with a higher out-degree have their edges salted across multiple tasks.
EDGES_PER_SLICE = 10_000

MIN_EDGES_PER_TASK = 50_000
MAX_EDGES_PER_TASK = 5_000_000

_NODE_BITS = 32
# Without a cap, shortcuts around a cycle would double until their length overflowed. Shorter
# shortcuts cover any remaining distance.
_MAX_DOUBLINGS = 20
_DANGLING_POOL_NODE = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node id in its component as ``label``.

    Each node is hooked to its smallest neighbour, and the resulting trees are contracted to their
    roots. This at least halves the non-isolated nodes every two iterations, so the iteration count
    is logarithmic in component size, regardless of diameter. Edges are sparsified within each
    partition before every iteration, so the full graph is never shuffled.
    """
    with ScratchSpace(edges.sparkSession, "components") as scratch:
        star_edges = scratch.keep(spanning_stars(edges).distinct())
        labels = roots = _find_roots(scratch, star_edges)
        while True:
            contracted = _relabel(_relabel(star_edges, "src", roots), "dst", roots)
            star_edges = scratch.keep(
                spanning_stars(contracted.filter("src != dst")).distinct()
            )
            if star_edges.isEmpty():
                return materialize(labels.select("node", "label"))
            roots = _find_roots(scratch, star_edges)
            labels = _relabel(labels, "label", roots)


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its label, leaving unmatched nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {node_col}", "label AS new_label")
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, F.coalesce("new_label", node_col))
        .drop("new_label")
    )


def _find_roots(scratch: ScratchSpace, edges: DataFrame) -> DataFrame:
    """Label each node with the root of its smallest-neighbour chain, using pointer jumping."""
    labels = scratch.keep(
        edges.select(F.explode(F.array("src", "dst")).alias("node"), "src")
        .groupBy("node")
        .agg(F.min("src").alias("label"))
    )
    while True:
        new_labels = labels
        for _ in range(STEPS_PER_CHECKPOINT):
            new_labels = _relabel(
                new_labels.withColumn("before", F.col("label")), "label", labels
            )
        labels = scratch.keep(new_labels)
        if labels.filter("before != label").isEmpty():
            return labels.select("node", "label")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Every edge must be given in both directions. Ties are broken by the smallest source id.
    Runs a multi-source breadth-first search with no depth limit, using shortcuts past `DEEP_HOPS`.
    """
    # Pack hops (high bits) and source (low bits) into one integer so a single min() selects both.
    one_hop = 1 << _NODE_BITS
    hops = F.shiftright("route", _NODE_BITS)
    with ScratchSpace(edges.sparkSession, "distances") as scratch:
        # Zero-length self-loops carry forward the routes found so far.
        weighted_edges = edges.selectExpr(
            f"stack(2, src, dst, {one_hop}L, dst, dst, 0L)"
        )
        weighted_edges = scratch.keep(
            weighted_edges.toDF("node", "dst", "length").distinct()
        )
        routes = scratch.keep(sources.selectExpr("node", "bigint(node) AS route"))
        for depth in range(0, DEEP_HOPS, STEPS_PER_CHECKPOINT):
            frontier = routes.filter(hops == depth)
            if frontier.isEmpty():
                break
            routes = scratch.keep(_expand_frontier(routes, frontier, weighted_edges))
        else:
            routes = _converge_with_shortcuts(scratch, routes, weighted_edges)
        source = F.col("route").bitwiseAND(one_hop - 1)
        return materialize(
            routes.select(
                "node", hops.cast("int").alias("hops"), source.alias("source")
            )
        )


def _expand_frontier(
    routes: DataFrame, frontier: DataFrame, edges: DataFrame
) -> DataFrame:
    """Expand `frontier` by `STEPS_PER_CHECKPOINT` steps and keep the shortest route per node."""
    for _ in range(STEPS_PER_CHECKPOINT):
        frontier = (
            edges.join(frontier, "node")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.expr("min(route + length) AS route"))
        )
    return (
        routes.unionByName(frontier).groupBy("node").agg(F.min("route").alias("route"))
    )


def _converge_with_shortcuts(
    scratch: ScratchSpace, routes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Relax `routes` to convergence, adding chain shortcuts that double in length each iteration.

    Shortcuts are only merged at nodes that have exactly two, so their count never grows. The result
    is exact because each shortcut represents a real path and the original edges are retained.
    """
    shortcuts = edges.filter("length > 0")
    doublings = 0
    while True:
        if doublings < _MAX_DOUBLINGS and not shortcuts.isEmpty():
            shortcuts = scratch.keep(_double_shortcuts(shortcuts))
            doublings = doublings + 1
            edges = edges.unionByName(shortcuts)
        new_routes = scratch.keep(_expand_frontier(routes, routes, edges))
        if new_routes.join(routes, ["node", "route"], "left_anti").isEmpty():
            return new_routes
        routes = new_routes


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    chain_nodes = shortcuts.groupBy("node").count().filter("count = 2")
    outgoing = shortcuts.join(chain_nodes, "node", "left_semi").toDF(
        "dst", "beyond", "further"
    )
    joined = shortcuts.join(outgoing, "dst").filter("node != beyond")
    return joined.selectExpr("node", "beyond AS dst", "length + further AS length")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighting edges by their occurrence count.

    Dangling nodes (no outgoing edges) distribute their score evenly across all nodes. Edges are
    partitioned and cached once; scores are broadcast if small enough and shuffled otherwise.
    """
    with ScratchSpace(edges.sparkSession, "rank") as scratch:
        edges = scratch.keep(
            edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
        )
        endpoints = edges.selectExpr("stack(2, src, weight, dst, 0L) AS (node, sent)")
        nodes = scratch.keep(endpoints.groupBy("node").agg(F.sum("sent").alias("sent")))
        node_count, sink_count = nodes.selectExpr(
            "count(*)", "count_if(sent = 0)"
        ).first()

        uniform_share = 1 / max(node_count, 1)
        initial_score = F.when(
            F.col("node") == _DANGLING_POOL_NODE, sink_count * uniform_share
        ).otherwise(uniform_share)
        score = (1 - damping) * initial_score + damping * F.expr("sum(score * share)")
        transitions = _build_transitions(edges, nodes, uniform_share)
        if node_count * iterations <= MAX_BROADCAST_NODES:
            iterate, partition_cols, dst_cols = (
                _iterate_by_broadcast,
                ["node"],
                ["node"],
            )
        else:
            iterate, partition_cols, dst_cols = (
                _iterate_by_shuffle,
                ["src", "slice"],
                ["node", "slices"],
            )
            transitions = _salt_transitions(scratch, scratch.keep(transitions))
        with cached(
            transitions.repartition(_choose_num_partitions(edges), *partition_cols)
        ) as transitions:
            scores = (
                transitions.select(dst_cols)
                .distinct()
                .withColumn("score", initial_score)
            )
            for iteration in range(iterations):
                if iteration % RANK_ITERATIONS_PER_CHECKPOINT == 0:
                    scores = scratch.keep(scores)
                scores = iterate(transitions, scores, score.alias("score"))
            return materialize(
                scores.filter(F.col("node") != _DANGLING_POOL_NODE).select(
                    "node", "score"
                )
            )


def _iterate_by_broadcast(
    transitions: DataFrame, scores: DataFrame, score: Column
) -> DataFrame:
    """Run one PageRank iteration with a broadcast join.

    No shuffle is needed when `transitions` is partitioned by destination node.
    """
    prev_scores = F.broadcast(scores.withColumnRenamed("node", "src"))
    return transitions.join(prev_scores, "src").groupBy("node").agg(score)


def _iterate_by_shuffle(
    transitions: DataFrame, scores: DataFrame, score: Column
) -> DataFrame:
    """Run one PageRank iteration with a shuffle hash join.

    Only scores are shuffled when `transitions` is partitioned by ``src`` and ``slice``.
    """
    prev_scores = scores.selectExpr(
        "node AS src", "explode(sequence(0, slices - 1)) slice", "score"
    )
    contributions = transitions.join(prev_scores.hint("shuffle_hash"), ["src", "slice"])
    return contributions.groupBy("node", "slices").agg(score)


def _salt_transitions(scratch: ScratchSpace, transitions: DataFrame) -> DataFrame:
    """Add each edge's salt bucket (``slice``) and its destination's bucket count (``slices``).

    Each new score then carries the number of buckets to replicate it to in the next iteration.
    """
    slices = F.ceil(F.count("*") / EDGES_PER_SLICE).cast("int").alias("slices")
    hubs = scratch.keep(transitions.groupBy("src").agg(slices).filter("slices > 1"))
    salt_expr = "int(pmod(xxhash64(node), coalesce(slices, 1))) AS slice"
    return (
        transitions.join(hubs, "src", "left")
        .selectExpr("src", salt_expr, "node", "share")
        .join(hubs.withColumnRenamed("src", "node"), "node", "left")
        .fillna({"slices": 1})
    )


def _choose_num_partitions(edges: DataFrame) -> int:
    """Choose one partition per core, adjusted to avoid very small or very large partitions."""
    count = edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    return max(min(cores, count // MIN_EDGES_PER_TASK), count // MAX_EDGES_PER_TASK + 1)


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, uniform_share: float
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``src`` to each ``node``.

    A virtual pool node receives a copy of every contribution to a dangling node, so its score is
    always the total dangling mass, which it redistributes to all nodes. Each iteration then needs
    only one join and one aggregation, with no separate job to compute that total.
    """
    transitions = (
        edges.join(nodes.withColumnRenamed("node", "src"), "src")
        .selectExpr("src", "dst AS node", "weight / sent AS share")
        .union(nodes.select(F.lit(_DANGLING_POOL_NODE), "node", F.lit(uniform_share)))
    )
    to_pool = transitions.join(nodes.filter("sent = 0"), "node", "left_semi").groupBy(
        "src"
    )
    return transitions.union(to_pool.agg(F.lit(_DANGLING_POOL_NODE), F.sum("share")))
