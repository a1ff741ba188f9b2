"""Test the graph jobs against in-memory reference implementations."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.tables import select
from tillbook.operators import forests, graph
from tillbook.plans import behaviour, churn


def transfer_counts(data_dir):
    rows = select(
        data_dir, "SELECT sender, receiver FROM transfers WHERE v_sender <> v_receiver"
    )
    return Counter((row["sender"], row["receiver"]) for row in rows)


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def distances_from(source, adjacency):
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def reference_pagerank(edge_counts, iterations):
    nodes = set(build_adjacency(edge_counts))
    out_degree = Counter()
    for (sender, _), count in edge_counts.items():
        out_degree[sender] += count
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (sender, receiver), count in edge_counts.items():
            contributions[receiver] += scores[sender] * count / out_degree[sender]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_network_groups_match_reference_components(spark, data_dir):
    adjacency = build_adjacency(transfer_counts(data_dir))
    expected = {}
    for root in sorted(adjacency):
        if root not in expected:
            members = distances_from(root, adjacency)
            group = {"group_id": root, "group_size": len(members)}
            expected |= {member: {"customer_id": member, **group} for member in members}
    assert_same_rows(
        behaviour.transfer_network_groups(spark, data_dir), expected.values()
    )


def test_network_rank_matches_reference_pagerank(spark, data_dir):
    scores = reference_pagerank(transfer_counts(data_dir), 20)
    expected = ({"customer_id": node, "score": score} for node, score in scores.items())
    assert_same_rows(behaviour.transfer_network_rank(spark, data_dir), expected)


def test_churn_distance_matches_reference_bfs(spark, data_dir):
    flags = {
        row["customer_id"]: row["churned"] for row in select(data_dir, "FROM customers")
    }
    edges = transfer_counts(data_dir)
    adjacency = build_adjacency(
        edge for edge in edges if edge[::-1] in edges and set(edge) <= flags.keys()
    )
    distances = defaultdict(list)
    for source in filter(flags.get, flags):
        for node, hops in distances_from(source, adjacency).items():
            distances[node].append((hops, source))
    columns = ("customer_id", "hops", "nearest_churned")
    expected = (
        dict(zip(columns, (n, *min(distances[n], default=(None, None))))) for n in flags
    )
    assert_same_rows(churn.churn_network_distance(spark, data_dir), expected)


def test_long_chains_across_partitions_form_one_component_each(spark):
    ordered = list(range(3000))
    shuffled = random.Random(1).sample(range(3000, 3500), 500)
    edges = [edge for chain in (ordered, shuffled) for edge in zip(chain, chain[1:])]
    edges_df = spark.createDataFrame(edges, "src int, dst int").repartition(8, "src")
    labels_df = graph.connected_components(edges_df)
    assert dict(labels_df.groupBy("label").count().collect()) == {0: 3000, 3000: 500}


def test_spanning_stars_merges_components_across_edge_batches(spark, monkeypatch):
    monkeypatch.setattr(forests, "EDGES_PER_PASS", 1)
    num_nodes = 35_000
    chain_df = spark.range(1, num_nodes, numPartitions=1).sortWithinPartitions(
        F.hash("id")
    )
    stars_df = forests.spanning_stars(chain_df.selectExpr("id AS src", "id - 1 AS dst"))
    assert sorted(stars_df.collect()) == [(0, node) for node in range(1, num_nodes)]


def test_connected_components_converges_without_local_edge_reduction(
    spark, monkeypatch
):
    def normalize_edges(edges):
        return edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")

    monkeypatch.setattr(graph, "spanning_stars", normalize_edges)
    chain = random.Random(2).sample(range(500), 500)
    edges_df = spark.createDataFrame(list(zip(chain, chain[1:])), "src int, dst int")
    assert sorted(graph.connected_components(edges_df).collect()) == [
        (n, 0) for n in range(500)
    ]


def test_nearest_sources_has_no_depth_limit_and_breaks_ties_by_lowest_id(spark):
    chain = [(node, node + 1) for node in range(2000)]
    shortcuts = [(100, 230), (300, 302), (1300, 1302), (1700, 1830)]
    adjacency = build_adjacency(chain + shortcuts)
    edges = [(node, neighbour) for node in adjacency for neighbour in adjacency[node]]
    nearest_df = graph.find_nearest_sources(
        spark.createDataFrame(edges, "src int, dst int"),
        spark.createDataFrame([(2000,), (0,)], "node int"),
    )
    hops = {source: distances_from(source, adjacency) for source in (0, 2000)}
    assert hops[0][1000] == hops[2000][1000] > 800
    expected = [
        (n, *min((hops[source][n], source) for source in hops)) for n in range(2001)
    ]
    assert sorted(nearest_df.collect()) == expected


def test_multi_hop_search_is_exact_on_cycle_ladder_and_random_graphs(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "DEEP_HOPS", 0)
    rng = random.Random(4)
    cycle = [(node, (node + 1) % 45) for node in range(45)]
    ladder = [(n, n + 2) for n in range(100, 128)] + [
        (n, n + 1) for n in range(100, 130, 2)
    ]
    random_edges = [rng.sample(range(200, 800), 2) for _ in range(450)]
    adjacency = build_adjacency(cycle + ladder + random_edges)
    sources = (7, 100, *range(200, 206))
    edges = [(node, neighbour) for node in adjacency for neighbour in adjacency[node]]
    nearest_df = graph.find_nearest_sources(
        spark.createDataFrame(edges, "src int, dst int"),
        spark.createDataFrame([(source,) for source in sources], "node int"),
    )
    distances = defaultdict(list)
    for source in sources:
        for node, hops in distances_from(source, adjacency).items():
            distances[node].append((hops, source))
    assert sorted(nearest_df.collect()) == [
        (node, *min(distances[node])) for node in sorted(distances)
    ]


def test_pagerank_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", 0)
    edges = [(0, 1), (0, 1), (0, 2), (1, 2), (3, 0), (3, 4)]
    scores_df = graph.page_rank(
        spark.createDataFrame(edges, "src int, dst int"), 6, 0.85
    )
    expected = reference_pagerank(Counter(edges), 6)
    assert_same_rows(
        scores_df, ({"node": node, "score": score} for node, score in expected.items())
    )


def test_pagerank_limits_total_broadcast_size_and_splits_high_degree_nodes(
    spark, monkeypatch
):
    edges = [(0, node) for node in range(1, 12)] + [
        (0, 1),
        (1, 0),
        (1, 2),
        (2, 0),
        (12, 3),
    ]
    broadcasts = []
    monkeypatch.setattr(F, "broadcast", lambda df: broadcasts.append(df) or df)
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", 20)
    monkeypatch.setattr(graph, "EDGES_PER_SLICE", 2, raising=False)
    scores_df = graph.page_rank(
        spark.createDataFrame(edges, "src int, dst int"), 7, 0.85
    )
    expected = reference_pagerank(Counter(edges), 7)
    assert_same_rows(
        scores_df, ({"node": node, "score": score} for node, score in expected.items())
    )
    assert not broadcasts
