"""Test clustering jobs against pure-Python reference graph algorithms."""

import random
from collections import Counter, defaultdict
from itertools import count, pairwise

from kinfold.operators import cluster_shapes, graph_tasks
from kinfold.operators.components import find_connected_components
from kinfold.plans import people
from kinfold.plans.resolution import Resolution
from kinfold.sources.warehouse import Warehouse
from tests import by_hand
from tests.by_hand import to_multiset, first_cycle, groups
from tests.helpers import frame, parametrize_job, sorted_tuples
from tests.made_up import person

TABLES = ("small", "odd", "crowded", "disputed")


def test_connected_components_handle_long_chain_and_star_across_partitions(tight_spark):
    ids = random.Random(0).sample(range(-(2**61), 2**61), 3000)
    edges = [
        *pairwise(ids[:1500]),
        *((ids[1500], leaf) for leaf in ids[1501:2900]),
        *zip(ids[2900::2], ids[2901::2]),
    ]
    actual = find_connected_components(
        tight_spark.createDataFrame(edges, "matched_id_1 long, matched_id_2 long")
    )
    components = [ids[:1500], ids[1500:2900], *zip(ids[2900::2], ids[2901::2])]
    assert sorted_tuples(actual) == sorted(
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    )


def test_shortest_paths_and_bridges_on_long_chain(spark):
    size = 3000
    chain = [
        person(n, "Chain", phone_number=str(n // 2), address=str((n + 1) // 2))
        for n in range(size)
    ]
    resolution = Resolution(
        frame(spark, "stg_customer", chain), frame(spark, "review_decisions", [])
    )
    graph = resolution.block_members, resolution.rejections
    assert sorted_tuples(cluster_shapes.find_shortest_paths(*graph), "id", "hops") == [
        (n, n) for n in range(size)
    ]
    assert sorted_tuples(cluster_shapes.find_bridge_links(*graph)) == [
        (n - 1, n, 0, n, size - n) for n in range(2, size - 1)
    ]


def test_new_record_merging_two_clusters_creates_one_redirect(spark):
    existing_rows = [
        person(n, "Ann", phone_number=phone)
        for n, phone in ((1, "1"), (2, "1"), (7, "7"), (8, "7"))
    ]
    existing_rows += [person(n, "Ann", address="5 Elm") for n in (5, 6)]
    new_rows = [person(9, "Ann", phone_number="1", address="5 Elm")]
    warehouse = Warehouse(spark)
    # 7 and 8 match but stay in separate clusters because existing records are not compared with each other again.
    assignments = [(1, 1), (2, 1), (5, 5), (6, 5), (7, 7), (8, 8)]
    warehouse.save(
        people.CLUSTERS, spark.createDataFrame(assignments, "id long, cluster_id long")
    )
    for _ in range(2):
        records = (
            frame(spark, "stg_customer", rows) for rows in (existing_rows, new_rows)
        )
        updated = people.add_to_clusters(
            warehouse, *records, frame(spark, "review_decisions", [])
        )
        assert sorted_tuples(updated, "id", "cluster_id") == [
            (1, 1),
            (2, 1),
            (5, 1),
            (6, 1),
            (7, 7),
            (8, 8),
            (9, 1),
        ]
        assert sorted_tuples(warehouse.read(people.REDIRECTS)) == [(5, 1)]


def test_finds_bridges_in_random_graphs():
    rng = random.Random(0)
    for _ in range(300):
        ids = rng.sample(range(100), rng.randint(2, 14))
        edges = {
            frozenset((node, rng.choice(ids[:i]))) for i, node in enumerate(ids) if i
        }
        edges |= {frozenset(rng.sample(ids, 2)) for _ in range(rng.randint(0, 5))}
        expected = {
            edge
            for edge in edges
            if len(groups(ids, edges - {edge})[ids[0]]) < len(ids)
        }
        assert {
            frozenset(bridge[:2])
            for bridge in graph_tasks.bridges(list(map(sorted, edges)))
        } == expected


@parametrize_job("match_chain_depth", *TABLES)
def test_chain_depths_match_bfs_shortest_paths(tables, result, folders):
    neighbours = defaultdict(set)
    for id_1, id_2 in first_cycle(folders[tables]).links:
        neighbours[id_1].add(id_2)
        neighbours[id_2].add(id_1)
    expected = []
    for root in {
        min(group)
        for group in groups(neighbours, first_cycle(folders[tables]).links).values()
    }:
        visited, prev_level, level, hops = set(), set(), {root}, 0
        while level:
            for node in level:
                parent = min(neighbours[node] & prev_level, default=None)
                expected.append(
                    {"id": node, "cluster_id": root, "hops": hops, "via_id": parent}
                )
            visited |= level
            prev_level, level, hops = (
                level,
                set().union(*(neighbours[node] for node in level)) - visited,
                hops + 1,
            )
    assert to_multiset(result) == to_multiset(expected)


@parametrize_job("cluster_weak_links", *TABLES)
def test_weak_links_are_bridge_edges(tables, result, folders):
    cycle, expected = first_cycle(folders[tables]), []
    for edge in cycle.links:
        components = groups(cycle.customers, cycle.links - {edge})
        left, right = (components[node] for node in edge)
        if left is not right and min(len(left), len(right)) > 1:
            expected.append((*edge, min(left | right), len(left), len(right)))
    assert expected
    assert sorted(tuple(row.values()) for row in result) == sorted(expected)


@parametrize_job("clusters_respecting_rejections", *TABLES)
def test_clusters_respecting_rejections_match_greedy_reference(tables, result, folders):
    cycle = first_cycle(folders[tables])
    rejected_pairs = {match[:2] for match in cycle.matches - cycle.standing}
    rule_counts = Counter(match[:2] for match in cycle.matches)
    edges = sorted(
        rule_counts.keys() - rejected_pairs, key=lambda pair: (-rule_counts[pair], pair)
    )
    expected = groups(cycle.customers, edges, rejected_pairs)
    assert to_multiset(result) == to_multiset(
        {"id": i, "cluster_id": min(g), "cluster_size": len(g)}
        for i, g in expected.items()
    )


@parametrize_job("merge_until_stable", *TABLES)
def test_merge_iterates_until_convergence(tables, result, folders):
    customers = first_cycle(folders[tables]).customers
    edges = []
    last_round = dict.fromkeys(customers, 0)
    for iteration in count(1):
        members = groups(customers, edges)
        merged = {
            root: by_hand.apply_survivorship(
                customers[root], (customers[node] for node in members[root] - {root})
            )
            for root in map(min, members.values())
        }
        matches = by_hand.find_all_matches(merged)
        if not matches:
            break
        edges += matches
        last_round.update(
            {
                node: iteration
                for id_1, id_2, _ in matches
                for node in members[id_1] | members[id_2]
            }
        )
    expected = (
        {"id": i, "group_id": min(g), "group_size": len(g), "last_round": last_round[i]}
        for i, g in members.items()
    )
    assert to_multiset(result) == to_multiset(expected)
