"""In-memory graph algorithms that run on a bounded subgraph within a single task."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Links = list[list[int]]
Solver = Callable[[Links], Iterator[tuple]]

_MAX_LINKS_IN_MEMORY = 2_000_000


def contract(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Yield (id, root) for the connected components of each bounded-size chunk of links."""
    buffer, num_links = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_links += batch.num_rows
        if num_links >= _MAX_LINKS_IN_MEMORY:
            yield _find_roots(np.concatenate(buffer, axis=1), seed)
            buffer, num_links = [], 0
    if num_links:
        yield _find_roots(np.concatenate(buffer, axis=1), seed)


def _find_roots(links: np.ndarray, seed: int) -> pa.RecordBatch:
    # Choose roots in hash order. In id order, a path would shrink by only one link per iteration.
    hashes = (links.ravel().view(np.uint64) + np.uint64(seed)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    _, first_indices, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    ids = links.ravel()[first_indices]
    endpoints = endpoints.reshape(2, -1)
    return pa.record_batch(
        [ids, ids[union_components(np.arange(len(ids)), *endpoints)]],
        names=["id", "root"],
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's updated root after linking `src` to `dst`. A component's root is its smallest node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def solve_clusters(
    batches: Iterator[pa.RecordBatch], solver: Solver, names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Run a solver on each (cluster_id, links) row and prepend the cluster_id to each result."""
    for batch in batches:
        rows = [
            (cluster_id.as_py(), *row)
            for cluster_id, links in zip(*batch.columns)
            for row in solver(links.as_py())
        ]
        if rows:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)], names=names
            )


def shortest_chains(links: Links) -> Iterator[tuple]:
    """Yield (id, hops, via_id) in breadth-first order, starting from the smallest id."""
    neighbours = defaultdict(list)
    for src, dst in links:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    level, hops = {min(neighbours): None}, 0
    visited = set(level)
    while level:
        next_level = {}
        for node in sorted(level):
            yield node, hops, level[node]
            next_level.update(
                (dst, node) for dst in neighbours[node] if dst not in visited
            )
            visited.update(neighbours[node])
        level, hops = next_level, hops + 1


def bridges(links: Links) -> Iterator[tuple]:
    """Yield (id, via_id, size of id's side, cluster size) for each link that is not part of any cycle."""
    bfs_tree = list(shortest_chains(links))
    depth = {node: hops for node, hops, _ in bfs_tree}
    parent = {node: via_id for node, _, via_id in bfs_tree}
    # A node whose parent link is on a cycle points to an ancestor, so no tree link is traversed twice.
    ancestor = {}

    def find_root(node: int) -> int:
        while node in ancestor:
            ancestor[node] = ancestor.get(ancestor[node], ancestor[node])
            node = ancestor[node]
        return node

    for src, dst in links:
        if parent[src] != dst and parent[dst] != src:
            while find_root(src) != find_root(dst):
                deeper = max(find_root(src), find_root(dst), key=depth.get)
                ancestor[deeper] = parent[deeper]
    subtree_size = dict.fromkeys(parent, 1)
    for node, _, via_id in reversed(bfs_tree[1:]):
        subtree_size[via_id] += subtree_size[node]
        if node not in ancestor:
            yield node, via_id, subtree_size[node], len(bfs_tree)


def join_unless_forbidden(links: Links) -> Iterator[tuple]:
    """Yield (id, group_id) after applying (is_allowed, ..., src, dst) links in order. Cannot-link entries must come first."""
    group_ids = {}
    members = {}
    cannot_link = defaultdict(set)
    for is_allowed, *_, src, dst in links:
        for node in (src, dst):
            if node not in group_ids:
                group_ids[node], members[node] = node, {node}
        smaller, larger = sorted(
            (group_ids[src], group_ids[dst]),
            key=lambda group_id: len(members[group_id]),
        )
        if not is_allowed:
            cannot_link[src].add(dst)
            cannot_link[dst].add(src)
        elif smaller != larger and cannot_link[smaller].isdisjoint(members[larger]):
            group_ids.update(dict.fromkeys(members[smaller], larger))
            members[larger] |= members.pop(smaller)
            cannot_link[larger] |= cannot_link.pop(smaller)
    for nodes in members.values():
        min_id = min(nodes)
        yield from ((node, min_id) for node in nodes)
