"""Graph analysis within clusters: shortest paths, bridges, and clustering constrained by rejected pairs.

Nearly all clusters are small and are solved in memory, many per task, after a single shuffle. Clusters above a
size threshold get the same result using only joins, so no task has to hold one. For those, paths of degree-2
nodes are contracted by pointer jumping, so a long path takes a logarithmic number of iterations.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.limits import SMALL_CLUSTER_LINKS
from kinfold.model import PAIR_COLUMNS
from kinfold.operators import graph_tasks
from kinfold.operators.blocks import Blocks, generate_block_pairs
from kinfold.operators.components import contract_links, find_connected_components
from kinfold.operators.lookup import Lookup
from kinfold.operators.matching import is_in_id_order, order_pair_ids, to_match_pairs
from kinfold.operators.review import mark_rejected, explode_pair_ids, standing
from kinfold.operators.thinning import find_spanning_pairs
from kinfold.sources.scratch import checkpoint, spool


def _split_by_size(
    clusters: DataFrame, link_counts: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split records into small and large clusters by link `count`. The second result is None if no cluster is large."""
    large_clusters = Lookup(
        link_counts.filter(F.col("count") > SMALL_CLUSTER_LINKS.of(clusters)),
        "cluster_id",
    )
    if not large_clusters.count:
        return clusters, None
    with_counts = large_clusters.attach(clusters)
    return with_counts.filter(F.col("count").isNull()).drop("count"), checkpoint(
        with_counts.dropna().drop("count")
    )


def _split_by_link_count(
    clusters: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    return _split_by_size(
        clusters, _within(links, clusters).groupBy("cluster_id").count()
    )


def _within(links: DataFrame, clusters: DataFrame) -> DataFrame:
    return links.join(
        clusters.select(F.col("id").alias("matched_id_1"), "cluster_id"), "matched_id_1"
    )


def _solve_per_cluster(
    links: DataFrame, entry: Column, solver: graph_tasks.Solver, *result_cols: str
) -> DataFrame:
    """Run a solver on each small cluster's distinct entries (integer arrays), sorted in ascending order."""
    names = ["cluster_id", *result_cols]
    grouped = links.groupBy("cluster_id").agg(
        F.sort_array(F.collect_set(entry)).alias("entries")
    )
    return grouped.mapInArrow(
        partial(graph_tasks.solve_clusters, solver=solver, names=names),
        ", ".join(f"{n} long" for n in names),
    )


def _symmetrize_links(links: DataFrame) -> DataFrame:
    src, dst = map(F.col, PAIR_COLUMNS)
    return links.select(
        inline_rows([{"id": src, "via_id": dst}, {"id": dst, "via_id": src}])
    )


def _contract_paths(links: DataFrame, path_nodes: DataFrame) -> DataFrame:
    """Return (id, via_id, end, length) for each path from id through via_id that exits `path_nodes`, at `end`.

    Path nodes have degree at most 2. Each iteration joins a path to its continuation, doubling its length.
    """
    flags = path_nodes.select("id", F.lit(True))
    paths = spool(
        _symmetrize_links(links)
        .join(flags.toDF("id", "is_passing"), "id", "left")
        .join(flags.toDF("via_id", "is_open"), "via_id", "left")
        .filter("is_passing OR is_open")
        .select("id", "via_id", "via_id", "id", F.lit(1), F.col("is_open").isNotNull())
        .toDF("id", "via_id", "end", "before_end", "length", "is_open")
    )
    while not paths.filter("is_open").isEmpty():
        open_paths = (
            paths.filter("is_open")
            .drop("is_open")
            .toDF("start", "first_step", "id", "came_from", "so_far")
        )
        continuations = open_paths.join(paths, "id").filter(
            F.col("via_id") != F.col("came_from")
        )
        extended = continuations.select(
            "start",
            "first_step",
            "end",
            "before_end",
            F.col("so_far") + F.col("length"),
            "is_open",
        )
        paths = spool(paths.filter(~F.col("is_open")).union(extended))
    return paths.select("id", "via_id", "end", "length")


def _expand_frontier(
    members: DataFrame, rejected: DataFrame, level: DataFrame, visited: DataFrame
) -> DataFrame:
    """Return (id, via_id) for the unvisited neighbours of a BFS level, including each one's smallest via_id.

    Expansion is done per block, so the cost of a skewed block scales with its members rather than its pairs.
    """
    parents = (
        members.filter("is_right")
        .join(level, "id", "left_semi")
        .select("block", F.col("id").alias("via_id"))
    )
    min_parents = Lookup(
        parents.groupBy("block").agg(F.min("via_id").alias("via_id")), "block"
    )
    unvisited = members.filter("is_left").join(visited, "id", "left_anti")
    pair = order_pair_ids("id", "via_id")
    candidates = mark_rejected(
        min_parents.attach(unvisited, "inner").select("*", *pair), rejected
    )
    fallbacks = (
        candidates.filter("is_rejected")
        .select("block", "id", "rule_number")
        .join(parents, "block")
    )
    reached = candidates.filter(~F.col("is_rejected")).select("id", "via_id")
    return reached.union(
        standing(fallbacks.select("*", *pair), rejected).select("id", "via_id")
    )


def _build_bfs_tree(
    members: DataFrame, rejected: DataFrame, links: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return (id, hops, via_id) for a BFS from each cluster's smallest id, iterating only at depths where paths branch."""
    members = spool(members.join(clusters, "id", "left_semi"))
    links = _within(links, clusters)
    roots = clusters.filter(F.col("id") == F.col("cluster_id")).select("id")
    skewed = Blocks(members).crowded
    branch_nodes = roots if skewed is None else roots.union(skewed.select("id"))
    path_nodes = spool(
        explode_pair_ids(links)
        .groupBy("id")
        .count()
        .filter("count <= 2")
        .join(branch_nodes, "id", "left_anti")
    )
    paths = _contract_paths(links, path_nodes)
    members = spool(members.join(path_nodes, "id", "left_anti"))

    hops, null_long = 0, F.lit(None).cast("long")
    levels = [spool(roots.withColumns({"via_id": null_long, "hops": F.lit(0)}))]
    # Contracted paths into unvisited nodes. A path's `hops` is set as soon as its other end is visited.
    pending = paths.join(path_nodes, "id", "left_anti").withColumn("hops", null_long)
    while True:
        # A neighbour of the last level can only be in that level, the previous one or the next.
        neighbours = _expand_frontier(
            members, rejected, levels[-1], reduce(DataFrame.union, levels[-2:])
        )
        pending = spool(
            pending.join(levels[-1], "id", "left_anti")
            .join(
                levels[-1].select("id", "hops").toDF("end", "end_hops"), "end", "left"
            )
            .withColumn("hops", F.coalesce("hops", F.col("end_hops") + F.col("length")))
            .drop("end_hops")
            .unionByName(
                neighbours.withColumn("hops", F.lit(hops + 1)), allowMissingColumns=True
            )
        )
        if (hops := pending.agg(F.min("hops")).first()[0]) is None:
            break
        level = (
            pending.filter(F.col("hops") == hops)
            .groupBy("id")
            .agg(F.min("via_id").alias("via_id"))
        )
        levels.append(spool(level.withColumn("hops", F.lit(hops))))

    visited = reduce(DataFrame.union, levels)
    candidate_paths = paths.join(path_nodes, "id", "left_semi").join(
        visited.select("id", "hops").toDF("end", "hops"), "end"
    )
    shortest = F.min(
        F.struct((F.col("hops") + F.col("length")).alias("hops"), "via_id")
    ).alias("way")
    return visited.unionByName(
        candidate_paths.groupBy("id").agg(shortest).select("id", "way.*")
    )


def find_shortest_paths(members: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return each linked record's distance (`hops`) from its cluster's smallest id and its predecessor (`via_id`)."""
    spanning_pairs = checkpoint(find_spanning_pairs(members, rejected))
    components = find_connected_components(spanning_pairs)
    clusters = components.filter(F.col("cluster_size") > 2)
    is_non_root = F.col("id") != F.col("cluster_id")
    # Most clusters are a single pair and need no traversal.
    pair_paths = components.filter(F.col("cluster_size") == 2).select(
        "id",
        "cluster_id",
        is_non_root.cast("int"),
        F.when(is_non_root, F.col("cluster_id")),
    )
    pair_counts = (
        members.join(clusters, "id")
        .groupBy("cluster_id", "block")
        .agg(
            (F.count_if("is_left").cast("double") * F.count_if("is_right") / 2).alias(
                "pairs"
            )
        )
        .groupBy("cluster_id")
        .agg(F.sum("pairs").alias("count"))
    )
    small, large = _split_by_size(clusters, pair_counts)
    # Rejections can split a block into several clusters. Only generate pairs within the same cluster.
    small_members = members.join(small.select("id", "cluster_id"), "id").withColumn(
        "block", F.concat_ws("@", "block", F.col("cluster_id").cast("string"))
    )
    links = standing(
        to_match_pairs(generate_block_pairs(small_members)).filter(is_in_id_order()),
        rejected,
    )
    links = links.withColumnRenamed("cluster_id_1", "cluster_id")
    paths = _solve_per_cluster(
        links,
        F.array(*PAIR_COLUMNS),
        graph_tasks.shortest_chains,
        "id",
        "hops",
        "via_id",
    )
    if large is not None:
        paths = paths.unionByName(
            _build_bfs_tree(members, rejected, spanning_pairs, large).join(
                large.drop("cluster_size"), "id"
            )
        )
    return paths.select("id", "cluster_id", F.col("hops").cast("int"), "via_id").union(
        pair_paths
    )


def _find_bridges_by_joins(links: DataFrame, bfs_tree: DataFrame) -> DataFrame:
    """Return (id, via_id, side_size) for the BFS tree links that are not part of any cycle.

    Each non-tree link labels both endpoints with a 128-bit hash. A subtree's labels XOR to zero exactly when no such
    link leaves it (Pritchard and Thurimella 2011). Each iteration doubles the subtree depth aggregated per node.
    """
    tree_links = spool(bfs_tree.dropna().select("id", "via_id"))
    hash_cols = ("high_mark", "low_mark")
    non_tree_links = links.join(
        tree_links.select(*order_pair_ids("id", "via_id")),
        list(PAIR_COLUMNS),
        "left_anti",
    )
    hashes = explode_pair_ids(
        non_tree_links.withColumns(
            {name: F.xxhash64(F.lit(name), *PAIR_COLUMNS) for name in hash_cols}
        ),
        *hash_cols,
    )
    aggregates = (
        F.max("ahead"),
        F.sum("side_size"),
        *(F.zeroifnull(F.bit_xor(name)) for name in hash_cols),
    )

    def merge_totals(df: DataFrame, updates: DataFrame) -> DataFrame:
        return spool(
            df.unionByName(updates, True)
            .groupBy("id")
            .agg(*aggregates)
            .toDF("id", "ahead", "side_size", *hash_cols)
        )

    subtrees = merge_totals(
        tree_links.toDF("id", "ahead").withColumn("side_size", F.lit(1)), hashes
    )
    while not (to_propagate := subtrees.dropna(subset=["ahead"])).isEmpty():
        ancestors = Lookup(
            subtrees.select("id", "ahead").toDF("ahead", "further"), "ahead"
        )
        advanced = (
            ancestors.attach(subtrees)
            .drop("ahead")
            .withColumnRenamed("further", "ahead")
        )
        subtrees = merge_totals(
            advanced, to_propagate.drop("id").withColumnRenamed("ahead", "id")
        )
    return tree_links.join(
        subtrees.filter("high_mark = 0 AND low_mark = 0").select("id", "side_size"),
        "id",
    )


def find_bridge_links(
    members: DataFrame, rejected: DataFrame, min_side_size: int = 2
) -> DataFrame:
    """Return the bridges (links whose removal would split a cluster) with the record count on each side."""
    links = checkpoint(find_spanning_pairs(members, rejected))
    small, large = _split_by_link_count(
        find_connected_components(links).filter(
            F.col("cluster_size") >= 2 * min_side_size
        ),
        links,
    )
    result_cols = ("id", "via_id", "side_size", "cluster_size")
    bridges = _solve_per_cluster(
        _within(links, small), F.array(*PAIR_COLUMNS), graph_tasks.bridges, *result_cols
    )
    if large is not None:
        large_bridges = _find_bridges_by_joins(
            _within(links, large).select(*PAIR_COLUMNS),
            _build_bfs_tree(members, rejected, links, large),
        )
        bridges = bridges.unionByName(large_bridges.join(large, "id"))
    side_size = F.col("side_size")
    other_size = F.col("cluster_size") - F.col("side_size")
    is_first = F.col("id") < F.col("via_id")
    return bridges.filter(F.least(side_size, other_size) >= min_side_size).select(
        *order_pair_ids("id", "via_id"),
        "cluster_id",
        F.when(is_first, side_size).otherwise(other_size).alias("side_1_size"),
        F.when(is_first, other_size).otherwise(side_size).alias("side_2_size"),
    )


def _find_safe_links(links: DataFrame, cannot_link: DataFrame) -> DataFrame:
    """Return links that will be accepted regardless of the links processed before them.

    A link is safe if it is the first link of an unconstrained group, or the first link of both its groups,
    since neither group changes before it is processed.
    """
    first_links = (
        explode_pair_ids(links, *PAIR_COLUMNS, "turn")
        .groupBy("id")
        .agg(F.min(F.struct("turn", *PAIR_COLUMNS)).alias("link"))
    )
    constrained_ids = (
        explode_pair_ids(cannot_link).distinct().withColumn("is_bound", F.lit(True))
    )
    return (
        first_links.join(constrained_ids, "id", "left")
        .groupBy("link")
        .agg(((F.count("*") == 2) | (F.count("is_bound") == 0)).alias("is_certain"))
        .filter("is_certain")
        .select(*(f"link.{side}" for side in PAIR_COLUMNS))
    )


def cluster_with_constraints(links: DataFrame, cannot_link: DataFrame) -> DataFrame:
    """Cluster records as if links were applied sequentially, skipping any that violate a cannot-link constraint.

    Links are ordered by their `turn` column, an integer array. Returns pairs that connect each cluster.
    """
    links, accepted = spool(links), []
    while True:
        entries = links.unionByName(
            cannot_link.withColumn("turn", F.array().cast("array<long>"))
        )
        small, large = _split_by_link_count(find_connected_components(links), entries)
        small_entries = _within(entries, small)
        entry = F.concat(
            F.array(F.least(F.array_size("turn"), F.lit(1)).cast("long")),
            "turn",
            F.array(*PAIR_COLUMNS),
        )
        groups = _solve_per_cluster(
            small_entries, entry, graph_tasks.join_unless_forbidden, "id", "group_id"
        )
        accepted.append(
            groups.select(*order_pair_ids("id", "group_id")).filter(is_in_id_order())
        )
        if large is None:
            return reduce(DataFrame.union, accepted)
        links = _within(links, large).drop("cluster_id")
        cannot_link = _within(cannot_link, large).join(
            large.select(F.col("id").alias("matched_id_2"), "cluster_id"),
            ["matched_id_2", "cluster_id"],
        )
        cannot_link = spool(cannot_link.select(*PAIR_COLUMNS))
        accepted.append(spool(_find_safe_links(links, cannot_link)))
        components = spool(find_connected_components(accepted[-1]))
        cannot_link = spool(
            contract_links(cannot_link, components)
            .select(*order_pair_ids(*PAIR_COLUMNS))
            .distinct()
        )
        links = spool(
            contract_links(links, components)
            .groupBy(*order_pair_ids(*PAIR_COLUMNS))
            .agg(F.min("turn").alias("turn"))
            .join(cannot_link, list(PAIR_COLUMNS), "left_anti")
        )
