"""Connected components: clusters of records that are linked directly or transitively."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.model import PAIR_COLUMNS
from kinfold.operators import graph_tasks
from kinfold.operators.lookup import Lookup
from kinfold.sources.scratch import checkpoint, checkpoint_with_metrics


def _label_components(links: DataFrame) -> DataFrame:
    """Return (id, root) for every linked id, with one arbitrary root per cluster.

    Each task contracts its partition of the links. If tasks assign different roots to the same id, those
    roots are linked, and the much smaller graph of roots is contracted next. This takes a logarithmic
    number of iterations, and a high-degree node is split across tasks like any other skewed key.
    """
    label_history = []
    for seed in count():
        src, dst = map(F.col, links.columns)
        symmetric_links = links.select(
            inline_rows([{"id": src, "other": dst}, {"id": dst, "other": src}])
        )
        contract = partial(graph_tasks.contract, seed=seed)
        local_roots = checkpoint(
            symmetric_links.hint("rebalance", "id").mapInArrow(
                contract, "id long, root long"
            )
        )
        min_roots, metrics = checkpoint_with_metrics(
            local_roots.groupBy("id").agg(
                F.min("root").alias("root"),
                (F.min("root") < F.max("root")).alias("torn"),
            ),
            torn_ids=F.count_if("torn"),
        )
        label_history.append(min_roots.select("id", "root"))
        if not metrics["torn_ids"]:
            break
        links = (
            local_roots.join(
                min_roots.filter("torn").select("id", F.col("root").alias("chosen")),
                "id",
            )
            .filter(F.col("root") != F.col("chosen"))
            .select("root", "chosen")
            .distinct()
        )
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        root_lookup = Lookup(labels.toDF("root", "later_root"), "root")
        labels = root_lookup.attach(previous_labels).select(
            "id", F.coalesce("later_root", "root").alias("root")
        )
    return labels


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return id, cluster_id (the cluster's smallest id) and cluster_size for every linked id."""
    labels = _label_components(links.select(*PAIR_COLUMNS))
    cluster_stats = labels.groupBy("root").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        Lookup(cluster_stats, "root")
        .attach(labels, "inner")
        .select("id", "cluster_id", "cluster_size")
    )


def clusters(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return id, cluster_id and cluster_size for every record. Unlinked records form singleton clusters."""
    return (
        records.select("id")
        .join(find_connected_components(links), "id", "left")
        .withColumns({"cluster_id": F.coalesce("cluster_id", "id")})
        .fillna({"cluster_size": 1})
    )


def contract_links(links: DataFrame, components: DataFrame) -> DataFrame:
    """Replace both ids of each link with their cluster_id in `components` and drop self-loops."""
    for side in PAIR_COLUMNS:
        id_mapping = components.select(F.col("id").alias(side), "cluster_id")
        links = (
            links.join(id_mapping, side, "left")
            .withColumn(side, F.coalesce("cluster_id", side))
            .drop("cluster_id")
        )
    return links.filter(F.col("matched_id_1") != F.col("matched_id_2"))


def build_successor_lookup(links: DataFrame) -> Lookup:
    """Given links between clusters, map each linked cluster_id to the `successor_id` of the merged cluster."""
    successors = find_connected_components(links).select(
        F.col("id").alias("cluster_id"), F.col("cluster_id").alias("successor_id")
    )
    return Lookup(successors, "cluster_id")


def remap_cluster_ids(df: DataFrame, successors: Lookup) -> DataFrame:
    """Replace each cluster_id with its successor from `build_successor_lookup`, if it has one."""
    remapped = successors.attach(df).withColumn(
        "cluster_id", F.coalesce("successor_id", "cluster_id")
    )
    return remapped.select(*df.columns)


def with_cluster_aggregates(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Add per-cluster aggregates to each row, avoiding a window that would put a whole cluster in one task."""
    return Lookup(df.groupBy("cluster_id").agg(*aggregates), "cluster_id").attach(
        df, "inner"
    )
