"""Incrementally maintain one golden record per person from a stream of customer inserts and updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kinfold.jobs import job
from kinfold.model import CUSTOMER
from kinfold.operators import components, loading, match_index, review
from kinfold.operators.blocks import with_side_flags
from kinfold.operators.lookup import MeasuredTable, filter_by_keys
from kinfold.operators.matching import block_members
from kinfold.operators.survivorship import build_cluster_golden_values
from kinfold.operators.thinning import find_spanning_pairs
from kinfold.policies import CUSTOMERS, Policy
from kinfold.rules import validate_rules
from kinfold.session import run_concurrently
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint
from kinfold.sources.warehouse import Transaction, Warehouse
from kinfold.streaming.customers import CURRENT_CUSTOMERS, upsert_customers
from kinfold.streaming.replay import union_deliveries, replay_as_streams
from kinfold.streaming.sinks import build_warehouse_writer, latest_versions

PEOPLE = "people"
PERSON_MEMBERS = "person_members"


def keep_people_current(
    warehouse: Warehouse,
    staged: DataFrame,
    decisions: DataFrame,
    policy: Policy = CUSTOMERS,
) -> DataStreamWriter:
    """Maintain cluster memberships and golden records. The stream needs a numeric `delivery` column.

    An update can split a cluster, so every cluster containing a customer from the batch is rebuilt. Its records are
    rematched against each other and against any records that share an index key. Only affected clusters are written.
    """
    validate_rules(policy.rules, staged.columns)
    rejections = review.rejections(decisions)

    def index_latest_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Select the latest versions and add the index keys last, as they are larger than the record itself."""
        latest = latest_versions(stored.drop(match_index.INDEX_KEYS_COLUMN), incoming)
        return match_index.build_match_index(latest, policy.rules, *latest.columns)

    def process_batch(batch: DataFrame, change: Transaction) -> None:
        upserted = upsert_customers(batch, change, index_latest_versions)
        members = warehouse.read(
            PERSON_MEMBERS, if_absent=StructType.fromDDL("id long, cluster_id long")
        )
        stored = warehouse.read(CURRENT_CUSTOMERS, if_absent=upserted.schema)

        def get_cluster_members(records: DataFrame) -> DataFrame:
            return checkpoint(
                filter_by_keys(
                    members,
                    filter_by_keys(members, records.select("id")).select("cluster_id"),
                )
            )

        def get_stored_records(ids: DataFrame) -> DataFrame:
            return checkpoint(
                filter_by_keys(
                    stored.drop(match_index.INDEX_KEYS_COLUMN), ids.select("id")
                )
            )

        invalidated_members = get_cluster_members(upserted)
        cluster_peers = get_stored_records(
            invalidated_members.join(upserted, "id", "left_anti")
        )
        rematch_records = upserted.drop(match_index.INDEX_KEYS_COLUMN).unionByName(
            cluster_peers
        )
        rematch_ids = MeasuredTable(rematch_records.select("id")).join_side
        match_input = with_side_flags(rematch_records)
        if warehouse.has(CURRENT_CUSTOMERS):
            probe_records = upserted.unionByName(
                match_index.build_match_index(
                    cluster_peers, policy.rules, *cluster_peers.columns
                )
            )
            candidates = checkpoint(
                match_index.find_index_candidates(stored, probe_records).join(
                    rematch_ids, "id", "left_anti"
                )
            )
            match_input = with_side_flags(candidates, right=False).unionByName(
                match_input
            )
        edges = checkpoint(
            find_spanning_pairs(block_members(match_input, policy.rules), rejections)
        )

        linked_members = get_cluster_members(
            review.explode_pair_ids(edges).join(rematch_ids, "id", "left_anti")
        )
        affected_records = rematch_records.unionByName(
            get_stored_records(linked_members)
        )
        new_clusters = checkpoint(
            components.clusters(affected_records, edges.union(linked_members))
        )

        def write_golden_records() -> None:
            change.delete(
                PEOPLE,
                invalidated_members.union(linked_members)
                .select("cluster_id")
                .distinct(),
            )
            change.append(
                PEOPLE,
                build_cluster_golden_values(new_clusters, affected_records, policy),
            )

        run_concurrently(
            warehouse.spark,
            write_golden_records,
            lambda: change.upsert(
                PERSON_MEMBERS, new_clusters["id", "cluster_id"], ["id"]
            ),
        )

    return build_warehouse_writer(
        loading.cleanse(staged), warehouse, PEOPLE, process_batch
    )


@job
def stream_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both deliveries and return each person's golden record. Updates can merge or split clusters."""
    inputs = Inputs(spark, folder)
    build_writer = partial(keep_people_current, decisions=inputs.decisions())
    return replay_as_streams(
        Warehouse(spark), build_writer, union_deliveries(inputs, CUSTOMER)
    ).read(PEOPLE)
