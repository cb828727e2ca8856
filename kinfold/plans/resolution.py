"""First-cycle entity resolution results, computed on demand without the warehouse tables.

This is the entry point for reports. They need golden values, master ids or clusters but no match history or
lineage, so they can skip enumerating pairs in skewed blocks and stay linear in the number of records.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kinfold.model import CUSTOMER, Entity
from kinfold.operators import components, masters, review, thinning
from kinfold.operators.blocks import Blocks, generate_block_pairs
from kinfold.operators.crowds import SkewedBlocks
from kinfold.operators.linking import master_of_key
from kinfold.operators.loading import get_initial_load_rows
from kinfold.operators.lookup import Lookup
from kinfold.operators.matching import (
    block_members,
    confirm_matches,
    is_in_id_order,
    to_match_pairs,
)
from kinfold.policies import CUSTOMERS, Policy
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint, spool


def loaded(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Return the cleansed rows of an entity's initial load."""
    return get_initial_load_rows(Inputs(spark, folder).staged(entity), entity.key)


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load and materialize the customers so that jobs reading them repeatedly cleanse them only once."""
    return spool(loaded(spark, folder, CUSTOMER))


class Resolution:
    """Lazily computed entity resolution results for loaded records and their review decisions."""

    def __init__(
        self, records: DataFrame, decisions: DataFrame, policy: Policy = CUSTOMERS
    ) -> None:
        self.records, self.policy = records, policy
        self.rejections = review.rejections(decisions)

    @classmethod
    def of_customers(cls, spark: SparkSession, folder: str) -> Resolution:
        return cls(load_customers(spark, folder), Inputs(spark, folder).decisions())

    @cached_property
    def block_members(self) -> DataFrame:
        return block_members(self.records, self.policy.rules)

    @cached_property
    def rejected_matches(self) -> DataFrame:
        """The rejections that refer to an actual match."""
        return checkpoint(
            confirm_matches(self.rejections, self.records, self.policy.rules)
        )

    def standing_matches(self) -> DataFrame:
        """Return all non-rejected matches. The result may contain duplicates."""
        pairs = to_match_pairs(generate_block_pairs(self.block_members)).filter(
            is_in_id_order()
        )
        return review.standing(pairs, self.rejections)

    @cached_property
    def deciding_pairs(self) -> DataFrame:
        return checkpoint(
            thinning.deciding_pairs(
                self.block_members, self.rejections, self.records, self.policy.survivors
            )
        )

    @cached_property
    def crowds(self) -> SkewedBlocks | None:
        skewed_members = Blocks(self.block_members).crowded
        return (
            None
            if skewed_members is None
            else SkewedBlocks(skewed_members, self.rejections)
        )

    def listed_pairs(self) -> DataFrame:
        """Return `deciding_pairs` plus all non-rejected pairs not covered by the skewed blocks in `crowds`."""
        return (
            self.deciding_pairs.union(self.crowds.disputed_pairs)
            if self.crowds
            else self.deciding_pairs
        )

    @cached_property
    def masters(self) -> DataFrame:
        """The master records, with master_id, reference_id and the golden attributes."""
        return masters.directory(self.deciding_pairs, self.records, self.policy)

    @cached_property
    def clusters(self) -> DataFrame:
        """The connected components of the match graph, as id, cluster_id and cluster_size."""
        return components.clusters(
            self.records,
            thinning.find_spanning_pairs(self.block_members, self.rejections),
        )

    def telling_pairs(self, column: str, count: int) -> DataFrame:
        return thinning.telling_pairs(
            self.block_members, self.rejections, self.records, column, count
        )

    def master_of_key(self, *extra_columns: str) -> Lookup:
        """Build a lookup from business key to `<entity>_master_id` and the master's `extra_columns`."""
        entity = self.policy.entity
        # A record's highest master is its own or that of its closest lower-id match, which is in `deciding_pairs`.
        candidates = self.deciding_pairs.toDF("reference_id", "id").union(
            self.records.select("id", "id")
        )
        memberships = candidates.join(
            self.masters.select("reference_id", "master_id", *extra_columns),
            "reference_id",
        )
        key_to_master = master_of_key(
            memberships,
            self.records,
            entity.key,
            f"{entity.name}_master_id",
            *extra_columns,
        )
        return Lookup(key_to_master, entity.key)
