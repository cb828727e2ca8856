"""Aggregate over the members of all masters without materializing the memberships from skewed blocks.

In a block of n records, the first record's master has n members, the second's n - 1, and so on. References in the same
skewed blocks share a block signature (`kind`), and each includes the signature's partners with a higher id. One pass
over the partners in id order therefore covers them all. Pairs are only materialized for references with a rejection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.model import PAIR_COLUMNS
from kinfold.operators.blocks import generate_block_pairs, with_side_flags
from kinfold.operators.matching import is_in_id_order, to_match_pairs
from kinfold.operators.numbering import running_min, running_total
from kinfold.operators.partners import group_by_block_signature
from kinfold.operators.review import standing
from kinfold.sources.scratch import checkpoint, spool

# Descending id order. A reference row sorts before its own partner row, so it only aggregates strictly higher ids.
_DESCENDING_ORDER = ("descending_id", "is_partner")


class SkewedBlocks:
    """The skewed blocks of a members table. `disputed_pairs` holds the non-rejected pairs of references with a rejection."""

    def __init__(self, crowded: DataFrame, rejected: DataFrame) -> None:
        lefts = with_side_flags(crowded.filter("is_left"), right=False)
        rights = with_side_flags(crowded.filter("is_right"), left=False)
        disputed_ids = rejected.select(F.col("matched_id_1").alias("id"))
        pairs = generate_block_pairs(
            checkpoint(lefts.join(disputed_ids, "id", "left_semi").unionByName(rights))
        )
        self.disputed_pairs = standing(
            to_match_pairs(pairs).filter(is_in_id_order()), rejected
        ).select(*PAIR_COLUMNS)
        signature_by_id, signature_members = group_by_block_signature(
            lefts.join(disputed_ids, "id", "left_anti"), 1
        )
        self._kind_of = spool(signature_by_id.toDF("reference_id", "kind"))
        self._partners = spool(
            generate_block_pairs(signature_members.unionByName(rights, True))[
                "id_1", "id_2"
            ]
            .toDF("kind", "id")
            .distinct()
        )

    def master_counts(
        self, explicit_memberships: DataFrame, records: DataFrame, key: str
    ) -> DataFrame:
        """Return partial counts (`key`, `masters`) that sum to the number of masters containing a record with that key.

        `explicit_memberships` has the distinct keys and reference_ids of all other memberships.
        """
        max_partner_ids = spool(
            self._partners.join(records["id", key], "id")
            .groupBy("kind", key)
            .agg(F.max("id").alias("id"))
        )
        references = self._kind_of.select(
            "kind", F.col("reference_id").alias("id"), F.lit(True).alias("counts")
        )
        events = max_partner_ids.withColumn("counts", F.lit(False)).unionByName(
            references, True
        )
        skewed_counts = running_total(
            events, ["kind"], ["id", "counts"], "masters", F.col("counts")
        ).filter(~F.col("counts"))
        uncounted = explicit_memberships.join(
            self._kind_of, "reference_id", "left"
        ).join(max_partner_ids, ["kind", key], "left")
        uncounted = uncounted.filter(
            F.col("id").isNull() | (F.col("id") <= F.col("reference_id"))
        )
        return skewed_counts.select(key, "masters").union(
            uncounted.select(key, F.lit(1))
        )

    def mark_counted(self, memberships: DataFrame) -> DataFrame:
        """Add `is_counted` to (reference_id, id) rows, flagging members that `with_support` already counts."""
        counted = memberships.filter(F.col("id") > F.col("reference_id")).join(
            self._kind_of, "reference_id"
        )
        counted = counted.join(self._partners, ["kind", "id"], "left_semi")
        return memberships.join(counted, memberships.columns, "left").withColumn(
            "is_counted", F.col("kind").isNotNull()
        )

    def with_support(
        self, support: DataFrame, values: DataFrame, attributes: list[str]
    ) -> DataFrame:
        """Add skewed-block members to the `support` counts (reference_id, attribute, value, holders, distinct_values).

        `values` has id, attribute and value. An extra row per reference and attribute gives the mode and distinct count
        over its skewed-block members. Values counted there are excluded from `distinct_values` in the `support` rows.
        """
        partner_values = self._partners.join(values, "id").withColumns(
            {"descending_id": F.bitwise_not("id"), "is_partner": F.lit(True)}
        )
        reference_cols = {
            "descending_id": F.bitwise_not("reference_id"),
            "is_partner": F.lit(False),
        }
        is_partner = F.col("is_partner")
        count = F.col("in_crowd")
        events = partner_values.unionByName(
            support.join(self._kind_of, "reference_id").withColumns(reference_cols),
            True,
        )
        running_counts = spool(
            running_total(
                events,
                ["kind", "attribute", "value"],
                _DESCENDING_ORDER,
                "in_crowd",
                is_partner,
            )
        )
        updated_counts = {
            "holders": F.col("holders") + count,
            "distinct_values": (count == 0).cast("long"),
        }

        references = self._kind_of.withColumns(
            {**reference_cols, "attribute": F.explode(F.lit(attributes))}
        )
        events = running_counts.filter(is_partner).unionByName(references, True)
        events = running_total(
            events,
            ["kind", "attribute"],
            _DESCENDING_ORDER,
            "distinct_values",
            count == 1,
        )
        rank_key = F.when(is_partner, F.struct((-count).alias("rank"), "value"))
        modes = (
            running_min(
                events, ["kind", "attribute"], _DESCENDING_ORDER, "top", rank_key
            )
            .filter(~is_partner & F.col("top").isNotNull())
            .select(
                "reference_id",
                "attribute",
                "top.value",
                (-F.col("top.rank")).alias("holders"),
                "distinct_values",
            )
        )
        return (
            support.join(self._kind_of, "reference_id", "left_anti")
            .unionByName(
                running_counts.filter(~is_partner)
                .withColumns(updated_counts)
                .select(support.columns)
            )
            .unionByName(modes, allowMissingColumns=True)
        )
