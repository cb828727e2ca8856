"""Test that joins and row numbering return correct results with balanced partitions under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kinfold.jobs import all_jobs
from kinfold.operators.blocks import generate_block_pairs, with_side_flags
from kinfold.operators.lookup import Lookup
from kinfold.operators.numbering import number_rows, running_total
from kinfold.sources.scratch import checkpoint
from tests.helpers import sorted_tuples


def plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(rows) -> float:
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", [1, None])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_equals_a_plain_join(either_spark, how, hot_key):
    facts = either_spark.range(400).withColumn(
        "key", F.when(F.col("id") < 20, F.col("id")).otherwise(hot_key)
    )
    dimension = either_spark.range(10).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert sorted_tuples(Lookup(dimension, "key").attach(facts, how)) == sorted_tuples(
        facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize(("key", "other"), [("key", "id"), ("id", "master_id")])
def test_lookup_broadcasts_within_limit_and_otherwise_distributes_hot_key(
    spark, tight_spark, key, other
):
    def join_skewed_facts(session):
        facts = (
            session.range(900).select(F.least("id", F.lit(1)), "id").toDF(key, other)
        )
        return Lookup(session.range(3).toDF(key), key).attach(facts)

    assert "BroadcastHashJoin" in plan(join_skewed_facts(spark))
    assert "Broadcast" not in plan(join_skewed_facts(tight_spark))
    assert largest_partition_share(join_skewed_facts(tight_spark)) < 0.65


def test_single_block_pairs_are_distributed_across_partitions(tight_spark):
    members = checkpoint(tight_spark.range(60).withColumn("block", F.lit("b")))
    pairs = generate_block_pairs(with_side_flags(members, right=F.col("id") < 40))
    assert sorted_tuples(pairs) == [
        (left, right) for left in range(60) for right in range(40)
    ]
    assert largest_partition_share(pairs) < 0.5


def test_row_numbers_are_contiguous_across_range_partitions(tight_spark):
    rows = tight_spark.range(500).select(F.xxhash64("id").alias("key"))
    assert sorted_tuples(number_rows(rows, ["key"], "number", 7)) == [
        (n, *row) for n, row in enumerate(sorted_tuples(rows), start=8)
    ]


def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 7)
    rows = session.range(300).withColumn(
        "group", F.when(F.col("id") % 5 == 0, F.col("id") % 3)
    )
    condition = F.col("id") % 4 == 0
    expected = rows.withColumn(
        "count",
        F.count_if(condition).over(Window.partitionBy("group").orderBy(F.desc("id"))),
    )
    assert sorted_tuples(
        running_total(rows, ["group"], [F.desc("id")], "count", condition)
    ) == sorted_tuples(expected)


def test_reports_prune_unused_columns(spark, folders):
    assert "address" not in plan(all_jobs()["load_watermarks"](spark, folders["small"]))
