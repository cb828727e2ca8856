"""Steps that affect few of the stored rows do not shuffle the remaining rows. All records are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kinfold.model import MATCH_COLUMNS, SALES
from kinfold.operators import loading, masters, match_index
from kinfold.operators.blocks import Blocks, with_side_flags
from kinfold.operators.id_set import IdSet
from kinfold.plans.corrections import fold_duplicates
from kinfold.plans.cycle import (
    LAST_CLOSED_CYCLE_KEY,
    CUSTOMER_KEYS,
    LINKED_SALES,
    Cycle,
)
from kinfold.policies import CUSTOMERS
from kinfold.sources.scratch import spool
from kinfold.sources.warehouse import Warehouse
from tests.helpers import frame, sorted_tuples
from tests.made_up import person, staged
from tests.test_growth import session_with_broadcast_limit, collect_job_metrics
from tests.test_incremental import count_rows_moved

ROW_COUNT = 4000


@pytest.fixture(scope="module")
def session(spark):
    return session_with_broadcast_limit(spark, 4000)


@pytest.fixture(scope="module")
def records(session):
    """Customer records with ids below `ROW_COUNT`, none of which match each other."""
    df = frame(session, "stg_customer", [person(0)]).withColumn(
        "id", F.explode(F.expr(f"sequence(0L, {ROW_COUNT - 1})"))
    )
    lengths = {"customer_id": 12, "first_name": 12, "last_name": 16, "address": 64}
    hash_exprs = {
        name: F.expr(f"left(sha2(concat('{name}', id), 256), {length})")
        for name, length in lengths.items()
    }
    return spool(df.withColumns(hash_exprs))


@pytest.fixture(scope="module")
def matches(session):
    """Match pairs `(id, id + 100)` for the first 100 records."""
    return (
        session.range(100)
        .select("id", F.col("id") + 100, F.lit(1))
        .toDF(*MATCH_COLUMNS)
    )


def test_id_set_membership_is_exact(either_spark):
    member_ids = [None, -(2**63), -65, -1, 1, 63, 64, 2**63 - 1]
    other_ids = [-64, -2, 0, 62, 65, 127, 2**60, 2**63 - 64]
    id_set = IdSet(
        either_spark.createDataFrame([(n,) for n in member_ids * 2], "id long")
    )
    df = either_spark.createDataFrame([(n,) for n in member_ids + other_ids], "id long")
    assert sorted_tuples(id_set.inside(df)) == [(n,) for n in member_ids]
    assert sorted_tuples(id_set.outside(df)) == [(n,) for n in other_ids]


def test_creating_masters_shuffles_only_matched_records(spark, idle, records, matches):
    def create_masters() -> None:
        master_rows.extend(
            masters.new_masters(
                matches, records, CUSTOMERS, records.select("id").filter("id = 200")
            ).collect()
        )

    master_rows = []
    assert collect_job_metrics(spark, create_masters)["rows"] < ROW_COUNT / 4
    expected = [(n, f"{n},{n + 100}") for n in range(100)] + [
        (n, None) for n in range(201, ROW_COUNT)
    ]
    assert sorted(row[:2] for row in master_rows) == expected


def test_read_after_large_upserts_by_id_does_not_shuffle_table_rows(
    spark, idle, session
):
    warehouse, actual = Warehouse(session), []
    for count, value in ((ROW_COUNT, "first"), (1000, "second"), (500, "third")):
        with warehouse.change() as change:
            change.upsert(
                "rows", session.range(count).withColumn("value", F.lit(value)), ["id"]
            )
    with warehouse.change() as change:
        change.delete("rows", session.range(10))
    assert (
        collect_job_metrics(
            spark,
            lambda: actual.extend(
                sorted_tuples(Warehouse(session, warehouse.root).read("rows"))
            ),
        )["rows"]
        < 100
    )
    assert actual == [
        (n, "third" if n < 500 else "second" if n < 1000 else "first")
        for n in range(10, ROW_COUNT)
    ]


@pytest.fixture(scope="module")
def golden(records):
    """One singleton master per record, with `master_id` equal to the record's id."""
    singletons_df = masters.build_singleton_masters(
        records, records.limit(0), CUSTOMERS
    )
    return spool(singletons_df.withColumn("master_id", F.col("reference_id")))


def test_scd2_history_shuffles_only_versions_of_affected_masters(spark, idle, golden):
    current_df = masters.build_scd2_versions(None, golden, ["address"], 1)
    versions = []
    updates_df = golden.filter("master_id < 20").withColumn(
        "address", F.when(F.col("master_id") >= 10, F.col("address"))
    )
    metrics = collect_job_metrics(
        spark,
        lambda: versions.extend(
            masters.build_scd2_versions(
                current_df, updates_df, ["address"], 2
            ).collect()
        ),
    )
    assert metrics["rows"] < 100
    expected = [(n, 1, 2 if n < 10 else None) for n in range(ROW_COUNT)] + [
        (n, 2, None) for n in range(10)
    ]
    assert sorted(row[:3] for row in versions) == sorted(expected)


def test_deduplicating_masters_shuffles_only_reassigned_sales(
    spark, idle, session, golden
):
    policy = replace(CUSTOMERS, rules=CUSTOMERS.numbered(3))
    warehouse = Warehouse(session)
    sale_count = 10 * ROW_COUNT
    cycle = Cycle(warehouse)
    originals_df = golden.filter("master_id < 200")
    duplicates_df = originals_df.withColumns(
        {name: F.col(name) + 200 for name in ("master_id", "reference_id")}
    )
    masters_df = cycle.stamped(originals_df.union(duplicates_df), policy)
    with cycle.step("customer", "close") as change:
        change.replace("customer", masters_df.withColumnRenamed("reference_id", "id"))
        change.replace(policy.master_table, masters_df)
        change.replace(
            LINKED_SALES,
            session.range(sale_count).withColumn("customer_master_id", F.col("id")),
        )
    assert (
        collect_job_metrics(spark, lambda: fold_duplicates(cycle, policy))["rows"]
        < sale_count / 2
    )
    assert sorted_tuples(warehouse.read(LINKED_SALES)) == [
        (n, n - 200 if 200 <= n < 400 else n) for n in range(sale_count)
    ]


def test_merging_many_matches_shuffles_only_matched_masters(
    spark, idle, golden, matches, records
):
    def merge_matches() -> None:
        merged_rows.extend(
            masters.merge_into_masters(
                golden, matches, records, CUSTOMERS, grow_singletons=True
            ).collect()
        )

    merged_rows = []
    assert collect_job_metrics(spark, merge_matches)["rows"] < ROW_COUNT / 4
    assert sorted((row.master_id, row.merged_ids) for row in merged_rows) == [
        (n, f"{n},{n + 100}") for n in range(100)
    ]


def test_block_member_on_both_sides_is_shuffled_once(spark, idle):
    df = spark.range(ROW_COUNT).withColumn(
        "block", F.nullif(F.floor(F.col("id") / 2), F.lit(0))
    )
    blocks = Blocks(spool(with_side_flags(df)))
    pairs = []
    assert (
        collect_job_metrics(
            spark, lambda: pairs.extend(sorted_tuples(blocks.ordinary_pairs()))
        )["rows"]
        <= ROW_COUNT
    )
    assert pairs == [
        (n, n - n % 2 + offset) for n in range(2, ROW_COUNT) for offset in (0, 1)
    ]


@pytest.fixture
def unlinked(session, records, golden) -> Warehouse:
    """A warehouse with the first cycle closed, where each customer has one unlinked sale with the same id."""
    warehouse = Warehouse(session)
    cycle, sale_values = (
        Cycle(warehouse),
        frame(session, "stg_sales", [staged(SALES, 0)]).first().asDict(),
    )
    with cycle.step("customer", "close") as change:
        change.replace("customer", records)
        change.replace(CUSTOMERS.master_table, cycle.stamped(golden, CUSTOMERS))
        change.progress[LAST_CLOSED_CYCLE_KEY.format("customer")] = 1
    sale_values |= {name: F.col(name) for name in ("id", "customer_id")}
    sales_df = records.select(
        *(
            F.lit(sale_values[f.name]).cast(f.dataType).alias(f.name)
            for f in SALES.staging_schema
        )
    )
    cycle.load(sales_df, SALES.name, SALES.key)
    return warehouse


def test_incremental_link_shuffles_only_potentially_remapped_keys(
    spark, idle, session, unlinked, golden
):
    Cycle(unlinked, 1).link()
    cycle = Cycle(unlinked, 2)
    new_master_df = golden.filter("master_id = 7").withColumn(
        "master_id", F.col("master_id") + ROW_COUNT
    )
    with cycle.step("customer", "close") as change:
        change.append(CUSTOMERS.master_table, cycle.stamped(new_master_df, CUSTOMERS))
    assert collect_job_metrics(spark, cycle.link)["rows"] < 100
    assert sorted_tuples(
        unlinked.read(LINKED_SALES).filter("id != customer_master_id"), "id"
    ) == [(7,)]

    with unlinked.change() as change:
        change.delete(CUSTOMERS.master_table, new_master_df.select("master_id"))
    assert (
        collect_job_metrics(spark, lambda: cycle.link(session.range(7, 8)))["rows"]
        < 100
    )
    assert sorted_tuples(unlinked.read(CUSTOMER_KEYS), "customer_master_id") == [
        (n,) for n in range(ROW_COUNT)
    ]


def test_linking_writes_no_scratch_copy_of_sales(spark, idle, unlinked):
    columns = unlinked.read(SALES.name).columns
    rows_moved = []
    rows_shuffled = collect_job_metrics(
        spark, lambda: rows_moved.append(count_rows_moved(spark, Cycle(unlinked).link))
    )["rows"]
    assert rows_moved[0] - rows_shuffled == sum(
        unlinked.read(name).count()
        for name in (SALES.name, LINKED_SALES, CUSTOMER_KEYS)
    )
    assert sorted_tuples(unlinked.read(LINKED_SALES), "id", "customer_master_id") == [
        (n, n) for n in range(ROW_COUNT)
    ]
    assert unlinked.read(SALES.name).columns == columns


def test_master_id_assignment_shuffles_only_ids(spark, idle, golden):
    is_merged = F.col("reference_id") % 3 == 0
    numbered_rows = []
    new_masters_df = golden.drop("master_id").withColumn(
        "merged_ids", F.when(is_merged, "1,2")
    )
    assert (
        collect_job_metrics(
            spark,
            lambda: numbered_rows.extend(masters.numbered(new_masters_df, 7).collect()),
        )["bytes"]
        < 20 * ROW_COUNT
    )
    expected = enumerate(
        sorted(range(ROW_COUNT), key=lambda n: (n % 3 > 0, n)), start=8
    )
    assert sorted((row.master_id, row.reference_id) for row in numbered_rows) == list(
        expected
    )


@pytest.mark.parametrize(
    "ids", [[-(2**63), -64, -1, 0, 63, 64, 2**63 - 1], [None, 1], [1, 1, 2]]
)
def test_master_ids_are_consecutive_for_extreme_null_and_duplicate_reference_ids(
    spark, ids
):
    new_masters_df = spark.createDataFrame(
        [(n, None) for n in reversed(ids)], "reference_id long, merged_ids string"
    )
    assert sorted_tuples(
        masters.numbered(new_masters_df, 0), "master_id", "reference_id"
    ) == list(enumerate(ids, start=1))


def test_incremental_load_does_not_shuffle_stored_ids(spark, idle, records):
    overrides = {
        "id": F.col("id") + ROW_COUNT - 1,
        "updated_date": F.expr("updated_date + interval 1 day"),
    }
    batch_df = records.filter("id < 2").withColumns(overrides)
    outcomes = []

    def load() -> None:
        outcomes.extend(
            sorted_tuples(
                loading.split_by_watermark(batch_df, records, "customer_id")[0],
                "id",
                "outcome",
            )
        )

    assert collect_job_metrics(spark, load)["rows"] < 100
    assert outcomes == [
        (ROW_COUNT - 1, loading.ID_CONFLICT),
        (ROW_COUNT, loading.LOADED),
    ]


def test_new_index_keys_are_shuffled_only_for_prefilter_and_join(spark, idle, records):
    existing_index, new_index = (
        match_index.build_match_index(records.filter(predicate), CUSTOMERS.rules)
        for predicate in ("id < 2", "id % 20 = 1")
    )
    candidates = []
    metrics = collect_job_metrics(
        spark,
        lambda: candidates.extend(
            sorted_tuples(
                match_index.find_index_candidates(existing_index, new_index), "id"
            )
        ),
    )
    assert candidates == [(1,)]
    assert (
        metrics["rows"]
        < 2.2 * new_index.select(F.explode(match_index.INDEX_KEYS_COLUMN)).count()
    )


def test_change_feed_shuffles_only_affected_masters(spark, idle, golden):
    updates_df = spool(
        golden.filter("master_id < 10").withColumn("address", F.lit("1 Row"))
    )
    changes = []
    metrics = collect_job_metrics(
        spark,
        lambda: changes.extend(
            masters.diff_attributes(golden, updates_df, ["address"]).collect()
        ),
    )
    assert metrics["rows"] < 100
    expected = [(n, masters.UPDATED, "1 Row") for n in range(10)]
    assert (
        sorted((row.master_id, row.change, row.new_value) for row in changes)
        == expected
    )


def test_batch_as_large_as_master_table_shuffles_no_index_keys(
    spark, idle, golden, records
):
    masters_df = golden.filter("master_id < 300")
    batch_df = records.filter("id between 299 and 598")
    actual = []
    rules = CUSTOMERS.numbered(4)
    metrics = collect_job_metrics(
        spark,
        lambda: actual.extend(
            sorted_tuples(
                masters.find_master_matches(masters_df, records, batch_df, rules)
            )
        ),
    )
    assert actual == [(299, 299, 4)]
    assert (
        metrics["rows"]
        < match_index.build_match_index(batch_df, rules)
        .select(F.explode(match_index.INDEX_KEYS_COLUMN))
        .count()
    )
