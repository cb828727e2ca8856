"""Tests that incremental runs scale with changed rows, and large blocks with member count. All data is synthetic."""

import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from functools import partial
from random import Random
from string import ascii_lowercase

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from kinfold.jobs import all_jobs
from kinfold.limits import SMALL_CLUSTER_LINKS
from kinfold.model import CUSTOMER, SALES
from kinfold.operators import cluster_shapes, loading, masters, match_index
from kinfold.operators.matching import find_matches
from kinfold.plans.cycle import LINKED_SALES, Cycle
from kinfold.plans.resolution import loaded
from kinfold.policies import CUSTOMERS, EXTRA_CUSTOMER_RULES
from kinfold.rules import rules_from_config
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import spool
from kinfold.sources.warehouse import Warehouse
from kinfold.streaming import customers, golden
from tests.helpers import frame
from tests.made_up import make_decision, person, staged, write_tables
from tests.test_cycle import LATER_TIMESTAMPS, named
from tests.test_skew import plan
from tests.test_streaming import StreamInput, restart_job


def count_rows_moved(spark, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its Spark jobs shuffle or write."""
    tag, sc = uuid.uuid4().hex, spark.sparkContext
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    row_count = 0
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        # Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            row_count += stage.shuffleWriteRecords() + stage.outputRecords()
    return row_count


def make_dissimilar_customers(count: int) -> list[dict]:
    """Return customers with the same last name and random, dissimilar first names."""
    return [
        named(record_id, "".join(Random(record_id).choices(ascii_lowercase, k=10)))
        for record_id in range(count)
    ]


def test_watermark_filter_is_pushed_down_to_staging_scan(spark, folders):
    incremental_df = Inputs(spark, folders["small"]).staged_later(CUSTOMER)
    new_df, _ = loading.split_by_watermark(
        incremental_df, loaded(spark, folders["small"], CUSTOMER), CUSTOMER.key
    )
    assert "PushedFilters: [Or(GreaterThan(created_date" in plan(new_df)


def test_incremental_cycle_writes_only_changed_masters_and_sales(either_spark):
    warehouse = Warehouse(either_spark)
    initial_customers = make_dissimilar_customers(50)
    initial_sales = [
        staged(SALES, sale_id, customer_id=f"key{sale_id % 50}")
        for sale_id in range(200)
    ]
    Cycle(warehouse, 1).run(
        frame(either_spark, "stg_customer", initial_customers),
        frame(either_spark, "stg_sales", initial_sales),
    )
    files_by_table = {
        table: set(warehouse.read(table).inputFiles())
        for table in (CUSTOMERS.master_table, LINKED_SALES)
    }

    # One new customer matches a master. The other is unmatched but reuses a business key, whose four sales are relinked to it.
    new_customers = [
        initial_customers[0] | {"id": 50, "customer_id": "new", **LATER_TIMESTAMPS},
        named(51, "Zed", customer_id="key1", **LATER_TIMESTAMPS),
    ]
    new_sales_df = frame(
        either_spark,
        "stg_sales",
        [staged(SALES, 200, customer_id="key2", **LATER_TIMESTAMPS)],
    )
    Cycle(warehouse, 2).run(
        frame(either_spark, "stg_customer", new_customers), new_sales_df
    )
    for (table, files_before), (written_rows, total_rows) in zip(
        files_by_table.items(), [(3, 52), (5, 201)]
    ):
        files_after = set(warehouse.read(table).inputFiles())
        assert (
            files_before < files_after and warehouse.read(table).count() == total_rows
        )
        assert (
            either_spark.read.parquet(*files_after - files_before).count()
            == written_rows
        )


def test_matching_records_always_share_an_index_key(spark, folders):
    low_threshold_config = {
        8: [["date_of_birth"], [{"column": "first_name", "similarity": 0.2}]]
    }
    rules = (
        *CUSTOMERS.rules,
        *EXTRA_CUSTOMER_RULES,
        *rules_from_config(low_threshold_config),
    )
    records_df = loaded(spark, folders["medium"], CUSTOMER)
    matches = find_matches(records_df, rules).collect()
    for rule in rules:
        keys_by_id = dict(
            match_index.build_match_index(records_df, [rule])
            .select("id", match_index.INDEX_KEYS_COLUMN)
            .collect()
        )
        pairs = [
            (left_id, right_id)
            for left_id, right_id, rule_number in matches
            if rule_number == rule.number
        ]
        assert pairs and all(
            set(keys_by_id[left_id]) & set(keys_by_id[right_id])
            for left_id, right_id in pairs
        )


@pytest.mark.parametrize("stream", ["current", "arrivals", "alerts", "people"])
def test_single_row_micro_batch_cost_is_independent_of_state_size(
    spark, idle, tmp_path, stream
):
    def measure_cost(state_size: int) -> int:
        masters_df = frame(
            spark, "stg_customer", make_dissimilar_customers(state_size)
        ).withColumnRenamed("id", "master_id")
        stream_factory = {
            "current": customers.keep_customers_current,
            "arrivals": partial(customers.recognise_arrivals, masters=masters_df),
            "alerts": customers.raise_duplicate_alerts,
            "people": partial(
                golden.keep_people_current,
                decisions=frame(spark, "review_decisions", []),
                policy=replace(CUSTOMERS, rules=CUSTOMERS.numbered(1, 2)),
            ),
        }[stream]

        def build_stream(warehouse, stream_df):
            return stream_factory(warehouse, stream_df.withColumn("delivery", F.lit(1)))

        source = StreamInput(spark, tmp_path / str(state_size), "stg_customer")
        source.send(*make_dissimilar_customers(state_size))
        restart_job(spark, tmp_path / str(state_size), build_stream, source)
        source.send(make_dissimilar_customers(1)[0] | {"id": -1})
        return count_rows_moved(
            spark,
            lambda: restart_job(
                spark, tmp_path / str(state_size), build_stream, source
            ),
        )

    assert 0 < measure_cost(2000) <= 1.2 * measure_cost(200)


@pytest.mark.parametrize(
    "job",
    [
        "master_attribute_conflicts",
        "split_business_keys",
        "clusters_respecting_rejections",
    ],
)
def test_cost_scales_linearly_with_block_size(spark, idle, tmp_path_factory, job):
    def measure_cost(block_size: int) -> int:
        block_rows = [
            row
            | {"first_name": "Ann", "last_name": row["first_name"], "phone_number": "1"}
            for row in make_dissimilar_customers(block_size)
        ]
        # Each block member also matches a separate record outside the block.
        external_rows = [
            row | {"id": block_size + row["id"], "first_name": None}
            for row in block_rows
        ]
        rejected_pair = [person(-1, "Bob", "Fox"), person(-2, "Bob", "Fox")]
        tables = {
            "stg_customer": block_rows + external_rows + rejected_pair,
            "review_decisions": [make_decision(-1, -2, 4)],
        }
        input_dir = write_tables(tmp_path_factory.mktemp("crowd"), tables)
        return count_rows_moved(
            spark, lambda: all_jobs()[job](spark, input_dir).collect()
        )

    assert 1600 < measure_cost(1600) <= 2.3 * measure_cost(800)


def test_overlapping_masters_in_large_block_avoid_per_member_comparison(spark, idle):
    def measure_cost(block_size: int) -> int:
        lineages = [
            (
                reference_id,
                ",".join(
                    map(str, [*range(reference_id, block_size), 1000 + reference_id])
                ),
            )
            for reference_id in range(block_size)
        ]
        masters_df = spark.createDataFrame(
            lineages, "reference_id long, merged_ids string"
        )
        pairs_df = spark.createDataFrame(
            [(a, b) for b in range(block_size) for a in range(b)],
            "matched_id_1 long, matched_id_2 long",
        )
        return count_rows_moved(
            spark,
            lambda: masters.find_overlapping_masters(pairs_df, masters_df).collect(),
        )

    assert 200 < measure_cost(200) <= 4.2 * measure_cost(100)


@pytest.mark.parametrize("job", ["match_chain_depth", "cluster_weak_links"])
def test_long_chain_does_not_require_one_iteration_per_edge(
    spark, tmp_path, monkeypatch, job
):
    chain = [
        person(n, "Ann", phone_number=f"5{n // 2}", address=f"{(n + 1) // 2} Row")
        for n in range(300)
    ]
    session, spool_sessions = spark.newSession(), []
    session.conf.set(SMALL_CLUSTER_LINKS.setting, 7)
    monkeypatch.setattr(
        cluster_shapes,
        "spool",
        lambda df: spool_sessions.append(df.sparkSession) or spool(df),
    )
    rows = all_jobs()[job](
        session, write_tables(tmp_path, {"stg_customer": chain})
    ).collect()
    expected = {
        "match_chain_depth": [(n, 0, n, n - 1 if n else None) for n in range(300)],
        "cluster_weak_links": [(n, n + 1, 0, n + 1, 299 - n) for n in range(1, 298)],
    }
    assert sorted(rows) == expected[job] and 0 < spool_sessions.count(session) < 30
