"""Tests that shuffle volume and storage scale linearly with input size. All records and files are synthetic."""

import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from random import Random
from string import ascii_lowercase

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from kinfold.learning.trust import estimate_source_trust
from kinfold.limits import BROADCAST_BYTES
from kinfold.model import CUSTOMER, SALES
from kinfold.operators import match_index
from kinfold.operators.blocks import generate_block_pairs, with_side_flags
from kinfold.operators.lookup import Lookup
from kinfold.operators.masters import find_master_matches
from kinfold.operators.matching import find_matches_between
from kinfold.operators.minhash import find_similar_texts
from kinfold.operators.spellings import find_similar_spellings
from kinfold.plans.cycle import LINKED_SALES, Cycle
from kinfold.policies import CUSTOMERS, EXTRA_CUSTOMER_RULES
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import get_shared_folder, spool
from kinfold.sources.warehouse import Warehouse
from kinfold.streaming.golden import keep_people_current
from kinfold.streaming.sales import CURRENT_SALES, keep_sales_linked
from kinfold.streaming.sinks import latest_versions
from tests.helpers import frame, sorted_tuples
from tests.made_up import person, staged
from tests.test_streaming import StreamInput, restart_job


def collect_job_metrics(spark, action: Callable[[], object]) -> Counter:
    """Run the action and return its Spark jobs' completed `tasks` and shuffle write `rows` and `bytes`."""
    tag, sc = uuid.uuid4().hex, spark.sparkContext
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, metrics = sc._jsc.sc(), Counter()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        # Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(tasks=stage.numCompleteTasks())
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
    return metrics


def session_with_broadcast_limit(spark, max_bytes: int):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, max_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def word(seed: int, length: int, alphabet: str = ascii_lowercase) -> str:
    return "".join(Random(seed).choices(alphabet, k=length))


def make_long_name_customers(ids: range, name_length: int) -> list[dict]:
    return [
        person(
            n,
            word(2 * n, name_length),
            word(2 * n + 1, name_length),
            address=word(n, 200),
        )
        for n in ids
    ]


@pytest.mark.parametrize(("broadcast_bytes", "bytes_per_key"), [(0, 25), (30_000, 5)])
def test_index_lookup_over_broadcast_limit_does_not_shuffle_a_record_per_key(
    spark, idle, broadcast_bytes, bytes_per_key
):
    session = session_with_broadcast_limit(spark, broadcast_bytes)
    candidates = []
    session.conf.set("spark.sql.shuffle.partitions", 64)
    existing_df, new_df = (
        spool(
            match_index.build_match_index(
                frame(session, "stg_customer", make_long_name_customers(ids, 12)),
                CUSTOMERS.rules,
            )
        )
        for ids in (range(3000), range(2950, 3050))
    )
    metrics = collect_job_metrics(
        spark,
        lambda: candidates.extend(
            sorted_tuples(match_index.find_index_candidates(existing_df, new_df))
        ),
    )
    assert candidates == sorted_tuples(
        existing_df.filter("id >= 2950").drop(match_index.INDEX_KEYS_COLUMN)
    )
    assert (
        metrics["bytes"]
        < bytes_per_key
        * existing_df.select(F.explode(match_index.INDEX_KEYS_COLUMN)).count()
    )


def test_singleton_blocks_are_shuffled_only_for_counting(spark, idle):
    session = session_with_broadcast_limit(spark, 10_000)
    pairs = []
    block_key = F.when(F.col("id") < 2000, F.col("id") % 1000).otherwise(F.col("id"))
    members_df = with_side_flags(session.range(50_000).withColumn("block", block_key))
    metrics = collect_job_metrics(
        spark,
        lambda: pairs.extend(
            sorted_tuples(generate_block_pairs(members_df).filter("id_1 < id_2"))
        ),
    )
    assert pairs == [(n, n + 1000) for n in range(1000)]
    assert metrics["rows"] < 60_000


def test_golden_record_stream_does_not_checkpoint_index_keys(spark, idle, tmp_path):
    def build_stream(warehouse, stream_df):
        decisions_df = frame(spark, "review_decisions", [])
        return keep_people_current(
            warehouse, stream_df.withColumn("delivery", F.lit(1)), decisions_df
        )

    def list_checkpoint_files() -> set[Path]:
        return set(
            Path(get_shared_folder(spark).removeprefix("file:")).glob("rdd-*/part-*")
        )

    customers = make_long_name_customers(range(100), 50)
    source = StreamInput(spark, tmp_path, "stg_customer")
    index_df = match_index.build_match_index(
        frame(spark, "stg_customer", customers), CUSTOMERS.rules
    )
    files_before = list_checkpoint_files()
    source.send(*customers)
    restart_job(spark, tmp_path, build_stream, source)
    checkpoint_bytes = 0
    for part_file in list_checkpoint_files() - files_before:
        # Spark may be deleting checkpoint files concurrently.
        with suppress(FileNotFoundError):
            checkpoint_bytes += part_file.stat().st_size
    assert (
        checkpoint_bytes
        < 8 * index_df.select(F.explode(match_index.INDEX_KEYS_COLUMN)).count()
    )


def test_false_positive_spelling_candidates_are_not_shuffled(spark, idle):
    def count_shuffled_rows(row_count: int) -> int:
        spellings = [("name", 0.8, word(n, 14, "abcde")) for n in range(row_count)]
        spellings_df = with_side_flags(
            spark.createDataFrame(
                spellings, "scope string, threshold double, spelling string"
            )
        )
        return collect_job_metrics(
            spark,
            lambda: find_similar_spellings(spellings_df, many_scopes=False).collect(),
        )["rows"]

    assert 0 < count_shuffled_rows(16_000) <= 4.4 * count_shuffled_rows(4000)


def test_false_positive_lsh_band_collisions_are_not_shuffled(spark, idle):
    def count_shuffled_rows(row_count: int) -> int:
        texts_df = spark.createDataFrame(
            [(n, f"{word(0, 35)} {word(n + 1, 25)}") for n in range(row_count)],
            ["id", "text"],
        )
        return collect_job_metrics(
            spark, lambda: find_similar_texts(texts_df, F.col("text"), 0.7).collect()
        )["rows"]

    assert 0 < count_shuffled_rows(2000) <= 4.6 * count_shuffled_rows(500)


def test_extra_trust_iterations_shuffle_only_conflicting_values(spark, idle):
    id_col = F.col("id")
    claims_df = spark.range(20_000).select(
        F.floor(id_col / 2).alias("cluster_id"),
        F.when(id_col % 2 == 0, "crm").otherwise("store").alias("source_system"),
        F.lit("address").alias("attribute"),
        F.lit(0).alias("grade"),
        F.when(id_col < 20, id_col).otherwise(0).cast("string").alias("value"),
        F.lit(1).alias("records"),
    )
    one_pass_rows, three_pass_rows = (
        collect_job_metrics(
            spark, lambda passes=passes: estimate_source_trust(claims_df, passes)
        )["rows"]
        for passes in (1, 3)
    )
    assert three_pass_rows - one_pass_rows < 1000
    assert sorted_tuples(estimate_source_trust(claims_df).rows) == [
        ("crm", "address", 0.999, 10_000),
        ("store", "address", 0.999, 10_000),
    ]


def test_sales_micro_batch_shuffles_customer_keys_once(spark, idle, tmp_path):
    session = session_with_broadcast_limit(spark, 10_000)
    key_count = 5000
    keys_df = (
        session.range(key_count)
        .select(F.format_string("key%d", "id"), "id")
        .toDF("customer_id", "customer_master_id")
    )
    lookup = Lookup(keys_df, "customer_id")
    source = StreamInput(session, tmp_path, "stg_sales")

    def build_stream(warehouse, stream_df):
        return keep_sales_linked(
            warehouse, stream_df.withColumn("delivery", F.lit(1)), lookup
        )

    for sale_id in (1, 2):
        source.send(staged(SALES, sale_id, customer_id=f"key{sale_id}"))
        assert (
            collect_job_metrics(
                spark, lambda: restart_job(session, tmp_path, build_stream, source)
            )["rows"]
            < 1.1 * key_count
        )
    linked_df = restart_job(session, tmp_path, build_stream, source).read(CURRENT_SALES)
    assert sorted_tuples(linked_df, "id", "customer_master_id") == [(1, 1), (2, 2)]


def test_coarser_index_keys_preserve_all_matches(spark, folders):
    records_df = Inputs(spark, folders["small"]).staged(CUSTOMER)
    existing_df = records_df.filter("id % 3 > 0")
    new_df = records_df.filter("id % 3 = 0")
    expected = sorted_tuples(
        find_matches_between(existing_df, new_df, EXTRA_CUSTOMER_RULES)
    )
    assert {rule for _, _, rule in expected} == {5, 6, 7}
    masters_df = existing_df.withColumnRenamed("id", "reference_id")
    assert (
        sorted_tuples(
            find_master_matches(masters_df, records_df, new_df, EXTRA_CUSTOMER_RULES)
        )
        == expected
    )


def test_read_after_large_upsert_does_not_shuffle_unchanged_rows(spark, idle):
    session = session_with_broadcast_limit(spark, 10_000)
    actual = []
    warehouse = Warehouse(session)
    key = F.nullif("id", F.lit(0)).alias("key")
    warehouse.save(
        "rows", session.range(20_000).select(key, F.lit("old").alias("value"))
    )
    with warehouse.change() as transaction:
        transaction.upsert(
            "rows", session.range(500).select(key, F.lit("new").alias("value")), ["key"]
        )
    assert (
        collect_job_metrics(
            spark, lambda: actual.extend(sorted_tuples(warehouse.read("rows")))
        )["rows"]
        < 2500
    )
    assert actual == [(n or None, "new" if n < 500 else "old") for n in range(20_000)]


def test_multi_file_sales_are_shuffled_once_when_linked_to_masters(
    spark, idle, tmp_path
):
    session = session_with_broadcast_limit(spark, 100)
    row_count = 40_000
    generated_df = frame(session, "stg_sales", [staged(SALES, 0)]).withColumn(
        "id", F.explode(F.expr(f"sequence(1L, {row_count})"))
    )
    key_columns = {
        "transaction_id": F.expr("sha2(string(id), 256)"),
        "customer_id": F.expr("concat('key', id % 5)"),
    }
    generated_df.withColumns(key_columns).repartition(4).write.parquet(
        str(tmp_path / "stg_sales.parquet")
    )
    customers_df = frame(session, "stg_customer", make_long_name_customers(range(5), 9))
    warehouse = Warehouse(session)
    sales_df = Inputs(session, str(tmp_path)).staged(SALES)
    assert (
        collect_job_metrics(
            spark, lambda: Cycle(warehouse).run(customers_df, sales_df)
        )["rows"]
        < 1.2 * row_count
    )
    assert warehouse.read(LINKED_SALES).count() == row_count


def test_single_version_rows_are_not_shuffled(spark, idle):
    def make_versions_df(row_count: int, delivery: int):
        values = {
            "updated_date": F.lit(1),
            "version_count": F.lit(1),
            "delivery": F.lit(delivery),
        }
        return spark.range(row_count).withColumns(
            {**values, "text": F.expr("sha1(string(id))")}
        )

    latest_rows = []
    columns = ("id", "delivery", "version_count")
    existing_df = make_versions_df(10, 2)
    new_df = make_versions_df(20_000, 1)
    assert (
        collect_job_metrics(
            spark,
            lambda: latest_rows.extend(latest_versions(existing_df, new_df).collect()),
        )["bytes"]
        < 15 * 20_000
    )
    expected = [(n, 2, 2) if n < 10 else (n, 1, 1) for n in range(20_000)]
    assert (
        sorted(tuple(row[name] for name in columns) for row in latest_rows) == expected
    )
