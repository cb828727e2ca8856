"""Test streaming jobs across restarts and failures, using synthetic data."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kinfold.model import SALES
from kinfold.operators.lookup import Lookup
from kinfold.sources.warehouse import Warehouse
from kinfold.streaming import customers, golden, sales
from kinfold.streaming.replay import run_available_now
from tests.helpers import frame, sorted_tuples
from tests.made_up import BASE_TIME, person, staged


class StreamInput:
    """A Parquet file stream source for one input table."""

    def __init__(self, spark, folder, table: str) -> None:
        self.spark = spark
        self.folder = str(folder / table)
        self.table = table
        self.send()

    def send(self, *rows: dict) -> None:
        frame(self.spark, self.table, list(rows)).write.mode("append").parquet(
            self.folder
        )

    def stream(self):
        return self.spark.readStream.schema(
            frame(self.spark, self.table, []).schema
        ).parquet(self.folder)


def restart_job(
    spark, folder, job, *sources: StreamInput, fail: str | None = None
) -> Warehouse:
    """Run a job from persisted state only. Set `fail` to inject a failure just 'before' or 'after' a batch commit."""
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    publish = warehouse._manifests.publish_text

    def publish_and_fail(name: str, text: str) -> None:
        if fail == "after":
            publish(name, text)
        raise OSError("stopped for the test")

    if fail:
        warehouse._manifests.publish_text = publish_and_fail
    run_available_now(job(warehouse, *(source.stream() for source in sources)))
    return warehouse


@pytest.mark.parametrize("fail", ["before", "after"])
def test_failed_batch_is_applied_exactly_once_and_resent_sales_are_deduplicated(
    spark, tmp_path, fail
):
    def make_sale(record_id: int, transaction_id: str) -> dict:
        values = {
            "customer_id": "c",
            "transaction_date": date(2024, 1, 1),
            "total_amount": Decimal(5),
        }
        return staged(SALES, record_id, transaction_id=transaction_id, **values)

    countries = Lookup(
        spark.sql("SELECT 'c' AS customer_id, 'Avalon' AS country"), "customer_id"
    )
    job = partial(sales.keep_daily_revenue, countries=countries)
    source = StreamInput(spark, tmp_path, "stg_sales")
    source.send(make_sale(1, "a"), make_sale(2, "b"))
    with pytest.raises(StreamingQueryException):
        restart_job(spark, tmp_path, job, source, fail=fail)
    source.send(make_sale(3, " a "), make_sale(4, "c"))
    totals = restart_job(spark, tmp_path, job, source).read(sales.DAILY_REVENUE)
    assert sorted_tuples(totals, "country", "sale_count", "amount") == [
        ("Avalon", 3, 15)
    ]


def test_duplicate_alert_is_emitted_when_second_record_arrives(spark, tmp_path):
    source = StreamInput(spark, tmp_path, "stg_customer")
    expected = {3: [], 1: [(1, 3)], 2: [(1, 2), (1, 3), (2, 3)]}
    for record_id, pairs in expected.items():
        source.send(person(record_id, "Ann", phone_number="1"))
        alerts = restart_job(
            spark, tmp_path, customers.raise_duplicate_alerts, source
        ).read(customers.DUPLICATE_ALERTS)
        assert sorted_tuples(alerts, "matched_id_1", "matched_id_2") == pairs


def test_early_sale_is_held_released_then_retracted_by_older_customer_record(
    spark, tmp_path
):
    sales_source = StreamInput(spark, tmp_path, "stg_sales")
    customer_source = StreamInput(spark, tmp_path, "stg_customer")

    def run_and_get_early_sales() -> list[tuple]:
        warehouse = restart_job(
            spark, tmp_path, sales.hold_early_sales, sales_source, customer_source
        )
        return sorted_tuples(
            sales.find_early_sales(warehouse), "status", "wait_seconds"
        )

    sales_source.send(staged(SALES, 1, customer_id="c"))
    assert run_and_get_early_sales() == [("waiting", None)]
    customer_source.send(
        person(1, customer_id="c", created_date=BASE_TIME + timedelta(seconds=90.9))
    )
    assert run_and_get_early_sales() == [("released", 90)]
    customer_source.send(person(2, customer_id="c"))
    assert run_and_get_early_sales() == []


def test_updated_record_splits_its_cluster_and_merges_into_another(spark, tmp_path):
    source = StreamInput(spark, tmp_path, "stg_customer")
    decisions = frame(spark, "review_decisions", [])

    def job(warehouse, rows):
        return golden.keep_people_current(
            warehouse, rows.withColumn("delivery", F.lit(1)), decisions
        )

    def run_and_get_golden_records() -> list[tuple]:
        return sorted_tuples(
            restart_job(spark, tmp_path, job, source).read(golden.PEOPLE),
            "cluster_id",
            "cluster_size",
            "address",
        )

    linking_record = person(2, "Ann", phone_number="1", address="1 Elm")
    source.send(
        person(1, "Ann", phone_number="1"),
        linking_record,
        person(3, "Ann", address="1 Elm"),
        person(4, "Ann", address="2 Oak"),
    )
    assert run_and_get_golden_records() == [(1, 3, "1 Elm"), (4, 1, "2 Oak")]
    source.send(
        person(2, "Ann", address="2 Oak", updated_date=BASE_TIME + timedelta(1))
    )
    assert run_and_get_golden_records() == [
        (1, 1, None),
        (2, 2, "2 Oak"),
        (3, 1, "1 Elm"),
    ]
