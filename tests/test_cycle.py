"""Tests for the persisted MDM cycle: tables, flags, reruns and resuming. All customer data is synthetic."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kinfold.model import CUSTOMER, LINEAGE_COLUMNS, MATCH_COLUMNS, PRODUCT, SALES
from kinfold.operators.matching import find_matches
from kinfold.plans.corrections import fold_duplicates, unmerge
from kinfold.plans.cycle import LINKED_SALES, STEPS, Cycle, CycleOrderError
from kinfold.policies import CUSTOMERS, PRODUCTS
from kinfold.rules import RuleError, rules_from_config
from kinfold.sources.warehouse import Warehouse
from tests.helpers import frame, sorted_tuples
from tests.made_up import BASE_TIME, make_decision, person, staged

FIRST_TIME = datetime(2024, 4, 1)
SECOND_TIME = datetime(2024, 5, 1)
LATER_TIMESTAMPS = {
    "created_date": BASE_TIME + timedelta(1),
    "updated_date": BASE_TIME + timedelta(1),
}
EXACT_MATCH_POLICY = replace(CUSTOMERS, rules=CUSTOMERS.numbered(1, 2, 3))


def named(record_id: int, name: str, **values) -> dict:
    return person(
        record_id, name, "Lee", email_address=f"{name}@mail.example", **values
    )


FIRST_DELIVERY = [
    named(1, "Ann"),
    named(2, "Ann"),
    named(3, "Bob"),
    named(9, "Eve", customer_id="  "),
]
SECOND_DELIVERY = [
    named(4, "Bob", address="9 Elm", **LATER_TIMESTAMPS),
    named(5, "Cat", **LATER_TIMESTAMPS),
    named(6, "Cat", **LATER_TIMESTAMPS),
    named(7, "Ann", **LATER_TIMESTAMPS),
]
SALES_ROWS = [
    staged(SALES, 1, customer_id="key2"),
    staged(SALES, 2, customer_id="key4"),
    staged(SALES, 3),
]


def snapshot_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {table: sorted_tuples(warehouse.read(table)) for table in warehouse.tables}


def run(
    spark, root: str, cycle_number: int, run_time: datetime | None = None, **options
) -> Warehouse:
    warehouse = Warehouse(spark, root)
    customers_df = frame(
        spark,
        "stg_customer",
        FIRST_DELIVERY if cycle_number == 1 else FIRST_DELIVERY + SECOND_DELIVERY,
    )
    decisions_df = frame(
        spark, "review_decisions", [make_decision(2, 1, 1), make_decision(1, 2, 9)]
    )
    Cycle(warehouse, cycle_number, run_time).run(
        customers_df, frame(spark, "stg_sales", SALES_ROWS), decisions_df, **options
    )
    return warehouse


@pytest.fixture(scope="module")
def two_cycles(spark) -> Warehouse:
    return run(
        spark, run(spark, Warehouse(spark).root, 1, FIRST_TIME).root, 2, SECOND_TIME
    )


def test_masters_after_two_cycles(two_cycles):
    columns = (
        "master_id",
        "reference_id",
        *LINEAGE_COLUMNS,
        "address",
        "created_date",
        "updated_date",
    )
    assert sorted_tuples(two_cycles.read("customer_master"), *columns) == [
        (1, 1, "1,2,2,7,7,7", "2,4,2,4,1,2,4", None, FIRST_TIME, SECOND_TIME),
        (2, 3, None, None, "9 Elm", FIRST_TIME, SECOND_TIME),
        (3, 4, None, None, "9 Elm", SECOND_TIME, SECOND_TIME),
        (4, 5, None, None, None, SECOND_TIME, SECOND_TIME),
        (5, 6, None, None, None, SECOND_TIME, SECOND_TIME),
    ]


def test_all_matches_are_retained_as_closed_history(two_cycles):
    history_df = two_cycles.read("customer_matches")
    expected = [
        (*pair, rule, False, (*pair, rule) == (1, 2, 1), run_time)
        for pair, run_time in (
            ((1, 2), FIRST_TIME),
            ((1, 7), SECOND_TIME),
            ((3, 4), SECOND_TIME),
        )
        for rule in (1, 2, 4)
    ]
    assert (
        sorted_tuples(
            history_df, *MATCH_COLUMNS, "to_be_merged", "is_rejected", "created_date"
        )
        == expected
    )
    assert len(set(sorted_tuples(history_df, "id"))) == len(expected)


def test_flags_quarantine_and_reports(two_cycles):
    assert sorted_tuples(two_cycles.read("customer"), "id", "mdm_complete") == [
        (n, True) for n in range(1, 8)
    ]
    assert sorted_tuples(two_cycles.read("sales"), "id", "mdm_complete") == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert sorted_tuples(two_cycles.read(LINKED_SALES), "id", "customer_master_id") == [
        (1, 1),
        (2, 3),
    ]
    assert sorted_tuples(two_cycles.read("customer_quarantine"), "id", "outcome") == [
        (9, "blank_key")
    ]
    outcomes_df = two_cycles.read("customer_decision_outcomes")
    assert sorted_tuples(outcomes_df, "rule_number", "outcome") == [
        (1, "reversed"),
        (9, "not_found"),
    ]


def test_cycles_and_steps_are_idempotent(spark, two_cycles):
    before = snapshot_tables(two_cycles)
    assert {
        run(spark, two_cycles.root, cycle_number).version for cycle_number in (1, 2)
    } == {two_cycles.version}
    cycle = Cycle(two_cycles, 2)
    cycle.load(
        frame(spark, "stg_customer", FIRST_DELIVERY + SECOND_DELIVERY),
        CUSTOMER.name,
        CUSTOMER.key,
    )
    cycle.match(CUSTOMERS)
    cycle.merge(CUSTOMERS)
    cycle.close(CUSTOMERS)
    cycle.link()
    assert snapshot_tables(two_cycles) == before


def test_resuming_after_each_step_matches_uninterrupted_run(spark, two_cycles):
    root = Warehouse(spark).root
    for cycle_number, run_time in ((1, FIRST_TIME), (2, SECOND_TIME)):
        for step in STEPS:
            resumed = run(
                spark,
                root,
                cycle_number,
                run_time if step == STEPS[0] else None,
                stop_after=step,
            )
    for table in ("customer", "customer_master", "sales", LINKED_SALES):
        assert sorted_tuples(resumed.read(table)) == sorted_tuples(
            two_cycles.read(table)
        )
    assert sorted_tuples(resumed.read("customer_matches").drop("id")) == sorted_tuples(
        two_cycles.read("customer_matches").drop("id")
    )


def test_out_of_order_steps_raise(spark):
    warehouse = Warehouse(spark)
    customers_df = frame(spark, "stg_customer", FIRST_DELIVERY)
    with pytest.raises(CycleOrderError):
        Cycle(warehouse).merge(EXACT_MATCH_POLICY)
    Cycle(warehouse).master(EXACT_MATCH_POLICY, customers_df, stop_after="merge")
    with pytest.raises(CycleOrderError):
        Cycle(warehouse, 2).master(EXACT_MATCH_POLICY, customers_df)


def test_load_applies_watermarks_to_any_table(spark):
    def make_staging_df(*rows: tuple):
        timestamped_rows = [
            (n, key, BASE_TIME + timedelta(created), BASE_TIME + timedelta(updated))
            for n, key, created, updated in rows
        ]
        schema = "id long, code string, created_date timestamp_ntz, updated_date timestamp_ntz"
        return spark.createDataFrame(timestamped_rows, schema)

    cycle = Cycle(Warehouse(spark))
    cycle.load(make_staging_df((1, " a  b ", 0, 0)), "depot", "code")
    incremental_df = make_staging_df(
        (1, "x", 0, 1),
        (2, "x", 0, 0),
        (3, "x", 1, 0),
        (4, "x", -1, 1),
        (5, "x", -1, -1),
        (6, " ", 2, 2),
    )
    outcomes = ["id_conflict", "stale", "loaded", "loaded", "stale", "blank_key"]
    assert sorted_tuples(
        cycle.load(incremental_df, "depot", "code"), "id", "outcome"
    ) == list(enumerate(outcomes, start=1))
    cycle.load(incremental_df, "depot", "code")
    assert sorted_tuples(cycle.warehouse.read("depot"), "id", "code") == [
        (1, "a b"),
        (3, "x"),
        (4, "x"),
    ]
    assert sorted_tuples(cycle.warehouse.read("depot_quarantine"), "id") == [(1,), (6,)]


def test_upsert_is_idempotent_and_propagates_to_golden_record(spark):
    warehouse = Warehouse(spark)
    Cycle(warehouse).master(
        EXACT_MATCH_POLICY, frame(spark, "stg_customer", FIRST_DELIVERY)
    )
    cycle = Cycle(warehouse, 2)
    update_df = frame(
        spark, "stg_customer", [named(3, "Bob", address="2 Oak", **LATER_TIMESTAMPS)]
    )
    for _ in range(2):
        cycle.load(update_df, CUSTOMER.name, CUSTOMER.key, replace_edited=True)
        assert sorted_tuples(warehouse.read("customer"), "id", "mdm_complete") == [
            (1, True),
            (2, True),
            (3, False),
        ]
    cycle.master(EXACT_MATCH_POLICY, update_df)
    assert sorted_tuples(
        warehouse.read("customer_master"), "reference_id", "address"
    ) == [(1, None), (3, "2 Oak")]


def test_failed_rule_is_reported_and_other_rules_still_apply(spark):
    policy = replace(
        CUSTOMERS,
        rules=(*CUSTOMERS.numbered(1), *rules_from_config({8: [["shoe_size"]]})),
    )
    warehouse = Warehouse(spark)
    Cycle(warehouse).master(
        policy, frame(spark, "stg_customer", FIRST_DELIVERY), stop_after="match"
    )
    assert sorted_tuples(warehouse.read("customer_matches"), *MATCH_COLUMNS) == [
        (1, 2, 1)
    ]
    assert sorted_tuples(
        warehouse.read("customer_rule_failures"), "cycle", "rule_number"
    ) == [(1, 8)]
    Cycle(warehouse).merge(policy, skip_failed_rules=True)
    assert sorted_tuples(warehouse.read("customer_master"), "merged_ids") == [
        (None,),
        ("1,2",),
    ]


def test_unmatched_update_still_propagates_to_master_and_sales(spark):
    warehouse = Warehouse(spark)
    sales_df = frame(spark, "stg_sales", [staged(SALES, 1, customer_id="moved")])
    Cycle(warehouse).run(frame(spark, "stg_customer", FIRST_DELIVERY), sales_df)
    updated_customer = person(
        3,
        "Bob",
        "Moore",
        email_address="new@mail.example",
        customer_id="moved",
        **LATER_TIMESTAMPS,
    )
    Cycle(warehouse, 2).run(
        frame(
            spark,
            "stg_customer",
            [named(1, "Ann", **LATER_TIMESTAMPS), updated_customer],
        ),
        sales_df,
        replace_edited=True,
    )
    golden_records = sorted_tuples(
        warehouse.read("customer_master"),
        "reference_id",
        "merged_ids",
        "last_name",
        "email_address",
    )
    assert golden_records == [
        (1, "1,2,2,2", "Lee", "Ann@mail.example"),
        (3, None, "Moore", "new@mail.example"),
    ]
    assert warehouse.read("customer_matches").filter("cycle = 2").isEmpty()
    assert sorted_tuples(warehouse.read(LINKED_SALES), "id", "customer_master_id") == [
        (1, 2)
    ]


def test_failed_rule_is_retried_and_reviewed_before_merge(
    spark, monkeypatch, two_cycles
):
    def find_matches_with_failure(records, rules):
        matches_df = find_matches(records, rules)
        if not any(root in file for file in records.inputFiles()):
            return matches_df
        return matches_df.filter(
            F.when(
                F.col("rule_number") == 1, F.raise_error("lost for the test")
            ).isNull()
        )

    root = Warehouse(spark).root
    with monkeypatch.context() as patched, pytest.raises(
        CycleOrderError, match=r"rules \[1\] failed"
    ):
        patched.setattr("kinfold.plans.cycle.find_matches", find_matches_with_failure)
        run(spark, root, 1, FIRST_TIME)
    assert not Warehouse(spark, root).has("customer_master")
    resumed = run(spark, run(spark, root, 1).root, 2, SECOND_TIME)
    assert sorted_tuples(resumed.read("customer_master")) == sorted_tuples(
        two_cycles.read("customer_master")
    )
    assert sorted_tuples(resumed.read("customer_matches").drop("id")) == sorted_tuples(
        two_cycles.read("customer_matches").drop("id")
    )


def test_second_cycle_acts_as_initial_load_after_empty_first_delivery(spark):
    warehouse = Warehouse(spark)
    for cycle_number, rows in enumerate([[], SECOND_DELIVERY], start=1):
        Cycle(warehouse, cycle_number).master(
            EXACT_MATCH_POLICY, frame(spark, "stg_customer", rows)
        )
    golden_records = sorted_tuples(
        warehouse.read("customer_master"), "master_id", "reference_id", "merged_ids"
    )
    assert golden_records == [(1, 5, "5,6,6"), (2, 4, None), (3, 7, None)]


@pytest.mark.parametrize(
    "config",
    [
        {"rules": {5: [["shoe_size"]]}},
        {"cleansing": {"shoe_size": "words"}},
        {"cleansing": {"address": "x"}},
        {"x": 1},
    ],
)
def test_config_with_unknown_names_raises(config):
    with pytest.raises(RuleError, match="unknown"):
        CUSTOMERS.configured(config)


def test_master_deduplication_redirects_idempotently_and_never_reuses_ids(spark):
    warehouse = run(spark, run(spark, Warehouse(spark).root, 1).root, 2)
    for _ in range(2):
        assert sorted_tuples(fold_duplicates(Cycle(warehouse, 2), CUSTOMERS)) == [
            (3, 2),
            (5, 4),
        ]
        assert sorted_tuples(
            warehouse.read(LINKED_SALES), "id", "customer_master_id"
        ) == [(1, 1), (2, 2)]
    with pytest.raises(CycleOrderError, match="retraced"):
        unmerge(Cycle(warehouse, 2), CUSTOMERS, frame(spark, "review_decisions", []))

    latest_timestamps = dict.fromkeys(LATER_TIMESTAMPS, BASE_TIME + timedelta(2))
    sales_df = frame(
        spark, "stg_sales", [staged(SALES, 4, customer_id="key6", **latest_timestamps)]
    )
    Cycle(warehouse, 3).run(
        frame(spark, "stg_customer", [named(8, "Dan", **latest_timestamps)]), sales_df
    )
    golden_records = sorted_tuples(
        warehouse.read("customer_master").filter("master_id > 1"),
        "master_id",
        *LINEAGE_COLUMNS,
    )
    assert golden_records == [(2, "3,4", "0"), (4, "5,6", "0"), (6, None, None)]
    assert sorted_tuples(warehouse.read(LINKED_SALES), "id", "customer_master_id") == [
        (1, 1),
        (2, 2),
        (4, 4),
    ]


def test_review_view_and_survivorship_for_single_reference(spark):
    birth_date = date(1980, 1, 1)
    customers = [
        person(
            1,
            "Jon",
            "Doe",
            phone_number="555-1",
            date_of_birth=birth_date,
            country="US",
            source_system="CRM",
        ),
        person(
            2,
            "Jonathan",
            "Doe",
            email_address="not-an-email",
            date_of_birth=birth_date,
            source_system="CRM",
        ),
        person(
            3,
            "Jon",
            "Dough",
            email_address="j@mail.example",
            phone_number="+15550100",
            date_of_birth=birth_date,
        ),
    ]
    cycle = Cycle(Warehouse(spark))
    cycle.master(
        EXACT_MATCH_POLICY, frame(spark, "stg_customer", customers), stop_after="match"
    )
    Cycle(cycle.warehouse, 2).match(EXACT_MATCH_POLICY)
    assert cycle.warehouse.read("customer_matches").count() == 4

    cycle.review_view(EXACT_MATCH_POLICY)
    review_df = spark.sql(
        "SELECT line_number, matched_id, first_name FROM customer_match_review"
    )
    assert sorted_tuples(review_df) == [
        (1, None, "Jon"),
        (2, 3, "Jon"),
        (3, 2, "Jonathan"),
    ]
    Cycle(cycle.warehouse, 2).merge(EXACT_MATCH_POLICY)
    expected = (
        "1,3,2",
        "2,2,2,2",
        "Jonathan",
        "Doe",
        "not-an-email",
        "+15550100",
        None,
        birth_date,
        None,
        "US",
    )
    assert sorted_tuples(
        cycle.warehouse.read("customer_master"), *LINEAGE_COLUMNS, *CUSTOMERS.attributes
    ) == [expected]


def test_selected_references_are_merged_first(spark):
    customers_df = frame(
        spark,
        "stg_customer",
        [named(n, name) for n, name in enumerate(["Ann"] * 2 + ["Bob"] * 3, start=1)],
    )
    cycle = Cycle(Warehouse(spark))
    policy = replace(CUSTOMERS, rules=CUSTOMERS.numbered(1))
    cycle.master(policy, customers_df, stop_after="match")
    report_df = cycle.merge_chosen(
        policy, spark.createDataFrame([(4,), (4,), (5,), (None,)], "reference_id long")
    )
    assert sorted_tuples(report_df) == [(4, "merged", 2), (5, "not_found", 0)]
    assert sorted_tuples(
        cycle.warehouse.read("customer_matches").filter("to_be_merged"), *MATCH_COLUMNS
    ) == [(1, 2, 1), (3, 5, 1)]
    cycle.master(policy, customers_df)
    masters_df = cycle.warehouse.read("customer_master")
    assert sorted_tuples(masters_df, "master_id", "merged_ids") == [
        (1, "4,5"),
        (2, "1,2"),
        (3, "3,5"),
    ]


def test_unmerge_applies_late_rejections_idempotently(spark):
    cycle = Cycle(Warehouse(spark))
    cycle.master(EXACT_MATCH_POLICY, frame(spark, "stg_customer", FIRST_DELIVERY))
    decisions_df = frame(
        spark, "review_decisions", [make_decision(1, 2, 1), make_decision(2, 1, 2)]
    )
    for expected_changes in ([(1, "updated"), (2, "inserted")], []):
        assert (
            sorted_tuples(
                unmerge(cycle, EXACT_MATCH_POLICY, decisions_df),
                "reference_id",
                "change",
            )
            == expected_changes
        )
        masters_df = cycle.warehouse.read("customer_master")
        assert sorted_tuples(masters_df, "master_id", "reference_id", "merged_ids") == [
            (1, 1, None),
            (2, 3, None),
            (3, 2, None),
        ]


def test_record_history_is_idempotent(spark):
    cycle = Cycle(Warehouse(spark))
    cycle.master(EXACT_MATCH_POLICY, frame(spark, "stg_customer", FIRST_DELIVERY))
    assert [cycle.record_history(EXACT_MATCH_POLICY).count() for _ in range(2)] == [
        2,
        2,
    ]


def test_incremental_products_match_on_column_not_stored_in_master(spark):
    warehouse = Warehouse(spark)
    for cycle_number, values in enumerate(
        [{"product_name": "Lamp"}, {"product_name": "Light", **LATER_TIMESTAMPS}],
        start=1,
    ):
        products_df = frame(
            spark,
            "stg_product",
            [staged(PRODUCT, cycle_number, product_id="p", category="Home", **values)],
        )
        Cycle(warehouse, cycle_number).master(
            PRODUCTS, products_df, grow_singletons=True
        )
    assert sorted_tuples(
        warehouse.read("product_master"), "merged_ids", "product_name"
    ) == [("1,2", "Light")]
