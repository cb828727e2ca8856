"""Test report and streaming jobs against hand-computed results for five synthetic customers and six sales."""

from datetime import date
from decimal import Decimal

import pytest

from kinfold.jobs import all_jobs
from kinfold.model import SALES
from tests.helpers import sorted_tuples
from tests.made_up import person, staged, write_tables

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)

# Record 1 matches 2 by phone and 2 matches 3 by address, so master 1 contains records 1 and 2, master 2 contains 2 and 3,
# and masters 3 and 4 are singletons for records 4 and 5. Business key "a" maps to masters 1 and 3, and "b" to 1 and 2.
CUSTOMER_ROWS = [
    person(1, "Ann", customer_id="a", phone_number="1", country="Avalon"),
    person(
        2,
        "Ann",
        customer_id="b",
        phone_number="1",
        address="1 Elm",
        country="Brigadoon",
    ),
    person(
        3,
        "Ann",
        customer_id="c",
        address="1 Elm",
        country="Camelot",
        source_system="CRM",
    ),
    person(4, "Bob", customer_id="a", country="Avalon"),
    person(5, "Cat", customer_id="d"),
]
SALES_ROWS = [
    staged(
        SALES,
        sale_id,
        customer_id=customer_id,
        transaction_date=day,
        total_amount=Decimal(amount),
        currency="EUR",
    )
    for sale_id, (customer_id, day, amount) in enumerate(
        [
            ("a", MARCH, 1),
            ("b", MARCH, 2),
            ("c", MARCH, 4),
            ("c", APRIL, 8),
            ("x", APRIL, 16),
            (None, APRIL, 32),
        ]
    )
]

EXPECTED = {
    "split_business_keys": (
        (
            "customer_id",
            "record_count",
            "master_count",
            "chosen_master_id",
            "sale_count",
        ),
        [("a", 2, 2, 3, 1), ("b", 1, 2, 2, 1)],
    ),
    "master_attribute_conflicts": (
        (
            "reference_id",
            "attribute",
            "distinct_values",
            "top_value",
            "top_count",
            "golden_count",
        ),
        [(1, "country", 2, "Avalon", 1, 1), (2, "country", 2, "Brigadoon", 1, 1)],
    ),
    "master_sales_summary": (
        ("customer_master_id", "country", "sale_count", "amount", "key_count"),
        [(2, "Camelot", 3, 14, 2), (3, "Avalon", 1, 1, 1)],
    ),
    "sales_reconciliation": (
        ("fate", "sale_count", "amount"),
        [("linked", 4, 15), ("no_customer_key", 1, 32), ("unknown_customer", 1, 16)],
    ),
    "stream_daily_revenue": (
        ("transaction_date", "country", "sale_count", "amount"),
        [(MARCH, "Avalon", 1, 1), (MARCH, "Camelot", 2, 6), (APRIL, "Camelot", 1, 8)],
    ),
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_computed_result(spark, tmp_path, job):
    columns, expected_rows = EXPECTED[job]
    input_dir = write_tables(
        tmp_path, {"stg_customer": CUSTOMER_ROWS, "stg_sales": SALES_ROWS}
    )
    assert sorted_tuples(all_jobs()[job](spark, input_dir), *columns) == expected_rows
