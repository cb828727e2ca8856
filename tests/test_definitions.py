"""Tests that every job expressible in SQL returns exactly the same rows as its SQL definition."""

import pytest

from kinfold import definitions
from kinfold.jobs import all_jobs
from tests.by_hand import to_multiset

DEFINED_JOBS = [name for name in all_jobs() if name in definitions.names()]

# One job per strategy for pruning pairs in an oversized block. Each must handle rejected matches.
PRUNING_JOBS = [
    "customer_clusters",
    "duplicate_masters",
    "golden_value_provenance",
    "ineffective_exclusions",
    "master_attribute_conflicts",
    "master_sales_summary",
    "rule_overlap",
    "source_overlap",
    "split_business_keys",
    "update_clusters",
]

# Jobs that return a fixed set of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_keys": 7,
    "fuzzy_threshold_sweep": 5,
    "load_watermarks": 4,
    "rule_accuracy": 5,
    "staging_profile": 26,
}


@pytest.mark.parametrize("name", all_jobs())
@pytest.mark.parametrize("tables", ["empty"])
def test_job_handles_empty_tables(name, tables, result):
    assert len(result) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
