"""Tests for ingesting flat files from an inbox directory. All data, including malformed records, is synthetic."""

import os
import random

import pytest

from kinfold.model import SALES
from kinfold.sources.warehouse import Warehouse
from kinfold.streaming.replay import run_available_now
from kinfold.streaming.sales import IMPORTED_SALES, watch_sales_inbox
from tests.helpers import sorted_tuples
from tests.made_up import write_tables


def write_inbox_file(inbox_dir, entity, file_name: str, content: str) -> None:
    (inbox_dir / entity.name).mkdir(parents=True, exist_ok=True)
    (inbox_dir / entity.name / file_name).write_bytes(content.encode())


def test_inbox_stream_ingests_files_with_any_name(spark, tmp_path):
    root, expected = Warehouse(spark).root, []
    for file_names in (["1_a.csv", "1_b.csv"], ["1_c.csv", "sales.csv"]):
        for file_name in file_names:
            write_inbox_file(
                tmp_path, SALES, file_name, f"Transaction,,,,,,,\n{file_name},,,,,,,\n"
            )
        expected += [(file_name, file_name, 1) for file_name in file_names]
        run_available_now(watch_sales_inbox(Warehouse(spark, root), str(tmp_path)))
        imported_df = Warehouse(spark, root).read(IMPORTED_SALES)
        assert (
            sorted_tuples(imported_df, "transaction_id", "file_name", "record_number")
            == expected
        )
