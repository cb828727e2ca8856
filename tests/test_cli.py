"""End-to-end CLI tests that run a cycle on synthetic files."""

import json

import pytest

from kinfold.cli import main
from kinfold.jobs import all_jobs
from kinfold.sources.warehouse import Warehouse
from tests.helpers import sorted_tuples

FILES = {
    "customer": "Header\nc1,Ann,Lee,,1,,,,,\nc2,Ann,Ray,,1,,,,,\nc3,Bob,Fox,,2,,,,,\nc4,Bob,Day,,2,,,,,CRM\n",
    "sales": "Header\nt1,c2,,1/2/24,1,5.00,USD,\nt2,c4,,,,,,\nt3,c9,,,,,,\nt4,c1,,someday,,,,\n",
}


@pytest.fixture
def inbox(tmp_path) -> str:
    for entity, text in FILES.items():
        (tmp_path / "inbox" / entity).mkdir(parents=True)
        (tmp_path / "inbox" / entity / "1.csv").write_text(text)
    return str(tmp_path / "inbox")


def test_runs_cycle_step_by_step(spark, tmp_path, inbox, capsys):
    root = str(tmp_path / "warehouse")
    rules = tmp_path / "rules.json"
    rules.write_text(json.dumps({"7": [["phone_number"]]}))

    def run_step(name: str, *options: str) -> str:
        main([name, root, "--cycle", "1", *options])
        return capsys.readouterr().out

    for entity in FILES:
        main(["stage", root, inbox, "--entity", entity])
        assert "loaded" in run_step("load", "--entity", entity)
    run_step("match", "--rules", str(rules))
    assert "Ray" in run_step("view")
    assert "reversed" in run_step("reject", "--match", "2", "1", "7")
    assert "Ray" not in run_step("view")
    run_step("merge")
    run_step("link")
    main(["show", root, "linked_sales", "--output", str(tmp_path / "linked")])
    assert sorted_tuples(
        spark.read.parquet(str(tmp_path / "linked")), "id", "customer_master_id"
    ) == [(1, 3), (2, 1)]


def test_run_command_executes_full_cycle_idempotently(spark, tmp_path, inbox):
    root = str(tmp_path / "warehouse")
    versions = set()
    for _ in range(2):
        main(["run", root, inbox, "--cycle", "1"])
        versions.add(Warehouse(spark, root).version)
    assert len(versions) == 1
    assert sorted_tuples(
        Warehouse(spark, root).read("customer_master"), "master_id", "last_name"
    ) == [(1, "Lee"), (2, "Day")]


def test_run_command_validates_and_applies_config(spark, tmp_path, inbox):
    root = str(tmp_path / "warehouse")
    config = tmp_path / "config.json"
    command = [
        "run",
        root,
        inbox,
        "--cycle",
        "1",
        "--config",
        str(config),
        "--last-year",
        "1999",
    ]
    config.write_text(json.dumps({"rules": {"5": [["shoe_size"]]}}))
    with pytest.raises(ValueError, match="shoe_size"):
        main(command)
    assert Warehouse(spark, root).tables == []

    config.write_text(
        json.dumps(
            {"cleansing": {"last_name": "words"}, "rules": {"5": [["phone_number"]]}}
        )
    )
    main(command)
    golden_records = sorted_tuples(
        Warehouse(spark, root).read("customer_master"), "merged_with_rules", "last_name"
    )
    assert golden_records == [("3,5,3,5", "day"), ("3,5,3,5", "lee")]
    assert (
        Warehouse(spark, root)
        .read("linked_sales")
        .filter("id = 1")
        .first()
        .transaction_date.year
        == 1924
    )


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_jobs())
