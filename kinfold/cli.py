"""The command line: a cycle as a whole or step by step, and the ready-made jobs."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.parsing import LAST_YEAR
from kinfold.jobs import all_jobs
from kinfold.model import ENTITIES
from kinfold.operators.importing import import_files
from kinfold.plans import corrections
from kinfold.plans.cycle import Cycle
from kinfold.plans.imports import cycle_from_inbox, validate_inbox
from kinfold.plans.later_cycles import summarize_cycles
from kinfold.policies import POLICIES, Policy
from kinfold.session import build_session, local_settings
from kinfold.sources.inputs import DECISIONS_SCHEMA
from kinfold.sources.warehouse import Warehouse

_ENTITIES = {entity.name: entity for entity in ENTITIES}

# Options that several commands share.
_CLI_OPTIONS = {
    "--rules": {
        "type": Path,
        "help": "a JSON file of rules to use instead of the standard ones",
    },
    "--config": {"type": Path, "help": "a JSON file of cleansing and rules to add"},
    "--last-year": {
        "type": int,
        "default": LAST_YEAR,
        "help": "the latest year that two digits can mean",
    },
    "--replace-edited": {
        "action": "store_true",
        "help": "let edited rows replace their stored versions",
    },
    "--grow-singletons": {
        "action": "store_true",
        "help": "let singletons gain their matches as members",
    },
    "--skip-failed-rules": {
        "action": "store_true",
        "help": "merge even though a rule has failed",
    },
}


def _read_json(path: Path) -> Any:
    return json.loads(path.read_text(encoding="utf-8"))


def _add_options(
    command: argparse.ArgumentParser, *options: str
) -> argparse.ArgumentParser:
    for option in options:
        command.add_argument(option, **_CLI_OPTIONS[option])
    return command


class Commands:
    """One method per command. A returned DataFrame is shown, or written to the folder given by --output."""

    def __init__(self, spark: SparkSession, given: argparse.Namespace) -> None:
        self.spark, self.given = spark, given

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.given.warehouse)

    @property
    def _cycle(self) -> Cycle:
        return Cycle(self._warehouse, self.given.cycle)

    @property
    def _policy(self) -> Policy:
        policy, given = POLICIES[self.given.entity], vars(self.given)
        if given.get("rules"):
            policy = replace(policy, rules=()).configured(
                {"rules": _read_json(given["rules"])}
            )
        return (
            policy.configured(_read_json(given["config"]))
            if given.get("config")
            else policy
        )

    def _options(self, *names: str) -> dict[str, Any]:
        return {name: getattr(self.given, name) for name in names}

    @property
    def _decisions(self) -> DataFrame | None:
        path = self.given.decisions
        return self.spark.read.schema(DECISIONS_SCHEMA).parquet(path) if path else None

    def run(self) -> DataFrame:
        """Import an inbox's customers and sales and take them through a whole cycle, or resume one."""
        given = self.given
        options = self._options(
            "last_year", "replace_edited", "grow_singletons", "skip_failed_rules"
        )
        warehouse = cycle_from_inbox(
            self.spark,
            given.inbox,
            given.warehouse,
            given.cycle,
            self._decisions,
            policy=self._policy,
            **options,
        )
        return summarize_cycles(warehouse).orderBy("cycle", "measure")

    def validate(self) -> DataFrame:
        """List the records of an inbox that cannot be staged."""
        return validate_inbox(self._warehouse, self.given.inbox)

    def stage(self) -> None:
        """Import an entity's new CSV files from an inbox."""
        import_files(
            self._warehouse,
            self.given.inbox,
            _ENTITIES[self.given.entity],
            self.given.last_year,
        )

    def load(self) -> DataFrame:
        """Cleanse an entity's staging table and load its new rows."""
        cycle = self._cycle
        entity = _ENTITIES[self.given.entity]
        staged = cycle.warehouse.read(f"stg_{entity.name}")
        forms = self._policy.forms if entity.name in POLICIES else None
        outcomes = cycle.load(
            staged,
            entity.name,
            entity.key,
            forms,
            replace_edited=self.given.replace_edited,
        )
        return outcomes.groupBy("outcome").count()

    def match(self) -> None:
        """Record the potential matches, or retry the rules that failed."""
        self._cycle.match(self._policy)

    def view(self) -> DataFrame:
        """Lay the open matches out for review."""
        return self._cycle.review_view(self._policy).orderBy(
            "reference_id", "line_number"
        )

    def reject(self) -> DataFrame:
        """Keep matches from being merged."""
        cycle, decisions = self._cycle, self._decisions
        if decisions is None:
            typed = [(*match, None, cycle.time) for match in self.given.match]
            decisions = self.spark.createDataFrame(typed, DECISIONS_SCHEMA)
        return cycle.review(self._policy, decisions).select(
            "reference_id", "matched_id", "rule_number", "outcome"
        )

    def merge(self) -> DataFrame | None:
        """Merge all open matches and give every other record a master, or merge chosen references only."""
        cycle = self._cycle
        if self.given.reference:
            requests = self.spark.createDataFrame(
                [(each,) for each in self.given.reference], "reference_id long"
            )
            return cycle.merge_chosen(self._policy, requests)
        cycle.merge(
            self._policy, **self._options("grow_singletons", "skip_failed_rules")
        )
        cycle.close(self._policy)
        return None

    def link(self) -> None:
        """Re-key the sales to their golden customers."""
        self._cycle.link()

    def unmerge(self) -> DataFrame:
        """Take back customer matches of the first cycle that were rejected only after they had been merged."""
        return corrections.unmerge(self._cycle, self._policy, self._decisions)

    def fold(self) -> DataFrame:
        """Fold golden customers that duplicate each other into one, and list the retired master ids."""
        return corrections.fold_duplicates(self._cycle, self._policy, self._decisions)

    def show(self) -> DataFrame:
        """Show or export a stored table."""
        return self._warehouse.read(self.given.table)

    def job(self) -> DataFrame:
        """Run a ready-made job on a folder of input tables."""
        return all_jobs()[self.given.name](self.spark, self.given.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kinfold", description="Master data management on Spark."
    )
    parser.add_argument(
        "--local",
        metavar="MEMORY",
        help="tune Spark for this machine, with a heap such as 4g",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        action=None
    )

    def command(action: Callable, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for path in paths:
            added.add_argument(path)
        added.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        added.add_argument("--rows", type=int, default=50, help="how many rows to show")
        return added

    def step(
        action: Callable, *paths: str, entities: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        added = command(action, "warehouse", *paths)
        added.add_argument(
            "--cycle", type=int, required=True, help="the cycle's number, from 1"
        )
        if entities:
            added.add_argument("--entity", choices=entities, default="customer")
        return added

    def on_customers(
        action: Callable, *paths: str, needs_decisions: bool = False
    ) -> argparse.ArgumentParser:
        added = _add_options(step(action, *paths), "--rules", "--config")
        added.add_argument(
            "--decisions",
            required=needs_decisions,
            help="a Parquet table of rejections",
        )
        added.set_defaults(entity="customer")
        return added

    run = on_customers(Commands.run, "inbox")
    _add_options(
        run,
        "--last-year",
        "--replace-edited",
        "--grow-singletons",
        "--skip-failed-rules",
    )
    command(Commands.validate, "warehouse", "inbox")
    stage = _add_options(command(Commands.stage, "warehouse", "inbox"), "--last-year")
    stage.add_argument("--entity", choices=list(_ENTITIES), default="customer")
    _add_options(
        step(Commands.load, entities=list(_ENTITIES)), "--config", "--replace-edited"
    )
    _add_options(step(Commands.match, entities=list(POLICIES)), "--rules", "--config")
    step(Commands.view, entities=list(POLICIES))
    rejected = step(
        Commands.reject, entities=list(POLICIES)
    ).add_mutually_exclusive_group(required=True)
    rejected.add_argument("--decisions", help="a Parquet table of rejections")
    rejected.add_argument(
        "--match",
        type=int,
        nargs=3,
        action="append",
        metavar=("REFERENCE", "MATCHED", "RULE"),
    )
    merge = step(Commands.merge, entities=list(POLICIES))
    merge.add_argument(
        "--reference", type=int, action="append", help="merge only this reference"
    )
    _add_options(merge, "--grow-singletons", "--skip-failed-rules")
    step(Commands.link)
    on_customers(Commands.unmerge, needs_decisions=True)
    on_customers(Commands.fold)
    command(Commands.show, "warehouse", "table")
    job = command(Commands.job)
    job.add_argument("name", choices=list(all_jobs()), metavar="name")
    job.add_argument("folder")
    return parser


def _get_or_create_session(local_memory: str | None) -> SparkSession:
    if local_memory:
        return build_session("local[*]", local_settings(os.cpu_count(), local_memory))
    return SparkSession.getActiveSession() or build_session()


def main(arguments: Sequence[str] | None = None) -> None:
    given = _build_parser().parse_args(arguments)
    if given.action is None:
        for name, job in all_jobs().items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("kinfold").setLevel(logging.INFO)
    result = given.action(Commands(_get_or_create_session(given.local), given))
    if result is not None and given.output:
        result.write.parquet(given.output)
    elif result is not None:
        result.show(given.rows, truncate=False)
