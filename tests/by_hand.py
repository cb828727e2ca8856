"""Plain-Python reference implementation of the rules, one record and pair at a time, used to verify the Spark jobs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cache
from itertools import combinations

import pyarrow.parquet as pq

ATTRIBUTES = "first_name last_name email_address phone_number address date_of_birth account_status country".split()
VALID_PATTERNS = {
    "email_address": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}",
    "phone_number": r"\+?[1-9][0-9]{1,14}",
}

Records = dict[int, dict]
Match = tuple[int, int, int]


def to_multiset(rows: Iterable[dict]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(tuple(sorted(row.items())) for row in rows)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def cleanse_value(value):
    return (
        (re.sub(r"[ \t\n\v\f\r]+", " ", value.strip(" ")) or None)
        if isinstance(value, str)
        else value
    )


def load(
    staged: list[dict], target: Records, key: str, include_updates: bool = False
) -> Records:
    """Return cleansed staged rows with a non-null key that are newer than either of the target's watermarks.

    Rows whose id is already in the target are skipped unless `include_updates` is set.
    """
    time_columns = ("created_date", "updated_date")
    watermarks = {
        col: max((row[col] for row in target.values()), default=datetime(1900, 1, 1))
        for col in time_columns
    }
    rows = (
        {name: cleanse_value(value) for name, value in row.items()} for row in staged
    )
    changed = (
        row for row in rows if any(row[col] > watermarks[col] for col in time_columns)
    )
    return {
        row["id"]: row
        for row in changed
        if row[key] is not None and (include_updates or row["id"] not in target)
    }


@cache
def trigrams(text: str | None) -> frozenset[str]:
    padded = [f"  {word} " for word in re.findall(r"[^\W_]+", (text or "").lower())]
    return frozenset(
        word[start : start + 3] for word in padded for start in range(len(word) - 2)
    )


def similarity(left: str | None, right: str | None) -> float:
    shared = len(trigrams(left) & trigrams(right))
    return (
        shared / (len(trigrams(left)) + len(trigrams(right)) - shared)
        if shared
        else 0.0
    )


def rules_met(one: dict, other: dict) -> list[int]:
    first, last, email, phone, address, dob = (
        one[c] is not None and one[c] == other[c] for c in ATTRIBUTES[:6]
    )
    rule_results = {
        1: first and last and email,
        2: (first or last) and (email or dob),
        3: first and (phone or address),
        4: all(similarity(one[name], other[name]) >= 0.8 for name in ATTRIBUTES[:2]),
    }
    return [rule for rule, is_match in rule_results.items() if is_match]


def find_all_matches(records: Records, match_fn: Callable = rules_met) -> set[Match]:
    return {
        (a, b, rule)
        for a, b in combinations(sorted(records), 2)
        for rule in match_fn(records[a], records[b])
    }


def drop_rejected(matches: set[Match], decisions: list[dict]) -> set[Match]:
    rejected = {
        (row["reference_id"], row["matched_id"], row["rule_number"])
        for row in decisions
    }
    return matches - rejected - {(b, a, rule) for a, b, rule in rejected}


def apply_survivorship(base: dict, candidates: Iterable[dict]) -> dict:
    def is_eligible(candidate: dict, name: str) -> bool:
        if candidate[name] is None:
            return False
        valid = name in VALID_PATTERNS and re.fullmatch(
            VALID_PATTERNS[name], candidate[name]
        )
        return (
            bool(valid)
            or candidate["source_system"] == "CRM"
            or name in ("address", "date_of_birth")
        )

    ordered = sorted(candidates, key=lambda candidate: candidate["id"])
    return {
        name: next((row[name] for row in ordered if is_eligible(row, name)), base[name])
        for name in ATTRIBUTES
    }


def members(master: dict) -> set[int]:
    return {
        master["reference_id"],
        *map(int, filter(None, (master["merged_ids"] or "").split(","))),
    }


def run_cycle(
    cycle: int,
    masters: Records,
    incoming: Records,
    decisions: list[dict],
    match_fn: Callable = rules_met,
) -> Records:
    """Run one match-and-merge cycle and return the master records keyed by reference_id."""
    masters = {reference_id: dict(master) for reference_id, master in masters.items()}
    if masters:
        candidate_ids = {
            reference_id: incoming.keys() - members(master)
            for reference_id, master in masters.items()
        }
        matches = {
            (a, b, rule)
            for a in masters
            for b in candidate_ids[a]
            for rule in match_fn(masters[a], incoming[b])
        }
    else:
        matches = find_all_matches(incoming, match_fn)
    matches_by_reference = defaultdict(list)
    for reference_id, matched_id, rule in sorted(
        drop_rejected(matches, decisions), key=lambda m: (m[0], -m[1], m[2])
    ):
        matches_by_reference[reference_id].append((matched_id, rule))

    def insert_master(reference_id: int, ids: str | None, rules: str | None) -> None:
        masters[reference_id] = {
            "master_id": len(masters) + 1,
            "reference_id": reference_id,
            "merged_ids": ids,
            "merged_with_rules": rules,
            **apply_survivorship(incoming[reference_id], []),
            "source_system": "MDM",
            "created_cycle": cycle,
            "updated_cycle": cycle,
        }

    for reference_id, merges in matches_by_reference.items():
        ids, rules = (",".join(map(str, column)) for column in zip(*merges))
        if reference_id not in masters:
            insert_master(reference_id, str(reference_id), rules)
        master = masters[reference_id]
        master.update(
            apply_survivorship(
                master, (incoming[matched_id] for matched_id, _ in merges)
            ),
            updated_cycle=cycle,
        )
        if master["merged_ids"]:
            master["merged_ids"] += f",{ids}"
            master["merged_with_rules"] += f",{rules}"
    for unmatched_id in sorted(
        set(incoming).difference(*map(members, masters.values()))
    ):
        insert_master(unmatched_id, None, None)
    return masters


def sale_counts(masters: Iterable[dict], customers: Records, sales: Records) -> Counter:
    """Count sales per master_id, assigning each customer to its highest master_id."""
    ordered = sorted(masters, key=lambda master: master["master_id"])
    master_ids = {
        customers[member]["customer_id"]: master["master_id"]
        for master in ordered
        for member in members(master)
    }
    return Counter(master_ids.get(sale["customer_id"]) for sale in sales.values())


def groups(
    ids: Iterable[int], links: Iterable[tuple], cannot_link: Iterable[tuple] = ()
) -> dict[int, set[int]]:
    """Map each id to its cluster, applying links in order and skipping any that would merge a cannot-link pair."""
    clusters = {record_id: {record_id} for record_id in ids}
    for left, right, *_ in links:
        if clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            if not any(a in merged and b in merged for a, b in cannot_link):
                clusters.update(dict.fromkeys(merged, merged))
    return clusters


class FirstCycle:
    """Expected first-cycle results for a folder: loaded customers, all matches, and those not rejected in review."""

    def __init__(self, folder: str) -> None:
        self.customers = load(table(folder, "stg_customer"), {}, "customer_id")
        self.matches = find_all_matches(self.customers)
        self.standing = drop_rejected(self.matches, table(folder, "review_decisions"))
        self.links = {match[:2] for match in self.standing}


first_cycle = cache(FirstCycle)
