"""Test edits, custom rules, incremental catalog cycles and corrections against the reference implementation."""

import re
from collections import ChainMap

from tests import by_hand
from tests.by_hand import ATTRIBUTES, Records, to_multiset, members, similarity, table
from tests.helpers import parametrize_job
from tests.test_three_cycles import load_three_deliveries

LINEAGE = ("merged_ids", "merged_with_rules")
SUPPLIER_ATTRIBUTE_GROUPS = [
    (name,)
    for name in "supplier_name contact_name phone_number email_address address country".split()
]
PRODUCT_ATTRIBUTE_GROUPS = [
    ("product_name",),
    ("category",),
    ("price", "currency"),
    ("supplier_id",),
    ("stock_level",),
    ("discontinued",),
]
STREET_ABBREVIATIONS = {
    "st": "street",
    "rd": "road",
    "ln": "lane",
    "ave": "avenue",
    "cres": "crescent",
    "sq": "square",
}


def load_two_deliveries(
    folder: str, entity: str, key: str, edits: bool = False
) -> tuple[Records, Records]:
    initial = by_hand.load(table(folder, f"stg_{entity}"), {}, key)
    return initial, by_hand.load(
        table(folder, f"stg_{entity}_delta"), initial, key, edits
    )


def load_all_sales(folder: str) -> Records:
    return dict(ChainMap(*load_two_deliveries(folder, "sales", "transaction_id")))


def shown(master: dict) -> dict:
    """Return the master with its cycle columns replaced by its change type in the second cycle."""
    row = dict(master)
    created = row.pop("created_cycle")
    updated = row.pop("updated_cycle")
    return row | {
        "change": "inserted" if created == 2 else "updated" if updated == 2 else "kept"
    }


def same(one: dict, other: dict, *names: str) -> list[bool]:
    return [one[name] is not None and one[name] == other[name] for name in names]


@parametrize_job("merge_edited_customers", "small", "crowded")
def test_edits_propagate_to_masters_and_are_rematched(tables, result, folders):
    initial, delta = load_two_deliveries(
        folders[tables], "customer", "customer_id", edits=True
    )
    decisions = table(folders[tables], "review_decisions")
    current_records = initial | delta
    masters = by_hand.run_cycle(1, {}, initial, decisions)
    for reference_id, master in masters.items():
        if members(master) & delta.keys():
            other_members = (
                current_records[member_id]
                for member_id in members(master) - {reference_id}
            )
            master.update(
                by_hand.apply_survivorship(
                    current_records[reference_id], other_members
                ),
                updated_cycle=2,
            )
    assert initial.keys() & delta.keys()
    assert to_multiset(result) == to_multiset(
        map(shown, by_hand.run_cycle(2, masters, delta, decisions).values())
    )


def standardize_row(row: dict) -> dict:
    tokens = {
        name: re.findall(r"[^\W_]+", (row[name] or "").lower())
        for name in ("first_name", "last_name", "address")
    }
    tokens["address"] = [
        STREET_ABBREVIATIONS.get(token, token) for token in tokens["address"]
    ]
    email = (row["email_address"] or "").lower().strip(" ")
    digits = re.sub(
        "[^0-9]", "", re.split("[xX]", row["phone_number"] or "")[0]
    ).lstrip("0")
    return (
        row
        | {
            name: " ".join(column_tokens) or None
            for name, column_tokens in tokens.items()
        }
        | {
            "email_address": (
                email
                if re.fullmatch(by_hand.VALID_PATTERNS["email_address"], email)
                else None
            ),
            "phone_number": f"+{digits}" if 2 <= len(digits) <= 15 else None,
        }
    )


@parametrize_job("run_configured_cycles", "small", "crowded")
def test_custom_cleansing_and_rules_propagate_to_sale_counts(tables, result, folders):
    folder, masters = folders[tables], {}
    deliveries = [
        {n: standardize_row(row) for n, row in rows.items()}
        for rows in load_two_deliveries(folder, "customer", "customer_id")
    ]

    def find_matching_rules(one: dict, other: dict) -> list[int]:
        keys = (
            {one["customer_id"]}
            if "id" in one
            else {deliveries[0][member_id]["customer_id"] for member_id in members(one)}
        )
        same_last_name, same_phone, same_email, same_dob = same(
            one, other, "last_name", "phone_number", "email_address", "date_of_birth"
        )
        custom_rules = {
            5: same_last_name and (same_phone or same_email),
            6: same_dob and similarity(one["address"], other["address"]) >= 0.8,
            7: other["customer_id"] in keys
            and any(
                similarity(one[name], other[name]) >= 0.5 for name in ATTRIBUTES[:2]
            ),
        }
        return by_hand.rules_met(one, other) + [
            rule for rule, is_match in custom_rules.items() if is_match
        ]

    for cycle, rows in enumerate(deliveries, start=1):
        masters = by_hand.run_cycle(
            cycle, masters, rows, table(folder, "review_decisions"), find_matching_rules
        )
    sale_counts = by_hand.sale_counts(
        masters.values(), deliveries[0] | deliveries[1], load_all_sales(folder)
    )
    assert to_multiset(result) == to_multiset(
        shown(master) | {"sale_count": sale_counts[master["master_id"]]}
        for master in masters.values()
    )


def suppliers_match(one: dict, other: dict, keys: set[str]) -> bool:
    same_name, same_contact, same_email, same_phone, same_address = same(
        one, other, "supplier_name", "contact_name", *ATTRIBUTES[2:5]
    )
    similar_names = all(
        similarity(one[column], other[column]) >= 0.8
        for column in ("supplier_name", "contact_name")
    )
    return (
        similar_names
        or (same_name or same_contact)
        and same_email
        or same_name
        and (same_phone or same_address)
    )


def products_match(one: dict, other: dict, keys: set[str]) -> bool:
    same_name, same_category, same_supplier = same(
        one, other, "product_name", "category", "supplier_id"
    )
    similar_name = similarity(one["product_name"], other["product_name"]) >= 0.8
    return (
        same_category
        and similar_name
        or (same_name or other["product_id"] in keys)
        and (same_category or same_supplier)
    )


def run_reference_catalog_cycles(
    folder: str, entity: str, is_match, attribute_groups: list[tuple]
) -> tuple[list[list[dict]], Records]:
    """Run two catalog cycles and return the masters after each one, along with all loaded records."""
    key, masters, masters_by_cycle = f"{entity}_id", [], []
    initial, delta = load_two_deliveries(folder, entity, key)
    records = initial | delta

    def merge_records(master: dict, ids: list[int]) -> dict:
        for names in attribute_groups:
            candidates = (
                {name: records[record_id][name] for name in names}
                for record_id in sorted(ids)
            )
            complete = (
                candidate for candidate in candidates if None not in candidate.values()
            )
            pattern = by_hand.VALID_PATTERNS.get(names[0])
            master = master | next(
                (
                    c
                    for c in complete
                    if not pattern or re.fullmatch(pattern, c[names[0]])
                ),
                {},
            )
        return master | {"members": master["members"] | set(ids)}

    def find_matching_ids(master: dict, candidates: Records) -> list[int]:
        keys = {records[member_id][key] for member_id in master["members"]}
        return [
            record_id
            for record_id, candidate in candidates.items()
            if is_match(master, candidate, keys)
        ]

    def make_singleton_master(record_id: int) -> dict:
        attributes = {
            name: records[record_id][name]
            for names in attribute_groups
            for name in names
        }
        return {
            "reference_id": record_id,
            "members": {record_id},
            "change": "inserted",
            **attributes,
        }

    for delivery in (initial, delta):
        if masters:
            matches = [
                (master, find_matching_ids(master, delivery)) for master in masters
            ]
            masters = [
                merge_records(master, ids) | {"change": "updated" if ids else "kept"}
                for master, ids in matches
            ]
        else:
            matches = {
                n: [
                    match_id
                    for match_id in find_matching_ids(
                        make_singleton_master(n), delivery
                    )
                    if match_id > n
                ]
                for n in sorted(delivery)
            }
            masters = [
                merge_records(make_singleton_master(record_id), ids)
                for record_id, ids in matches.items()
                if ids
            ]
        masters += map(
            make_singleton_master,
            sorted(
                set(delivery).difference(*(master["members"] for master in masters))
            ),
        )
        masters_by_cycle.append(
            [
                master | {"master_id": master_id}
                for master_id, master in enumerate(masters, start=1)
            ]
        )
    return masters_by_cycle, records


def with_member_ids(master: dict) -> dict:
    row = dict(master)
    return {"member_ids": ",".join(map(str, sorted(row.pop("members"))))} | row


@parametrize_job("merge_delta_suppliers", "medium", "crowded")
def test_delta_suppliers_merge_into_matching_masters(tables, result, folders):
    (_, masters), _ = run_reference_catalog_cycles(
        folders[tables], "supplier", suppliers_match, SUPPLIER_ATTRIBUTE_GROUPS
    )
    assert {master["change"] for master in masters} == {"inserted", "updated", "kept"}
    assert to_multiset(result) == to_multiset(map(with_member_ids, masters))


@parametrize_job("merge_delta_products", "medium", "crowded")
def test_delta_products_link_to_current_supplier_master(tables, result, folders):
    suppliers_by_cycle, records = run_reference_catalog_cycles(
        folders[tables], "supplier", suppliers_match, SUPPLIER_ATTRIBUTE_GROUPS
    )
    previous_master_ids, current_master_ids = (
        {
            records[n]["supplier_id"]: m["master_id"]
            for m in suppliers
            for n in m["members"]
        }
        for suppliers in suppliers_by_cycle
    )
    (_, masters), _ = run_reference_catalog_cycles(
        folders[tables], "product", products_match, PRODUCT_ATTRIBUTE_GROUPS
    )
    for master in masters:
        master["supplier_master_id"] = current_master_ids.get(master["supplier_id"])
        if master["change"] == "kept" and master[
            "supplier_master_id"
        ] != previous_master_ids.get(master["supplier_id"]):
            master["change"] = "relinked"
    assert {master["change"] for master in masters} == {
        "inserted",
        "updated",
        "relinked",
        "kept",
    }
    assert to_multiset(result) == to_multiset(map(with_member_ids, masters))


@parametrize_job("merge_duplicate_masters", "small", "crowded")
def test_duplicate_masters_merge_into_lowest_reference_id(tables, result, folders):
    folder, masters, expected = folders[tables], {}, []
    deliveries = load_two_deliveries(folder, "customer", "customer_id")
    decisions = table(folder, "review_decisions")
    for cycle, rows in enumerate(deliveries, start=1):
        masters = by_hand.run_cycle(cycle, masters, rows, decisions)
    customers = deliveries[0] | deliveries[1]
    sale_counts = by_hand.sale_counts(
        masters.values(), customers, load_all_sales(folder)
    )
    clusters = by_hand.groups(
        masters, by_hand.drop_rejected(by_hand.find_all_matches(masters), decisions)
    )
    for cluster in set(map(frozenset, clusters.values())):
        survivor, *retired = (masters[reference_id] for reference_id in sorted(cluster))
        new_member_ids = set().union(*map(members, retired)) - members(survivor)
        expected.append(
            {
                "master_id": survivor["master_id"],
                "reference_id": survivor["reference_id"],
                "retired_ids": ",".join(
                    map(str, sorted(master["master_id"] for master in retired))
                )
                or None,
                "member_count": len(members(survivor) | new_member_ids),
                "sale_count": sum(
                    sale_counts[masters[reference_id]["master_id"]]
                    for reference_id in cluster
                ),
                **by_hand.apply_survivorship(
                    survivor, map(customers.get, new_member_ids)
                ),
            }
        )
    assert len(expected) < len(masters) and to_multiset(result) == to_multiset(expected)


@parametrize_job("unmerge_after_later_cycles", "small", "crowded", "disputed")
def test_late_rejections_match_full_recompute_but_preserve_master_ids(
    tables, result, folders
):
    folder, original, recomputed, expected = folders[tables], {}, {}, []
    deliveries = load_three_deliveries(folder, "customer", "customer_id")
    decisions = table(folder, "review_decisions")
    for cycle, rows in enumerate(deliveries, start=1):
        original = by_hand.run_cycle(
            cycle, original, rows, decisions if cycle > 1 else []
        )
        recomputed = by_hand.run_cycle(cycle, recomputed, rows, decisions)
    master_ids = {
        reference_id: master["master_id"] for reference_id, master in original.items()
    }
    master_ids |= {
        reference_id: len(original) + n
        for n, reference_id in enumerate(
            sorted(recomputed.keys() - original.keys()), start=1
        )
    }
    for reference_id, master_id in master_ids.items():
        before, after = original.get(reference_id), recomputed.get(reference_id)
        has_changed = (
            before
            and after
            and any(before[name] != after[name] for name in (*LINEAGE, *ATTRIBUTES))
        )
        change = (
            "inserted"
            if not before
            else "deleted" if not after else "updated" if has_changed else "kept"
        )
        expected.append(
            shown(after or before) | {"master_id": master_id, "change": change}
        )
    active_masters = [master for master in expected if master["change"] != "deleted"]
    sale_counts = by_hand.sale_counts(
        active_masters,
        ChainMap(*deliveries),
        ChainMap(*load_three_deliveries(folder, "sales", "transaction_id")),
    )
    assert {master["change"] for master in expected} > {"updated", "kept"}
    assert to_multiset(result) == to_multiset(
        master | {"sale_count": sale_counts[master["master_id"]]} for master in expected
    )


@parametrize_job("stream_golden_records", "small", "crowded", "disputed")
def test_streamed_golden_records_match_clusters_of_latest_records(
    tables, result, folders
):
    staged = table(folders[tables], "stg_customer") + table(
        folders[tables], "stg_customer_delta"
    )
    cleansed = (
        {name: by_hand.cleanse_value(value) for name, value in row.items()}
        for row in staged
    )
    latest = {
        row["id"]: row
        for row in sorted(cleansed, key=lambda row: row["updated_date"])
        if row["customer_id"]
    }
    links = by_hand.drop_rejected(
        by_hand.find_all_matches(latest), table(folders[tables], "review_decisions")
    )
    clusters = (
        sorted(cluster)
        for cluster in set(map(frozenset, by_hand.groups(latest, links).values()))
    )
    assert to_multiset(result) == to_multiset(
        {
            "cluster_id": min_id,
            "cluster_size": 1 + len(other_ids),
            **by_hand.apply_survivorship(latest[min_id], map(latest.get, other_ids)),
        }
        for min_id, *other_ids in clusters
    )
