"""Test three cycles over persisted tables against the reference implementation."""

from collections import Counter

from kinfold.plans.later_cycles import THIRD_CYCLE_START
from tests import by_hand
from tests.by_hand import ATTRIBUTES, to_multiset, table
from tests.helpers import parametrize_job


def load_three_deliveries(folder: str, entity: str, key: str) -> list[by_hand.Records]:
    delta = table(folder, f"stg_{entity}_delta")
    second_delivery = [row for row in delta if row["updated_date"] < THIRD_CYCLE_START]
    target, deliveries = {}, []
    for staged in (
        table(folder, f"stg_{entity}"),
        second_delivery,
        [row for row in delta if row not in second_delivery],
    ):
        deliveries.append(by_hand.load(staged, target, key))
        target |= deliveries[-1]
    return deliveries


def expected_masters_by_cycle(folder: str) -> list[by_hand.Records]:
    masters_by_cycle = [{}]
    for cycle, delivery in enumerate(
        load_three_deliveries(folder, "customer", "customer_id"), start=1
    ):
        masters_by_cycle.append(
            by_hand.run_cycle(
                cycle, masters_by_cycle[-1], delivery, table(folder, "review_decisions")
            )
        )
    return masters_by_cycle[1:]


@parametrize_job("resume_stopped_cycles", "small", "odd", "crowded")
def test_resumed_cycles_match_uninterrupted_run(tables, result, folders):
    folder = folders[tables]
    masters = sorted(
        expected_masters_by_cycle(folder)[-1].values(),
        key=lambda master: master["master_id"],
    )
    customer_ids = {
        n: row["customer_id"]
        for delivery in load_three_deliveries(folder, "customer", "customer_id")
        for n, row in delivery.items()
    }
    max_master_ids = {
        customer_ids[member_id]: master["master_id"]
        for master in masters
        for member_id in by_hand.members(master)
    }
    sales = [
        sale
        for delivery in load_three_deliveries(folder, "sales", "transaction_id")
        for sale in delivery.values()
    ]
    sale_counts = Counter(max_master_ids.get(sale["customer_id"]) for sale in sales)
    assert to_multiset(result) == to_multiset(
        {**master, "sale_count": sale_counts[master["master_id"]]} for master in masters
    )


@parametrize_job("master_history", "small", "odd", "crowded")
def test_history_adds_version_only_when_attributes_change(tables, result, folders):
    versions, current_versions = [], {}
    for cycle, masters in enumerate(
        expected_masters_by_cycle(folders[tables]), start=1
    ):
        for reference_id, master in masters.items():
            version = current_versions.get(reference_id, {})
            if not version or any(version[name] != master[name] for name in ATTRIBUTES):
                version["to_cycle"] = cycle
                values = {
                    name: master[name]
                    for name in ("master_id", "reference_id", *ATTRIBUTES)
                }
                current_versions[reference_id] = {
                    **values,
                    "from_cycle": cycle,
                    "to_cycle": None,
                }
                versions.append(current_versions[reference_id])
    assert any(version["to_cycle"] for version in versions)
    assert to_multiset(result) == to_multiset(versions)
