"""Small test tables covering edge cases. All people, addresses and malformed text are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kinfold.model import CUSTOMER, ENTITIES, PRODUCT, SALES, SUPPLIER, Entity
from tests import by_hand

BASE_TIME = datetime(2024, 3, 10, 2, 30)

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_FLAG = pa.bool_()
SCHEMAS = {
    **{
        f"stg_{entity.name}": to_arrow_schema(entity.staging_schema)
        for entity in ENTITIES
    },
    **{
        f"stg_{entity.name}_delta": to_arrow_schema(entity.staging_schema)
        for entity in ENTITIES
    },
    "import_files": pa.schema(
        {
            "file_id": _LONG,
            "entity": _TEXT,
            "file_name": _TEXT,
            "received_at": _TIME,
            "csv_text": _TEXT,
        }
    ),
    "review_decisions": pa.schema(
        {
            "reference_id": _LONG,
            "matched_id": _LONG,
            "rule_number": pa.int32(),
            "reviewer": _TEXT,
            "decided_at": _TIME,
        }
    ),
    "match_labels": pa.schema(
        {
            "label_id": _LONG,
            "id_1": _LONG,
            "id_2": _LONG,
            "same_person": _FLAG,
            "held_out": _FLAG,
        }
    ),
}

_BLANKS = [None, "", "   ", "\t", "\n"]
_LONG_NAMES = [
    "Maximiliana Josephine",
    "josephine-MAXIMILIANA",
    "Maximiliana Josephina",
    "Maximiliana Josefine",
]
_NAMES = [
    *_LONG_NAMES,
    "Zoë",
    "Zoe\u0308",
    "Жанна",
    "ЖАННА",
    "A",
    "a.",
    "...",
    "🌻",
    "𝒜nn",
    "O'Neil",
    "1:a",
]
_COLUMN_VALUES = {
    "customer_id": [f"c{number}" for number in range(60)] + ["C1"],
    "product_id": [f"p{number}" for number in range(30)],
    "supplier_id": [f"s{number}" for number in range(20)],
    "transaction_id": [f"t{number}" for number in range(150)],
    "first_name": _NAMES + [f"{letter}ina" for letter in "BDFGKLMNPRSTVW"],
    "last_name": _NAMES + [f"{letter}olm" for letter in "BDFGKLMNPRSTVW"],
    "email_address": ["a@b.c|", "A@B.EXAMPLE", "no-at", "<a@b.example>"]
    + [f"u{n}@mail.example" for n in range(25)],
    "phone_number": ["+15550100", "0015550100x12", "(555) 0100", "7", "1" * 16]
    + [f"99{n}" for n in range(25)],
    "address": ["1 Elm St\nOldtown Westfield", "1 elm street, Oldtown Westfields"]
    + [f"{n} Ash Rd" for n in range(25)],
    "date_of_birth": [date(1900, 1, 1)]
    + [date(1960 + years, 2, 28) for years in range(25)],
    "account_status": ["Open", "Closed"],
    "country": ["Avalon", "avalon", "Élan"],
    "source_system": ["CRM", "crm", "Webshop", "Store"],
    "product_name": [
        *_LONG_NAMES,
        'Kettle 8", steel',
        "Lamp",
        "lamp",
        "?",
        "Desk",
        "Back\\slash",
    ],
    "category": ["Home", "Garden", "Toys", "Tools"],
    "price": [Decimal("0.00"), Decimal("9.99"), Decimal("99999999.99")],
    "currency": ["USD", "usd", "EUR"],
    "stock_level": [-1, 0, 2**31 - 1],
    "discontinued": [True, False],
    "supplier_name": _NAMES,
    "contact_name": _NAMES,
    "transaction_date": [
        date(2023, 12, 15) + timedelta(days) for days in (0, 1, 29, 30, 31, 80, 400)
    ],
    "quantity": [1, 1, -2],
    "total_amount": [
        Decimal("-5.50"),
        Decimal("0.00"),
        Decimal("12.34"),
        Decimal("99999999.99"),
    ],
    "payment_method": ["Card", "Cash"],
}
_RAW_VALUES_BY_TYPE = {
    "date": [
        "1/2/69",
        "12/31/70",
        "02/29/00",
        "2/29/01",
        "1/2/2024",
        "13/1/24",
        " 1/2/24",
    ],
    "decimal": [
        "1",
        "-2.345",
        "+.5",
        "7.",
        "99999999.994",
        "99999999.995",
        "1,000.00",
        "1e2",
    ],
    "integer": ["0", "+7", "-2147483648", "007", "2147483648", "2.5", " 1"],
    "boolean": ["true", "FALSE", "True", "yes", "1"],
}


def staged(entity: Entity, number: int, **values) -> dict:
    """Build a staging row with a default business key and timestamps; other columns are null unless given."""
    row = {
        **dict.fromkeys(entity.columns),
        entity.key: f"key{number}",
        "created_date": BASE_TIME,
        "updated_date": BASE_TIME,
    }
    return {"id": number, **row, **values}


def person(
    number: int, first_name: str | None = None, last_name: str | None = None, **values
) -> dict:
    return staged(
        CUSTOMER, number, first_name=first_name, last_name=last_name, **values
    )


def make_decision(
    reference_id: int | None,
    matched_id: int | None,
    rule_number: int | None,
    decided_at: datetime = BASE_TIME,
) -> dict:
    return dict(
        zip(
            SCHEMAS["review_decisions"].names,
            (reference_id, matched_id, rule_number, "steward", decided_at),
        )
    )


def _random_value(rng: random.Random, column: str):
    value = rng.choice(_COLUMN_VALUES[column])
    draw = rng.random()
    if not isinstance(value, str):
        return None if draw < 0.15 else value
    if draw < 0.12:
        return rng.choice(_BLANKS)
    return (
        rng.choice(["  {} ", "\t{}", "{}\r\n", "{}\u00a0", "{} \v\f x"]).format(value)
        if draw < 0.2
        else value
    )


def _rows(
    rng: random.Random, entity: Entity, ids: list[int], timestamps: list[datetime]
) -> list[dict]:
    rows = []
    for record_id in ids:
        values = {column: _random_value(rng, column) for column in entity.columns}
        if rows and rng.random() < 0.3:
            source_row = rng.choice(rows)
            values.update(
                {
                    column: source_row[column]
                    for column in entity.columns
                    if rng.random() < 0.85
                }
            )
        values[entity.key] = values[entity.key] or ""
        created, updated = rng.choices(timestamps, k=2)
        rows.append(
            staged(
                entity, record_id, **values, created_date=created, updated_date=updated
            )
        )
    return rows


def _random_csv_text(rng: random.Random, entity: Entity) -> str:
    def generate_field(field_spec) -> str:
        if field_spec.max_length is None:
            raw_values = _RAW_VALUES_BY_TYPE[field_spec.type.typeName()]
            text = rng.choice(["", *raw_values, *raw_values[:3] * 3])
        elif rng.random() < 0.02:
            text = "🌻" * (field_spec.max_length + rng.randint(0, 1))
        else:
            text = _random_value(rng, field_spec.name) or ""
        quoted = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if quoted else text

    lines = ["Some,Header"]
    for _ in range(rng.choice([0, 1, 15, 30])):
        fields = [generate_field(field_spec) for field_spec in entity.fields]
        lines.append(
            ",".join(
                rng.choice([fields] * 12 + [fields[:-1], [*fields, ""], [], [" "]])
            )
        )
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    return rng.choice([text, text.removesuffix("\n").removesuffix("\r")])


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all inputs with blanks, late rows, extreme ids, heavy duplication, a match chain and many decisions."""
    rng = random.Random(seed)
    ids = rng.sample(range(-20, 900), 400) + [2**40 + i * 2**24 for i in range(20)]
    rng.shuffle(ids)
    timestamps = [
        datetime(1900, 1, 1),
        BASE_TIME,
        BASE_TIME + timedelta(microseconds=1),
        BASE_TIME + timedelta(30, 0.75),
    ]
    delta_timestamps = [
        *timestamps[1:],
        datetime(2024, 11, 1),
        datetime(2024, 11, 15),
        datetime(2024, 12, 1),
    ]

    customers = _rows(rng, CUSTOMER, ids[:130], timestamps)
    delta_customers = _rows(rng, CUSTOMER, ids[120:180], delta_timestamps)
    for row in customers[:24] + delta_customers[-8:]:
        row.update(first_name="Walk", phone_number="000")
    for row in customers[:12] + delta_customers[-4:]:
        row.update(
            customer_id="c0",
            last_name="In",
            email_address="x",
            address=None,
            date_of_birth=None,
        )
    for i, record_id in enumerate(ids[180:189]):
        customers.append(
            person(
                record_id,
                "Chain",
                phone_number=f"5{i // 2}",
                address=f"{(i + 1) // 2} Row",
            )
        )

    sales = _rows(rng, SALES, ids[:300], timestamps)
    for row in sales[::3]:
        row["customer_id"] = "c0"

    matches = sorted(
        by_hand.find_all_matches(by_hand.load(customers, {}, "customer_id"))
    )
    rejected = [
        (*rng.sample([id_1, id_2], 2), rule)
        for id_1, id_2, rule in rng.choices(matches, k=45)
    ]
    rejected += [
        (old["id"], new["id"], 3)
        for old in customers[:24:5]
        for new in delta_customers[-8::3]
    ]
    rejected += [
        (None, ids[0], 1),
        (ids[0], ids[0], 3),
        (ids[0], ids[1], None),
        (ids[0], ids[1], 9),
        (None, None, None),
    ]
    labeled_pairs = [match[:2] for match in rng.choices(matches, k=60)]
    labeled_pairs += [rng.choices(ids[:140], k=2) for _ in range(60)]
    return {
        "stg_customer": customers,
        "stg_customer_delta": delta_customers,
        "stg_sales": sales,
        "stg_sales_delta": _rows(rng, SALES, ids[270:380], delta_timestamps),
        "stg_product": _rows(rng, PRODUCT, ids[:50], timestamps),
        "stg_supplier": _rows(rng, SUPPLIER, ids[:40], timestamps),
        "review_decisions": [
            make_decision(*entry, rng.choice(delta_timestamps))
            for entry in rejected + rejected[::7]
        ],
        "import_files": [
            {
                "file_id": file_id,
                "entity": entity.name if file_id != ids[0] else "other",
                "file_name": "same.csv",
                "received_at": rng.choice(timestamps[1:]),
                "csv_text": _random_csv_text(rng, entity),
            }
            for file_id, entity in zip(ids, ENTITIES * 6)
        ],
        "match_labels": [
            {
                "label_id": label_id,
                "id_1": id_1,
                "id_2": id_2,
                "same_person": rng.choice([True, False, None]),
                "held_out": rng.random() < 0.4,
            }
            for label_id, (id_1, id_2) in enumerate(
                labeled_pairs + [pair[::-1] for pair in labeled_pairs]
            )
        ],
        "stg_product_delta": _rows(rng, PRODUCT, ids[45:85], delta_timestamps),
        "stg_supplier_delta": _rows(rng, SUPPLIER, ids[35:95], delta_timestamps),
    }


def generate_disputed_tables(
    seed: int = 1, num_groups: int = 25
) -> dict[str, list[dict]]:
    """Generate disjoint groups of similarly named customers, with 0% to 90% of each group's matches rejected."""
    rng = random.Random(seed)
    ids, customers, delta_customers, decisions = (
        iter(rng.sample(range(10_000), 20 * num_groups)),
        [],
        [],
        [],
    )

    def generate_name_variants() -> list[str]:
        word = "".join(rng.sample(ascii_lowercase, 10))
        return [word, f"{word} 1", f"{word} 1", f"{word} 1 2"]

    for group_id in range(num_groups):
        first_names, last_names = generate_name_variants(), generate_name_variants()
        members = [
            person(
                next(ids),
                rng.choice(first_names),
                rng.choice(last_names),
                customer_id=f"c{group_id}.{rng.randrange(4)}",
                phone_number=rng.choice(
                    [f"1{group_id}", f"1{group_id}", f"({group_id})", None]
                ),
                address=rng.choice([f"{group_id}.{rng.randrange(6)} Row", None]),
                source_system=rng.choice(_COLUMN_VALUES["source_system"]),
            )
            for _ in range(rng.randint(8, 18))
        ]
        matches = sorted(by_hand.find_all_matches({row["id"]: row for row in members}))
        rejected = rng.sample(
            matches, int(len(matches) * rng.choice([0, 0.03, 0.1, 0.5, 0.8, 0.9]))
        )
        decisions += [make_decision(*match) for match in rejected]
        customers += members[3:]
        delta_customers += [
            {**row, "updated_date": BASE_TIME + timedelta(1)} for row in members[:3]
        ]
    return {
        "stg_customer": customers,
        "stg_customer_delta": delta_customers,
        "review_decisions": decisions,
        "stg_sales": [
            staged(SALES, row["id"], customer_id=row["customer_id"])
            for row in customers
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to Parquet, using an empty table for any that is not provided."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
