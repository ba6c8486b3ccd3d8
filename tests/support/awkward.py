"""Generate a small random shop dataset that violates as many constraints as possible.

Only id uniqueness and required fields are respected. The data includes skewed keys covering a third
of a table, tied timestamps and amounts, negative numbers, out-of-domain values, dangling foreign
keys, cycles and a very deep category branch. All names, emails and deliberately corrupted payloads
are synthetic.
"""

import json
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from random import Random

from tests.support.shops import Record, utc_timestamp, make_records
from tillbook.schema import (
    TIMESTAMP,
    INTAKE_TARGETS,
    MONEY,
    MOVEMENT_KINDS,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    TEXT,
    Field,
)

MISSING_ID = 9_999
HUGE_ID = 2**60 + 1

EDGE_TIMES = [
    utc_timestamp("2024-01-31 23:59:59.999999"),
    utc_timestamp("2024-02-01"),
    utc_timestamp("2024-02-03"),
    utc_timestamp("2024-02-29 12:00"),
    utc_timestamp("2024-03-10 02:30"),
    utc_timestamp("2024-11-03 05:30"),
    utc_timestamp("2024-12-01"),
]
COUNTRIES = [
    "Perú",
    "Perú",
    "Perú",
    "Peru\u0301",
    "perú",
    "Perú ",
    "",
    None,
    None,
    "\uff5a",
    "😀",
]

EDGE_CASE_NUMBER_STRINGS = [
    "",
    " 1",
    "1\n",
    "+1",
    "1e2",
    "1.",
    ".5",
    "١",
    "-0",
    "007",
    "1.5",
    "-1",
    "0",
    "6",
]
EDGE_CASE_NUMBER_STRINGS += [
    "32768",
    "2147483648",
    "9223372036854775808",
    "-0.004",
    "-0.005",
    "99999999.995",
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "2025-02-30T00:00:00Z",
    "2025-01-01T24:00:00Z",
    "2025-01-01T00:00:60Z",
    "2025-01-01 00:00:00Z",
    "2025-01-01T00:00:00",
    "2025-01-01T00:00:00.5Z",
    "0000-01-01T00:00:00Z",
    "2024-02-29T23:59:59-00:30",
    "2024-03-10T02:30:00+19:45",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"name":"x"}]',
    '{"name":"x"',
    '{"name":"x"} trailing',
]
MALFORMED_PAYLOADS += [
    "{'name':'x'}",
    '{"name":"x"},{"end":"0"}',
    "{}",
    ' {"Name":"x"}\n',
]


class _RandomGenerator(Random):
    def reference(self, ids: Sequence[int]) -> int:
        """Pick a foreign key: the first id a third of the time, occasionally a nonexistent id."""
        return self.choices([ids[0], self.choice(ids), MISSING_ID], [33, 63, 4])[0]

    def member(self, domain: Sequence[str]) -> str:
        return self.choice(
            domain if self.random() < 0.92 else ["", domain[0].upper(), "lost"]
        )

    def time(self) -> datetime:
        if self.random() < 0.4:
            return self.choice(EDGE_TIMES)
        return utc_timestamp("2023-11-01") + timedelta(days=425) * self.random()

    def money(self) -> str:
        return self.choice(
            ["0", "5", "5", "5", "9.99", "9.99", "0.01", "250.10", "-3.35"]
        )

    def quantity(self) -> int:
        return self.choice([1, 1, 1, 1, 2, 2, 3, 5, 17, 0, -2])

    def or_null(self, value: object, null_probability: float = 0.1) -> object:
        return None if self.random() < null_probability else value


def make_edge_case_shop(seed: int = 7) -> dict[str, list[Record]]:
    rng = _RandomGenerator(seed)
    categories = _make_categories(rng)
    category_ids = [7, *range(1, 30), 101, 104, 108, 329]
    product_ids = [*range(1, 60, 2), HUGE_ID]
    customer_ids = [123, *range(1, 40)]
    order_ids = [*range(1, 300, 2), HUGE_ID]
    sold_ids = product_ids[:-6] + [55, HUGE_ID]
    buyer_ids = customer_ids[:-6]
    shop = {
        "categories": categories,
        "products": [
            {
                "id": row_id,
                "sku": rng.choice([f"S{row_id}"] * 5 + ["S1", "s1", "S" * 51]),
                "name": rng.choice(["Lamp", "Lamp", "Ñu", "😀" * 200]),
                "category_id": rng.reference(category_ids),
                "price": rng.money(),
                "cost": rng.money(),
                "stock": rng.choice([0, 0, 3, 8, 40, -4]),
                "active": rng.random() < 0.6,
                "created_at": rng.time(),
            }
            for row_id in product_ids
        ],
        "customers": [
            {
                "id": row_id,
                "email": rng.choice([f"c{row_id}"] * 6 + ["c1", "C1"])
                + "@shop.example",
                "country": rng.choice(COUNTRIES),
                "registered_at": rng.time(),
            }
            for row_id in customer_ids
        ],
        "sales_orders": [
            {
                "id": row_id,
                "customer_id": rng.reference(buyer_ids),
                "status": rng.member(ORDER_STATUSES),
                "total": rng.money(),
                "ordered_at": rng.time(),
            }
            for row_id in order_ids
        ],
        "order_lines": [
            {
                "id": row_id,
                "order_id": rng.reference(order_ids),
                "product_id": rng.reference(sold_ids),
                "quantity": rng.quantity(),
                "unit_price": rng.money(),
            }
            for row_id in range(1, 1200, 3)
        ],
        "payments": [
            {
                "id": row_id,
                "order_id": rng.reference(order_ids),
                "amount": rng.money(),
                "method": rng.member(PAYMENT_METHODS),
                "status": rng.member(PAYMENT_STATUSES + ("succeeded",) * 3),
                "paid_at": rng.time(),
            }
            for row_id in range(1, 300)
        ],
        "stock_movements": [
            {
                "id": row_id,
                "product_id": rng.reference(sold_ids),
                "kind": rng.member(MOVEMENT_KINDS),
                "quantity": rng.quantity(),
                "reason": rng.choice([None, "", "sale", "sale", "é" * 200, "é" * 201]),
                "order_id": rng.or_null(rng.reference(order_ids), 0.3),
                "moved_at": rng.time(),
            }
            for row_id in range(1, 800, 2)
        ],
        "reviews": [
            {
                "id": row_id,
                "product_id": rng.reference(product_ids),
                "customer_id": rng.reference(customer_ids),
                "rating": rng.choice([0, 1, 2, 3, 4, 4, 5, 5, 5, 6]),
                "comment": rng.choice(
                    [None, "", 'line\n"break"', "😀", "\uff5a" * 3000]
                ),
                "reviewed_at": rng.time(),
            }
            for row_id in range(1, 200)
        ],
        "order_audit": [
            {
                "id": row_id,
                "order_id": rng.reference(order_ids),
                "old_status": rng.or_null(rng.member(ORDER_STATUSES)),
                "new_status": rng.member(ORDER_STATUSES),
                "changed_at": rng.time(),
            }
            for row_id in range(1, 300)
        ],
    }
    feeds = {
        "order_updates": [
            {
                "seq": seq,
                "order_id": rng.reference(order_ids),
                "status": rng.or_null(rng.member(ORDER_STATUSES), 0.2),
                "total": rng.or_null(rng.money(), 0.6),
                "changed_at": rng.time(),
            }
            for seq in range(1, 600, 2)
        ],
        "movement_feed": [
            {
                "seq": seq,
                "product_id": rng.or_null(rng.reference(product_ids), 0.03),
                "kind": rng.or_null(rng.member(("in", "out", "out")), 0.03),
                "quantity": rng.or_null(rng.quantity(), 0.03),
                "moved_at": rng.time(),
            }
            for seq in range(1, 900, 2)
        ],
        "intake_rows": _make_intake_rows(rng),
    }
    shop |= {name: rows + rng.choices(rows, k=30) for name, rows in feeds.items()}
    return {name: rng.sample(rows, len(rows)) for name, rows in shop.items()}


def _make_categories(rng: _RandomGenerator) -> list[Record]:
    random_forest = [
        (node, rng.randrange(1, node) if node > 3 else None) for node in range(1, 30)
    ]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 103), (50, 104)]
    orphans = [(107, MISSING_ID), (108, 107)]
    deep_branch = [(200, 1), *((node, node - 1) for node in range(201, 330))]
    names = ["Toys", "Toys ", "A > B", "Ñ", "😀", "\uff5a", "", "n" * 101]
    nodes = make_records(
        "id parent_id", *random_forest, *cycles, *orphans, *deep_branch
    )
    return [
        node | {"name": rng.choice(names[:-1] if node["id"] < 9 else names)}
        for node in nodes
    ]


def _make_intake_rows(rng: _RandomGenerator) -> list[Record]:
    records = make_records(
        "batch_id target payload", *_random_batches(rng), *_edge_case_payloads(rng)
    )
    return [
        record | {"seq": 2 * n, "received_at": rng.time()}
        for n, record in enumerate(records)
    ]


def _random_batches(rng: _RandomGenerator) -> Iterator[tuple[int, str, str | None]]:
    for batch_id in rng.choices(range(1, 400), k=330):
        table = rng.choice(INTAKE_TARGETS)
        target = table.name if rng.random() < 0.97 else table.name.upper()
        for _ in range(rng.choice([1, 1, 2, 3])):
            raw_values = {
                field.name: rng.choice(
                    _valid_and_edge_case_texts(field)[rng.random() < 0.08]
                )
                for field in table.value_fields
                if rng.random() < (0.97 if field.default is None else 0.5)
            }
            payload = json.dumps(
                raw_values | {"id": "junk"}, ensure_ascii=rng.random() < 0.5
            )
            is_malformed = rng.random() >= 0.93
            yield batch_id, target, (
                rng.choice(MALFORMED_PAYLOADS) if is_malformed else payload
            )


def _edge_case_payloads(rng: _RandomGenerator) -> Iterator[tuple[int, str, str]]:
    for table in INTAKE_TARGETS:
        valid = {
            field.name: _valid_and_edge_case_texts(field)[0][0]
            for field in table.value_fields
        }
        for field in table.value_fields:
            for text in _valid_and_edge_case_texts(field)[1]:
                yield rng.randrange(400, 900), table.name, json.dumps(
                    valid | {field.name: text}
                )


def _valid_and_edge_case_texts(
    field: Field,
) -> tuple[Sequence[str], Sequence[str | None]]:
    if field.domain:
        valid = field.domain
        edge_cases = ["", "Paid", "cash ", "refunded", "shipped"]
    elif field.type == TEXT:
        limit = field.max_length or 500
        valid = [f"S{n}" for n in range(40)]
        edge_cases = ["", "null", "😀" * limit, "x" * limit + " "]
    elif field.type == TIMESTAMP:
        valid = ["2025-01-05T10:00:00Z", "2025-01-05T10:00:00+05:30"]
        edge_cases = EDGE_CASE_TIMESTAMP_STRINGS
    elif field.type == MONEY:
        valid = ["12", "12.5", "1.125", "99999999.994"]
        edge_cases = EDGE_CASE_NUMBER_STRINGS
    elif field.name == "active":
        valid = ["true", "false"]
        edge_cases = ["TRUE", "t", "1", ""]
    else:
        valid = ["1", "3", "5"] + ["7", "9", "11"] * bool(field.references)
        edge_cases = EDGE_CASE_NUMBER_STRINGS
    return valid, [*edge_cases, None]
