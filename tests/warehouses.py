"""Helpers for building small synthetic warehouses for tests."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kinscore.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

SKEWED_CUSTOMER_ID = 5_000_000_001


def write_warehouse(warehouse_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every source table as Parquet. Omitted tables are empty and omitted columns are null."""
    warehouse_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)


def make_sale_row(
    customer_id: int | None,
    sold_at: str,
    amount: float | None,
    receipt_id: int = 1,
    **overrides,
) -> dict:
    """Build a valid row for either fact table. ``sold_at`` is an ``MM-DD`` date in 2023 with an optional time."""
    ts = datetime.fromisoformat(f"2023-{sold_at}")
    decimal_amount = None if amount is None else Decimal(str(amount))
    row = {
        "customer_id": customer_id,
        "receipt_id": receipt_id,
        "amount": decimal_amount,
        "ts": ts,
        "loaded_at": ts,
    }
    return {**row, "product_id": 1, "store_id": 1, "op_type": 1, **overrides}


def make_customer_id_rows(*customer_ids: int | None) -> list[dict]:
    return [{"customer_id": customer_id} for customer_id in customer_ids]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate source tables that cover edge cases.

    Includes nulls, duplicates, near-duplicate names, ties, boundary timestamps, very large amounts
    and data skew on one customer ID.
    """
    rng = random.Random(seed)

    def with_noise(default: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    ids = [SKEWED_CUSTOMER_ID + offset for offset in range(90)]
    category_paths = [
        ("Drinks", "Hot drinks", "Coffee"),
        ("Drinks", "Hot drinks", "Cocoa"),
        ("Pantry", "Baking", "Cocoa"),
        ("Drinks", "Cold drinks", "Juice"),
        ("Home", "Hot drinks", "Kettles"),
        (None, "Orphans", "Coffee"),
        ("Drinks", "Orphans", "coffee "),
        ("Pantry", None, None),
    ]
    products = [
        {
            "product_id": product_id,
            **dict(
                zip(
                    ("cat_l0", "cat_l1", "cat_l2"),
                    category_paths[product_id % len(category_paths)],
                )
            ),
            "product_group": with_noise("shelf", None, 'long, "quoted"\n' * 200),
            "maker": rng.choice(["Drovanth", "Drovanth", "Other", None]),
            "brand": rng.choice(
                ["Zorvelle", "Ombrisk", "zorvelle", "Таврикво", "O'Hara, Sons", None]
            ),
            "product_line": rng.choice(["Reserve", "Classic", None]),
            "price_tier": rng.choice([1, 2, 3, 4, 1, 2, 3, 4, 0, 5, None]),
        }
        for product_id in range(1, 65)
    ]
    formats = ["MD", "MK", "BF", "MD", "MK", "BF", "PR", "md", " MK", None]
    regions = ["North", "north", "Север", "Åland", "", None]
    stores = [
        {"store_id": n, "store_format": formats[n % 10], "region": regions[n % 6]}
        for n in range(-1, 25)
    ]

    receipts, lines = [], []
    for receipt_id in range(7_000_000_000_000, 7_000_000_002_400):
        ts = datetime(2023, 6, 8) + timedelta(
            days=rng.randrange(130), microseconds=rng.choice([0, -1, 4 * 10**10])
        )
        header = {
            "receipt_id": with_noise(receipt_id, receipt_id - 1, 1),
            "customer_id": with_noise(
                SKEWED_CUSTOMER_ID if rng.random() < 0.33 else rng.choice(ids),
                None,
                0,
                -1,
                42,
            ),
            "ts": with_noise(ts, None),
            "store_id": with_noise(rng.randrange(1, 25), None, 0, -1, 999),
            "op_type": with_noise(1, 2, 3, None),
            "loaded_at": ts + timedelta(days=with_noise(0, 2, 30, 60)),
        }
        receipt_amount = with_noise(
            Decimal(rng.randrange(40)) * 5, None, Decimal("0.50"), Decimal("-2.50")
        )
        receipts.append({**header, "amount": receipt_amount})
        for _ in range(rng.randrange(5)):
            line_amount = with_noise(
                Decimal(rng.randrange(1, 12)) / 10, None, Decimal(0), Decimal("-0.90")
            )
            lines.append(
                {
                    **header,
                    "product_id": with_noise(rng.randrange(1, 65), None, 999),
                    "amount": line_amount,
                }
            )
    for fact_rows in (receipts, lines):
        duplicates = rng.sample(fact_rows, 120)
        fact_rows += [
            {**row, "loaded_at": row["loaded_at"] + timedelta(days=rng.choice([0, 45]))}
            for row in duplicates
        ]
        fact_rows += [
            make_sale_row(ids[1], "07-01", Decimal("9999999999999999.00"), product_id=8)
        ] * 12

    customers = [
        {
            "customer_id": customer_id,
            "gender_code": rng.choice([0, 1, 2, None]),
            "birth_date": with_noise(
                date(1950, 1, 1) + timedelta(days=rng.randrange(20_000)),
                None,
                date(2090, 1, 1),
            ),
            "registration_date": date(2023, 9, 14)
            - timedelta(rng.choice([-5, 59, 60, 89, 90, *range(400, 410)])),
            "external_id": with_noise(f"X{customer_id}", None, "shared"),
        }
        for customer_id in [0, *ids[:-3]]
    ]
    customers[5]["registration_date"] = None
    segments = [
        {
            "external_id": with_noise(
                f"X{rng.choice(ids)}", None, "shared", f" X{ids[2]}"
            ),
            "store_format": rng.choice(formats),
            "segment": with_noise(rng.randrange(6), None, 19),
        }
        for _ in range(200)
    ]
    campaigns = [
        (
            101,
            ["Coffee", "Cocoa"],
            ["Zorvelle", "Ombrisk"],
            "Reserve",
            'Two "lines"\nof text',
        ),
        (
            102,
            ["Cocoa", None, "Coffee", "Coffee"],
            ["Таврикво", None, "O'Hara, Sons", "Таврикво"],
            None,
            None,
        ),
        (103, ["Juice", "Unknown"], ["Nobody"], "Classic", ""),
        (104, ["Juice"], None, "Reserve", None),
        (105, ["Kettles", "Coffee"], [], None, None),
        (106, [], None, None, None),
        (5_000_000_107, ["Coffee"], [None], None, None),
    ]
    past_scores = [
        {
            "customer_id": customer_id,
            "campaign_id": campaign_id,
            "as_of": date(2023, month, 14),
            "score": with_noise(
                rng.randrange(21) / 20, float("nan"), -0.1, 1.5, 1e-300
            ),
            "label": rng.choice(labels),
        }
        for campaign_id, months, labels in [
            (101, (2, 3, 4), [0, 0, 1, None, 2]),
            (102, (2, 4), [0, 1]),
            (103, (2,), [0, None]),
            (104, (3, 4), [1]),
            (105, (4,), [None]),
            (999, (3,), [0, 1]),
        ]
        for month in months
        for customer_id in rng.sample(ids, rng.choice([7, 40, 83]))
    ]
    return {
        "receipts": receipts,
        "receipt_lines": lines,
        "customers": customers + customers[:9],
        "eligible": make_customer_id_rows(*ids[:80], *ids[:10], None, 0, -1, 42),
        "audience": make_customer_id_rows(
            *ids[:3], *ids[15:], *ids[20:30], None, 0, -1, 42, 43
        ),
        "segments": segments,
        "stores": stores,
        "products": products,
        "campaigns": [
            dict(zip(SCHEMAS["campaigns"], campaign)) for campaign in campaigns
        ],
        "past_scores": past_scores,
    }
