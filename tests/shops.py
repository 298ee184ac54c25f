"""Builders for small test source datasets. All names, contact details and malformed text are synthetic."""

from __future__ import annotations

import json
import os
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopledger.model import (
    ITEMS,
    ORDERS,
    TABLES,
    USERS,
    VERSIONED_TABLES,
    VersionedTable,
)

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "struct<rate: double, count: bigint>": pa.struct(
        [("rate", pa.float64()), ("count", pa.int64())]
    ),
}
_ENTITY_COUNTS = {USERS: 30, ORDERS: 90, ITEMS: 400}

# Cutoffs used by jobs, plus two timestamps that fall in a DST gap or overlap in some time zones.
_BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2023-12-31 23:00",
        "2024-01-01",
        "2025-03-09 02:30",
        "2025-07-01",
        "2025-10-01",
        "2025-11-02 01:30",
        "2025-12-01",
        "2026-01-01",
        "2026-01-02",
    )
]


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after 2026-01-01 00:00."""
    return datetime(2026, 1, 1) + timedelta(hours=offset)


def version(
    id: int, entity_id: int, start: float, end: float | None = None, **values
) -> dict:
    validity = {
        "valid_from": hour(start),
        "valid_until": None if end is None else hour(end),
    }
    return {"id": id, "entity_id": entity_id, **validity, **values}


def make_event(
    change_id: int,
    op: str,
    entity_id: int,
    at: float,
    landed: float | None = None,
    **values,
) -> dict:
    timestamps = {
        "chg_at": hour(at),
        "landed_at": hour(at if landed is None else landed),
    }
    return {
        "change_id": change_id,
        "op": op,
        "entity_id": entity_id,
        **timestamps,
        **values,
    }


def append_source_file(
    source_dir: Path | str, table: str, rows: Sequence[dict]
) -> None:
    """Append a Parquet file to a table, with a later mtime than its existing files. Missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    table_dir = Path(source_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_file = table_dir / "_draft"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_file)
    mtime = hour(part_number).timestamp()
    os.utime(temp_file, (mtime, mtime))
    temp_file.rename(table_dir / f"part-{part_number:03d}.parquet")


def write_shop(source_dir: Path | str, **tables: Sequence[dict]) -> str:
    """Write all source tables to ``source_dir`` and return its path. Omitted tables are written empty."""
    for table in TABLES:
        append_source_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def generate_dirty_tables(seed: int) -> Tables:
    """Generate tables with many invalid rows, frequent timestamp ties, and a third of each table on hot key 1."""
    rng = random.Random(seed)
    tables = {
        "products": [_random_product(rng, i) for i in range(1, 25)],
        "product_fetches": _add_duplicates(
            rng, [_random_fetch(rng, i) for i in range(1, 60)]
        ),
    }
    for table in VERSIONED_TABLES:
        tables[table.history] = _history(rng, table)
        tables[table.feed] = _add_duplicates(rng, _random_feed(rng, table))
    tables["version_exports"] = _add_duplicates(
        rng, [_random_export(rng, i, tables) for i in range(1, 200)]
    )
    return tables


def _random_skewed_key(rng: random.Random, max_key: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(2, max_key)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_date(rng: random.Random) -> date | None:
    recent = date(2025, 12, 31) - timedelta(
        days=rng.choice([-1, 0, 14, 15, rng.randrange(90), rng.randrange(1100)])
    )
    return rng.choice([None, date(1970, 1, 1), *[recent] * 10])


def _random_price(rng: random.Random) -> Decimal | None:
    return rng.choice(
        [
            None,
            *map(
                Decimal,
                ["0.00", "-3.10", "9.99", "9.99", "25.00", "140.50", "98765432101.23"],
            ),
        ]
    )


def _random_attributes(rng: random.Random, table: VersionedTable) -> dict:
    if table is USERS:
        email = f"Éa{rng.randrange(25)}@shop.example"
        phone = rng.randrange(120)
        return {
            "first_name": rng.choice(["Ann", "Ann", "ann ", None]),
            "last_name": rng.choice(["Õun", "Õun", None]),
            "email": rng.choice(
                [
                    email,
                    f" {email.upper()} ",
                    "same@shop.example",
                    "",
                    "n/a",
                    None,
                    None,
                ]
            ),
            "telephone": rng.choice(
                [f"+999 {phone}", f"(999){phone}", "000-000", "n/a", None]
            ),
            "age": rng.choice([-3, 17, 18, 39, 40, 80, 81, None]),
            "gender": rng.choice(["M", "W", "not defined", "w", None]),
            "city": rng.choice(["Tartu", "Pärnu", "Pärnu", "Võru", "", None]),
            "registration_date": _random_date(rng),
        }
    if table is ORDERS:
        return {
            "user_id": _random_skewed_key(rng, _ENTITY_COUNTS[USERS] + 4),
            "order_date": _random_date(rng),
            "status": rng.choice(
                [
                    *["pending"] * 4,
                    "paid",
                    "shipped",
                    "delivered",
                    "cancelled",
                    "Paid",
                    "",
                    None,
                ]
            ),
            "payment_method": rng.choice(["card", "card", "voucher", None]),
            "shipping_city": rng.choice(["Tartu", "Tartu", 'Jõhvi\n"🛒"', None]),
        }
    return {
        "order_id": _random_skewed_key(rng, _ENTITY_COUNTS[ORDERS] * 3 // 2),
        "product_id": rng.choice(
            [None, _random_skewed_key(rng, 28), *[_random_skewed_key(rng, 6)] * 3]
        ),
        "quantity": rng.choice([None, -1, 0, 1, 1, 2, 5, 2_000_000_000]),
        "unit_price": _random_price(rng),
    }


def _history(rng: random.Random, table: VersionedTable) -> list[dict]:
    offsets = [timedelta(microseconds=micros) for micros in (0, 1, 999_999)]
    timestamps = _BOUNDARY_TIMESTAMPS + [
        hour(-rng.randrange(17_000)) + rng.choice(offsets) for _ in _BOUNDARY_TIMESTAMPS
    ]
    rows, last_by_entity = [], {}
    for i in range(1, 3 * _ENTITY_COUNTS[table]):
        entity_id = _random_skewed_key(rng, _ENTITY_COUNTS[table])
        previous_row = last_by_entity.get(entity_id, {})
        row = {
            **_random_attributes(rng, table),
            **(previous_row if rng.random() < 0.5 else {}),
        }
        start = previous_row.get("valid_until") if rng.random() < 0.7 else None
        row |= {
            "id": i * 3,
            "entity_id": entity_id,
            "valid_from": start or rng.choice(timestamps),
        }
        valid_ends = [ts for ts in timestamps if ts >= row["valid_from"]]
        can_stay_open = entity_id != 1 or i < _ENTITY_COUNTS[table] / 4
        row["valid_until"] = rng.choice(
            [
                rng.choice(timestamps),
                rng.choice(valid_ends),
                *[None] * 2 * can_stay_open,
            ]
        )
        rows.append(row)
        last_by_entity[entity_id] = row
    return rng.sample(rows, len(rows))


def _random_feed(rng: random.Random, table: VersionedTable) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(1, 10_000), 7 * _ENTITY_COUNTS[table]):
        entity_id = _random_skewed_key(rng, 2 * _ENTITY_COUNTS[table])
        op = rng.choice(
            [
                *["create"] * 5,
                *["change"] * 7,
                "drop",
                "drop",
                rng.choice(["CHANGE", "cascade", ""]),
            ]
        )
        event_hour = 6 * rng.randrange(-2, 6 if op == "create" else 16) + (
            72 if entity_id == 1 and op == "drop" else 0
        )
        delay = rng.choice([0, 0, 0.5, 6, 24, 24.01, 168, 169, -6.0001])
        values = {
            name: value
            for name, value in _random_attributes(rng, table).items()
            if name in table.feed_columns
        }
        if table.parent_key and rng.random() < 0.1:
            values[table.parent_key] = None
        rows.append(
            make_event(
                change_id, op, entity_id, event_hour, event_hour + delay, **values
            )
        )
    backdated = [
        {**row, "chg_at": rng.choice(_BOUNDARY_TIMESTAMPS)}
        for row in rows[: len(rows) // 8]
        if row["op"] == "change"
    ]
    return backdated + rows[len(rows) // 8 :]


def _random_product(rng: random.Random, product_id: int) -> dict:
    return {
        "id": product_id,
        "title": rng.choice(["Lamp ", "Rake", None]),
        "price": _random_price(rng),
        "description": None,
        "category": rng.choice(
            ["kitchen", "kitchen", "Kitchen", "children's toys", None]
        ),
        "image": None,
        "rating": rng.choice(
            [None, {"rate": None, "count": None}, {"rate": 4.0, "count": 31}]
        ),
    }


def _random_fetch(rng: random.Random, fetch_id: int) -> dict:
    def random_document():
        prices = [25, 9.99, 9.99, 9.985, 2.675, "9.99", None, 1e30]
        fields = _random_product(rng, _random_skewed_key(rng, 30)) | {
            "price": rng.choice(prices)
        }
        malformed = {
            rng.choice(["id", "title", "rating", "extra"]): rng.choice(
                ["7", 7.5, None, [1], {"rate": "4"}]
            )
        }
        return rng.choice(
            [*[fields] * 5, fields | malformed, rng.choice([7, None, "text", [fields]])]
        )

    body = json.dumps(
        [random_document() for _ in range(rng.randrange(7))],
        indent=rng.choice([None, 1]),
    )
    return {
        "fetch_id": fetch_id,
        "fetched_at": hour(rng.randrange(30)),
        "http_status": rng.choice([*[200] * 9, 399, 400, None]),
        "body": rng.choice(
            [*[body] * 14, body[:-1], body + "]", body + ",1", "", "{}", "<html>", None]
        ),
    }


def _random_export(rng: random.Random, export_id: int, tables: Tables) -> dict:
    def random_timestamp():
        naive = rng.choice(_BOUNDARY_TIMESTAMPS).isoformat()
        parseable = naive + rng.choice(["Z", "+00:00", ".987Z", "-03:30", "+23:59"])
        return rng.choice(
            [
                *[parseable] * 6,
                None,
                None,
                "",
                rng.choice([naive, "2025-02-30T00:00:00Z", 17, " "]),
            ]
        )

    table = rng.choice(VERSIONED_TABLES)
    base = rng.choice(tables[table.history][:15])
    row = base | {
        "id": base["id"] + rng.randrange(2),
        "valid_from": random_timestamp(),
        "valid_until": random_timestamp(),
    }
    if rng.random() < 0.3:
        row[rng.choice([*row, "Extra key"])] = rng.choice(
            [None, "12", 1.5, True, [], {}, "2025-13-01"]
        )
    payload = json.dumps(
        row,
        default=lambda value: (
            float(value) if isinstance(value, Decimal) else str(value)
        ),
    )
    return {
        "export_id": export_id,
        "exported_at": hour(export_id / 7),
        "table_name": rng.choice([*[table.name] * 15, "Orders"]),
        "payload": rng.choice(
            [
                *[payload] * 25,
                payload[:-1],
                payload + "}",
                f"[{payload}]",
                "{}",
                "",
                None,
            ]
        ),
    }
