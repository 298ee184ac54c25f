"""In-memory reference implementation of the change feed rules that applies events one at a time."""

from __future__ import annotations

from dataclasses import dataclass

from shopledger.model import ITEMS, ORDERS, USERS, VERSIONED_TABLES, VersionedTable
from tests.shops import Tables, version

_OP_PRECEDENCE = {"create": 0, "change": 2, "drop": 3}
_CASCADE_PRECEDENCE = 1


@dataclass
class ReplayResult:
    history: list[tuple]
    verdicts: dict[int, str]
    drops: list[dict]


def replay_shop(
    tables: Tables, by_arrival: bool = False
) -> dict[VersionedTable, ReplayResult]:
    orders = _replay_table(tables, ORDERS, [], by_arrival)
    return {
        USERS: _replay_table(tables, USERS, [], by_arrival),
        ORDERS: orders,
        ITEMS: _replay_table(tables, ITEMS, orders.drops, by_arrival),
    }


def simulate_seeding(
    tables: Tables, by_arrival: bool = False
) -> tuple[Tables, dict[VersionedTable, dict[int, int]]]:
    """Return the seeded tables, with histories and feeds rekeyed, and each table's old-to-new entity ID mapping."""
    seeded, id_maps, creates = dict(tables), {}, {}
    time_cols = ["landed_at", "chg_at"] if by_arrival else ["chg_at"]
    for table in VERSIONED_TABLES:
        open_rows = sorted(
            (row for row in tables[table.history] if not row["valid_until"]),
            key=lambda row: row["id"],
        )
        current, fk_col = {row["entity_id"]: row for row in open_rows}, table.parent_key
        id_map = id_maps[table] = {
            old_id: new_id for new_id, old_id in enumerate(sorted(current), start=1)
        }
        seeded[table.history] = [
            current[old_id] | version(new_id, new_id, 0)
            for old_id, new_id in id_map.items()
        ]
        for row in sorted(
            tables[table.feed],
            key=lambda row: [row[name] for name in (*time_cols, "change_id")],
        ):
            if row["op"] == "create" and row["entity_id"] not in id_map:
                id_map[row["entity_id"]], creates[table, row["entity_id"]] = (
                    len(id_map) + 1,
                    row,
                )
        seeded[table.feed] = [
            row | {"entity_id": id_map.get(row["entity_id"])}
            for row in tables[table.feed]
        ]
        if fk_col:
            for row in seeded[table.history]:
                row[fk_col] = (
                    None
                    if (table.parent, row[fk_col]) in creates
                    else id_maps[table.parent].get(row[fk_col])
                )
            for row in seeded[table.feed]:
                parent_create = creates.get((table.parent, row[fk_col]), row)
                parent_exists = all(
                    parent_create[name] <= row[name] for name in time_cols
                )
                row[fk_col] = (
                    id_maps[table.parent].get(row[fk_col]) if parent_exists else None
                )
    return seeded, id_maps


def _replay_table(
    tables: Tables, table: VersionedTable, parent_drops: list[dict], by_arrival: bool
) -> ReplayResult:
    prices = {product["id"]: product["price"] for product in tables.get("products", [])}
    history = sorted(
        (dict(row) for row in tables.get(table.history, [])), key=lambda row: row["id"]
    )
    known_ids = {row["entity_id"] for row in history}
    current = {row["entity_id"]: row for row in history if row["valid_until"] is None}
    verdicts, drops, parent_drop_times = {}, [], {}

    def sort_key(event: dict, precedence: int) -> tuple:
        return (
            event["landed_at"] if by_arrival else 0,
            event["chg_at"],
            precedence,
            event["change_id"],
        )

    def classify_event(event: dict) -> str:
        entity_id = event["entity_id"]
        if event["op"] not in table.ops:
            return "bad_op"
        if event["op"] == "create":
            return "duplicate_create" if entity_id in known_ids else "applied"
        if entity_id not in current:
            return "closed_entity" if entity_id in known_ids else "unknown_entity"
        return (
            "late" if event["chg_at"] < current[entity_id]["valid_from"] else "applied"
        )

    def cascade_parent_drop(row: dict) -> None:
        dropped_at = parent_drop_times.get(row.get(table.parent_key))
        if dropped_at and dropped_at >= row["valid_from"]:
            current.pop(row["entity_id"])["valid_until"] = dropped_at

    def apply_event(event: dict) -> None:
        entity_id = event["entity_id"]
        old_row = current.pop(event["entity_id"], {})
        old_row["valid_until"] = event["chg_at"]
        if event["op"] == "drop":
            drops.append(event)
            return
        writable_cols = table.attributes if event["op"] == "create" else table.tracked
        new_row = old_row | {
            name: event[name] for name in writable_cols if event.get(name) is not None
        }
        if event.get("product_id") is not None:
            new_row["unit_price"] = prices.get(event["product_id"])
        new_row |= {
            "id": history[-1]["id"] + 1 if history else 1,
            "entity_id": entity_id,
        }
        new_row |= {"valid_from": event["chg_at"], "valid_until": None}
        history.append(new_row)
        known_ids.add(entity_id)
        current[entity_id] = new_row
        if event["op"] == "create":
            cascade_parent_drop(new_row)

    unique_events = {
        event["change_id"]: event for event in tables.get(table.feed, [])
    }.values()
    steps = [
        (sort_key(event, _OP_PRECEDENCE.get(event["op"], 9)), event)
        for event in unique_events
    ]
    steps += [(sort_key(drop, _CASCADE_PRECEDENCE), drop) for drop in parent_drops]
    for (_, _, precedence, change_id), event in sorted(steps, key=lambda step: step[0]):
        if precedence == _CASCADE_PRECEDENCE:
            parent_drop_times[event["entity_id"]] = event["chg_at"]
            for row in [
                row
                for row in current.values()
                if row.get(table.parent_key) == event["entity_id"]
            ]:
                cascade_parent_drop(row)
        elif verdicts.setdefault(change_id, classify_event(event)) == "applied":
            apply_event(event)
    return ReplayResult(
        [tuple(row.get(name) for name in table.columns) for row in history],
        verdicts,
        drops,
    )
