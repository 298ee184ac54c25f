"""The shop's data model: table schemas, change-tracked columns and allowed values."""

from __future__ import annotations

from dataclasses import dataclass, field

Columns = dict[str, str]

KEY_COLUMNS: Columns = {"id": "bigint", "entity_id": "bigint"}
VALIDITY_COLUMNS: Columns = {
    "valid_from": "timestamp_ntz",
    "valid_until": "timestamp_ntz",
}
EVENT_HEADER_COLUMNS: Columns = {
    "change_id": "bigint",
    "chg_at": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
    "op": "string",
    "entity_id": "bigint",
}


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """An entity type stored as a type 2 slowly changing dimension (SCD2), with one row per version.

    A change event updates the ``tracked`` attributes and carries the rest forward. A ``captured``
    attribute is not in the feed: it is looked up whenever the tracked attribute it maps to is set.
    ``parent_key`` is the foreign key to ``entity_id`` in the ``parent`` table.
    """

    name: str
    history: str
    feed: str
    attributes: Columns
    tracked: tuple[str, ...]
    ops: tuple[str, ...] = ("create", "change", "drop")
    captured: dict[str, str] = field(default_factory=dict)
    parent: VersionedTable | None = None
    parent_key: str | None = None

    @property
    def columns(self) -> Columns:
        return KEY_COLUMNS | self.attributes | VALIDITY_COLUMNS

    @property
    def feed_columns(self) -> Columns:
        return EVENT_HEADER_COLUMNS | {
            name: dtype
            for name, dtype in self.attributes.items()
            if name not in self.captured
        }

    @property
    def dropped_keys(self) -> str:
        """Name of the table listing the ``entity_id`` of every stored entity with no open row."""
        return f"{self.history}_dropped_keys"

    @property
    def source_keys(self) -> str:
        """Name of the table mapping source keys to ``entity_id`` in a seeded store."""
        return f"{self.history}_source_keys"

    @property
    def log(self) -> str:
        """Name of the table of processed feed events."""
        return f"{self.feed}_log"

    @property
    def quarantine(self) -> str:
        """Name of the table of rejected feed events and their rejection reasons."""
        return f"{self.feed}_quarantine"

    @property
    def fixed(self) -> tuple[str, ...]:
        return tuple(
            name
            for name in self.attributes
            if name not in self.tracked and name not in self.captured
        )


USERS = VersionedTable(
    name="users",
    history="user_versions",
    feed="user_feed",
    attributes={
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "telephone": "string",
        "age": "int",
        "gender": "string",
        "city": "string",
        "registration_date": "date",
    },
    tracked=("email", "telephone", "city"),
    ops=("create", "change"),
)
ORDERS = VersionedTable(
    name="orders",
    history="order_versions",
    feed="order_feed",
    attributes={
        "user_id": "bigint",
        "order_date": "date",
        "status": "string",
        "payment_method": "string",
        "shipping_city": "string",
    },
    tracked=("status", "shipping_city"),
    parent=USERS,
    parent_key="user_id",
)
ITEMS = VersionedTable(
    name="order_items",
    history="item_versions",
    feed="item_feed",
    attributes={
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(18,2)",
    },
    tracked=("product_id", "quantity"),
    captured={"unit_price": "product_id"},
    parent=ORDERS,
    parent_key="order_id",
)
VERSIONED_TABLES = (USERS, ORDERS, ITEMS)

TABLES: dict[str, Columns] = {
    "products": {
        "id": "bigint",
        "title": "string",
        "price": "decimal(18,2)",
        "description": "string",
        "category": "string",
        "image": "string",
        "rating": "struct<rate: double, count: bigint>",
    },
    "product_fetches": {
        "fetch_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "version_exports": {
        "export_id": "bigint",
        "exported_at": "timestamp_ntz",
        "table_name": "string",
        "payload": "string",
    },
    **{table.history: table.columns for table in VERSIONED_TABLES},
    **{table.feed: table.feed_columns for table in VERSIONED_TABLES},
}

# User columns that contain PII (names and contact details).
PERSONAL_COLUMNS = ("first_name", "last_name", "email", "telephone")

# Allowed column values and inclusive ranges.
CITIES = (
    "Tallinn",
    "Tartu",
    "Narva",
    "Pärnu",
    "Viljandi",
    "Võru",
    "Kuressaare",
    "Jõhvi",
)
SHIPPING_CITIES = ("Tallinn", "Tartu", "Narva", "Pärnu", "Jõhvi")
GENDERS = ("M", "W", "not defined")
STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("card", "bank_transfer", "cash_on_delivery")
AGE_RANGE = (18, 80)
QUANTITY_RANGE = (1, 5)
FIRST_BUSINESS_DAY = "2020-01-01"
RECENT_DAYS = 14

# Date range covered by the history tables. Jobs use these as defaults and never read the system clock.
FIRST_DAY = "2024-01-01"
LAST_DAY = "2025-12-31"
CLOSING_DAY = "2026-01-01"
CLOSING_TIME = f"{CLOSING_DAY} 00:00:00"


def get_versioned_table(name: str) -> VersionedTable:
    """Look up a versioned table by name: users, orders or order_items."""
    for table in VERSIONED_TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"{name!r} is none of {', '.join(table.name for table in VERSIONED_TABLES)}"
    )


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
