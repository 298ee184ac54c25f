"""Tests for creating, updating and dropping entities without a change feed."""

from decimal import Decimal

import pytest

from shopledger.model import ITEMS, ORDERS, USERS
from shopledger.sources import entities
from shopledger.sources.shop import Shop
from tests.comparing import rows
from tests.shops import hour, version, write_shop


@pytest.fixture
def shop(spark, source, store):
    write_shop(
        source,
        products=[{"id": 7, "price": Decimal("2.50")}],
        order_versions=[
            version(4, 1, 0, user_id=1, status="paid", shipping_city="Narva"),
            version(9, 5, 0, 1),
        ],
        item_versions=[
            version(1, 1, 0, 1, order_id=1),
            version(2, 1, 1, order_id=1, quantity=2),
        ],
    )
    return Shop(spark, source, store)


def test_keys_start_at_one_and_are_not_reused_after_drop(spark, shop):
    entities.create(
        shop,
        USERS,
        spark.createDataFrame([("Tartu",), ("Narva",), ("Narva",)], ["city"]),
        hour(2),
    )
    assert rows(
        shop.users.select(
            "id", "entity_id", "city", "email", "valid_from", "valid_until"
        )
    ) == [
        (key, key, city, None, hour(2), None)
        for key, city in enumerate(["Narva", "Narva", "Tartu"], start=1)
    ]
    created_df = entities.create(
        shop, ORDERS, spark.createDataFrame([(3,)], ["user_id"]), hour(2)
    )
    assert rows(created_df.select("id", "entity_id")) == [(10, 6)]


def test_update_can_set_null_and_skips_dropped_and_unknown_entities(spark, shop):
    updates_df = spark.createDataFrame(
        [(1, None), (5, "Tartu"), (8, "Tartu")], ["entity_id", "shipping_city"]
    )
    entities.update_entities(shop, ORDERS, updates_df, hour(2))
    assert set(
        rows(
            shop.orders.select(
                "id", "entity_id", "status", "shipping_city", "valid_until"
            )
        )
    ) == {
        (4, 1, "paid", "Narva", hour(2)),
        (9, 5, None, None, hour(1)),
        (10, 1, "paid", None, None),
    }


def test_update_rejects_immutable_columns_and_duplicate_keys(spark, shop):
    with pytest.raises(ValueError, match="cannot set user_id"):
        entities.update_entities(
            shop,
            ORDERS,
            spark.createDataFrame([(1, 2)], ["entity_id", "user_id"]),
            hour(2),
        )
    with pytest.raises(ValueError, match="more than once"):
        entities.update_entities(
            shop,
            ORDERS,
            spark.createDataFrame([(1, "a"), (1, "b")], ["entity_id", "status"]),
            hour(2),
        )
    assert shop.store.version == 0


def test_operations_see_earlier_writes_in_same_commit(spark, shop):
    with shop.store.commit():
        entities.update_entities(
            shop,
            ITEMS,
            spark.createDataFrame([(1, 7)], ["entity_id", "product_id"]),
            hour(2),
        )
        entities.drop(
            shop,
            ORDERS,
            spark.createDataFrame([(1,), (1,), (5,)], ["entity_id"]),
            hour(2),
        )
    assert shop.store.version == 1
    assert rows(shop.orders.select("id", "valid_until")) == [(4, hour(2)), (9, hour(1))]
    assert rows(
        shop.items.select("id", "quantity", "unit_price", "valid_from", "valid_until")
    ) == [
        (1, None, None, hour(0), hour(1)),
        (2, 2, None, hour(1), hour(2)),
        (3, 2, Decimal("2.50"), hour(2), hour(2)),
    ]
