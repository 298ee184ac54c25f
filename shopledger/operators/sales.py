"""Base datasets for sales reports. A line is a current item of a current order, regardless of order status."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    row_number,
    struct,
    when,
)

from shopledger.functions.measures import (
    line_amount,
    money_or_zero,
    units_and_revenue_rollup_aggs,
    units_and_revenue_aggs,
    bigint_or_zero,
)
from shopledger.functions.times import date_literal
from shopledger.model import ITEMS, ORDERS, USERS, VersionedTable
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import (
    OrderedGroups,
    group_first,
    group_sum,
    lag_value,
)
from shopledger.operators.skew import (
    HotKeys,
    merge_hot_keys,
    estimate_hot_keys,
    propagate_hot_keys,
    lookup,
)
from shopledger.operators.versions import (
    get_current_versions,
    get_open_rows,
    get_current_versions_wide,
)
from shopledger.scratch import materialize
from shopledger.session import run_concurrently

_KEY_COLUMN_BY_TABLE = {USERS: "user_id", ORDERS: "order_id", ITEMS: "item_id"}
_BUYER_PROFILE_COLUMNS = ("city", "gender", "age")


class Sales:
    """The current ``users``, ``orders`` and ``items``, with skew-aware joins between them.

    ``history`` returns a table's versions and is called only for the tables that are used.
    """

    def __init__(self, history: Callable[[VersionedTable], DataFrame]):
        self._history = history
        self._hot: dict[str, HotKeys] = {}

    @cached_property
    def users(self) -> DataFrame:
        return self._current(USERS)

    @cached_property
    def orders(self) -> DataFrame:
        return self._current(ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        return self._current(ITEMS)

    def materialized(self, products: DataFrame) -> Sales:
        """Return an equivalent ``Sales`` with its joins materialized for reuse across reports.

        ``products`` must contain ``category`` and any other catalogue columns the reports need on their lines.
        """
        return _JoinedSales(self._history, products)

    def hot(self, key: str) -> HotKeys:
        """Return the hot values of a foreign key: ``user_id`` in orders, or ``order_id`` or ``product_id`` in items."""
        if key not in self._hot:
            self._hot[key] = estimate_hot_keys(
                get_open_rows(
                    self._history(ORDERS if key in ORDERS.attributes else ITEMS)
                ),
                key,
            )
        return self._hot[key]

    def lines(self) -> DataFrame:
        """Return one row per order line, with its item and order attributes."""
        return lookup(
            self.items,
            self.orders,
            "order_id",
            "inner",
            self.hot("order_id"),
            spread_by="item_id",
        )

    def with_product(
        self, lines: DataFrame, products: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join catalogue columns to lines or items on ``product_id``."""
        return lookup(
            lines,
            products,
            "product_id",
            how,
            self.hot("product_id"),
            spread_by="item_id",
        )

    def with_user(self, df: DataFrame, spread_by: str = "item_id") -> DataFrame:
        """Left-join current users to lines or orders. Users with very many orders or a very large order are hot keys."""
        hot_keys = merge_hot_keys(
            self.hot("user_id"),
            propagate_hot_keys(
                self.hot("order_id"), self.orders, "order_id", "user_id"
            ),
        )
        return lookup(df, self.users, "user_id", hot=hot_keys, spread_by=spread_by)

    def described_lines(self, products: DataFrame) -> DataFrame:
        """Return lines enriched with the buyer's ``city``, ``gender`` and ``age``, and the columns of ``products``.

        Users are joined to orders and products to items first, to avoid shuffling full-width rows.
        """
        items = self.with_product(self.items, products)
        return lookup(
            items,
            self._orders_with_buyer(),
            "order_id",
            "inner",
            self.hot("order_id"),
            spread_by="item_id",
        )

    def marked_lines(self, categories: DataFrame) -> DataFrame:
        """Return lines with their ``category`` and flags that can be summed to count distinct orders.

        ``first_in_order`` flags one line per order, and ``first_of_category`` flags one line per order and category.
        """
        items = self.with_product(self.items, categories)
        hot_keys = self.hot("order_id")
        order_groups = OrderedGroups.of(
            items, ["order_id"], ["category", "item_id"], hot_keys, costly=True
        )
        flagged_groups = order_groups.scan(
            _before=lag_value(struct("category"))
        ).with_columns(**_marks("category"))
        return lookup(
            flagged_groups.rows(),
            self.orders,
            "order_id",
            "inner",
            hot_keys,
            spread_by="item_id",
        )

    def item_totals(self) -> DataFrame:
        """Aggregate ``units`` and ``revenue`` of the current items by ``order_id``."""
        return self.items.groupBy("order_id").agg(*units_and_revenue_aggs())

    def order_totals(self, with_empty_orders: bool = False) -> DataFrame:
        """Return one row per current order with the total ``units`` and ``revenue`` of its lines.

        Items are pre-aggregated so that very large orders do not skew the join.
        """
        return self.orders.join(
            self.item_totals(), "order_id", "left" if with_empty_orders else "inner"
        )

    def purchases(self) -> DataFrame:
        """Aggregate ``units``, ``revenue`` and the number of ``orders`` by ``product_id`` and ``user_id``."""
        per_order = (
            self.lines()
            .groupBy("product_id", "user_id", "order_id")
            .agg(*units_and_revenue_aggs())
        )
        return per_order.groupBy("product_id", "user_id").agg(
            *units_and_revenue_rollup_aggs(), count("*").alias("orders")
        )

    def buyer_figures(self, as_of: str) -> DataFrame:
        """Compute RFM metrics (``recency_days``, ``order_count``, ``spend``) per ``user_id`` for orders through ``as_of``."""
        orders_to_date = self.order_totals(with_empty_orders=True).where(
            col("order_date") <= date_literal(as_of)
        )
        return orders_to_date.groupBy("user_id").agg(
            datediff(date_literal(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            money_or_zero(F.sum("revenue")).alias("spend"),
        )

    def basket_members(self) -> DataFrame:
        """Return the distinct non-null (``order_id``, ``product_id``) pairs of all lines. The result is materialized."""
        return materialize(
            self.lines().select("order_id", "product_id").dropna().distinct()
        )

    def _orders_with_buyer(self) -> DataFrame:
        return self.with_user(self.orders, spread_by="order_id").select(
            *self.orders.columns, *_BUYER_PROFILE_COLUMNS
        )

    def _current(self, table: VersionedTable) -> DataFrame:
        return _select_dimension_columns(
            table, get_current_versions(self._history(table))
        )


class _JoinedSales(Sales):
    """Sales backed by one materialized, denormalized table with a row per line and per empty order.

    Order-level values are computed while rows are grouped by order, so reports avoid another shuffle on ``order_id``.
    """

    def __init__(
        self, history: Callable[[VersionedTable], DataFrame], products: DataFrame
    ):
        super().__init__(history)
        read_tasks = (partial(self._current, table) for table in (USERS, ORDERS, ITEMS))
        self.users, self.orders, self.items = run_concurrently(
            products.sparkSession, read_tasks
        )
        self._rows = materialize(self._joined(products))
        self._lines = self._rows.where("_is_line")

    def described_lines(self, products: DataFrame) -> DataFrame:
        return self._lines

    def marked_lines(self, categories: DataFrame) -> DataFrame:
        return self._lines

    def order_totals(self, with_empty_orders: bool = False) -> DataFrame:
        df = self._rows if with_empty_orders else self._lines
        return df.where("first_in_order").select(
            *self.orders.columns, "units", "revenue"
        )

    def purchases(self) -> DataFrame:
        per_buyer = self._lines.where(~col("_is_repeat")).groupBy(
            "product_id", "user_id"
        )
        return per_buyer.agg(
            *units_and_revenue_aggs(), count_if("first_of_product_id").alias("orders")
        )

    def _joined(self, products: DataFrame) -> DataFrame:
        """Join orders to items by sorting each order header before its items and propagating its attributes."""
        # Duplicate catalogue entries fan out a product's lines, but must not be double-counted in order and buyer totals.
        product_row_number = row_number().over(
            Window.partitionBy("product_id").orderBy(*products.columns)
        )
        flagged_products = products.withColumn("_is_repeat", product_row_number > 1)
        items = self.with_product(
            self.items.dropna(subset="order_id"), flagged_products
        ).fillna({"_is_repeat": False})
        orders = self._orders_with_buyer()
        order_headers = orders.select(
            "order_id", struct(*orders.drop("order_id").columns).alias("_head")
        )
        combined_df = union_by_name(
            [
                items.withColumn("_is_line", lit(True)),
                order_headers.withColumn("_is_line", lit(False)),
            ]
        )

        is_line = col("_is_line")
        include_in_totals = ~col("_is_repeat")
        cols_to_flag = ("category", "product_id")
        order_by = ["_is_line", *cols_to_flag, "_is_repeat", "item_id"]
        order_groups = OrderedGroups.of(
            combined_df, ["order_id"], order_by, self.hot("order_id"), costly=True
        ).scan(
            _order=group_first("_head"),
            _before=lag_value(when(is_line, struct(*cols_to_flag))),
            _line_count=group_sum(is_line.cast("int")),
            _units=group_sum(when(include_in_totals, col("quantity"))),
            _revenue=group_sum(when(include_in_totals, line_amount())),
        )
        joined_df = order_groups.rows().where(
            col("_order").isNotNull() & (is_line | (col("_line_count") == 0))
        )
        is_first_line = is_line & col("first_in_order")
        return joined_df.withColumns(_marks(*cols_to_flag)).select(
            *items.columns,
            *_marks(*cols_to_flag),
            "_is_line",
            "_order.*",
            when(is_first_line, bigint_or_zero("_units")).alias("units"),
            when(is_first_line, money_or_zero("_revenue")).alias("revenue"),
        )

    def _current(self, table: VersionedTable) -> DataFrame:
        return _select_dimension_columns(
            table, get_current_versions_wide(self._history(table))
        )


def _select_dimension_columns(
    table: VersionedTable, current_versions: DataFrame
) -> DataFrame:
    return current_versions.select(
        col("entity_id").alias(_KEY_COLUMN_BY_TABLE[table]), *table.attributes
    )


def _marks(*columns: str) -> dict[str, Column]:
    """Build flags for an order's first line and its first line per column value, using the previous line in ``_before``."""
    is_first = col("_before").isNull()
    change_flags = {
        f"first_of_{name}": is_first | ~col(name).eqNullSafe(col("_before")[name])
        for name in columns
    }
    return {"first_in_order": is_first, **change_flags}
