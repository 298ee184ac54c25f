"""Apply a CDC feed of create, change and drop events to an SCD Type 2 table with sequential semantics.

No iteration is needed. An entity starts from its stored state or its first create. Its current
version then starts at the maximum change timestamp so far, which a late change never increases,
and the first drop that is not late closes the entity. Each of these is a running aggregate, so any
number of batches needs one shuffle by entity and one more to assign version ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from shopledger.model import EVENT_HEADER_COLUMNS, VersionedTable
from shopledger.operators.frames import union_by_name
from shopledger.operators.ordered import (
    OrderedGroups,
    WindowStep,
    first_non_null,
    last_non_null,
    next_non_null,
    with_row_numbers,
    running_count,
    running_max,
)
from shopledger.operators.skew import (
    HotKeys,
    skew_aware_semi_join,
    estimate_hot_keys,
    lookup,
)
from shopledger.operators.versions import get_closed_rows, get_open_rows
from shopledger.scratch import materialize

APPLIED = "applied"
CASCADE_OP = "cascade"

BY_EVENT_TIME = ("chg_at", "_phase", "change_id")
BY_ARRIVAL = ("landed_at", *BY_EVENT_TIME)

# Row phases, in processing order for rows with the same timestamp.
_STORED, _CREATE, _CASCADE, _CHANGE, _DROP, _BAD_OP = range(6)
_PHASE_OF_OP = {"create": _CREATE, "change": _CHANGE, "drop": _DROP}


@dataclass(frozen=True)
class ApplyResult:
    """Result of applying a feed to a table. ``rows`` holds the materialized events and stored versions."""

    table: VersionedTable
    order: Sequence[str]
    rows: DataFrame

    def verdicts(self) -> DataFrame:
        """Return the deduplicated events and applied cascades, each with its ``verdict``."""
        return self.rows.where(~_in_phase(_STORED)).select(
            *self.table.feed_columns, "verdict"
        )

    def closings(self) -> DataFrame:
        """Return the keys and ``valid_until`` of the stored versions to close."""
        return get_closed_rows(self.rows.where(_in_phase(_STORED))).select(
            "id", "entity_id", "valid_until"
        )

    def openings(self) -> DataFrame:
        """Return the new versions before id assignment."""
        return self.rows.where(_is_applied() & _in_phase(_CREATE, _CHANGE)).drop(
            "op", "verdict"
        )

    def versions(self, first_id: int = 1) -> DataFrame:
        """Return the new versions with consecutive ids from ``first_id``, assigned in event processing order."""
        new_versions = self.openings().select(*self.table.columns, *self.order)
        return with_row_numbers(new_versions, self.order, "id", first_id).select(
            *self.table.columns
        )


def get_current_state(
    history: DataFrame, affected_entities: DataFrame | None = None
) -> DataFrame:
    """Return one row per entity with its current version, or a null ``id`` if it has none.

    Only the key column is read from closed rows. If given, ``affected_entities`` limits the result to those entities.
    """
    return build_entity_states(
        get_open_rows(history), get_closed_rows(history), None, affected_entities
    )


def build_entity_states(
    open_versions: DataFrame,
    known_entities: DataFrame,
    dropped_entities: DataFrame | None,
    affected_entities: DataFrame | None,
) -> DataFrame:
    """Build the ``get_current_state`` result from open versions and the keys of other ``known_entities``.

    ``dropped_entities`` have no current version, even if an older version was incorrectly left open.
    """
    value_cols = [
        name
        for name in open_versions.columns
        if name not in ("id", "entity_id", "valid_until")
    ]
    df = union_by_name(
        [
            open_versions.withColumn("_live", lit(True)),
            known_entities.select("entity_id"),
            (
                None
                if dropped_entities is None
                else dropped_entities.select("entity_id", lit(False).alias("_live"))
            ),
        ]
    )
    if affected_entities is not None:
        df = skew_aware_semi_join(df, affected_entities, "entity_id")
    return df.groupBy("entity_id").agg(
        when(bool_and("_live"), F.max("id")).alias("id"),
        *(max_by(name, "id").alias(name) for name in value_cols),
    )


def with_captured_prices(
    items: DataFrame, products: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the product's catalogue price to each item or item event as ``unit_price``, or null if there is none."""
    prices = products.select(
        col("id").alias("product_id"), col("price").alias("unit_price")
    )
    return lookup(items, prices, "product_id", hot=hot)


def build_cascade_events(
    table: VersionedTable,
    parent_drops: DataFrame,
    feed: DataFrame,
    open_versions: DataFrame | None = None,
    earlier_drops: DataFrame | None = None,
) -> DataFrame:
    """Build a cascading drop for each open or newly created child of a dropped parent. The result is materialized.

    ``earlier_drops`` have already closed their open children, so they match only creates. Whether a cascade
    applies is determined together with the child's other events. Its ``landed_at`` is the later of the
    arrival times of the parent's drop and the child's create.
    """
    join_key = table.parent_key
    creates = feed.where(col("op") == "create").select(
        "entity_id", join_key, col("landed_at").alias("_created")
    )
    open_children = (
        None
        if open_versions is None
        else open_versions.select("entity_id", join_key, "id")
    )
    drops = union_by_name(
        [parent_drops.withColumn("_is_new", lit(True)), earlier_drops]
    ).withColumnRenamed("entity_id", join_key)
    matched_df = lookup(
        union_by_name([creates.distinct(), open_children]),
        drops,
        join_key,
        "inner",
        estimate_hot_keys(union_by_name([creates, open_children]), join_key),
    )
    cascades = matched_df.where(col("_is_new") | col("_created").isNotNull())
    landed_at = greatest("landed_at", "_created").alias("landed_at")
    return materialize(
        cascades.select("entity_id", join_key, "chg_at", landed_at).distinct()
    )


def get_applied_drops(verdicts: DataFrame) -> DataFrame:
    """Return the applied drop and cascade events, at most one per entity."""
    return verdicts.where(is_applied_drop()).select("entity_id", "chg_at", "landed_at")


def is_applied_drop() -> Column:
    return _is_applied() & col("op").isin("drop", CASCADE_OP)


def classify_events(
    table: VersionedTable,
    feed: DataFrame,
    state: DataFrame | None = None,
    cascades: DataFrame | None = None,
) -> DataFrame:
    """Return each deduplicated event with its ``deliveries`` count and the ``verdict`` it would get from applying the feed."""
    groups = _order_events(table, feed, state, BY_EVENT_TIME, cascades)
    classified_df = _reject_events_after_drop(
        _assign_verdicts(groups, None if cascades is None else table.parent_key)
    )
    return classified_df.where(~_in_phase(_STORED, _CASCADE)).select(
        *feed.columns, "deliveries", "verdict"
    )


def effective_drops(
    table: VersionedTable,
    feed: DataFrame,
    state: DataFrame | None = None,
    order_by: Sequence[str] = BY_EVENT_TIME,
) -> DataFrame:
    """Return the drops in ``feed`` that would be applied. In event-time order, a change cannot make a drop late."""
    headers = feed.select(*EVENT_HEADER_COLUMNS)
    if order_by == BY_EVENT_TIME:
        headers = headers.where(col("op") != "change")
    initial_state = (
        None if state is None else state.select("entity_id", "id", "valid_from")
    )
    return get_applied_drops(
        _reject_events_after_drop(
            _assign_verdicts(_order_events(table, headers, initial_state, order_by))
        )
    )


def apply_events(
    table: VersionedTable,
    feed: DataFrame,
    state: DataFrame | None = None,
    order_by: Sequence[str] = BY_EVENT_TIME,
    cascades: DataFrame | None = None,
    products: DataFrame | None = None,
) -> ApplyResult:
    """Apply ``feed`` and ``cascades``, sorted by ``order_by``, to ``state`` (see ``get_current_state``) or an empty table.

    The items table requires ``products`` to capture prices.
    """
    groups = _order_events(table, feed, state, order_by, cascades, products)
    versioned_df = _build_version_chain(
        table, _assign_verdicts(groups, None if cascades is None else table.parent_key)
    )
    result_df = versioned_df.where(_is_applied() | ~_in_phase(_STORED, _CASCADE))
    return ApplyResult(
        table,
        order_by,
        materialize(
            result_df.select(*(table.feed_columns | table.columns), "_phase", "verdict")
        ),
    )


def _in_phase(*phases: int) -> Column:
    return col("_phase").isin(*phases)


def _is_applied() -> Column:
    return col("verdict") == APPLIED


def _order_events(
    table: VersionedTable,
    feed: DataFrame,
    state: DataFrame | None,
    order_by: Sequence[str],
    cascades: DataFrame | None = None,
    products: DataFrame | None = None,
) -> OrderedGroups:
    """Deduplicate and order each entity's events. The stored state sorts first because its event timestamps are null."""
    phase = coalesce(
        *(when(col("op") == op, _PHASE_OF_OP[op]) for op in table.ops), lit(_BAD_OP)
    )
    events = (
        feed.groupBy(*feed.columns)
        .agg(count("*").alias("deliveries"))
        .withColumn("_phase", phase)
    )
    if products is not None:
        events = with_captured_prices(
            events, products, estimate_hot_keys(feed, "product_id")
        )
    if cascades is not None:
        events = union_by_name(
            [
                events,
                cascades.withColumns({"op": lit(CASCADE_OP), "_phase": lit(_CASCADE)}),
            ]
        )
    df = events.withColumns(
        {"valid_from": col("chg_at"), "id": lit(None).cast("bigint")}
    )
    affected_entities = union_by_name([feed, cascades]).select("entity_id")
    if state is not None:
        df = union_by_name([df, state.withColumn("_phase", lit(_STORED))])
    return OrderedGroups.of(
        df,
        ["entity_id"],
        order_by,
        estimate_hot_keys(affected_entities, "entity_id"),
        costly=True,
    )


def _assign_verdicts(
    groups: OrderedGroups, parent_key: str | None = None
) -> OrderedGroups:
    """Add a provisional ``verdict`` that ignores whether the entity is closed. Stored state counts as applied.

    A cascade is kept only if its ``parent_key`` matches the entity's original parent.
    """
    can_initialize = _in_phase(_STORED, _CREATE)
    origin = struct("valid_from", parent_key) if parent_key else struct("valid_from")
    groups = groups.scan(_origin=first_non_null(when(can_initialize, origin)))
    entity_exists = col("_origin").isNotNull()
    current_valid_from = col("_origin.valid_from")
    if parent_key:
        groups = groups.where(
            ~_in_phase(_CASCADE) | (col(parent_key) == col("_origin")[parent_key])
        )
    if groups.order != BY_EVENT_TIME:
        groups = groups.scan(
            _changed=running_max(
                when(entity_exists & _in_phase(_CHANGE), col("chg_at")), before=True
            )
        )
        current_valid_from = greatest(current_valid_from, "_changed")
    return groups.with_columns(
        verdict=when(_in_phase(_BAD_OP), "bad_op")
        .when(can_initialize & entity_exists, "duplicate_create")
        .when(~can_initialize & ~entity_exists, "unknown_entity")
        .when(col("chg_at") < current_valid_from, "late")
        .otherwise(APPLIED)
    )


def _reject_events_after_drop(
    classified_groups: OrderedGroups, **extra_steps: WindowStep
) -> DataFrame:
    """Reject changes and drops for entities that are already closed. ``extra_steps`` run in the same window pass."""
    is_stored_closed = _in_phase(_STORED) & col("id").isNull()
    closes_entity = is_stored_closed | (_is_applied() & _in_phase(_CASCADE, _DROP))
    df = classified_groups.scan(
        _earlier_ends=running_count(closes_entity, before=True), **extra_steps
    ).rows()
    is_closed = is_stored_closed | (
        (col("_earlier_ends") > 0) & _in_phase(_CASCADE, _CHANGE, _DROP)
    )
    return df.withColumn(
        "verdict", when(is_closed, "closed_entity").otherwise(col("verdict"))
    )


def _build_version_chain(
    table: VersionedTable, classified_groups: OrderedGroups
) -> DataFrame:
    """Forward-fill attributes and set ``valid_until`` on applied rows. Rejected events keep their original values.

    Rows after an entity closes cannot affect earlier rows, so values can be filled before the closure is known.
    """
    is_initial_version = _is_applied() & _in_phase(_STORED, _CREATE)
    opens_version = _is_applied() & _in_phase(_STORED, _CREATE, _CHANGE)

    updates = {name: when(is_initial_version, col(name)) for name in table.fixed}
    updates |= {name: when(opens_version, col(name)) for name in table.tracked}
    filled_values = {name: col(f"_held_{name}") for name in updates}
    for name, trigger in table.captured.items():
        # Wrap the value in a struct so that a captured null overwrites the previous value.
        updates[name] = when(
            is_initial_version | (opens_version & col(trigger).isNotNull()),
            struct(name),
        )
        filled_values[name] = col(f"_held_{name}")[name]

    steps = {f"_held_{name}": last_non_null(value) for name, value in updates.items()}
    df = _reject_events_after_drop(
        classified_groups,
        **steps,
        valid_until=next_non_null(when(_is_applied(), col("chg_at"))),
    )
    return df.withColumns(
        {
            name: when(opens_version, value).otherwise(col(name))
            for name, value in filled_values.items()
        }
    )
