"""A seeded store follows feeds that still carry the source's keys, however they are cut into runs."""

import pytest

from shopledger.jobs import JOBS
from shopledger.model import ORDERS, VERSIONED_TABLES
from shopledger.plans.loading import ROW_COUNTS_TABLE
from shopledger.sources.shop import Shop
from tests.comparing import assert_same_rows, rows
from tests.replaying import simulate_seeding, replay_shop
from tests.shops import make_event, hour, append_source_file, version, write_shop
from tests.stopping import stopped_at_commit


def in_two_runs(run, source, tables):
    def feeds(is_early):
        return {
            t.feed: [e for e in tables[t.feed] if (e["chg_at"] < hour(20)) == is_early]
            for t in VERSIONED_TABLES
        }

    write_shop(source, **tables | feeds(is_early=True))
    run("seed_load")
    run("run_batches")
    for table, landed in feeds(is_early=False).items():
        append_source_file(source, table, landed)


def after_a_dry_run(run, source, tables):
    write_shop(source, **tables)
    run("seed_load")
    run("feed_verdicts").collect()


def children_first(run, source, tables):
    write_shop(source, **tables)
    for job in ("seed_load", "apply_batch_items", "apply_batch_orders"):
        run(job)


def rolled_back(run, source, tables):
    write_shop(source, **tables)
    run("seed_then_batches")
    run("rollback_history", to=str(hour(20)))


def streamed(run, source, tables):
    write_shop(source, **tables)
    run("seed_load")
    run("stream_apply_all_tables")


@pytest.mark.parametrize(
    "prepare", [in_two_runs, after_a_dry_run, children_first, rolled_back, streamed]
)
def test_histories_equal_a_replay(
    prepare, spark, hot_spark, tangled, tmp_path, with_other_cases
):
    def check(prepare):
        source, store = (
            str(tmp_path / prepare.__name__ / name) for name in ("source", "store")
        )

        def run(job, **options):
            return JOBS[job](
                hot_spark if prepare is after_a_dry_run else spark,
                source,
                store,
                **options
            )

        prepare(run, source, tangled)
        result = run("seed_then_batches").collect()
        seeded, new_ids = simulate_seeding(tangled, by_arrival=prepare is streamed)
        for table, expected in replay_shop(
            seeded, by_arrival=prepare is streamed
        ).items():
            own = [row for row in result if row.table_name == table.name]
            assert_same_rows(
                [[row[name] for name in table.columns] for row in own], expected.history
            )
            assert {(row.source_entity_id, row.entity_id) for row in own} == new_ids[
                table
            ].items()

    with_other_cases(check)


def test_keys_parents_quarantine_and_sizes_after_a_stop(spark, source, store):
    write_shop(
        source,
        user_versions=[version(1, 40, -9)],
        order_versions=[version(1, 2, -9, user_id=40), version(2, 5, -9, user_id=41)],
        user_feed=[make_event(1, "create", 70, 2)],
        order_feed=[
            make_event(1, "create", 90, 1, user_id=70),
            make_event(2, "create", 80, 2, user_id=70),
            make_event(3, "create", 5, 2, user_id=40),
            make_event(4, "drop", 2, 2),
            make_event(5, "drop", 1, 2),
        ],
    )
    with stopped_at_commit(2):
        JOBS["seed_then_batches"](spark, source, store)
    orders = JOBS["seed_then_batches"](spark, source, store).where(
        "table_name = 'orders'"
    )
    expected = [
        (1, 2, 1, hour(2)),
        (2, 5, None, None),
        (3, 90, None, None),
        (4, 80, 2, None),
    ]
    assert (
        rows(orders.select("entity_id", "source_entity_id", "user_id", "valid_until"))
        == expected
    )

    shop = Shop(spark, source, store)
    ignored = shop.table(ORDERS.quarantine).select("change_id", "entity_id", "reason")
    assert rows(ignored) == [(3, 2, "duplicate_create"), (5, -1, "unknown_entity")]
    sizes = (
        shop.table(ROW_COUNTS_TABLE).where("table_name = 'orders'").drop("table_name")
    )
    assert rows(sizes) == [
        ("batch", hour(1), 3, 3),
        ("batch", hour(2), 4, 3),
        ("seed", hour(0), 2, 2),
    ]
    with pytest.raises(ValueError, match="seeded"):
        JOBS["store_version_exports"](spark, source, store)
