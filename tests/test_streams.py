"""Tests that streaming results do not depend on how input is split into files, micro-batches and runs."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from shopledger.definitions import load_sql_definitions
from shopledger.jobs import JOBS, JOB_GROUPS
from shopledger.model import ORDERS, VERSIONED_TABLES
from shopledger.operators.ranges import RANGE_BITS
from shopledger.sources.shop import Shop
from shopledger.sources.store import Store
from shopledger.streaming import monitoring, products
from shopledger.streaming.runner import Pace
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.reading import unreadable
from tests.replaying import replay_shop
from tests.shops import make_event, hour, append_source_file, write_shop
from tests.stopping import stopped_at_commit

ARRIVAL_COLUMNS = {"product_fetches": "fetched_at"} | {
    table.feed: "landed_at" for table in VERSIONED_TABLES
}
STREAMING_JOBS = [job.__name__ for job in JOB_GROUPS["Streams"]]


def in_landing_order(tables):
    """Split each streamed table into three files in arrival order. The last also redelivers some rows from the first.

    Rows sharing one arrival timestamp span the second and third files, and the second file ends at a different
    timestamp for each table.
    """
    timestamps = sorted(row["landed_at"] for row in tables[ORDERS.feed])
    files = [{}, {}, {}]
    for divisor, (table, arrival_col) in enumerate(ARRIVAL_COLUMNS.items(), start=2):
        ordered = sorted(tables[table], key=lambda row: row[arrival_col])
        first_end = sum(
            row[arrival_col] <= timestamps[len(timestamps) // 4] for row in ordered
        )
        split_candidates = range(
            first_end + (len(ordered) - first_end) // divisor, len(ordered)
        )
        second_end = next(
            i
            for i in split_candidates
            if ordered[i - 2][arrival_col] == ordered[i + 1][arrival_col]
        )
        for file, records in zip(
            files,
            (
                ordered[:first_end],
                ordered[first_end:second_end],
                ordered[second_end:] + ordered[:9],
            ),
        ):
            file[table] = records
    return files


def in_any_order(tables):
    """Split each streamed table round-robin into three unordered files, so duplicates also span files."""
    return [
        {table: tables[table][offset::3] for table in ARRIVAL_COLUMNS}
        for offset in range(3)
    ]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_three_micro_batches_over_two_runs_match_reference(
    job, spark, tangled, tmp_path, with_other_cases
):
    def check(job):
        source = str(tmp_path / job / "source")
        store = str(tmp_path / job / "store")
        first_batch, *later_batches = (
            in_landing_order if job.startswith("stream_apply") else in_any_order
        )(tangled)
        JOBS[job](spark, write_shop(source, **tangled | first_batch), store)
        for batch in later_batches:
            for table, records in batch.items():
                append_source_file(source, table, records)
        result = JOBS[job](spark, source, store, pace=Pace(files_per_batch=1))
        if job in load_sql_definitions():
            assert not result.isEmpty()
            assert_matches_sql(result, source, load_sql_definitions()[job])
        else:
            for table, expected in replay_shop(tangled, by_arrival=True).items():
                assert_same_rows(
                    Shop(spark, source, store).history(table).collect(),
                    expected.history,
                )

    with_other_cases(check)


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_micro_batch_is_counted_exactly_once(
    published, spark, source, store
):
    write_shop(
        source,
        order_feed=[make_event(1, "create", 1, 1), make_event(2, "create", 2, 1)],
    )
    with stopped_at_commit(1, published):
        monitoring.stream_feed_counts(spark, source, store)
    append_source_file(
        source,
        ORDERS.feed,
        [make_event(2, "create", 2, 1), make_event(3, "create", 3, 1, landed=30)],
    )
    counts_df = monitoring.stream_feed_counts(spark, source, store)
    assert rows(counts_df.select("event_count", "redeliveries", "late_events")) == [
        (3, 1, 1)
    ]


def test_trending_products_handles_out_of_order_files_and_outlier_timestamps(
    spark, source, store
):
    epoch_timestamps = dict.fromkeys(["chg_at", "landed_at"], datetime(1970, 1, 1))
    epoch_event = (
        make_event(1, "create", 1, 0, product_id=1, quantity=1) | epoch_timestamps
    )
    clock_skewed_event = make_event(
        2, "create", 2, 9000, landed=0, product_id=2, quantity=1
    )
    future_event = make_event(5, "create", 5, 900_000, product_id=5, quantity=1)
    write_shop(source, item_feed=[epoch_event, clock_skewed_event, future_event])
    for key, day in ((3, 31), (4, 5)):
        append_source_file(
            source,
            "item_feed",
            [make_event(key, "create", key, 24 * day, product_id=key, quantity=1)],
        )
    trending_df = products.stream_trending_products(
        spark, source, store, pace=Pace(files_per_batch=1)
    )
    assert rows(trending_df.groupBy("product_id").count()) == [
        (product_id, 7) for product_id in (1, 2, 3, 4, 5)
    ]
    assert min(row.window_start for row in trending_df.collect()) == date(1969, 12, 26)


def test_item_redelivered_after_price_change_is_deduplicated(spark, source, store):
    item = make_event(1, "create", 1, 1, order_id=1, product_id=7, quantity=2)
    fetch = {
        "fetch_id": 1,
        "fetched_at": hour(2),
        "http_status": 200,
        "body": '[{"id": 7, "price": 11}]',
    }
    source_tables = {
        "order_feed": [make_event(1, "create", 1, 1)],
        "item_feed": [item],
        "product_fetches": [fetch],
    }
    write_shop(source, products=[{"id": 7, "price": Decimal(10)}], **source_tables)
    JOBS["stream_order_totals"](spark, source, store)
    JOBS["upsert_products"](spark, source, store)
    append_source_file(source, "item_feed", [item])
    totals_df = JOBS["stream_order_totals"](spark, source, store)
    assert rows(totals_df.select("item_count", "units", "order_value")) == [(1, 2, 20)]


def test_groups_events_by_arrival_time_and_reports_out_of_order_files(
    spark, source, store, caplog
):
    change_event = make_event(2, "change", 1, 5, status="paid")
    write_shop(source, order_feed=[change_event])
    append_source_file(
        source, ORDERS.feed, [make_event(1, "create", 1, 5, status="pending")]
    )
    orders_df = JOBS["stream_apply_orders"](
        spark, source, store, pace=Pace(files_per_batch=1)
    )
    assert rows(orders_df.select("id", "status", "valid_until")) == [
        (1, "pending", hour(5)),
        (2, "paid", None),
    ]

    append_source_file(
        source,
        ORDERS.feed,
        [change_event, make_event(3, "create", 2, 4), make_event(4, "create", 3, 6)],
    )
    assert JOBS["stream_apply_orders"](spark, source, store).count() == 4
    assert rows(
        Store(spark, store).read("order_feed_out_of_turn").select("change_id")
    ) == [(3,)]
    assert "order_feed went back" in caplog.text


@pytest.mark.parametrize(
    "job", ["stream_cascade_items", "stream_pending_alerts", "stream_current_users"]
)
def test_micro_batch_prunes_unaffected_key_ranges(
    job, spark, tmp_path, with_other_cases
):
    def make_feeds(key, start_hour):
        return {
            "user_feed": [
                make_event(key, "create", key, start_hour),
                *(
                    make_event(key + n, "change", key, start_hour + 3 - n)
                    for n in (1, 4)
                ),
            ],
            "order_feed": [
                make_event(key, "create", key, start_hour, status="pending"),
                make_event(key + 1, "drop", key, start_hour + 50),
            ],
            "item_feed": [make_event(key, "create", key, start_hour, order_id=key)],
        }

    def check(job):
        source = str(tmp_path / job / "source")
        store = str(tmp_path / job / "store")
        JOBS[job](spark, write_shop(source, **make_feeds(1, 0)), store)
        for table, events in make_feeds(1 << RANGE_BITS, 100).items():
            append_source_file(source, table, events)
        with unreadable(
            [
                *Path(store).glob("data/*/*/segment=*"),
                *Path(source).glob("*_versions.parquet"),
            ]
        ):
            result = JOBS[job](spark, source, store)
        assert result.count() == 2
        assert_matches_sql(result, source, load_sql_definitions()[job])

    with_other_cases(check)


def test_running_stream_processes_new_files(spark, source, store):
    session = spark.newSession()
    write_shop(source, order_feed=[make_event(1, "create", 1, 1)])

    def wait_for_event_count(count):
        deadline = time.monotonic() + 120
        while rows(
            monitoring.FEED_COUNTS.read(Store(spark, store)).select("event_count")
        ) != [(count,)]:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitoring.stream_feed_counts,
            session,
            source,
            store,
            pace=Pace(every="1 second"),
        )
        try:
            wait_for_event_count(1)
            append_source_file(source, ORDERS.feed, [make_event(2, "create", 2, 1)])
            wait_for_event_count(2)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 1


def test_stream_restart_fails_when_checkpoint_is_missing(spark, empty_dir, store):
    Store(spark, store).set_mark(f"streams/{monitoring.FEED_COUNTS.name}", 3)
    with pytest.raises(FileNotFoundError):
        monitoring.stream_feed_counts(spark, empty_dir, store)
