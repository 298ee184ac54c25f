"""Tests that PII erasure covers every table in a store. All names and contact details are synthetic."""

import pytest

from shopledger.jobs import JOBS
from shopledger.sources.store import Store
from tests.comparing import rows
from tests.shops import make_event, hour, append_source_file, version, write_shop
from tests.stopping import stopped_at_commit

CUTOFF = str(hour(50))
ERASED_USER_PII = {
    "first_name": "Gone",
    "last_name": "Gone",
    "email": "Gone@example.org",
    "telephone": "Gone 1",
}
RETAINED_USER_PII = {
    name: value.replace("Gone", "Here") for name, value in ERASED_USER_PII.items()
}


def find_tables_containing(spark, store_dir, *search_terms):
    """Return the set of table names containing each search term."""
    store = Store(spark, store_dir)
    contents = {name: str(store.read(name).collect()) for name in store.tables()}
    return [
        {name for name, content in contents.items() if term in content}
        for term in search_terms
    ]


def get_store_layout(spark, store_dir):
    store = Store(spark, store_dir)
    return {
        name: (store.segments(name), store.read(name).dtypes, store.read(name).count())
        for name in store.tables()
    }


def write_two_user_shop(source):
    payloads = [
        '{"entity_id": 7, "email": "Gone@',
        '{"email": "Gone@',
        '{"entity_id": 9, "email": "Here@',
    ]
    exports = [
        {
            "export_id": export_id,
            "exported_at": hour(1),
            "table_name": "users",
            "payload": payload,
        }
        for export_id, payload in enumerate(payloads)
    ]
    return write_shop(
        source,
        user_versions=[
            version(1, 7, 0, 1, **ERASED_USER_PII),
            version(2, 7, 1, **ERASED_USER_PII),
            version(3, 9, 0, **RETAINED_USER_PII),
        ],
        user_feed=[
            make_event(1, "change", 7, 2, **ERASED_USER_PII),
            make_event(2, "upsert", 7, 3, **ERASED_USER_PII),
            make_event(3, "drop", 9, 3, **RETAINED_USER_PII),
        ],
        order_feed=[make_event(1, "create", 1, 50, user_id=9)],
        version_exports=exports,
    )


@pytest.mark.parametrize("first_job", ["store_version_exports", "seed_load"])
def test_erasure_removes_user_pii_from_all_tables(
    first_job, spark, tmp_path, with_other_cases
):
    def check(first_job):
        source = write_two_user_shop(tmp_path / first_job / "source")
        store = str(tmp_path / first_job / "store")
        append_source_file(
            source, "user_feed", [make_event(4, "change", 12, 4, **ERASED_USER_PII)]
        )
        for job in (first_job, "apply_batch_users", "stream_current_users"):
            JOBS[job](spark, source, store)
        append_source_file(
            source, "user_feed", [make_event(5, "create", 12, 5, **ERASED_USER_PII)]
        )
        JOBS["apply_batch_users"](spark, source, store)
        (erased_user_tables, retained_user_tables), original_layout = (
            find_tables_containing(spark, store, "Gone", "Here"),
            get_store_layout(spark, store),
        )
        assert erased_user_tables >= {
            "user_versions",
            "user_feed_quarantine",
            "user_contacts",
            "user_contact_changes_waiting",
        }

        JOBS["erase_inactive_users"](spark, source, store, cutoff=CUTOFF)
        assert find_tables_containing(spark, store, "Gone", "Here") == [
            set(),
            retained_user_tables,
        ]
        assert get_store_layout(spark, store) == original_layout

    with_other_cases(check)


def test_interrupted_erasure_resumes_and_logs_stale_directories(
    spark, source, store, caplog
):
    JOBS["current_star"](spark, write_two_user_shop(source), store)
    (stale_dir,) = Store(spark, store).folders("dim_users")
    with stopped_at_commit(1):
        JOBS["erase_inactive_users"](spark, source, store, cutoff=CUTOFF)
    resumed_df = JOBS["erase_inactive_users"](spark, source, store, cutoff=CUTOFF)
    expected = [
        (1, None, hour(3), True),
        (2, None, hour(3), True),
        (3, RETAINED_USER_PII["email"], hour(50), False),
    ]
    assert (
        rows(resumed_df.select("id", "email", "last_active_at", "erased")) == expected
    )
    assert (
        find_tables_containing(spark, store, "Gone") == [set()]
        and stale_dir in caplog.text
    )
    assert rows(
        JOBS["erase_inactive_users"](spark, source, store, cutoff=CUTOFF)
    ) == rows(resumed_df)
