"""Tests for substring deduplication, compared with a brute-force sliding-window implementation."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopledger.llm.arrays import sizes_to_offsets
from shopledger.llm.substrings import drop_repeated_substrings
from shopledger.llm.suffix_array import compute_bucket_pointers
from tests.comparing import assert_same_rows
from tests.llm.corpora import random_text, table

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"a" * 30]), max_size=25
).map(b"".join)


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(data[start : start + length])
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results[doc_id] = (
            doc_id,
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            kept_bytes,
        )
    return [results[doc_id] for doc_id, _ in rows]


def collect_tuples(df):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    ]


def corpus(length):
    """Build a corpus in which a third of the texts share a passage.

    Also includes duplicates, repeats of every size near ``length``, periodic texts and edge cases.
    """
    rng = random.Random(length)
    passage = random_text(rng, 60)
    plain = random_text(rng, 400, "abcdefgh")
    long = random_text(rng, 40_000)
    texts = [
        random_text(rng, rng.randrange(30))
        + passage
        + random_text(rng, rng.randrange(30))
        for _ in range(60)
    ]
    texts += [
        plain,
        *(f"<{plain[200 * n : 200 * n + length - 3 + n]}>" for n in range(7)),
    ]
    texts += [
        *[random_text(rng, 50)] * 30,
        long + long[5000:9000],
        long[-length // 2 :],
        long[: length // 2],
    ]
    texts += [
        "z" * 3000,
        "q" * (length + 1),
        "j" * length,
        "xy" * 400,
        random_text(rng, 3, "uvw") * 30,
        "🛒" * length,
    ]
    texts += [
        *(random_text(rng, 40, "ab") for _ in range(20)),
        *("z" * (length + n) for n in range(40)),
        None,
        "",
        "short",
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    return [*rows, *rows[:6], (None, passage + random_text(rng, 50))]


@pytest.mark.parametrize(
    "length, anchor_bytes", [(100, 1 << 18), (100, 1000), (7, 200)]
)
def test_removes_all_but_first_occurrence(
    length, anchor_bytes, session, with_other_cases
):
    def check(length, anchor_bytes):
        documents_df = table(session(as_if_huge=anchor_bytes == 1000), corpus(length))
        deduplicated_df = drop_repeated_substrings(documents_df, length, anchor_bytes)
        assert_same_rows(
            collect_tuples(deduplicated_df), brute_force(corpus(length), length)
        )

    with_other_cases(check)


def test_deduplicates_shared_passage_across_texts_with_same_id(session):
    passage = random_text(random.Random(1), 40)
    deduplicated_df = drop_repeated_substrings(
        table(session(), [(1, f"<{passage}"), (1, f"{passage}>")])
    )
    assert sorted(len(kept) for *_, kept in collect_tuples(deduplicated_df)) == [
        1,
        len(passage.encode()) + 1,
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(REPETITIVE_BYTES), st.integers(1, 110))
def test_bucket_pointers_order_suffixes_lexicographically(chunks, depth):
    data = b"".join(chunks)
    offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), offsets, depth)
    starts = [
        start
        for chunk_start, end in pairwise(offsets)
        for start in range(chunk_start, end - depth + 1)
    ]
    for (prefix, ptr), (next_prefix, next_ptr) in pairwise(
        sorted((data[n : n + depth], pointers[n]) for n in starts)
    ):
        assert ptr == next_ptr if prefix == next_prefix else ptr < next_ptr
