"""Test line deduplication against a brute-force reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest

from shopledger.llm.lines import LineDedupConfig, drop_repeated_lines
from shopledger.llm.perfect_hash import PerfectHash
from tests.comparing import assert_same_rows
from tests.llm.corpora import ascii_lower, random_text, table


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def corpus():
    rng = random.Random(2)
    common_line = "a line in a third of all texts"
    rare_line = "a line that only two documents hold"
    line_pool = [random_text(rng, 6) for _ in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "x" * 19 + " ",
        "",
        " ",
    ] * 5
    line_pool += [common_line, f"\t{common_line.upper()} \r", f"\v{common_line}\f"] * 10
    rows = [
        (i - 9, "\n".join(rng.choices(line_pool, k=rng.randint(1, 7))))
        for i in range(120)
    ]
    long_text = "\n".join(rng.choices(line_pool, k=20_000))
    edge_cases = [
        (200, None),
        (201, ""),
        (202, "\n\n"),
        (None, f"{common_line}\n{rare_line}"),
        (None, None),
        (-50, long_text),
    ]
    return [
        *rows,
        *rows[:4],
        *edge_cases,
        (300, rare_line),
        (300, rare_line),
        (300, f"{rare_line}\n{common_line}"),
        (301, rare_line),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupConfig(),
        LineDedupConfig(shard_keys=30),
        LineDedupConfig(shard_keys=90, broadcast_bytes=0),
    ],
)
def test_keeps_repeated_lines_only_in_document_with_highest_id(
    rule, session, with_other_cases
):
    def check(rule):
        deduplicated_df = drop_repeated_lines(
            table(session(as_if_huge=not rule.broadcast_bytes), corpus()), rule
        )
        assert_same_rows(deduplicated_df.collect(), brute_force(corpus()))

    with_other_cases(check)


@pytest.mark.parametrize("count", [1, 2, 63, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.marks.nbytes * 8 <= 4 * count + 512
