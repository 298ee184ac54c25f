"""Test benchmark decontamination against brute-force n-gram matching."""

import random
import re
from collections import defaultdict

import pytest

from shopledger.llm.decontamination import measure_contamination, drop_contaminated
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    preserves_extra_columns,
    random_text,
    table,
    random_words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(documents, items):
    ngram_index = defaultdict(set)
    for item_id, item_tokens in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(item_tokens) - 12, bool(item_tokens))):
            ngram_index[item_tokens[start : start + 13]] |= {item_id} - {None}
    for doc_id, tokens in ((doc_id, split(text)) for doc_id, text in documents):
        spans = [
            (start, start + n)
            for n in set(map(len, ngram_index))
            for start in range(len(tokens) - n + 1)
        ]
        matches = [
            (start, end) for start, end in spans if tokens[start:end] in ngram_index
        ]
        n_hit = len({position for span in matches for position in range(*span)})
        item_ids = sorted(
            {
                item_id
                for start, end in matches
                for item_id in ngram_index[tokens[start:end]]
            }
        )
        yield doc_id, len(tokens), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(
            tokens
        )


def tables():
    rng = random.Random(11)
    long_item = random_words(rng, 40)
    other_item = random_words(rng, 20)
    item_tokens = [
        long_item,
        long_item[5:25] + other_item[:3],
        other_item,
        ["again"] * 15,
        ["Solo"],
        ["two", "Éwords"],
        random_words(rng, 5),
    ]
    items = [
        *enumerate(map(" ".join, item_tokens), start=8),
        (None, "an item without any id"),
        (1, None),
        (2, " ?! "),
    ]
    documents = [
        " ".join(long_item[start : start + count])
        for start in (0, 9, 27)
        for count in (12, 13, 14)
    ]
    documents += [
        f"{random_text(rng, count)} {' '.join(other_item[:13])}"
        for count in (246, 247, 248)
    ]
    documents += [
        f"{random_text(rng, 9)} {'-_'.join(long_item)}, {random_text(rng, 9)}"
        for _ in range(30)
    ]
    documents += [
        " ".join([*long_item[:6], "edit", *long_item[7:19]]),
        " ".join(long_item[12::-1]),
        " ".join(long_item[:20] * 2),
    ]
    documents += [
        f"{random_text(rng, 30_000)} {items[6][1]}",
        "again " * 500,
        "again " * 12,
        "SOLO",
        "solos two",
    ]
    documents += [
        "TWO\nÉwords",
        "two éwords",
        "An item, without any ID.",
        None,
        "",
        "...",
    ]
    rows = list(enumerate(documents))
    return [*rows, *rows[:2], (None, "solo"), (None, "clean"), (1, "clean")], [
        *items,
        items[0],
    ]


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_contamination_matches_brute_force(as_if_huge, session, with_other_cases):
    def check(as_if_huge):
        spark, (documents, items) = session(as_if_huge), tables()
        result = measure_contamination(
            table(spark, documents), table(spark, items, ITEM_SCHEMA)
        )
        assert_same_rows(result.collect(), brute_force(documents, items))

    with_other_cases(check)


def test_keeps_clean_rows_and_preserves_columns(session):
    spark = session()
    rows = [
        (1, "the secret answer"),
        (1, "clean"),
        (None, "The secret answer!"),
        (None, None),
    ]
    clean_df = drop_contaminated(
        table(spark, rows), table(spark, [(1, "the secret answer")], ITEM_SCHEMA)
    )
    assert_same_rows(clean_df.select("doc_id", "text").collect(), rows[1::2])
    assert preserves_extra_columns(clean_df)


def test_splits_words_only_on_non_alphanumeric_ascii(session):
    spark = session()
    code_points = [*range(0x100), 0x130, 0x2003, 0x212A, 0x1F6D2]
    documents = table(
        spark,
        [
            (code_point, "{0}A{0}{0}b{0}".format(chr(code_point)))
            for code_point in code_points
        ],
    )
    result = measure_contamination(
        documents, table(spark, [(1, "a B")], "item_id bigint, text string")
    )
    separators = {
        *range(0x30),
        *range(0x3A, 0x41),
        *range(0x5B, 0x61),
        *range(0x7B, 0x80),
    }
    expected = [
        (code_point, 2, 2) if code_point in separators else (code_point, 1, 0)
        for code_point in code_points
    ]
    assert sorted(result.select("doc_id", "n_words", "n_hit").collect()) == expected
