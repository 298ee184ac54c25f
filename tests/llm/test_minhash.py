"""Test MinHash near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopledger.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    preserves_extra_columns,
    find_connected_components,
    random_text,
    table,
    random_words,
)


def shingle_set(text, width):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force(rows, width):
    doc_shingles = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    component_ids = find_connected_components(edges)
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in doc_shingles
    ]


def corpus(width):
    """Generate variants straddling the threshold, a chain of overlapping texts, duplicates, boundary pairs and edge cases."""
    rng = random.Random(width)
    base_words = random_words(rng, 150)
    chain_words = random_words(rng, 400)
    boundary_words = random_words(rng, 200)
    long_doc = random_words(rng, 60_000)
    variants = [
        [
            random_words(rng, 1)[0] if rng.random() < n / width / 500 else word
            for word in base_words
        ]
        for n in range(90)
    ]
    sliding_windows = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    at_threshold = [
        boundary_words[: 49 + width],
        boundary_words[: 39 + width],
        boundary_words[100 : 149 + width],
        boundary_words[100 : 138 + width],
    ]
    texts = [
        *map(
            " ".join,
            [*variants, *sliding_windows, *at_threshold, long_doc, long_doc[:-500]],
        ),
        *[random_text(rng, 30)] * 70,
    ]
    texts += [random_text(rng, rng.randint(1, 40)) for _ in range(40)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE\r\n",
        "É",
        "é",
        "a b",
        "a b",
        "a\tB",
        "x " * 50,
        "x " * 9,
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 100, text) for i, text in enumerate(texts)]
    return [*rows, *rows[:5], (None, "one"), (None, None), (5000, "a b"), (5000, "é")]


@pytest.mark.parametrize(
    "width, block_size, as_if_huge", [(5, 512, False), (2, 6, True)]
)
def test_components_match_brute_force(
    width, block_size, as_if_huge, session, with_other_cases
):
    def check(width, block_size, as_if_huge):
        rows = corpus(width)
        result = find_near_duplicates(
            table(session(as_if_huge), rows), MinHash(width, block_size=block_size)
        )
        assert_same_rows(result.collect(), brute_force(rows, width))

    with_other_cases(check)


def test_keeps_one_row_per_component_and_preserves_columns(session):
    text = random_text(random.Random(1), 200)
    rows = [
        (2, text),
        (2, text),
        (7, text + " more"),
        (9, "alone"),
        (None, text),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(table(session(), rows))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(), [rows[0], *rows[3:]]
    )
    assert preserves_extra_columns(deduplicated_df)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_corrects_for_hash_collisions(bits):
    rng = random.Random(bits)
    minhash = MinHash(shingle_words=1, bits=bits)
    for overlap in (0, 100, 180):
        vocabularies = [
            [f"{rng.random()}" for _ in range(400 - overlap)] for _ in range(60)
        ]
        texts = pa.array(
            [
                " ".join(words)
                for vocabulary in vocabularies
                for words in (vocabulary[:200], vocabulary[-200:])
            ]
        )
        signatures = minhash.signatures_of(
            minhash.minima_of(*minhash.shingle_sets(texts))
        )
        assert signatures.nbytes == len(texts) * minhash.minima * bits // 8
        estimates = np.diag(minhash.similarity(signatures[::2], signatures[1::2]))
        assert estimates.mean() == pytest.approx(overlap / (400 - overlap), abs=0.025)
