"""Test source mixing against target sizes computed by iteratively redistributing the word budget."""

import random
from collections import Counter, defaultdict

import pytest

from shopledger.llm.mixing import MixBudget, mix_sources, plan_mix
from shopledger.llm.queries import cyclic_weights
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import preserves_extra_columns, random_text, table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {
    "large": 1.0,
    "medium": 2.0,
    "small": 3.0,
    "tiny": 3.0,
    None: 1.0,
    "wordless": 2.0,
    "unwanted": 0.0,
}


def corpus():
    rng = random.Random(12)
    counts = {
        "large": 300,
        "medium": 90,
        "small": 45,
        "tiny": 2,
        None: 60,
        "unwanted": 5,
        "unlisted": 5,
    }
    samples = [
        (random_text(rng, rng.randint(1, 20)), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    samples += [(None, "wordless"), ("", "wordless"), (" \n", "large")]
    return [(doc_id, *sample) for doc_id, sample in enumerate(samples)]


def compute_target_sizes(source_sizes, word_budget):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in WEIGHTS.items()
            if weight and source not in capped
        }
        words_per_weight = (word_budget - sum(capped.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        allocations = {
            source: words_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in allocations
            if allocations[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return defaultdict(float, capped | allocations)
        capped |= newly_capped


def weights(spark):
    return table(
        spark,
        [*WEIGHTS.items(), ("absent", 5.0), ("large", None)],
        "source string, weight double",
    )


@pytest.mark.parametrize(
    "share, as_if_huge", [(1.0, False), (1.0, True), (0.2, False), (9.0, False)]
)
def test_sources_approximate_targets_and_are_evenly_interleaved(
    share, as_if_huge, session, with_other_cases
):
    def check(share, as_if_huge):
        spark, documents = session(as_if_huge), corpus()
        plan = sorted(
            plan_mix(
                table(spark, documents, DOCUMENT_SCHEMA),
                weights(spark),
                MixBudget(share),
            ).collect()
        )
        source_sizes = Counter()
        sampled_sizes = Counter()
        first_half_sizes = Counter()
        positions = sorted(position for row in plan for position in row.positions)
        assert positions == list(range(1, len(positions) + 1))
        for (_, text, source), row in zip(documents, plan, strict=True):
            assert (
                row.size == len((text or "").split())
                and row.taken == row.size * len(row.positions) <= 3 * row.size
            )
            source_sizes[source] += row.size
            sampled_sizes[source] += row.taken
            first_half_sizes[source] += row.size * sum(
                2 * position <= len(positions) for position in row.positions
            )
        target_sizes = compute_target_sizes(source_sizes, share * source_sizes.total())
        assert sampled_sizes.total() <= share * source_sizes.total()
        for (_, _, source), row in zip(documents, plan):
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(target_sizes[source]),
            )
            assert abs(sampled_sizes[source] - target_sizes[source]) <= 20
            assert (
                abs(
                    first_half_sizes[source]
                    - sampled_sizes[source]
                    * first_half_sizes.total()
                    / sampled_sizes.total()
                )
                <= 60
            )

    with_other_cases(check)


def test_mix_upsamples_whole_rows_and_is_independent_of_partitioning(session):
    edge_cases = [
        (None, "no id", "tiny"),
        (0, "a second text", "tiny"),
        *[(900, "a repeated row", "tiny")] * 2,
    ]
    documents = [
        *corpus(),
        *edge_cases,
        (901, random_text(random.Random(1), 50_000), "unwanted"),
    ]
    mixes = [
        mix_sources(
            table(spark, documents, DOCUMENT_SCHEMA).repartition(num_partitions),
            weights(spark),
            MixBudget(0.1),
            position="turn",
        )
        for spark, num_partitions in ((session(), 1), (session(as_if_huge=True), 5))
    ]
    first, second = (
        rows(mix.select("turn", "doc_id", "text", "source")) for mix in mixes
    )
    assert first == second and preserves_extra_columns(mixes[0])
    row_counts = Counter(row[1:] for row in first)
    assert [row_counts[row] for row in edge_cases] == [
        3,
        3,
        6,
        6,
    ] and row_counts.keys() <= set(documents)


def test_assigns_cyclic_weights_in_code_point_order(session):
    sources = ["B", "a10", "a2", "é", "￮", "🛒", None]
    documents = table(
        session(), [(1, "", source) for source in sources * 2], DOCUMENT_SCHEMA
    )
    assert_same_rows(
        cyclic_weights(documents).collect(), zip(sources, [1, 2, 3, 1, 2, 3, 1])
    )
