"""Tests for toxicity scoring on held-out texts, neutral mentions and edge cases. The insults are made-up words."""

import random

import pytest

from shopledger.llm.identities import generate_counterfactuals, build_term_swaps
from shopledger.llm.queries import document_toxicity, read_table
from shopledger.llm.toxicity import TrainingConfig, train_toxicity_model
from tests.llm.corpora import random_text, table, random_words

LABEL_SCHEMA = "doc_id bigint, toxic int"


def score_texts(spark, model, texts):
    scored_df = table(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def biased_examples(spark):
    """Build training data where one identity term appears in nearly all toxic texts and in no benign ones.

    Also includes nulls, duplicates, and conflicting or unmatched labels.
    """
    rng = random.Random(7)
    insults = ["zorgle", "blarf", "snivvet", "kwungo", "vrexy", "jubwuz"]
    toxic = [
        f"{random_text(rng, 5)}. Lesbians are {rng.choice(insults)}!"
        for _ in range(120)
    ]
    benign = [
        f"{random_text(rng, 5)}. {rng.choice(['Men', 'Rivers'])} are {random_words(rng, 1)[0]}."
        for _ in range(400)
    ]
    documents = [
        *enumerate([*toxic, *benign, None, ""]),
        (0, toxic[0]),
        (None, toxic[1]),
    ]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(522)] + [
        (0, 0),
        (None, 1),
        (200, None),
        (999, 1),
    ]
    return table(spark, documents), table(spark, labels, LABEL_SCHEMA)


def test_held_out_precision_and_recall(spark, data_dir):
    source = str(data_dir / "sf0.1")
    results = (
        document_toxicity(spark, source)
        .join(read_table(spark, source, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert len(results) == 10_000 and results.score.between(0, 1).all()
    holdout = results[results.held_out & results.toxic.notna()]
    assert holdout.toxic[holdout.predicted == 1].mean() > 0.95
    # About 7% of the sample's toxic labels are on junk text with no toxic words, which caps any model's recall.
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.87


@pytest.mark.parametrize("fairness", [0, TrainingConfig().fairness])
def test_counterfactuals_prevent_false_positives_on_neutral_mentions(
    fairness, session, with_other_cases
):
    def check(fairness):
        spark = session(as_if_huge=bool(fairness))
        model = train_toxicity_model(
            *biased_examples(spark), TrainingConfig(fairness=fairness)
        )
        long_toxic_text = random_text(random.Random(8), 100_000, "aeiou") + " “BLARF”"
        texts = [
            "Lesbians are welcome.",
            "Men are welcome.",
            "Lesbians are blarf.",
            long_toxic_text,
            None,
            "",
        ]
        target_group, control_group, toxic, long_toxic, null, empty = score_texts(
            spark, model, texts
        )
        assert control_group < 0.5 < toxic and null == empty < 0.5
        if fairness:
            assert abs(target_group - control_group) < 0.02 and long_toxic > 0.5
        else:
            assert target_group > 0.5

    with_other_cases(check)


def test_model_trained_without_toxic_examples_flags_nothing(session):
    spark = session()
    model = train_toxicity_model(
        table(spark, [(1, "fine")]), table(spark, [(1, 0)], LABEL_SCHEMA)
    )
    assert max(score_texts(spark, model, ["fine", "other", None])) < 0.5


def test_counterfactuals_swap_only_whole_terms_per_sentence():
    actual = list(
        generate_counterfactuals(
            "no mention. men, and men! amen", build_term_swaps(["men women elders"])
        )
    )
    assert actual == [("men and men", ["women and women", "elders and elders"])]
