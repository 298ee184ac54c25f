"""Test language identification on held-out texts and edge cases. The toy languages are synthetic."""

import random

import numpy as np
import pytest

from shopledger.llm.language import Encoder, filter_by_language, train_language_model
from shopledger.llm.queries import document_languages, read_table
from tests.comparing import rows
from tests.llm.corpora import preserves_extra_columns, random_text, table

ALPHABETS = {"north": "aeiklmnst", "south": "aeioubdgr", "east": "аеиклмнст"}
SCHEMA = "doc_id bigint, text string, lang string"


def examples():
    rng = random.Random(3)
    samples = [
        (random_text(rng, 80, letters), lang)
        for lang, letters in ALPHABETS.items()
        for _ in range(20)
    ]
    edge_cases = [
        (None, "north"),
        ("", "south"),
        ("123", "digits"),
        (random_text(rng, 80), None),
    ]
    documents = [
        (doc_id, *sample) for doc_id, sample in enumerate(samples + edge_cases)
    ]
    return [*documents, documents[0], (None, *samples[0])]


@pytest.fixture(scope="module")
def model(session):
    return train_language_model(table(session(), examples(), SCHEMA))


def test_held_out_accuracy(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    predictions = (
        document_languages(spark, source_dir)
        .join(read_table(spark, source_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert (
        len(predictions) == 1000
        and predictions.score.between(0, 1).all()
        and 0.25 < predictions.held_out.mean() < 0.42
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_uses_full_text_and_returns_undetermined_without_letters(model, session):
    rng = random.Random(4)
    mostly_south = (
        random_text(rng, 20, ALPHABETS["north"])
        + " "
        + random_text(rng, 100_000, ALPHABETS["south"])
    )
    texts = [
        mostly_south,
        random_text(rng, 9, ALPHABETS["east"]).upper(),
        None,
        "",
        "12 + 3_🛒",
    ]
    predictions = table(session(), list(enumerate(texts))).select(
        "doc_id", model.identify("text").alias("found")
    )
    assert model.languages == sorted(ALPHABETS)
    assert [language for _, (language, _) in rows(predictions)] == [
        "south",
        "east",
        "und",
        "und",
        "und",
    ]
    assert [score > 0 for _, (_, score) in rows(predictions)] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_drops_unknown_scripts_and_unselected_languages(model, session):
    rng = random.Random(5)
    texts = [
        *(
            random_text(rng, 30, letters)
            for letters in (*ALPHABETS.values(), "αβγδεζηθ")
        ),
        None,
        "!!",
    ]
    documents = table(session(), list(enumerate(texts)))
    assert rows(filter_by_language(documents, model).select("doc_id")) == [
        (0,),
        (1,),
        (2,),
    ]
    south_df = filter_by_language(documents, model, ["south"])
    assert rows(south_df.select("doc_id")) == [(1,)]
    assert south_df.columns == documents.columns and preserves_extra_columns(south_df)


def test_drops_only_texts_without_letters_when_unlabeled(session):
    documents = table(
        session(), [(1, "words", None), (2, "123", None), (3, None, None)], SCHEMA
    )
    assert rows(
        filter_by_language(documents, train_language_model(documents)).select("doc_id")
    ) == [(1,)]


def test_model_is_independent_of_partitioning(model, session):
    documents = table(session(), examples(), SCHEMA)
    assert np.array_equal(
        train_language_model(documents.repartition(5)).prototypes, model.prototypes
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(documents, max_languages=2)


def test_profiles_approximate_trigram_cosine_similarity():
    rng, encoder = random.Random(6), Encoder(8192)
    texts = [
        random_text(rng, 200, "abcdefgh"),
        random_text(rng, 200, "cdefghij"),
        "abc",
        "cba",
    ]
    trigram_sets = [
        {f" {text} "[start : start + 3] for start in range(len(text))} for text in texts
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in trigram_sets]
        for a in trigram_sets
    ]
    profiles = np.array([encoder.profile(text) for text in texts])
    assert np.abs(profiles @ profiles.T - expected).max() < 0.05
    assert np.array_equal(Encoder(8192).profile("  CBA!"), profiles[3])
