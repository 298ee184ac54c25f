"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. An n-gram binds its letters' vectors, each rotated by its position.
A text's profile bundles (sums) the vectors of its distinct n-grams, and a language's prototype bundles
the profiles of its texts. A text is assigned to the prototype with the highest cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)

from shopledger.llm.arrays import GOLDEN_RATIO_64, mix64, run_offsets
from shopledger.llm.steps import deterministic_uniform
from shopledger.operators.frames import unique_column_name
from shopledger.scratch import materialize

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_NGRAM_SIZE = 3
_SPACE = ord(" ")
# Eight one-byte counters are packed into each 64-bit word, so at most this many vectors can be summed without overflow.
_BUNDLE_BATCH_SIZE = 255


class Encoder:
    """Encodes texts as profile vectors. Signs are stored as bits, so binding is an XOR."""

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        self._letter_of_code_point = np.full(1 << _CODE_POINT_BITS, -1, np.int32)
        self._letters = {_SPACE: 0}
        self._rotated = self._rotated_vectors([_SPACE])

    def profile(self, text: str | None) -> np.ndarray | None:
        """Return the unit-norm profile of the full text, or None if it contains no letters."""
        ngrams = self._distinct_grams(text or "")
        if not len(ngrams):
            return None
        letter_ids = [
            ngrams >> _CODE_POINT_BITS * pos & (1 << _CODE_POINT_BITS) - 1
            for pos in range(_NGRAM_SIZE)
        ]
        negative_counts = np.zeros(self._dimensions, np.int32)
        for start in range(0, len(ngrams), _BUNDLE_BATCH_SIZE):
            ngram_vectors = self._rotated[0].take(
                letter_ids[0][start : start + _BUNDLE_BATCH_SIZE], axis=0
            )
            for pos in range(1, _NGRAM_SIZE):
                ngram_vectors ^= self._rotated[pos].take(
                    letter_ids[pos][start : start + _BUNDLE_BATCH_SIZE], axis=0
                )
            negative_counts += (
                np.unpackbits(ngram_vectors, axis=1)
                .view(np.uint64)
                .sum(axis=0)
                .view(np.uint8)
            )
        bundle = len(ngrams) - 2.0 * negative_counts
        return bundle / np.sqrt(bundle @ bundle)

    def _distinct_grams(self, text: str) -> np.ndarray:
        """Return the distinct packed n-grams, after lowercasing and collapsing each run of non-letters to one space."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.int32)
        letter_ids = self._letter_of_code_point.take(code_points)
        if letter_ids.min() < 0:
            self._learn(np.unique(code_points[letter_ids < 0]).tolist())
            letter_ids = self._letter_of_code_point.take(code_points)
        letter_ids = np.concatenate(
            [[0], letter_ids[1:][(letter_ids[1:] | letter_ids[:-1]) > 0]]
        )
        count = max(0, len(letter_ids) - _NGRAM_SIZE + 1)
        ngrams = sum(
            letter_ids[pos : pos + count] << _CODE_POINT_BITS * pos
            for pos in range(_NGRAM_SIZE)
        )
        ngrams.sort()
        return ngrams[run_offsets(ngrams)[:-1]]

    def _learn(self, code_points: Sequence[int]) -> None:
        num_known = len(self._letters)
        for code_point in code_points:
            letter = (
                ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else _SPACE
            )
            self._letter_of_code_point[code_point] = self._letters.setdefault(
                letter, len(self._letters)
            )
        if len(self._letters) > num_known:
            self._rotated = np.concatenate(
                [self._rotated, self._rotated_vectors(list(self._letters)[num_known:])],
                axis=1,
            )

    def _rotated_vectors(self, letters: Sequence[int]) -> np.ndarray:
        """Generate letter vectors for each n-gram position. Seeding by code point keeps them identical across tasks."""
        seeds = (
            mix64(np.array(letters, np.uint64))[:, None]
            + np.arange(self._dimensions // 64, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        signs = np.unpackbits(mix64(seeds).view(np.uint8), axis=1)
        return np.stack(
            [
                np.packbits(np.roll(signs, pos, axis=1), axis=1)
                for pos in range(_NGRAM_SIZE)
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one unit-norm row in ``prototypes`` for each of its ``languages``."""

    languages: Sequence[str]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest language (``lang_pred``) and its cosine similarity clipped to [0, 1] (``score``).

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no languages.
        Long texts are not truncated, and ties are broken by language name.
        """

        @arrow_udf("lang_pred string, score double")
        def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(self.prototypes.shape[1])
            result_type = pa.struct(
                [("lang_pred", pa.string()), ("score", pa.float64())]
            )
            for texts in batches:
                yield pa.array(
                    [self._nearest(encoder.profile(text.as_py())) for text in texts],
                    result_type,
                )

        return nearest_language(make_valid_utf8(text))

    def _nearest(self, profile: np.ndarray | None) -> tuple[str, float]:
        if profile is None or not self.languages:
            return UNDETERMINED, 0.0
        similarities = self.prototypes @ profile
        return self.languages[similarities.argmax()], min(
            1.0, max(0.0, similarities.max())
        )


def train_language_model(
    examples: DataFrame,
    max_examples: int = 2000,
    dimensions: int = 2048,
    max_languages: int = 1000,
) -> LanguageModel:
    """Train language prototypes on ``examples`` (doc_id, text, lang), skipping rows with a null lang or no letters.

    Up to roughly ``max_examples`` rows per language are sampled by a hash of id and text. ``dimensions`` must be a
    multiple of 64. Raises ValueError for more than ``max_languages`` languages, since every task holds all prototypes.
    Rows are not deduplicated, other columns are ignored, and empty input produces a model with no languages.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(dimensions), {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if (profile := encoder.profile(text.as_py())) is not None:
                    # Sum fixed-point integers so the result does not depend on partitioning.
                    sums[lang] = sums.get(lang, 0) + (profile * (1 << 20)).astype(
                        np.int64
                    )
        if sums:
            yield pa.record_batch(
                [pa.array(sums.keys()), pa.array(sums.values())], names=["lang", "sums"]
            )

    labelled = examples.select(
        "lang", "text", deterministic_uniform("doc_id", "text").alias("draw")
    ).dropna(subset="lang")
    sample_rates = materialize(
        labelled.groupBy("lang").agg((max_examples / F.count("*")).alias("share"))
    )
    if sample_rates.count() > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    sampled = labelled.join(broadcast(sample_rates), "lang").where(
        col("draw") < col("share")
    )
    texts = sampled.select("lang", make_valid_utf8("text").alias("text"))
    partial_sums = texts.mapInArrow(
        sum_profiles, "lang string, sums array<bigint>"
    ).select("lang", posexplode("sums"))
    totals = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    rows = sorted(
        totals.groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"])
        .collect()
    )
    sums = np.array([vector for _, vector in rows], float).reshape(
        len(rows), dimensions
    )
    return LanguageModel(
        [lang for lang, _ in rows], sums / np.linalg.norm(sums, axis=1, keepdims=True)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.05,
) -> DataFrame:
    """Keep the documents written in one of ``languages`` (default: any the model knows), preserving all columns.

    Texts with no letters or a score below ``min_score`` are dropped. The default is a similarity that text in an
    unknown script rarely reaches by chance. If the model has no languages and ``languages`` is None, only texts
    with no letters are dropped.
    """
    if languages is None and not model.languages:
        return documents.where(col("text").rlike(r"\p{L}"))
    temp_col = unique_column_name(documents, "language")
    prediction = col(temp_col)
    allowed_languages = list(model.languages if languages is None else languages)
    classified = documents.withColumn(temp_col, model.identify("text"))
    return classified.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    ).drop(temp_col)
