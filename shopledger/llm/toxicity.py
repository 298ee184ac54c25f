"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions identity groups, so a naive classifier learns that the identity terms themselves
are toxic. To reduce this bias, each labelled sentence containing an identity term is also scored with other
terms substituted, and the squared difference in raw score is added to the loss.

The model is a noisy-OR over word and prefix features: a text's raw score z is the sum of its feature weights,
and its toxicity probability is 1 - exp(-z). Weights are sparse and non-negative, so a single insult is enough
to flag a text, and adding benign text cannot lower the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    count_if,
    desc,
    log,
    make_valid_utf8,
)

from shopledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    flatten_binary_column,
    mix64,
    run_offsets,
    hash_spans,
    find_true_spans,
)
from shopledger.llm.identities import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    build_term_swaps,
)
from shopledger.llm.steps import adaptive_join, deterministic_uniform
from shopledger.llm.tasks import Columns, split_batch, map_chunks
from shopledger.scratch import materialize, temporary_steps

_PREFIX_LENGTHS = (4, 5, 6)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
# Feature hashes leave this many bits free so a chunk's row index can be packed into the same integer.
_ROW_BITS = 18
_COUNT_CHUNK_BYTES = 2 << 20
_PREFILTER_MASK = (1 << 18) - 1
_MAX_SWEEPS = 200
_CONVERGENCE_TOLERANCE = 1e-3
_PRIOR_BIAS = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Training samples up to roughly ``max_examples`` labelled documents and selects the ``max_features`` features
    most strongly associated with toxicity. The driver collects one bit per toxic example and feature.

    Two penalties are added to the total log loss. ``sparsity`` scales an L1 penalty in which each weight is
    divided by its feature's evidence, so that rare words cannot overfit label noise. ``fairness`` scales the
    mean squared change in a sentence's raw score when one of ``identity_terms`` replaces another.
    """

    max_examples: int = 100_000
    max_features: int = 4096
    sparsity: float = 15.0
    fairness: float = 5.0
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted ``features``, their ``weights``, and ``bias``, the raw score when no feature matches."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of the full text. Null text is treated as empty."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            raw_scores = [
                self._raw_scores(chunk[0])
                for chunk in split_batch(pa.record_batch([texts], names=["text"]))
            ]
            return pa.array(-np.expm1(-np.concatenate([[], *raw_scores])))

        return toxicity(make_valid_utf8(text))

    def _raw_scores(self, texts: pa.Array) -> np.ndarray:
        rows, feature_indices = _match_features(texts, self.features)
        return self.bias + np.bincount(rows, self.weights[feature_indices], len(texts))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``documents`` (doc_id, text) that have a 0 or 1 label in ``labels`` (doc_id, toxic).

    Label rows containing nulls are ignored, and a document with multiple labels is toxic if any is positive.
    Rows are deduplicated by doc_id, keeping the text that sorts last, so duplicates cannot inflate the sample.
    With no training examples, the model classifies nothing as toxic. Other columns are ignored.
    """
    with temporary_steps(documents.sparkSession):
        examples = _sample_examples(documents, labels, config.max_examples)
        n_examples, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
        feature_stats = _select_features(
            examples, n_examples, n_toxic, config.max_features
        )
        features, clean_counts, evidence = (
            column.to_numpy() for column in feature_stats.columns
        )
        toxic_bitmaps = map_chunks(
            examples.where("toxic"),
            partial(_pack_presence_bits, features),
            "bits binary",
        ).toArrow()
        penalty = _counterfactual_penalty(examples, features, config)
    presence_bits = flatten_binary_column(toxic_bitmaps["bits"].combine_chunks())[
        0
    ].reshape(n_toxic, math.ceil(len(features) / 8))
    weights, bias = _fit(
        presence_bits,
        n_examples - n_toxic,
        clean_counts + config.sparsity / evidence,
        penalty,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    fraction = max_examples / max(1, valid_labels.count())
    sampled = (
        valid_labels.where(deterministic_uniform("doc_id") < fraction)
        .groupBy("doc_id")
        .agg(bool_or("toxic").alias("toxic"))
    )
    labelled = adaptive_join(
        documents.select("doc_id", "text"), materialize(sampled), "doc_id", "inner"
    )
    labelled = materialize(
        labelled.select("doc_id", "toxic", make_valid_utf8("text").alias("text"))
    )
    return _deduplicate_by_id(labelled).drop("doc_id")


def _deduplicate_by_id(labelled: DataFrame) -> DataFrame:
    """Keep one row per doc_id. Text is shuffled only for duplicate ids."""
    duplicate_ids = materialize(
        labelled.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return labelled
    deduplicated = (
        adaptive_join(labelled, duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text"))
    )
    return materialize(
        adaptive_join(labelled, duplicate_ids, "doc_id", "left_anti").union(
            deduplicated
        )
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and word prefix. Words are lowercased runs of letters and digits."""
    data, bounds = flatten_binary_column(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
    )
    starts, ends = find_true_spans(
        (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80), bounds
    )
    word_rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds))
    )
    rows = [word_rows]
    hashes = [hash_spans(data, starts, ends)]
    first_bytes = sliding_uint64(data)[starts]
    for prefix_len in _PREFIX_LENGTHS:
        eligible_words = np.flatnonzero(ends - starts >= prefix_len)
        rows.append(word_rows[eligible_words])
        hashes.append(
            mix64(
                (first_bytes[eligible_words] << 8 * (8 - prefix_len)) + GOLDEN_RATIO_64
            )
        )
    return np.concatenate(rows), (np.concatenate(hashes) >> _ROW_BITS + 1).view(
        np.int64
    )


def _match_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature index) matches as two arrays. ``features`` must be sorted."""
    rows, hashes = _extract_features(texts)
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[features & _PREFILTER_MASK] = True
    candidates = np.flatnonzero(prefilter[hashes & _PREFILTER_MASK])
    feature_indices = np.searchsorted(features, hashes[candidates]).clip(
        max=len(features) - 1
    )
    pairs = (rows[candidates] << 32 | feature_indices)[
        features[feature_indices] == hashes[candidates]
    ]
    pairs.sort()
    return np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)


def _build_presence_matrix(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    presence = np.zeros((len(texts), len(features)), np.int8)
    presence[_match_features(texts, features)] = 1
    return presence


def _pack_presence_bits(
    features: np.ndarray, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    yield [
        [
            row.tobytes()
            for row in np.packbits(
                _build_presence_matrix(chunk["text"], features), axis=1
            )
        ]
    ]


def _count_features(chunk: pa.RecordBatch) -> Iterator[Columns]:
    rows, hashes = _extract_features(chunk["text"])
    pairs = np.sort(hashes << _ROW_BITS | rows)
    hashes, rows = np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << _ROW_BITS)
    bounds = run_offsets(hashes)
    toxic_counts = np.add.reduceat(
        np.asarray(chunk["toxic"])[rows], bounds[:-1], dtype=np.int64
    )
    yield [hashes[bounds[:-1]], np.diff(bounds), toxic_counts]


def _select_features(
    examples: DataFrame, n_examples: int, n_toxic: int, max_features: int
) -> pa.Table:
    """Return the features with the strongest evidence of toxicity above the base rate, sorted by hash.

    Each row includes the non-toxic example count as ``clean`` and the log-likelihood ratio as ``evidence``.
    """
    partial_counts = map_chunks(
        examples,
        _count_features,
        "feature bigint, examples bigint, toxic bigint",
        _COUNT_CHUNK_BYTES,
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic")
    )
    base_rate = (n_toxic + 0.5) / (n_examples + 1)
    toxic_count = col("toxic")
    clean_count = col("examples") - col("toxic")
    smoothed_rate = (toxic_count + base_rate) / (col("examples") + 1)
    evidence = toxic_count * log(smoothed_rate / base_rate) + clean_count * log(
        (1 - smoothed_rate) / (1 - base_rate)
    )
    candidates = totals.where(
        (smoothed_rate > base_rate) & (toxic_count > 1) & (evidence > 0)
    )
    scored = candidates.select(
        "feature", clean_count.alias("clean"), evidence.alias("evidence")
    )
    return (
        scored.orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )


def _counterfactual_penalty(
    examples: DataFrame, features: np.ndarray, config: TrainingConfig
) -> dict[int, Counter]:
    """Build the sparse matrix P of the fairness penalty w·Pw. Only identity-term features have entries."""
    swaps = build_term_swaps(config.identity_terms)
    # _extract_features returns whole-word hashes before prefix hashes.
    term_hashes = np.sort(
        _extract_features(pa.array(swaps.keys(), pa.string()))[1][: len(swaps)]
    )

    def compute_penalty_entries(chunk: pa.RecordBatch) -> Iterator[Columns]:
        identity_texts = chunk["text"].take(
            np.unique(_match_features(chunk["text"], term_hashes)[0])
        )
        entries: Counter = Counter()
        for text in pc.utf8_lower(identity_texts).to_pylist():
            for sentence, variants in generate_counterfactuals(text, swaps):
                presence = _build_presence_matrix(
                    pa.array([sentence, *variants]), features
                )
                changed_features = np.flatnonzero((presence != presence[0]).any(axis=0))
                deltas = (
                    presence[1:, changed_features] - presence[0, changed_features]
                ).astype(float)
                for (row, column), value in np.ndenumerate(
                    deltas.T @ deltas / len(variants)
                ):
                    entries[changed_features[row], changed_features[column]] += value
        if entries:
            yield [*zip(*entries), list(entries.values())]

    partial_sums = map_chunks(
        examples, compute_penalty_entries, "row int, column int, value double"
    )
    penalty: dict[int, Counter] = {}
    for row, column, value in (
        partial_sums.groupBy("row", "column").agg(F.round(F.sum("value"), 6)).collect()
    ):
        penalty.setdefault(row, Counter())[column] = config.fairness * value
    return penalty


def _fit(
    presence_bits: np.ndarray,
    n_clean: int,
    costs: np.ndarray,
    penalty: dict[int, Counter],
) -> tuple[np.ndarray, float]:
    """Minimise the convex penalised log loss by coordinate descent with Newton steps.

    ``presence_bits`` holds a feature bitmap for each toxic example. A non-toxic example's loss equals its raw
    score, so those examples are included in the linear ``costs`` of the weights. Most sweeps skip zero weights.
    """
    packed_columns = np.ascontiguousarray(presence_bits.T)
    weights, bias = np.zeros(len(costs)), _PRIOR_BIAS
    raw_scores = np.full(len(presence_bits), bias)

    def compute_clean_odds(rows: np.ndarray | slice) -> np.ndarray:
        return np.exp(-raw_scores[rows]) / -np.expm1(-raw_scores[rows])

    def update_weight(feature: int) -> float:
        rows = np.flatnonzero(
            packed_columns[feature >> 3] & (0x80 >> (feature & 7)) != 0
        )
        odds = compute_clean_odds(rows)
        penalty_row = penalty.get(feature, Counter())
        gradient = (
            costs[feature]
            - odds.sum()
            + 2 * sum(value * weights[other] for other, value in penalty_row.items())
        )
        step = max(
            -weights[feature],
            -gradient / (odds @ (1 + odds) + 2 * penalty_row[feature] + 1e-12),
        )
        if weights[feature] > _CONVERGENCE_TOLERANCE:
            # Damp negative steps: the loss is steep near zero, so a full Newton step overshoots.
            step = max(step, -weights[feature] / 2)
        weights[feature] += step
        raw_scores[rows] += step
        return abs(step)

    features_by_cost = np.argsort(costs, kind="stable").tolist()
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % 20 == 0
        max_change = max(
            (
                update_weight(feature)
                for feature in features_by_cost
                if is_full_sweep or weights[feature]
            ),
            default=0,
        )
        step = (bias * compute_clean_odds(slice(None)).sum() + _PRIOR_BIAS) / (
            n_clean + 1
        ) - bias
        bias += step
        raw_scores += step
        if is_full_sweep and max(max_change, abs(step)) < _CONVERGENCE_TOLERANCE:
            break
    return weights, float(bias)
