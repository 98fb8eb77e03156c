"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

Moderation only confirms reported documents and leaves the rest unlabelled, so there are no reliable
negatives; see ``innledger.llm.positive_unlabelled``. There is no built-in word list. Terms are words
and their four-byte prefixes, which match inflected forms. The terms that distinguish the confirmed
documents are selected from the data, regardless of language.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm.arrays import (
    to_list_array,
    owners,
    positions_within_rows,
    text_udf,
    to_offsets,
)
from innledger.llm.descent import sigmoid
from innledger.llm.positive_unlabelled import (
    estimate_prior,
    collect_feature_matrices,
    compute_margins,
    minimise_risk,
    draw_training_sample,
)
from innledger.llm.words import split_letter_words
from innledger.sources.scratch import release

# Minimum overrepresentation of a term in confirmed documents relative to the rest, in standard deviations.
_MIN_G_SCORE = 3.0
# A passage is a sliding window of this many words, or the whole text if it is shorter.
_PASSAGE_WORDS = 200
# Cap term counts so that repetition raises the score without letting a single term dominate it.
_MAX_TERM_COUNT = 3
_N_FITS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``terms``, their linear ``weights`` (bias last), and the class ``prior`` used in training."""

    terms: np.ndarray
    weights: np.ndarray
    prior: float


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float | None = None,
    max_positives: int = 3000,
    max_unlabelled: int = 12_000,
    max_terms: int = 512,
    penalty: float = 1e-4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a toxicity model with the ``confirmed`` ids as positives and ``docs`` as unlabelled data.

    ``prior`` is the fraction of ``docs`` that is toxic, and is estimated if omitted. Training samples up to
    ``max_positives`` and ``max_unlabelled`` full texts and collects up to ``max_terms`` features per text.

    As in scoring, each text is represented by its highest-scoring passage. The first iteration uses the
    passage with the most term matches; later iterations use the one the previous model scores highest.
    """
    sample = draw_training_sample(
        docs, confirmed, max_positives, max_unlabelled, id_column, text_column
    )
    terms = _select_discriminative_terms(sample, max_terms)
    model = ToxicityModel(terms, np.ones(len(terms) + 1), 0.0)
    for _ in range(_N_FITS):
        features = text_udf(partial(_extract_features_batch, model), "array<float>")(
            "text"
        )
        positive, unlabelled = collect_feature_matrices(sample, features, len(terms))
        if (class_prior := prior) is None:
            class_prior = (
                estimate_prior(positive, unlabelled, penalty) if len(positive) else 0.0
            )
        model = ToxicityModel(
            terms,
            minimise_risk(positive, unlabelled, class_prior, penalty),
            class_prior,
        )
    release(sample)
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a full-text ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``), without a shuffle.

    The score is the maximum over all 200-word sliding windows, so a long text cannot dilute a toxic passage.
    A null or empty text gets the same score as one with no matching terms.
    """
    scored = docs.withColumn(
        "score", text_udf(partial(_score_batch, model), "double")(text_column)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most overrepresented in confirmed documents, ranked by a G-test on document frequency."""
    n_positives, n_others = sample.agg(
        F.count_if("is_positive"), F.count_if(~F.col("is_positive"))
    ).first()
    if not (n_positives and n_others):
        return np.empty(0, np.int64)
    terms = sample.select(
        "is_positive",
        text_udf(_extract_terms_batch, "array<long>")("text").alias("terms"),
    )
    doc_terms = terms.select(
        "is_positive", F.explode(F.array_distinct("terms")).alias("term")
    )
    counts = doc_terms.groupBy("term").agg(
        F.count_if("is_positive").alias("hits"), F.count("*").alias("uses")
    )
    base_rate = n_positives / (n_positives + n_others)
    g_statistic = F.expr(
        f"2 * (hits * ln(hits / uses / {base_rate}D) + (uses - hits) * nvl(ln((1 - hits / uses) / {1 - base_rate}D), 0))"
    )
    significant_terms = counts.where(F.col("hits") > F.col("uses") * base_rate).where(
        g_statistic >= _MIN_G_SCORE**2
    )
    return (
        significant_terms.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of two terms per word (its hash and four-byte prefix), and the per-text offsets."""
    words = split_letter_words(texts)
    prefixes = words.heads & np.uint64(0xFFFFFFFF)
    return (
        np.column_stack([words.hashes, prefixes]).ravel().view(np.int64),
        2 * words.offsets,
    )


def _extract_terms_batch(texts: pa.Array) -> pa.Array:
    return to_list_array(*_extract_terms(texts))


def _count_top_passage_terms(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return capped counts of the model's terms in each text's highest-scoring passage (the earliest, on ties)."""
    terms, offsets = _extract_terms(texts)
    vocab_indices = pc.index_in(terms, pa.array(model.terms)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(vocab_indices >= 0)
    matches = matches[np.argsort(vocab_indices[matches], kind="stable")]
    term_indices = vocab_indices[matches]
    text_indices = np.searchsorted(offsets, matches, "right") - 1

    # Each match falls in passages ``[start, end)``, but only counts in those where its term is still below the cap.
    passage_offsets = to_offsets(
        np.maximum(np.diff(offsets) // 2 - _PASSAGE_WORDS, 0) + 1
    )
    unclipped_end = (
        passage_offsets[text_indices] + (matches - offsets[text_indices]) // 2 + 1
    )
    start = np.maximum(unclipped_end - _PASSAGE_WORDS, passage_offsets[text_indices])
    end = np.minimum(unclipped_end, passage_offsets[text_indices + 1])
    is_below_cap = (
        positions_within_rows(to_offsets(np.bincount(term_indices))) < _MAX_TERM_COUNT
    )
    effective_start = np.where(
        is_below_cap, start, np.maximum(start, np.roll(end, _MAX_TERM_COUNT))
    )

    # Fixed-point weights keep the cumulative sum exact, so a text's result does not depend on earlier texts.
    scaled_weights = np.round(model.weights[term_indices] * 2**24)
    n_bins = passage_offsets[-1] + 1
    scores = np.cumsum(
        np.bincount(effective_start, scaled_weights, n_bins)
        - np.bincount(end, scaled_weights, n_bins)
    )[:-1]
    max_indices = np.flatnonzero(
        scores
        == np.maximum.reduceat(scores, passage_offsets[:-1])[owners(passage_offsets)]
    )
    top_passage = max_indices[np.searchsorted(max_indices, passage_offsets[:-1])][
        text_indices
    ]

    is_counted = (effective_start <= top_passage) & (top_passage < end)
    features = np.zeros((len(texts), len(model.terms)))
    np.add.at(features, (text_indices[is_counted], term_indices[is_counted]), 1)
    return features


def _extract_features_batch(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    features = _count_top_passage_terms(model, texts).astype(np.float32)
    return to_list_array(features.ravel(), len(model.terms) * np.arange(len(texts) + 1))


def _score_batch(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    return pa.array(
        sigmoid(compute_margins(_count_top_passage_terms(model, texts), model.weights))
    )
