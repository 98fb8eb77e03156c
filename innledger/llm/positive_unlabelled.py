"""Positive-unlabelled (PU) learning: training a classifier without labelled negative examples.

The unlabelled data is a mixture of positives, with proportion ``prior``, and negatives. The negative
risk is therefore the risk on unlabelled data minus ``prior`` times the risk on positives. This estimate
is unbiased, but goes below zero when the classifier overfits the positives. When that happens, the
non-negative estimator of Kiryo, Niu, du Plessis and Sugiyama (2017) takes a gradient ascent step on it.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.llm.descent import minimise_with_adam, logit, sigmoid
from innledger.sources.scratch import materialize

_STEPS, _RATE = 400, 0.1
_PRIOR_LIMITS = (0.001, 0.999)


def draw_training_sample(
    docs: DataFrame,
    positives: DataFrame,
    max_positives: int,
    max_unlabelled: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return a bounded, hash-based sample with the full ``text`` and ``is_positive`` and ``is_unlabelled`` flags.

    Unlabelled rows are sampled from all of ``docs``, including positives, so a row may have both flags.
    Null ids are excluded, and rows are deduplicated by id, keeping the lexicographically greatest text.
    """
    docs = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).where("id IS NOT NULL")
    all_ids = docs.select("id").distinct()
    positive_ids = all_ids.join(
        positives.select(F.col(id_column).alias("id")), "id", "left_semi"
    )
    sampled_ids = [
        ids.orderBy(F.xxhash64("id"))
        .limit(max_rows)
        .withColumn("is_positive", F.lit(ids is positive_ids))
        for ids, max_rows in ((positive_ids, max_positives), (all_ids, max_unlabelled))
    ]
    grouped = docs.join(
        F.broadcast(sampled_ids[0].union(sampled_ids[1])), "id"
    ).groupBy("id")
    flags = F.bool_or("is_positive").alias("is_positive"), F.bool_or(
        ~F.col("is_positive")
    ).alias("is_unlabelled")
    return materialize(grouped.agg(F.max("text").alias("text"), *flags))


def collect_feature_matrices(
    sample: DataFrame, features: Column, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``features``, an array column of ``n_features`` floats, into positive and unlabelled matrices."""
    table = (
        sample.select("id", "is_positive", "is_unlabelled", features.alias("features"))
        .toArrow()
        .sort_by("id")
    )
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, n_features)
    )
    return (
        matrix[table["is_positive"].to_numpy()],
        matrix[table["is_unlabelled"].to_numpy()],
    )


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Return the linear weights (bias last) that minimise the non-negative PU risk plus an L2 ``penalty``.

    Uses the sigmoid loss: ``1 - score`` for a positive and ``score`` for a negative. If either matrix has
    no rows, training is skipped and the returned weights predict the prior for every input.
    """
    prior = float(np.clip(prior, *_PRIOR_LIMITS))
    initial_weights = np.append(np.zeros(positive.shape[1]), logit(prior))
    if not (len(positive) and len(unlabelled)):
        return initial_weights

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_scores = sigmoid(compute_margins(positive, weights))
        unl_scores = sigmoid(compute_margins(unlabelled, weights))
        pos_gradient = -prior * _linear_gradient(
            positive, pos_scores * (1 - pos_scores)
        )
        neg_gradient = (
            _linear_gradient(unlabelled, unl_scores * (1 - unl_scores)) + pos_gradient
        )
        neg_risk = unl_scores.mean() - prior * pos_scores.mean()
        l2_gradient = penalty * np.append(weights[:-1], 0)
        return l2_gradient + (
            pos_gradient + neg_gradient if neg_risk >= 0 else -neg_gradient
        )

    return minimise_with_adam(gradient, initial_weights, _STEPS, _RATE)


def estimate_prior(
    positive: np.ndarray, unlabelled: np.ndarray, penalty: float
) -> float:
    """Estimate the fraction of positives in the unlabelled data by best bin estimation (Garg et al., 2021).

    Above some threshold of a positive-vs-unlabelled classifier, nearly every text is positive. The prior is
    the fraction of unlabelled rows above that threshold divided by the fraction of positives above it.
    Returns 0.5 if either matrix has fewer than two rows.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    pos_scores, unl_scores = [], []
    for fold in (0, 1):
        weights = _fit_logistic_regression(
            positive[fold::2], unlabelled[fold::2], penalty
        )
        pos_scores.append(compute_margins(positive[1 - fold :: 2], weights))
        unl_scores.append(compute_margins(unlabelled[1 - fold :: 2], weights))
    pos_scores, unl_scores = np.sort(np.concatenate(pos_scores)), np.sort(
        np.concatenate(unl_scores)
    )
    pos_tail_probs, unl_tail_probs = (
        1 - np.searchsorted(scores, pos_scores) / len(scores)
        for scores in (pos_scores, unl_scores)
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * len(scores))) for scores in (pos_scores, unl_scores)
    )
    best_bin = np.argmin((unl_tail_probs + error_bound) / pos_tail_probs)
    return float(
        np.clip(unl_tail_probs[best_bin] / pos_tail_probs[best_bin], *_PRIOR_LIMITS)
    )


def compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (features @ weights[:-1].astype(features.dtype)).astype(
        np.float64
    ) + weights[-1]


def _linear_gradient(features: np.ndarray, errors: np.ndarray) -> np.ndarray:
    return np.append(errors.astype(features.dtype) @ features, errors.sum()) / len(
        errors
    )


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit standard logistic regression, treating all unlabelled rows as negatives."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_loglik_gradient = _linear_gradient(
            positive, sigmoid(-compute_margins(positive, weights))
        )
        return (
            _linear_gradient(unlabelled, sigmoid(compute_margins(unlabelled, weights)))
            - pos_loglik_gradient
            + penalty * np.append(weights[:-1], 0)
        )

    return minimise_with_adam(gradient, np.zeros(positive.shape[1] + 1), _STEPS, _RATE)
