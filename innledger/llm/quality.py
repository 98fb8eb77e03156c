"""A quality classifier trained on trusted documents and unlabelled web text.

Much web text is high quality, so treating all of it as negative would penalise good documents.
Instead, training estimates the class prior and corrects for it; see ``innledger.llm.positive_unlabelled``.
Features are structural rather than lexical, so the model does not mistake the languages and topics
of the trusted documents for quality signals.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    owners,
    positions_within_rows,
    row_sums,
    text_udf,
)
from innledger.llm.descent import sigmoid
from innledger.llm.positive_unlabelled import (
    estimate_prior,
    collect_feature_matrices,
    compute_margins,
    minimise_risk,
    draw_training_sample,
)
from innledger.llm.shingles import shingle_sets
from innledger.llm.words import WHITESPACE_SPLIT_TABLE, split_words
from innledger.sources.scratch import release

# Byte classes for the ratio metrics: uppercase, digits, punctuation, ! and ?, symbols, newlines, spaces and tabs.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
    " \t",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_N_METRICS = len(_BYTE_CLASSES) + 9
_REPEAT_WINDOW = 8
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Scale:
    """Each metric's reference range: the 2nd (``low``) to 98th (``high``) percentile over trusted documents."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, trusted: np.ndarray) -> "Scale":
        return cls(
            *np.quantile(
                trusted if len(trusted) else np.zeros((1, _N_METRICS)),
                [0.02, 0.98],
                axis=0,
            )
        )

    def departures(self, metrics: np.ndarray) -> np.ndarray:
        """Return each metric's deviation below and above its reference range, scaled to [0, 1]."""
        deviations = np.hstack([self.low - metrics, metrics - self.high]) / np.tile(
            self.high - self.low + 0.02, 2
        )
        return np.tanh(np.maximum(deviations, 0) / 2)


@dataclass(frozen=True)
class QualityModel:
    """Linear ``weights`` (bias last) for the deviations from ``scale``, and the class ``prior`` used in training."""

    scale: Scale
    weights: np.ndarray
    prior: float


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_positives: int = 5000,
    max_unlabelled: int = 12_000,
    penalty: float = 1e-4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a quality model with the ``trusted`` ids as positives and ``docs`` as unlabelled data.

    ``prior`` is the fraction of ``docs`` that is high quality, and is estimated if omitted. Training samples up
    to ``max_positives`` and ``max_unlabelled`` full texts and collects 16 metrics per text to the driver.
    If there are no trusted documents, every text without repetition scores 0.5.
    """
    sample = draw_training_sample(
        docs, trusted, max_positives, max_unlabelled, id_column, text_column
    )
    metrics = collect_feature_matrices(
        sample, text_udf(_compute_metrics_batch, "array<float>")("text"), _N_METRICS
    )
    release(sample)
    scale = Scale.of(metrics[0])
    positive, unlabelled = map(scale.departures, metrics)
    if prior is None:
        prior = estimate_prior(positive, unlabelled, penalty)
    return QualityModel(
        scale, minimise_risk(positive, unlabelled, prior, penalty), prior
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add a full-text ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``), without a shuffle.

    The score is discounted by the fraction of duplicate five-word shingles anywhere in the text, so repeated
    good prose is rejected even if the training data had none. A null text or one with no words scores 0.
    """
    scored = docs.withColumn(
        "score", text_udf(partial(_score_batch, model), "double")(text_column)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_metrics(texts: pa.Array) -> np.ndarray:
    """Return each text's byte class ratios, word class ratios, duplicate shingle ratio and log word count, in order."""
    data, offsets = get_bytes_and_offsets(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    flat_indices = owners(offsets) * n_classes + np.frombuffer(
        data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    byte_counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    positions = positions_within_rows(words.offsets)
    word_counts = np.diff(words.offsets)
    repeat_masks = [
        (words.hashes == np.roll(words.hashes, lag)) & (positions >= lag)
        for lag in range(1, _REPEAT_WINDOW + 1)
    ]
    lengths = words.lengths
    word_masks = (
        lengths == 1,
        (lengths > 1) & (lengths <= 3),
        lengths > 7,
        lengths > 24,
        repeat_masks[0],
        sum(repeat_masks) > 0,
    )
    word_ratios = [
        row_sums(mask, words.offsets) / np.maximum(word_counts, 1)
        for mask in word_masks
    ]
    byte_ratios = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]
    shingle_counts = np.maximum(
        word_counts - _SHINGLE_WORDS + 1, np.minimum(word_counts, 1)
    )
    duplicate_ratios = (
        shingle_counts - np.diff(shingle_sets(texts, _SHINGLE_WORDS)[1])
    ) / np.maximum(shingle_counts, 1)
    return np.column_stack(
        [byte_ratios, *word_ratios, duplicate_ratios, np.log1p(word_counts)]
    )


def _compute_metrics_batch(texts: pa.Array) -> pa.Array:
    return to_list_array(
        _compute_metrics(texts).astype(np.float32).ravel(),
        _N_METRICS * np.arange(len(texts) + 1),
    )


def _score_batch(model: QualityModel, texts: pa.Array) -> pa.Array:
    metrics = _compute_metrics(texts)
    distinct_ratios = (1 - metrics[:, -2]) * (metrics[:, -1] > 0)
    return pa.array(
        sigmoid(compute_margins(model.scale.departures(metrics), model.weights))
        * distinct_ratios
    )
