"""PII detection and redaction using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Broad patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximisation uses their agreement across the corpus to estimate each labeler's reliability
per PII kind and each span's probability of being PII. These probabilistic labels train the final span
classifier, which also uses shape and context features. No hand-labelled data is needed.

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are *base*
spans, which are always reported. The classifier adds further spans, excluding any that fail validation
or overlap an already selected span.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm.arrays import get_offsets, owners, row_sums, text_udf
from innledger.llm.descent import minimise_with_adam, logit, sigmoid
from innledger.llm.pii_kinds import PII_KINDS, PiiKind
from innledger.llm.pii_labelers import (
    LABELERS,
    Candidate,
    find_candidates,
    apply_labelers,
)
from innledger.llm.sampling import sample_per_group
from innledger.sources.scratch import materialize, release

# Prior probability that a candidate is PII, which applies when all labelers abstain.
PRIOR = 0.25

# A labeler's prior reliability is weighted by this many pseudo-counts plus this fraction of its vote count.
_TRUST_VOTES, _TRUST_SHARE = 10, 0.5
_EM_STEPS = 100
_N_FEATURES = 1 << 16
_SPANS_TYPE = (
    "array<struct<kind:string,start:int,end:int,is_base:boolean,score:double>>"
)


@dataclass(frozen=True)
class PiiModel:
    """Fitted ``reliabilities`` per PII kind (rows) and labeler (columns), and the span classifier's ``weights``."""

    kinds: Sequence[PiiKind]
    reliabilities: np.ndarray
    weights: np.ndarray


def fit_pii(
    docs: DataFrame,
    kinds: Sequence[PiiKind] = PII_KINDS,
    spans_per_pattern: int = 200,
    text_column: str = "text",
) -> PiiModel:
    """Estimate labeler reliabilities from the votes on all candidate spans, and train the span classifier.

    Votes are collected to the driver as counts per kind and vote pattern, at most 144 per kind. The classifier
    trains on a hash-based sample of up to ``spans_per_pattern`` distinct spans from each of these groups.
    """
    candidates_udf = text_udf(
        partial(_extract_candidates_batch, kinds),
        "array<struct<kind:int,votes:array<int>,features:array<int>>>",
    )
    spans = materialize(
        docs.select(candidates_udf(text_column).alias("spans")).select(
            F.inline("spans")
        )
    )
    vote_patterns = spans.groupBy("kind", "votes").count().toArrow()
    sample = sample_per_group(spans, ["kind", "votes"], spans_per_pattern).toArrow()
    release(spans)

    votes = _vote_matrix(vote_patterns)
    counts = vote_patterns["count"].to_numpy()
    kind_ids = vote_patterns["kind"].to_numpy()
    reliabilities = np.array(
        [
            estimate_reliabilities(votes[kind_ids == k], counts[kind_ids == k])
            for k in range(len(kinds))
        ]
    )
    labels = compute_posteriors(
        _vote_matrix(sample), reliabilities[sample["kind"].to_numpy()]
    )
    return PiiModel(
        kinds,
        reliabilities,
        _train_classifier(sample["features"].combine_chunks(), labels),
    )


def find_pii(docs: DataFrame, model: PiiModel, text_column: str = "text") -> DataFrame:
    """Add the PII ``spans`` in each full text: ``kind``, ``start``, ``end``, ``is_base`` and classifier ``score``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by kind, in order of first appearance
    in the model, and then by start. Base spans of different kinds may overlap. A null text has no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        "spans",
        text_udf(partial(_detect_spans_batch, broadcast_model), _SPANS_TYPE)(
            text_column
        ),
    )


def redact_pii(
    docs: DataFrame, model: PiiModel, text_column: str = "text"
) -> DataFrame:
    """Replace each ``find_pii`` span with a placeholder such as ``<EMAIL>``, merging overlaps and preserving nulls."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    redacted = text_udf(partial(_redact_batch, broadcast_model), "string")(text_column)
    return docs.withColumn(
        text_column, F.when(F.col(text_column).isNotNull(), redacted)
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, from distinct vote patterns and their counts.

    Agreement alone cannot distinguish two correct labelers from two incorrect ones, so each estimate is
    shrunk towards the labeler's prior reliability (``trust``).
    """
    prior_reliabilities = np.array([labeler.trust for labeler in LABELERS])
    vote_counts = counts @ np.abs(votes)
    pseudo_counts = _TRUST_VOTES + _TRUST_SHARE * vote_counts
    reliabilities = prior_reliabilities
    for _ in range(_EM_STEPS):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        reliabilities = np.maximum(
            (expected_correct + pseudo_counts * prior_reliabilities)
            / (vote_counts + pseudo_counts),
            0.5,
        )
    return reliabilities


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability of PII for each row of votes, assuming independent labelers."""
    return sigmoid(logit(PRIOR) + (votes * logit(reliabilities)).sum(axis=1))


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )


def _extract_features(span: Candidate, kinds: Sequence[PiiKind]) -> list[int]:
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "0", span.text[:64]))[:12]
    votes = apply_labelers(span)
    features = {
        "votes": votes,
        "shape": shape,
        "length": len(span.text).bit_length(),
        "word_before": span.words_before[-1:],
        "signs": (span.sign_before, span.sign_after),
        **{labeler.name: vote for labeler, vote in zip(LABELERS, votes)},
    }
    kind_id = kinds.index(span.kind)
    return [
        zlib.crc32(f"{kind_id} {name} {value}".encode()) % _N_FEATURES
        for name, value in features.items()
    ]


def _train_classifier(features: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression to probabilistic labels with a small L2 penalty. Unseen spans default to the prior."""
    feature_indices = features.flatten().to_numpy()
    offsets = get_offsets(features)
    row_indices = owners(offsets)

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(logit(PRIOR) + row_sums(weights[feature_indices], offsets)) - labels
        )
        return (
            np.bincount(feature_indices, errors[row_indices], _N_FEATURES)
            + 0.1 * weights
        )

    return minimise_with_adam(gradient, np.zeros(_N_FEATURES), steps=200, rate=0.1)


def _extract_candidates_batch(kinds: Sequence[PiiKind], texts: pa.Array) -> pa.Array:
    int_list_type = pa.list_(pa.int32())
    rows = [
        [
            (
                kinds.index(span.kind),
                apply_labelers(span),
                _extract_features(span, kinds),
            )
            for span in find_candidates(text, kinds)
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(
        rows,
        pa.list_(
            pa.struct(
                {"kind": pa.int32(), "votes": int_list_type, "features": int_list_type}
            )
        ),
    )


def _detect_spans(
    text: str, model: PiiModel
) -> list[tuple[str, int, int, bool, float]]:
    candidates = [
        span for span in find_candidates(text, model.kinds) if span.checks_out
    ]
    if not candidates:
        return []
    scores = sigmoid(
        logit(PRIOR)
        + model.weights[
            [_extract_features(span, model.kinds) for span in candidates]
        ].sum(axis=1)
    )
    spans, is_covered = [], np.zeros(len(text), bool)
    for span, score in sorted(
        zip(candidates, scores), key=lambda pair: (not pair[0].is_certain, -pair[1])
    ):
        if span.is_certain or (
            score >= 0.5 and not is_covered[span.start : span.end].any()
        ):
            is_covered[span.start : span.end] = True
            spans.append((span.kind.name, span.start, span.end, span.is_certain, score))
    kind_names = [kind.name for kind in model.kinds]
    return sorted(spans, key=lambda span: (kind_names.index(span[0]), span[1]))


def _detect_spans_batch(shared: Broadcast, texts: pa.Array) -> pa.Array:
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
        "score": pa.float64(),
    }
    return pa.array(
        [_detect_spans(text, shared.value) for text in texts.to_pylist()],
        pa.list_(pa.struct(fields)),
    )


def _redact_text(text: str, model: PiiModel) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(
        _detect_spans(text, model), key=lambda span: span[1]
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redact_batch(shared: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_redact_text(text, shared.value) for text in texts.to_pylist()], pa.string()
    )
