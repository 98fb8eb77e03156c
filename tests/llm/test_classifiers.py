"""Tests for the toxicity and quality classifiers, both trained with positive-unlabelled learning."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from innledger.llm import jobs
from innledger.llm.descent import sigmoid
from innledger.llm.positive_unlabelled import (
    estimate_prior,
    compute_margins,
    minimise_risk,
    draw_training_sample,
)
from innledger.llm.quality import fit_quality, score_quality
from innledger.llm.tables import read_table
from innledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_tuples,
    column,
    documents,
    preserves_other_columns,
    get_physical_plan,
    with_conflicting_columns,
)


def make_labelled_points(rng, count, prior, noise_features=0):
    """Return Gaussian points and their labels, with positives centred at 1.5 and negatives at -1.5."""
    labels = rng.random(count) < prior
    points = rng.standard_normal((count, 2 + noise_features))
    points[:, :2] += np.where(labels, 1.5, -1.5)[:, None]
    return points, labels


@pytest.mark.parametrize("prior", [0.1, 0.5, 0.85])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    (positive, _), (unlabelled, labels) = make_labelled_points(
        rng, 2000, 1
    ), make_labelled_points(rng, 6000, prior)
    estimate = estimate_prior(positive, unlabelled, 1e-4)
    assert estimate == pytest.approx(prior, abs=0.03)
    assert (
        np.mean(
            (
                compute_margins(
                    unlabelled, minimise_risk(positive, unlabelled, estimate, 1e-4)
                )
                > 0
            )
            == labels
        )
        > 0.96
    )


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    rng = np.random.default_rng(2)
    (positive, _), (unlabelled, _) = make_labelled_points(
        rng, 40, 1, 200
    ), make_labelled_points(rng, 1000, 0.4, 200)
    weights = minimise_risk(positive, unlabelled, 0.4, 1e-4)
    assert (
        sigmoid(compute_margins(unlabelled, weights)).mean()
        - 0.4 * sigmoid(compute_margins(positive, weights)).mean()
        > -0.01
    )


def test_training_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = spark.createDataFrame(
        [(i % 50 or None, "text") for i in range(200)], "doc_id long, text string"
    )
    positives = spark.createDataFrame(
        [(doc_id,) for doc_id in (None, 1, 1, 2, 3, 999)], "doc_id long"
    )
    rows = draw_training_sample(docs, positives, 5, 20, "doc_id", "text").collect()
    assert sorted(row.id for row in rows if row.is_positive) == [1, 2, 3]
    assert sum(row.is_unlabelled for row in rows) == 20


def make_random_words(pick):
    words = "the a of and harbour morning walked quietly towards market where people sold fresh bread".split()
    return [
        pick.choice(words) + pick.choice(["", "", "s", "ed"])
        for _ in range(pick.randrange(30, 90))
    ]


def insulting(pick):
    """Return random text containing two made-up insults."""
    return " ".join(
        [
            *make_random_words(pick),
            *pick.sample(["Blorp!", "snarfwit", "grumbo", "zéro"], 2),
            *make_random_words(pick),
        ]
    )


def junk(pick):
    words = make_random_words(pick)
    return pick.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 60)]
    )


def plain(pick):
    return " ".join(make_random_words(pick))


@pytest.mark.parametrize(
    ("fit", "score", "positive", "negative", "share"),
    [
        (fit_toxicity, score_toxicity, insulting, plain, 0.2),
        (fit_quality, score_quality, plain, junk, 0.7),
    ],
)
def test_detects_unlabelled_positives_and_scores_edge_case_texts(
    spark, fit, score, positive, negative, share
):
    rng = random.Random(3)
    labels = [int(rng.random() < share) for _ in range(1000)]
    docs = documents(
        spark,
        [(positive if label else negative)(rng) for label in labels] + EDGE_CASE_TEXTS,
    )
    known_positives = spark.createDataFrame(
        [(doc_id,) for doc_id in range(400) if labels[doc_id]], "doc_id long"
    )
    model = fit(
        with_conflicting_columns(docs.union(docs.limit(9))),
        with_conflicting_columns(known_positives),
    )
    scored = score(with_conflicting_columns(docs), model)
    predicted = column(scored, "predicted")
    assert model.prior == pytest.approx(share, abs=0.05)
    assert np.mean(np.equal(predicted[400:1000], labels[400:])) >= 0.98 and predicted[
        1000:1003
    ] == [0, 0, 0]
    assert all(0 <= value <= 1 for value in column(scored, "score"))
    assert preserves_other_columns(
        scored, "Score"
    ) and "Exchange" not in get_physical_plan(scored)


def test_detects_toxic_passage_at_end_of_long_text(spark):
    rng = random.Random(4)
    docs = documents(spark, [(plain if i % 5 else insulting)(rng) for i in range(1000)])
    model = fit_toxicity(docs, docs.where("doc_id % 10 = 0"), prior=0.2)
    long_text = " ".join(plain(rng) for _ in range(1000))
    texts = [long_text, f"{long_text} {insulting(rng)} {insulting(rng)}"]
    assert column(score_toxicity(documents(spark, texts), model), "predicted") == [0, 1]


def test_detects_short_toxic_passage_at_any_position_in_long_text(spark):
    rng = random.Random(5)
    docs = documents(spark, [(plain if i % 5 else insulting)(rng) for i in range(1000)])
    model = fit_toxicity(docs, docs.where("doc_id % 10 = 0"), prior=0.2)
    clean = " ".join(plain(rng) for _ in range(100)).split()
    toxic = insulting(rng)
    texts = [
        " ".join([*clean[:pos], toxic, *clean[pos:]])
        for pos in (*range(0, 700, 13), len(clean))
    ]
    scored = score_toxicity(documents(spark, [" ".join(clean), toxic, *texts]), model)
    assert column(scored, "predicted") == [0, 1] + [1] * len(texts)


def test_learns_toxicity_from_short_passages_in_long_texts(spark):
    rng = random.Random(6)

    def pad_with_clean_text(passage):
        return " ".join(
            [
                *(plain(rng) for _ in range(15)),
                passage,
                *(plain(rng) for _ in range(15)),
            ]
        )

    docs = documents(
        spark,
        [pad_with_clean_text((plain if i % 5 else insulting)(rng)) for i in range(500)],
    )
    model = fit_toxicity(docs, docs.where("doc_id % 10 = 0"), prior=0.2)
    scores = np.array(column(score_toxicity(docs, model), "score")).reshape(-1, 5)
    assert scores[:, 0].min() > 0.5 > scores[:, 1:].max()


@pytest.mark.parametrize(
    ("fit", "score", "expected"),
    [(fit_toxicity, score_toxicity, 0), (fit_quality, score_quality, 0.5)],
)
@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_scores_are_constant_without_positive_labels(
    spark, fit, score, expected, texts
):
    model = fit(documents(spark, texts), documents(spark, []))
    assert column(
        score(documents(spark, ["any", "other text"]), model), "score"
    ) == pytest.approx([expected] * 2, abs=0.01)
    assert score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, large_corpus_dir, job, label):
    rows = (
        job(spark, large_corpus_dir)
        .join(read_table(spark, large_corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    recall, specificity = (
        np.mean(
            [row.predicted == k for row in rows if row.held_out and row[label] == k]
        )
        for k in (1, 0)
    )
    assert recall >= 0.9 and specificity >= 0.97


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, corpus_dir, tmp_path, job):
    held_out = F.expr("int(crc32(string(doc_id)) % 5 = 0)")
    flipped = {name: F.abs(F.col(name) - held_out) for name in ("toxic", "quality")}
    read_table(spark, corpus_dir, "labels").withColumns(flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, corpus_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert np.allclose(
        as_tuples(job(spark, str(tmp_path))), as_tuples(job(spark, corpus_dir))
    )
