import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from innledger.llm import jobs, mixing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    preserves_other_columns,
    get_physical_plan,
    with_conflicting_columns,
)

TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"a": 1, "b": 1},
}
SCHEMA = "doc_id long, source string, lang string, topic string, tokens long"


def run_plan_mixture(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA)
    return mixing.plan_mixture(
        docs, {name: F.col(name) for name in TARGETS}, F.col("tokens"), **options
    )


def compute_shares(rows, dimension, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items()}


@pytest.fixture(scope="module")
def skewed():
    """Return rows skewed towards the web source, with language and topic correlated with source."""
    rng, rows = random.Random(1), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", "code"], [7, 1.5, 1.5])[0]
        lang = rng.choices(["en", "de"], [1 if source == "books" else 4, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choices("ab", [3 if source == "code" else 1, 1])[0],
                rng.randrange(200),
            )
        )
    return rows


def test_probabilities_match_dense_table_raking(spark, skewed):
    categories = [list(target) for target in TARGETS.values()]
    table = np.zeros([len(axis) for axis in categories])
    for _, *cell, tokens in skewed:
        table[tuple(map(list.index, categories, cell))] += tokens
    fitted = table.copy()
    for _ in range(200):
        for axis, target in enumerate(TARGETS.values()):
            view = np.moveaxis(fitted, axis, -1)
            target_shares = np.array([*target.values()]) / sum(target.values())
            view *= 0.1 * table.sum() * target_shares / view.sum(axis=(0, 1))
    cells = (
        run_plan_mixture(spark, skewed, targets=TARGETS, keep_share=0.1)
        .select("cell", "probability")
        .distinct()
        .collect()
    )
    expected = [
        (fitted / table)[tuple(map(list.index, categories, cell))] for cell, _ in cells
    ]
    assert len(cells) == 12 and [
        probability for _, probability in cells
    ] == pytest.approx(expected, rel=0.005)


def test_sample_meets_all_targets_when_some_cells_are_exhausted(spark, skewed):
    rows = run_plan_mixture(spark, skewed, targets=TARGETS, keep_share=0.4).collect()
    assert max(row.probability for row in rows) == 1
    assert sum(row.tokens * row.sampled for row in rows) == pytest.approx(
        0.4 * sum(row.tokens for row in rows), rel=0.03
    )
    for dimension, target in TARGETS.items():
        target = {
            value: share / sum(target.values()) for value, share in target.items()
        }
        assert compute_shares(
            rows, dimension, lambda row: row.probability
        ) == pytest.approx(target, abs=0.002)
        assert compute_shares(
            rows, dimension, lambda row: row.sampled
        ) == pytest.approx(target, abs=0.02)


def test_handles_nulls_duplicates_and_infeasible_targets(spark):
    rows = [
        (1, "web", None, None, 10),
        (1, "web", None, None, 10),
        (2, "spam", "", None, 980),
    ]
    rows += [(None, "web", None, "", None), (3, None, "xx", "y", -5)]
    mixture_plan = run_plan_mixture(
        spark, rows, targets={"source": {"web": 1, "absent": 5}}, max_sweeps=3
    )
    actual = Counter(
        (row.doc_id, row.n_tokens, row.probability, row.sampled)
        for row in mixture_plan.collect()
    )
    assert actual == {
        (1, 10, 1, True): 2,
        (2, 980, 0, False): 1,
        (None, 0, 1, True): 1,
        (3, 0, 0, False): 1,
    }
    assert run_plan_mixture(spark, []).collect() == []


def test_sampling_preserves_rows_with_edge_case_texts(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    word_count = mixing.word_count(F.col("text"))
    topic = mixing.lexical_topic(F.col("text"))
    assert column(docs.withColumn("words", word_count), "words") == [
        0,
        0,
        0,
        2,
        1,
        1,
        1,
        60_000,
    ]
    sampled = mixing.sample_mixture(
        docs, {"topic": topic}, word_count, keep_share=1, exponent=1
    )
    assert (
        sampled.columns == docs.columns
        and column(sampled, "text") == EDGE_CASE_TEXTS
        and preserves_other_columns(sampled)
    )


def test_job_smooths_shares_in_every_dimension_without_python_udfs(spark, corpus_dir):
    mixture_plan = jobs.source_mixture(spark, corpus_dir)
    rows = mixture_plan.collect()
    for dimension in ("source", "lang", "topic"):
        smoothed = {
            value: share**0.7
            for value, share in compute_shares(rows, dimension, lambda row: 1).items()
        }
        expected = {
            value: share / sum(smoothed.values()) for value, share in smoothed.items()
        }
        assert compute_shares(
            rows, dimension, lambda row: row.probability
        ) == pytest.approx(expected, abs=0.003)
    assert not any(
        operator in get_physical_plan(mixture_plan)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
