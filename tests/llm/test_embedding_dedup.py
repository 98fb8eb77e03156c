import numpy as np
import pytest

from innledger.llm import embedding_dedup, jobs, jobs_sql
from innledger.llm.binary_codes import Quantiser, estimate_cosines, may_reach
from innledger.llm.embedding_dedup import near_duplicate_vectors
from innledger.llm.tables import read_table
from tests.llm.support import as_tuples, run_duckdb_query, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosines):
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = units(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def test_cosine_estimate_is_unbiased_over_rotations():
    vector = np.eye(1, 40)
    other = make_vectors_at_cosine(np.random.default_rng(1), vector, 0.6)
    quantisers = [Quantiser(40, seed) for seed in range(1000)]
    estimates = [
        estimate_cosines(quantiser.encode(vector), quantiser.encode(other))
        for quantiser in quantisers
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.008)


def test_cosine_bound_keeps_pairs_at_threshold_and_prunes_unrelated_pairs():
    rng = np.random.default_rng(2)
    quantiser = Quantiser(64, 0)
    vectors = units(rng.standard_normal((1000, 64)))
    candidate_mask = may_reach(
        quantiser.encode(vectors),
        quantiser.encode(make_vectors_at_cosine(rng, vectors, 0.93)),
        0.93,
        3.9,
    )
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 1010


def test_borderline_pairs_dense_clusters_and_edge_cases_match_brute_force(
    cramped_spark,
):
    rng = np.random.default_rng(3)
    base_vectors = units(rng.standard_normal((500, 64)))
    borderline = make_vectors_at_cosine(
        rng, base_vectors, rng.uniform(0.92, 0.94, (500, 1))
    )
    chained = make_vectors_at_cosine(rng, borderline, 0.95)[:100]
    clustered = make_vectors_at_cosine(
        rng,
        base_vectors[[0] * 300 + [1] * 400],
        np.append([0.965] * 330, [0.995] * 370)[:, None],
    )
    vectors = np.vstack(
        [
            base_vectors,
            borderline,
            chained,
            clustered,
            clustered[:50],
            3 * base_vectors[:20],
        ]
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 2.0],
        [1e38, 2e38],
        [1.0],
    ]
    labelled = [(vector, i % 2) for i, vector in enumerate(vectors)]
    labelled += [(vector, 0) for vector in edge_cases + edge_cases] + [
        (vectors[0], None),
        (vectors[0], None),
        (vectors[0], 7),
    ]
    embeddings = cramped_spark.createDataFrame(
        [(vec_id, *row) for vec_id, row in enumerate(labelled)], SCHEMA
    )
    expected = run_duckdb_query(
        jobs_sql.NEAR_DUPLICATE_EMBEDDINGS, "embeddings", embeddings
    )
    assert (
        as_tuples(
            near_duplicate_vectors(with_conflicting_columns(embeddings), block_nodes=64)
        )
        == expected
    )
    assert sum(row[1] for row in expected) > 10_000


def test_counts_dense_cluster_duplicates_without_tiled_self_join(spark, monkeypatch):
    def spy_tiles(*args, original_tiles=embedding_dedup._tiles):
        tiles = original_tiles(*args)
        tiles_per_entry.append(
            tiles.count() / tiles.select("node", "band").distinct().count()
        )
        return tiles

    rng = np.random.default_rng(4)
    tiles_per_entry = []
    cluster = make_vectors_at_cosine(rng, np.eye(1, 64)[[0] * 3000], 0.997).tolist()
    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    embeddings = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster)], SCHEMA
    )
    assert {
        row[1:3] for row in near_duplicate_vectors(embeddings, block_nodes=64).collect()
    } == {(2999, 0)}
    assert tiles_per_entry[0] < 1.5


def test_handles_null_and_duplicate_ids_without_label_column(spark):
    embeddings = spark.createDataFrame(
        [(None, [1.0], 1), (2, [1.0], None), (2, [1.0], 1), (3, [5.0], 2)], SCHEMA
    )
    expected = [
        (2, 2, 2, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (None, 0, None, True),
    ]
    assert as_tuples(near_duplicate_vectors(embeddings, label_column=None)) == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_job_matches_sql(spark, corpus_dir):
    expected = run_duckdb_query(
        jobs_sql.NEAR_DUPLICATE_EMBEDDINGS,
        "embeddings",
        read_table(spark, corpus_dir, "embeddings"),
    )
    assert as_tuples(jobs.near_duplicate_embeddings(spark, corpus_dir)) == expected
