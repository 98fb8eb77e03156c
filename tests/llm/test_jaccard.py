import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from innledger.llm import jaccard, jobs, jobs_sql
from innledger.llm.shingles import count_private_shingles, shingle_sets
from innledger.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_tuples,
    run_duckdb_query,
    documents,
    preserves_other_columns,
    with_conflicting_columns,
)
from tests.support.plans import measure_shuffle_bytes


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def make_near_duplicate_texts(seed):
    """Generate texts by applying small random edits to earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(6)]
    texts = [rng.choices(vocabulary, k=rng.choice([3, 12, 40, 90])) for _ in range(12)]
    while len(texts) < 300:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x00\xa0", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_set_sizes_and_overlaps(texts, width):
    hashes, offsets = shingle_sets(pa.array(["skipped", *texts])[1:], width)
    hash_sets = [set(part) for part in np.split(hashes, offsets[1:-1])]
    assert np.diff(offsets).tolist() == [len(shingles(text, width)) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        assert len(hash_sets[i] & hash_sets[j]) == len(
            shingles(texts[i], width) & shingles(texts[j], width)
        )


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 4))
def test_suffix_bound_never_underestimates_overlap(left, right, depth):
    bound = jaccard.suffix_bound(np.array(sorted(left)), np.array(sorted(right)), depth)
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_counts_private_shingles_across_partitions(spark):
    texts = make_near_duplicate_texts(1)
    sets = [shingles(text) for text in texts]
    expected = {
        i: len(doc_shingles.difference(*sets[:i], *sets[i + 1 :]))
        for i, doc_shingles in enumerate(sets)
    }
    counts = count_private_shingles(documents(spark, texts).toDF("id", "text"), 5)
    assert dict(counts.collect()) == {
        i: count for i, count in expected.items() if count
    }


def test_shuffle_bytes_per_shingle_stay_low_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr("innledger.llm.shingles._BUCKET_BYTES", 1 << 12)
    rng = random.Random(4)
    rows = [
        (
            rng.getrandbits(64) - 2**63,
            " ".join(rng.randbytes(3).hex() for _ in range(64)),
        )
        for _ in range(5000)
    ]
    docs = spark.createDataFrame(rows, "id long, text string").coalesce(2)
    counts = {}
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: counts.update(count_private_shingles(docs, 5).collect())
    )
    assert counts == {doc_id: 60 for doc_id, _ in rows}
    assert 0 < shuffle_bytes / sum(counts.values()) < 7


def test_counts_private_shingles_across_large_row_gaps(spark):
    non_null_ids = [255, 256, 510, 765, 1021, 1531, 2999]
    texts = [
        f"word{doc_id}" if doc_id in non_null_ids else None for doc_id in range(3000)
    ]
    counts = count_private_shingles(
        documents(spark, texts).toDF("id", "text").coalesce(1), 5
    )
    assert dict(counts.collect()) == dict.fromkeys(non_null_ids, 1)


def test_unique_and_exact_duplicate_texts_are_not_shuffled(cramped_spark):
    # Use long, random synthetic words so that text size dominates any other shuffle data.
    rng = random.Random(5)
    texts = [" ".join(rng.randbytes(500).hex() for _ in range(20)) for _ in range(200)]
    docs = documents(cramped_spark, texts + texts[:4] * 25 + [f"{texts[9]} more"])
    groups = []
    shuffle_bytes = measure_shuffle_bytes(
        cramped_spark, lambda: groups.extend(jaccard.similarity_groups(docs).collect())
    )
    assert [row.component_id for row in sorted(groups)] == [
        *range(200),
        *[0, 1, 2, 3] * 25,
        9,
    ]
    assert shuffle_bytes < sum(map(len, texts)) / 4


def test_rows_with_duplicate_ids_are_grouped_independently(spark):
    first = "a b c d e f g h i"
    second = "r s t u v w x y z"
    rows = [
        (1, first),
        (1, first),
        (1, None),
        (2, f"{first} j"),
        (2, second),
        (2, "own"),
        (3, second),
        (None, first),
    ]
    groups = jaccard.similarity_groups(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    expected = [
        (1, 0, 1),
        (1, 5, 1),
        (1, 5, 1),
        (2, 1, 2),
        (2, 5, 2),
        (2, 6, 1),
        (3, 5, 2),
        (None, 5, None),
    ]
    assert as_tuples(groups) == expected


def test_groups_match_sql_on_near_duplicate_and_edge_case_texts(cramped_spark):
    exactly_at_threshold = ["a b c d e f g h", "A  B c d e f g h\ti"]
    docs = documents(
        cramped_spark,
        make_near_duplicate_texts(2)
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
        + exactly_at_threshold,
    )
    expected = run_duckdb_query(jobs_sql.NEAR_DUPLICATE_DOCUMENTS, "documents", docs)
    assert (
        as_tuples(jaccard.similarity_groups(with_conflicting_columns(docs))) == expected
    )
    assert 30 < len({row[2] for row in expected}) < 250


def test_job_matches_sql(spark, corpus_dir):
    expected = run_duckdb_query(
        jobs_sql.NEAR_DUPLICATE_DOCUMENTS,
        "documents",
        read_table(spark, corpus_dir, "documents"),
    )
    assert as_tuples(jobs.near_duplicate_documents(spark, corpus_dir)) == expected


def test_pairs_match_brute_force_at_custom_threshold(spark):
    texts = make_near_duplicate_texts(3)
    ids_by_set = {}
    for doc_id, text in enumerate(texts):
        ids_by_set.setdefault(shingles(text, 3), []).append(doc_id)
    ids_by_set.pop(frozenset(), None)
    expected = [
        (ids[0], duplicate_id, 1.0)
        for ids in ids_by_set.values()
        for duplicate_id in ids[1:]
    ]
    expected += [
        (ids_by_set[x][0], ids_by_set[y][0], len(x & y) / len(x | y))
        for x, y in combinations(ids_by_set, 2)
    ]
    actual = jaccard.similar_pairs(documents(spark, texts), threshold=0.6, width=3)
    assert sorted(map(tuple, actual.collect())) == sorted(
        pair for pair in expected if pair[2] >= 0.6
    )


def test_dense_cluster_verification_is_linear_with_no_repeated_pairs(
    spark, monkeypatch
):
    words = [f"w{i}" for i in range(140)]
    near_duplicates = [
        " ".join([*words[: i % 140], f"own{i}", *words[i % 140 + 1 :]])
        for i in range(600)
    ]
    verified_pairs = []
    original_verify = jaccard._PrefixJoin.verify

    def spy_verify(join, pairs):
        verified_pairs.extend(pairs.select("a", "b").collect())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "verify", spy_verify)
    assert {
        row.component_id
        for row in jaccard.similarity_groups(
            documents(spark, near_duplicates)
        ).collect()
    } == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 15 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group(spark):
    text = "one two three four five six"
    rows = [
        (3, text),
        (1, text.upper()),
        (1, text.upper()),
        (None, text),
        (4, None),
        (5, None),
        (6, "x"),
        (6, "y"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert as_tuples(deduplicated.select("doc_id", "text")) == [
        (1, text.upper()),
        (4, None),
        (5, None),
        (6, "x"),
        (None, text),
    ]
    assert deduplicated.columns == docs.columns and preserves_other_columns(
        deduplicated
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard.similarity_groups(documents(spark, [])).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        jaccard.similarity_groups(documents(spark, []), threshold=0)
