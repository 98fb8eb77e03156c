import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innledger.llm import winnowing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    preserves_other_columns,
    get_physical_plan,
    with_conflicting_columns,
)


def to_code_points(text):
    return np.array([ord(character) for character in text], np.uint32)


def compute_fingerprints(text, k, window):
    return [
        tuple(kgram.values())
        for kgram in winnowing._fingerprint_batch(k, window, pa.array([text]))[
            0
        ].as_py()
    ]


def winnow_brute_force(hashes, window):
    window = min(window, len(hashes))
    starts = range(len(hashes) - window + 1)
    min_positions = {
        min(range(start, start + window), key=lambda pos: (hashes[pos], -pos))
        for start in starts
    }
    return [(pos, hashes[pos]) for pos in sorted(min_positions)]


@given(st.text("ab😀", min_size=1, max_size=60), st.integers(1, 9), st.integers(1, 9))
def test_selects_rightmost_minimum_hash_per_window(text, k, window):
    size = min(k, len(text))
    kgrams = [text[start : start + size] for start in range(len(text) - size + 1)]
    hashes = [
        int(winnowing.hash_kgrams(to_code_points(kgram), size)[0]) for kgram in kgrams
    ]
    assert len(set(hashes)) == len(set(kgrams))
    assert compute_fingerprints(text, k, window) == winnow_brute_force(hashes, window)


def test_text_spanning_multiple_chunks_matches_brute_force():
    text = "".join(random.Random(1).choices("abc", k=140_000))
    assert compute_fingerprints(text, 4, 6) == winnow_brute_force(
        winnowing.hash_kgrams(to_code_points(text), 4).tolist(), 6
    )


def test_always_locates_shared_passage_of_guaranteed_length(spark):
    rng = random.Random(2)
    length = winnowing.GRAM + winnowing.WINDOW - 1

    def make_text(alphabet, count):
        return "".join(rng.choices(alphabet, k=count))

    passages = [make_text("mnopq", length) for _ in range(200)]
    rows = [
        (
            start,
            make_text("abc", start) + passage + make_text("abc", 99),
            make_text("xyz", 77) + passage + make_text("xyz", start),
        )
        for start, passage in enumerate(passages)
    ]
    pairs = spark.createDataFrame(rows, "start int, text string, other string")
    pairs = winnowing.fingerprint_documents(pairs, compare_with={"other": "other"})
    matches = winnowing.matching_positions(
        F.col("fingerprint"), F.col("other_fingerprint")
    )
    for start, similarity, positions in pairs.select(
        "start", "near_other", matches
    ).collect():
        assert 0 < similarity < 1 and positions
        assert all(
            start <= position <= start + length - winnowing.GRAM
            for position in positions
        )


def test_edge_case_texts_have_self_similarity_of_one(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    fingerprinted = winnowing.fingerprint_documents(docs, compare_with={"self": "text"})
    assert column(fingerprinted, "near_self") == [1] * len(EDGE_CASE_TEXTS)
    assert list(map(len, column(fingerprinted, "fingerprint")[:6])) == [
        0,
        0,
        1,
        1,
        1,
        1,
    ]
    assert preserves_other_columns(
        fingerprinted
    ) and "Exchange" not in get_physical_plan(fingerprinted)
    assert winnowing.fingerprint_documents(documents(spark, [])).collect() == []


def test_rejects_invalid_kgram_size():
    with pytest.raises(ValueError):
        winnowing.fingerprint("text", k=0)
