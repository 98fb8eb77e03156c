import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from innledger.llm import bpe, jobs
from innledger.llm.bpe_split import SPLIT_PATTERN, split_by_pattern
from innledger.llm.tables import read_table, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_tuples,
    column,
    documents,
    preserves_other_columns,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=500)
@given(
    texts=st.lists(
        st.text("''stredvmlS  \n\t\x1c\xa01²é中😀.", max_size=14) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_split_by_pattern_matches_regex(vocabulary, texts):
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert split_by_pattern(pa.array(texts), vocabulary.classes).to_pylist() == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(1)
    max_length = bpe.MAX_SQL_WORD_LENGTH
    boundary_texts = [
        "".join(rng.choices("aeinst", k=length))
        for length in range(max_length - 2, max_length + 3)
    ]
    tied_merge_texts = [char * count for char in "a. é" for count in (2, 3, 7, 33, 300)]
    mixed_texts = [
        "".join(chr(rng.randrange(1, 0x800)) for _ in range(500)),
        "it's<|endoftext|> we'll  \n x",
    ]
    texts = (
        EDGE_CASE_TEXTS + boundary_texts + tied_merge_texts + mixed_texts + mixed_texts
    )
    result_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, texts)), vocabulary),
        vocabulary,
    ).cache()
    assert column(result_df, "token_ids") == list(map(expected_ids, texts))
    assert column(result_df, "decoded") == [(text or "").encode() for text in texts]
    assert preserves_other_columns(result_df)


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    partial_utf8_id = vocabulary.ranks[b"\xc3"]
    rows = [
        (0, None),
        (1, []),
        (2, [partial_utf8_id, None, -1, 10**6, vocabulary.ranks[b"a"]]),
        (3, [10**6]),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<long>").coalesce(1),
        vocabulary,
    )
    assert column(decoded_df, "decoded") == [b"", b"", b"\xc3a", b""]


def test_round_trip_handles_empty_input(spark, vocabulary):
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})


def test_job_digests_match_tiktoken(spark, corpus_dir, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = [
        (row.doc_id, row.text, expected_ids(row.text))
        for row in read_table(spark, corpus_dir, "documents").collect()
    ]
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(text),
        )
        for doc_id, text, token_ids in docs
    ]
    assert as_tuples(jobs.token_round_trip(spark, corpus_dir)) == sorted(
        expected, key=repr
    )
