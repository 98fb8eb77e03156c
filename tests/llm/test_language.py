import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innledger.llm import jobs, language
from innledger.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    preserves_other_columns,
    get_physical_plan,
    with_conflicting_columns,
)

ENGLISH_TEXT = (
    "the weather is fine and the children are playing with their friends in the garden"
)
GERMAN_TEXT = "das wetter ist schön und die kinder spielen mit ihren freunden im garten"
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def build_model(texts, order):
    ngrams, counts = np.unique(
        language.extract_byte_ngrams(pa.array(texts), order)[0], return_counts=True
    )
    return language.LanguageModel(
        order, {"only": language.ContextTree(ngrams, counts, order)}
    )


def compute_reference_bits(training_texts, text, order):
    def normalise(text):
        return b" " * order + re.sub(
            rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
        ).lstrip(b" ")

    counts_by_context = defaultdict(Counter)
    for data in map(normalise, training_texts):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                counts_by_context[data[pos - length : pos]][data[pos]] += 1
    data, bits = normalise(text), 0
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            if byte_counts := counts_by_context[data[pos - length : pos]]:
                total = sum(
                    count for byte, count in byte_counts.items() if byte not in excluded
                ) + len(byte_counts)
                bits -= math.log2(byte_counts.get(data[pos], len(byte_counts)) / total)
                if data[pos] in byte_counts:
                    break
                excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


SHORT_TEXTS = st.lists(st.text("abcAé ,1", max_size=30), min_size=1, max_size=4)


@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(0, 6))
def test_code_lengths_match_bytewise_reference_coder(training_texts, texts, order):
    training_texts = [*training_texts, "a"]
    expected = [compute_reference_bits(training_texts, text, order) for text in texts]
    assert build_model(training_texts, order).code_lengths(pa.array(texts))[
        0
    ] == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"the", b"xhe", b"xyz"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(
        -build_model([ENGLISH_TEXT], 3).trees["only"].code_lengths(ngrams)
    ).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH_TEXT, "en"),
        (1, ENGLISH_TEXT, "en"),
        (2, GERMAN_TEXT, "de"),
        (3, GERMAN_TEXT, "de-twin"),
    ]
    invalid_rows = [
        (4, None, "fr"),
        (5, "123", "fr"),
        (6, ENGLISH_TEXT, None),
        (None, ENGLISH_TEXT, "es"),
    ]
    return language.fit_languages(
        with_conflicting_columns(
            spark.createDataFrame(rows + invalid_rows, LABELLED_SCHEMA)
        )
    )


def test_handles_edge_case_texts_without_shuffle(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["THE CHILDREN!", "die Kinder", *EDGE_CASE_TEXTS])
    )
    predictions = language.identify_languages(docs, model)
    assert list(model.trees) == ["de", "de-twin", "en"]
    assert column(predictions, "lang_pred")[:7] == ["en", "de", *["und"] * 5]
    assert column(predictions, "score")[:8] == pytest.approx(
        [1, 0.5, 0, 0, 0, 0, 0, 0], abs=0.01
    )
    assert preserves_other_columns(
        predictions, "Score"
    ) and "Exchange" not in get_physical_plan(predictions)


def test_drops_unidentified_rows_and_fills_missing_languages(spark, model):
    rows = [
        (1, ENGLISH_TEXT, None),
        (2, ENGLISH_TEXT, "own"),
        (3, None, "en"),
        (4, "совсем другой язык", "en"),
    ]
    filtered = language.filter_identified_documents(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA)), model
    )
    assert column(filtered, "lang") == ["en", "own"] and preserves_other_columns(
        filtered
    )


def test_drops_unseen_languages_in_known_script_and_keeps_multilingual_texts(
    spark, corpus_dir
):
    docs = read_table(spark, corpus_dir, "documents")
    unseen_lang_texts = [
        "Il tempo è bello e i bambini giocano con i loro amici nel giardino.",
        "Het weer is mooi en de kinderen spelen met hun vrienden in de tuin.",
        "O tempo está bom e as crianças brincam com os seus amigos no jardim.",
    ]
    first_text_per_lang = (
        docs.where("n_chars > 1000").groupBy("lang").agg(F.min_by("text", "doc_id"))
    )
    known_lang_texts = [text[:300] for _, text in sorted(first_text_per_lang.collect())]
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(
            [*unseen_lang_texts, *known_lang_texts, "\n".join(known_lang_texts)]
        )
    ]
    model = language.fit_languages(docs)
    filtered = language.filter_identified_documents(
        spark.createDataFrame(rows, LABELLED_SCHEMA), model
    )
    assert column(filtered, "doc_id") == list(range(len(unseen_lang_texts), len(rows)))
    # The key is synthetic test data.
    docs_with_key = documents(spark, [f"{known_lang_texts[0]} {'q7zx3kv9wj' * 100}"])
    assert column(
        language.identify_languages(docs_with_key, model, learned_only=True),
        "lang_pred",
    ) != ["und"]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = language.fit_languages(spark.createDataFrame([], LABELLED_SCHEMA))
    assert column(
        language.identify_languages(documents(spark, [ENGLISH_TEXT]), model),
        "lang_pred",
    ) == ["und"]
    assert language.identify_languages(documents(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError):
        language.fit_languages(
            spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], LABELLED_SCHEMA),
            max_languages=1,
        )


def test_held_out_accuracy(spark, corpus_dir):
    rows = (
        jobs.document_languages(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
