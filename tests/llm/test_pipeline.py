import random
import re

import corpus_pipeline
from innledger.llm.tables import read_table
from innledger.sources.scratch import materialize
from tests.llm.support import preserves_other_columns, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(
    spark, corpus_dir, tmp_path, monkeypatch
):
    sample = read_table(spark, corpus_dir, "documents")
    text = (
        sample.where("lang = 'en' AND n_chars > 3000 AND text NOT RLIKE '[|%!]'")
        .orderBy("doc_id")
        .first()
        .text
    )
    unique_text = " ".join(reversed(text.split()))
    # The email address is synthetic test data.
    injected_texts = [
        None,
        "12 34",
        "совсем другой язык",
        text,
        f"{text} the end",
        f"{unique_text} jo@example.com",
    ]
    rows = [(5000 + i, text, None, None, None) for i, text in enumerate(injected_texts)]
    docs = with_conflicting_columns(
        sample.union(spark.createDataFrame(rows + rows, SCHEMA))
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_inputs = []

    def spy_on_stage(stage):
        def run(spark, df, sf_dir):
            assert df.dtypes == docs.dtypes and preserves_other_columns(df)
            stage_inputs.append(df.collect())
            return stage(spark, df, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    raw, identified, deduplicated, redacted, sampled = (
        {row.doc_id: row for row in rows} for rows in stage_inputs
    )

    assert (
        set(raw) - set(identified) == {5000, 5001, 5002}
        and identified[5005].lang == "en"
    )
    assert {5003, 5004} <= set(identified) - set(deduplicated) and len(
        {row.text for row in stage_inputs[2]}
    ) == len(stage_inputs[2])
    assert set(redacted) == set(deduplicated) and redacted[5005].text.endswith(
        " <EMAIL>"
    )
    assert all(
        row.n_chars == len(row.text) and "@" not in row.text
        for row in redacted.values()
    )
    assert all(
        redacted[doc_id] == row
        for doc_id, row in deduplicated.items()
        if not re.search("[0-9@]", row.text)
    )
    assert (
        all(redacted[doc_id] == row for doc_id, row in sampled.items())
        and 0.4 < len(sampled) / len(redacted) < 0.6
    )
    assert sorted(row.doc_id for row in result) == sorted(sampled)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in result
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_all_stages_handle_large_near_duplicates_and_invalid_utf8(spark, tmp_path):
    rng = random.Random(1)
    long_text = " ".join("".join(rng.choices("etaoin", k=5)) for _ in range(500_000))
    # The last text deliberately contains invalid UTF-8.
    texts = [
        long_text.encode(),
        f"{long_text} at one".encode(),
        b"teaon \xff\xc3 notie",
    ]
    binary_docs = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text binary"
    )
    docs = binary_docs.selectExpr(
        "doc_id", "string(text)", "'en' AS lang", "'web' AS source", "0L AS n_chars"
    )
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, str(tmp_path)))
        docs = docs if name == "source_mixture" else result
    assert sorted(docs.select("doc_id", "round_trips").collect()) == [
        (0, True),
        (2, True),
    ]
