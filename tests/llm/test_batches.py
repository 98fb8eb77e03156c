"""Test that Arrow batches sent to Python are bounded in size and that results do not depend on batch size."""

import pyarrow as pa

from innledger.llm import jobs_sql
from innledger.llm.jaccard import similarity_groups
from innledger.llm.tables import BATCH_BYTES_CONF, use_small_batches
from tests.llm.support import as_tuples, run_duckdb_query, documents


def test_limits_arrow_batch_size_for_long_texts(spark):
    session = spark.newSession()
    use_small_batches(session)
    docs = session.range(0, 200, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes_df = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    row_counts = [row.n for row in batch_sizes_df.collect()]
    assert sum(row_counts) == 200 and max(row_counts) <= 43


def test_preserves_configured_batch_size_and_groups_across_batches(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "200")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "200"
    texts = [
        " ".join(f"w{doc_id % 4}-{word_index}" for word_index in range(40 + doc_id))
        for doc_id in range(24)
    ]
    docs = documents(session, [*texts, texts[0], None, "on its own"])
    expected = run_duckdb_query(jobs_sql.NEAR_DUPLICATE_DOCUMENTS, "documents", docs)
    assert (
        as_tuples(similarity_groups(docs)) == expected
        and len({row[2] for row in expected}) == 6
    )
