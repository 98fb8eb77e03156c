"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are
checkpointed as Parquet in the shared checkpoint directory, so losing an executor recomputes at most part
of one stage. All stages but the last preserve the ``documents`` schema. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm import bpe, mixing
from innledger.llm.jaccard import drop_near_duplicates
from innledger.llm.jobs import mixture_dimensions
from innledger.llm.language import fit_languages, filter_identified_documents
from innledger.llm.pii import fit_pii, redact_pii
from innledger.llm.tables import read_documents, read_vocabulary, use_small_batches
from innledger.sources.scratch import replace_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no trained language, and fill in missing languages."""
    use_small_batches(spark)
    return filter_identified_documents(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    use_small_batches(spark)
    return redact_pii(docs, fit_pii(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, flattening the source, language and topic distributions."""
    return mixing.sample_mixture(
        docs, mixture_dimensions(), mixing.word_count(F.col("text"))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``round_trips`` decoding check. Null text is treated as empty."""
    use_small_batches(spark)
    encoded_df = bpe.round_trip(docs, read_vocabulary())
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "round_trips": round_trips}
    ).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("source_mixture", mix_sources),
    ("byte_pair_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
