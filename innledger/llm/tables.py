"""Readers for the corpus tables and the tokenizer vocabulary."""

import os

from pyspark.sql import DataFrame, SparkSession

from innledger.llm.bpe import Vocabulary

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a size is already configured.

    Spark's default suits short rows. With documents, batches reach 64 MB, and each task holds several
    copies outside the executor heap. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "4m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` with small Arrow batches, repartitioning if at least half the cores would be idle."""
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if 2 * docs.rdd.getNumPartitions() <= parallelism
        else docs
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Read the multilingual byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
