"""Jobs that run each corpus operator on a directory of Parquet tables, with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for
some documents, ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding, label). Jobs that train a model
hold out a fixed fold of the documents and flag it, so that accuracy can be evaluated from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm import bpe, mixing
from innledger.llm.embedding_dedup import near_duplicate_vectors
from innledger.llm.jaccard import similarity_groups
from innledger.llm.language import fit_languages, identify_languages
from innledger.llm.pii import find_pii, fit_pii
from innledger.llm.quality import fit_quality, score_quality
from innledger.llm.tables import read_documents, read_table, read_vocabulary
from innledger.llm.toxicity import fit_toxicity, score_toxicity
from innledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    create_rule_table,
    site_rule,
)

SITE_RULES = (
    site_rule("net", "/", BLOCK),
    site_rule("example.net", "/en/", ALLOW),
    site_rule("example.com", "/de/", BLOCK),
    site_rule("org", "/fr/", ALLOW),
)

# Block advertising, adult and spam hosts, gambling and pill URLs, and executable downloads.
_UNWANTED = (
    "||ads^ ||adult^ ||casino^ ||porn^ ||spam^ ||xxx^ ^bets^ ^pills^ ^viagra^ /*.exe^"
)
PATTERN_RULES = tuple(Rule(pattern, pattern, BLOCK) for pattern in _UNWANTED.split())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document, returning counts and a digest of its base spans, and all spans as kind:start:end."""
    docs = read_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = map(count_spans, ("email", "ip", "card", "phone"))
    summaries = F.sha2(format_spans(base_spans), 256).alias(
        "base_sha256"
    ), format_spans(F.col("spans")).alias("spans")
    return find_pii(docs, fit_pii(docs)).select("doc_id", *counts, *summaries)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.8."""
    return similarity_groups(read_documents(spark, data_dir))


def mixture_dimensions() -> dict[str, Column]:
    """Return the source, language and topic dimensions. Documents have no topic, so it is derived from their words."""
    return {
        "source": F.col("source"),
        "lang": F.col("lang"),
        "topic": mixing.lexical_topic(F.col("text")),
    }


def source_mixture(
    spark: SparkSession, data_dir: str, keep_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return each document's sampling probability and outcome, with smoothed source, language and topic shares."""
    docs = read_table(spark, data_dir, "documents")
    token_count = mixing.word_count(F.col("text"))
    plan = mixing.plan_mixture(
        docs, mixture_dimensions(), token_count, keep_share=keep_share, seed=seed
    )
    return plan.select("doc_id", "cell.*", "n_tokens", "probability", "sampled")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds and holding out the other."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    model = fit_languages(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, then by blocklist ``pattern``, defaulting to allow."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        create_rule_table(spark, SITE_RULES + PATTERN_RULES),
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    rule = F.when(is_site_rule, F.col("rule")).alias("rule")
    pattern = F.when(~is_site_rule, F.col("rule")).alias("pattern")
    return classified.select("page_id", "host", "path", rule, "verdict", pattern)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on those labelled toxic with their share of the labels as the prior."""
    docs, labels = _read_documents_and_training_labels(spark, data_dir)
    prior = labels.agg(F.avg("toxic")).first()[0]
    model = fit_toxicity(docs.where("NOT held_out"), labels.where("toxic = 1"), prior)
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on those labelled good and estimating the positive rate of the rest."""
    docs, labels = _read_documents_and_training_labels(spark, data_dir)
    model = fit_quality(docs.where("NOT held_out"), labels.where("quality = 1"))
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    return bpe.round_trip(
        read_documents(spark, data_dir), read_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group, linking same-label vectors with cosine similarity >= 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _read_documents_and_training_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    held_out = _assign_fold(5) == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    return docs, read_table(spark, data_dir, "labels").where(~held_out)
