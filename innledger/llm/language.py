"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose static tree encodes it in the fewest bits. Escapes follow method C with full exclusion, so the
code lengths are exactly those that an arithmetic coder would approach. Texts are lower-cased and runs
of ASCII non-letters collapse to one space, since neither case nor punctuation distinguishes languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm.arrays import (
    get_bytes_and_offsets,
    chunks,
    find_sorted_indices,
    get_offsets,
    row_sums,
    to_struct_array,
    text_udf,
    to_offsets,
)
from innledger.llm.columns import unused_column_name, with_struct_fields
from innledger.llm.sampling import sample_per_group, first_n_per_group
from innledger.llm.words import NON_LETTER_SPLIT_TABLE, SPACE

UNDETERMINED = "und"

# Each distinct n-gram is looked up once per chunk, so chunks are larger than usual.
_CHUNK_BYTES = 1 << 20
# A text may cost up to this multiple of its language's baseline bits, plus a margin for names and rare words.
_MOST_COST, _SPARE_BITS = 2.0, 32


class _ContextLevel(NamedTuple):
    """Statistics for contexts of one length. Each count array ends in a sentinel 0 for entries not in the tree.

    ``grams`` are contexts followed by a byte. Per context, ``totals`` sums their ``counts``, ``branches``
    counts them, and ``excluded`` sums the counts that the same bytes have in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    branches: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """PPM statistics for one language. An n-gram packs ``order`` context bytes and the next byte into one integer."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            suffixes, suffix_idx = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_idx, counts)
            contexts, context_idx = np.unique(suffixes >> 8, return_inverse=True)
            if self.levels:
                backoff_counts = self.levels[-1].counts[
                    find_sorted_indices(
                        self.levels[-1].grams, _last_bytes(suffixes, length)
                    )
                ]
            else:
                backoff_counts = np.ones(len(suffixes))
            context_stats = (
                np.append(np.bincount(context_idx, weights), 0)
                for weights in (suffix_counts, None, backoff_counts)
            )
            self.levels.append(
                _ContextLevel(
                    suffixes, np.append(suffix_counts, 0), contexts, *context_stats
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode the last byte of each n-gram given its context."""
        probability = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_idx = find_sorted_indices(level.contexts, suffixes >> 8)
            count = level.counts[find_sorted_indices(level.grams, suffixes)]
            # An unseen context has no counts, so escaping from it costs zero bits.
            escapes = np.maximum(level.branches[context_idx], 1)
            probability[pending] *= np.where(count > 0, count, escapes) / (
                level.totals[context_idx] - excluded + escapes
            )
            pending = pending[count == 0]
            excluded = level.excluded[context_idx[count == 0]]
        probability[pending] /= 256 - excluded
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModel:
    """A context tree per language, with its baseline bits per byte on unseen text in ``usual_bits`` (default 8)."""

    order: int
    trees: dict[str, ContextTree]
    usual_bits: dict[str, float] = field(default_factory=dict)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the bits to encode each text (columns) in each language (rows), plus a last row at 8 bits per byte."""
        ngrams, offsets = extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        bits_by_language = [
            row_sums(tree.code_lengths(distinct)[indices], offsets)
            for tree in self.trees.values()
        ]
        return np.array([*bits_by_language, 8.0 * np.diff(offsets)])

    def excess(self, bits: np.ndarray) -> np.ndarray:
        """Given ``code_lengths``, return each text's bits above the cost limit, taking the minimum over languages."""
        max_bits_per_byte = _MOST_COST * np.array(
            [self.usual_bits.get(lang, 8.0) for lang in self.trees]
        )
        return (bits[:-1] - np.outer(max_bits_per_byte, bits[-1] / 8)).min(
            axis=0, initial=np.inf
        )


def fit_languages(
    docs: DataFrame,
    order: int = 3,
    docs_per_language: int = 1000,
    ngrams_per_language: int = 100_000,
    max_languages: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Fit a context tree per language on the rows that have an id, a language and a text containing a letter.

    Each language is trained on the full texts of at most ``docs_per_language`` ids, sampled by hash, and
    keeps its ``ngrams_per_language`` most frequent n-grams. More than ``max_languages`` languages raises
    ``ValueError``. Together these limits bound the model size. ``order`` is the longest context, up to 6 bytes.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    labelled = docs.select(
        F.col(id_column).alias("id"),
        F.col(lang_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    ).dropna(subset=["id", "lang"])
    if (n_languages := labelled.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"{lang_column} has {n_languages} values; at most {max_languages} are allowed"
        )

    sampled_ids = sample_per_group(
        labelled.select("id", "lang"), ["lang"], docs_per_language
    )
    sample = labelled.join(F.broadcast(sampled_ids), ["id", "lang"], "left_semi")
    sample = sample.where(F.col("text").rlike(r"\p{L}")).select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    counts = sample.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, count long"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_ngrams = first_n_per_group(
        counts, ["lang"], [F.desc("count"), "gram"], ngrams_per_language
    ).toArrow()

    trees, baseline_bits = {}, {}
    for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
        lang_rows = top_ngrams.filter(pc.field("lang") == lang).sort_by("gram")
        ngrams = lang_rows["gram"].to_numpy()
        counts = lang_rows["count"].to_numpy()
        trees[lang], baseline_bits[lang] = ContextTree(
            ngrams, counts, order
        ), _estimate_baseline_bits(ngrams, counts, order)
    return LanguageModel(order, trees, baseline_bits)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    learned_only: bool = False,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and its ``bits_per_byte`` to every row, without a shuffle.

    The score is the probability of that language relative to the others and to random bytes, so it is
    near 0 for an unseen script. Ties are broken by language name. A text that is null or has no letters
    gets ``und`` with score 0 and null bits, as does every text if the model is empty.

    An unseen language in a known script gets the closest trained language, often with a high score. With
    ``learned_only`` it gets ``und`` instead if it costs more than twice that language's baseline bits.
    This check allows a different language per sentence and ignores identifiers, email addresses and URLs.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = "lang_pred string, score double, bits_per_byte double"
    return with_struct_fields(
        docs,
        text_udf(
            partial(_identify_batch, broadcast_model, learned_only),
            result_type,
            _CHUNK_BYTES,
        )(text_column),
    )


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Keep rows that score at least ``min_score`` for a trained language, using it to fill a null ``lang_column``."""
    row_column = unused_column_name(docs)
    texts = docs.select(
        F.struct("*").alias(row_column), F.col(text_column).alias("text")
    )
    predictions = identify_languages(texts, model, learned_only=True)
    predictions = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    filled_row = F.col(row_column).withField(
        lang_column, F.coalesce(F.col(row_column)[lang_column], "lang_pred")
    )
    return predictions.select(filled_row.alias(row_column)).select(f"{row_column}.*")


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the normalised texts (left-padded with spaces), and per-text offsets."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(NON_LETTER_SPLIT_TABLE), np.uint8)
    follows_letter = np.append(False, data != SPACE)
    follows_letter[offsets] = False
    keep_idx = np.flatnonzero((data != SPACE) | follows_letter[:-1])
    shifted_bytes = data[keep_idx]
    offsets = np.searchsorted(keep_idx, offsets)
    text_starts = offsets[offsets < len(keep_idx)]
    ngrams = shifted_bytes.astype(np.int64)
    for lag in range(1, order + 1):
        shifted_bytes = np.roll(shifted_bytes, 1)
        shifted_bytes[text_starts] = SPACE
        ngrams |= shifted_bytes.astype(np.int64) << 8 * lag
    return ngrams, offsets


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (1 << 8 * n_bytes) - 1


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).fill_null("")
            for chunk in chunks(get_offsets(texts), _CHUNK_BYTES):
                ngrams, counts = np.unique(
                    extract_byte_ngrams(texts[chunk], order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _estimate_baseline_bits(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> float:
    """Estimate bits per byte by holding out every second n-gram occurrence and fitting a tree on the rest."""
    test_counts = np.diff(to_offsets(counts) // 2)
    if not test_counts.any():
        return 8.0
    train_counts = counts - test_counts
    return float(
        np.average(
            ContextTree(
                ngrams[train_counts > 0], train_counts[train_counts > 0], order
            ).code_lengths(ngrams),
            weights=test_counts,
        )
    )


def _excess_bits_by_sentence(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Sum each text's excess bits using the best language per sentence, ignoring identifiers, emails and URLs."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[!-~]*([0-9@]|://)[!-~]*", " ")
    sentences = pc.split_pattern_regex(cleaned_texts, r"[.!?]\s|\n")
    return row_sums(
        model.excess(model.code_lengths(sentences.flatten())), get_offsets(sentences)
    )


def _identify_batch(shared: Broadcast, learned_only: bool, texts: pa.Array) -> pa.Array:
    model: LanguageModel = shared.value
    bits = model.code_lengths(texts)
    is_known = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(model.trees)
    if (
        learned_only
        and (exceeds_limit := is_known & (model.excess(bits) > _SPARE_BITS)).any()
    ):
        is_known[exceeds_limit] = (
            _excess_bits_by_sentence(model, texts.filter(exceeds_limit)) <= _SPARE_BITS
        )
    best_idx = bits[: max(len(model.trees), 1)].argmin(axis=0)
    min_bits = bits[best_idx, np.arange(len(texts))]
    score = np.exp2(-np.logaddexp2.reduce(min_bits - bits, axis=0))
    return to_struct_array(
        lang_pred=pa.array([*model.trees, UNDETERMINED]).take(
            np.where(is_known, best_idx, len(model.trees))
        ),
        score=np.where(is_known, score, 0.0),
        bits_per_byte=pa.array(8 * min_bits / np.maximum(bits[-1], 1), mask=~is_known),
    )
