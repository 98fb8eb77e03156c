"""An exact Jaccard self-join on word shingles, using prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

When every set is sorted by ascending frequency, two similar sets must share a token in their prefixes. Only
the prefixes are joined, and length, positional and suffix filters prune most candidates before verification.

1. Count shingles across all documents. Shingles unique to one document sort first and match nothing,
   so a document whose prefix contains only those is pruned. This covers most of a typical corpus.
2. Deduplicate the remaining sets, keeping one representative for each distinct set.
   Both steps use only sizes, counts and digests, so the other texts do not need to be shuffled.
3. Sort the representatives' shingles by their frequency among representatives, and join on the prefixes.

Shingles are compared by 64-bit hashes; see ``innledger.llm.shingles`` for their definition. Ids are
integers. Rows are compared individually even if they share an id. A row with a null id or no words
never matches. Other columns are ignored.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger.distributed.components import connected_components
from innledger.distributed.groups import lookup
from innledger.distributed.sieve import bloom_prefilter
from innledger.llm.arrays import to_list_array, get_offsets, to_struct_array, text_udf
from innledger.llm.columns import unused_column_name, with_struct_fields
from innledger.llm.shingles import count_private_shingles, shingle_sets
from innledger.sources.scratch import materialize, release

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SUMMARY_TYPE = "size long, digest string"
_SET_TYPE = f"{_SUMMARY_TYPE}, shingles array<long>"
_SUFFIX_DEPTH = 2


def similarity_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Documents are linked if their Jaccard similarity is at least ``threshold``. To avoid comparing all pairs
    in a large group of near duplicates, each is first compared with the leaders of its prefix shingles. The
    full join then runs only between documents that are not yet connected. The groups are exact.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        join = _PrefixJoin(docs, threshold, width, id_column, text_column)
        components = connected_components(join.spanning_links())
        members = lookup(join.members, components.select("node", "component"), ["node"])
        members = members.withColumn("component", F.coalesce("component", "node"))
        min_ids = (
            members.where("component IS NOT NULL")
            .groupBy("component")
            .agg(F.min("id").alias("lowest"))
        )
        return lookup(members, min_ids, ["component"]).select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.expr("nvl(lowest, id) AS component_id"),
        )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the pairs ``id_a`` < ``id_b`` that meet the threshold, with their ``jaccard`` similarity.

    Documents with identical sets are represented by the minimum id, which is paired with each of the others.
    Near duplicates produce all their pairs; use ``similarity_groups`` if only the groups are needed.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        join = _PrefixJoin(docs, threshold, width, id_column, text_column)
    members = join.members.where("node IS NOT NULL")
    min_ids = members.groupBy("node").agg(F.min("id").alias("name"))
    pairs = join.verify(join.candidates(join.prefixes, join.prefixes)).where(
        "jaccard IS NOT NULL"
    )
    for side in ("a", "b"):
        pairs = lookup(pairs, min_ids.toDF(side, f"name_{side}"), [side], "inner")
    pairs = pairs.selectExpr(
        "least(name_a, name_b) AS id_a", "greatest(name_a, name_b) AS id_b", "jaccard"
    )
    duplicates = lookup(members, min_ids, ["node"], "inner").selectExpr(
        "name AS id_a", "id AS id_b", "1D AS jaccard"
    )
    return pairs.unionByName(duplicates.distinct()).where("id_a < id_b")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group, with all its columns. Rows with a null id are kept.

    If several rows share an id, only the one whose text sorts first is kept.
    """
    groups = similarity_groups(docs, threshold, width, id_column, text_column)
    temp_column = unused_column_name(docs)
    min_ids = groups.where(F.col(id_column) == F.col("component_id")).select(
        F.col("component_id").alias(temp_column)
    )
    deduplicated = docs.join(
        min_ids, F.col(id_column) == F.col(temp_column), "left_semi"
    )
    # The window reuses the join's partitioning, so the texts are shuffled only once.
    row_number = F.row_number().over(
        Window.partitionBy(id_column).orderBy(F.asc_nulls_last(text_column))
    )
    deduplicated = (
        deduplicated.withColumn(temp_column, row_number)
        .where(F.col(temp_column) == 1)
        .drop(temp_column)
    )
    return deduplicated.union(docs.where(F.col(id_column).isNull()))


class _PrefixJoin:
    """Intermediate tables for a prefix-filtered self-join.

    ``members`` holds each document's ``id``, set ``size`` and the ``node`` that represents its set, which is
    null if the document was pruned in step 1. ``sets`` holds each node's shared shingles as ascending ``tokens``.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        width: int,
        id_column: str,
        text_column: str,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and width at least 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        docs = docs.select(
            F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
        )
        summaries = self._summaries(docs, width)
        distinct_sets = self._distinct_sets(docs, summaries, width)
        members = lookup(summaries, distinct_sets.select("digest", "node"), ["digest"])
        self.members = materialize(members.select("row", "id", "size", "node"))
        release(summaries)
        self.sets = materialize(self._rare_first(distinct_sets))
        release(distinct_sets)

    @property
    def prefixes(self) -> DataFrame:
        """One row per node and prefix ``token``; ``before`` is the previous token, ``rest`` counts from this one on."""
        length = F.size("tokens") - self._least_overlap("size") + 1
        entries = self.sets.select(
            "*",
            F.posexplode(F.slice("tokens", 1, length.cast("int"))).alias(
                "pos", "token"
            ),
        )
        return entries.selectExpr(
            "token",
            "node",
            "size",
            "size(tokens) - pos AS rest",
            "get(tokens, pos - 1) AS before",
        )

    def spanning_links(self) -> DataFrame:
        """Return edges ``a``-``b`` with the same connected components as the full similarity graph."""
        checked = materialize(
            self.verify(self.candidates(self.prefixes, self._leaders()))
        )
        components = materialize(
            connected_components(checked.where("jaccard IS NOT NULL")).select(
                "node", "component"
            )
        )

        entries = lookup(self.prefixes, components, ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
        token_stats = entries.groupBy("token").agg(
            F.min_by("component", F.xxhash64("node")).alias("usual"),
            F.min("size").alias("smallest"),
            (F.min("component") < F.max("component")).alias("is_mixed"),
        )
        entries = lookup(entries, token_stats.where("is_mixed"), ["token"], "inner")
        entries = materialize(
            entries.where(self._is_enough(F.col("rest"), "size", "smallest"))
        )
        # In any cross-component pair, at least one node is outside the token's sampled (``usual``) component.
        candidates = self.candidates(
            entries.where("component != usual"), entries, apart="component"
        )
        new_edges = self.verify(
            candidates.join(checked, ["a", "b"], "left_anti")
        ).where("jaccard IS NOT NULL")
        return new_edges.select("a", "b").union(components)

    def candidates(
        self, probes: DataFrame, index: DataFrame, apart: str = "node"
    ) -> DataFrame:
        """Return pairs ``a`` < ``b`` that share a prefix ``token``, differ in ``apart`` and may meet the threshold."""
        renames = {
            name: f"their_{name}" for name in ("node", "size", "rest", "before", apart)
        }
        length_filter = F.least("size", "their_size") >= self._least_overlap(
            "greatest(size, their_size)"
        )
        positional_filter = self._is_enough(
            F.least("rest", "their_rest"), "size", "their_size"
        )
        # Sets with the same previous token have already been paired on that token.
        is_new = F.expr(
            f"{apart} != their_{apart} AND nvl(before != their_before, true)"
        )
        index = index.select("token", *renames).withColumnsRenamed(renames)
        matches = lookup(
            probes,
            index,
            ["token"],
            "inner",
            is_new & length_filter & positional_filter,
        )
        pair_keys = F.least("node", "their_node").alias("a"), F.greatest(
            "node", "their_node"
        ).alias("b")
        return matches.groupBy(*pair_keys).agg(F.min("token").alias("token"))

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return each pair with its ``jaccard`` similarity, which is null if below the threshold."""
        for side in ("a", "b"):
            pairs = lookup(
                pairs,
                self.sets.toDF(side, f"size_{side}", f"tokens_{side}"),
                [side],
                "inner",
            )
        total_size = F.col("size_a") + F.col("size_b")
        num, denom = self.threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"({num} * (size_a + size_b) + {num + denom - 1}) DIV {num + denom}"
        )
        overlap = F.arrow_udf(_compute_overlaps, "long").asNondeterministic()(
            "tokens_a", "tokens_b", "token", min_overlap
        )
        pairs = pairs.withColumn("overlap", overlap)
        return pairs.select(
            "a",
            "b",
            (F.col("overlap") / (total_size - F.col("overlap"))).alias("jaccard"),
        )

    def _summaries(self, docs: DataFrame, width: int) -> DataFrame:
        """Return each document's ``row`` number, ``id``, set ``size`` and set ``digest`` (null if pruned)."""
        docs_with_id = docs.where("id IS NOT NULL")
        # Shingle counts are aggregated by id, so they cannot be used for rows with a duplicate id.
        unique_ids = docs_with_id.groupBy("id").count().where("count = 1")
        private_counts = materialize(
            count_private_shingles(docs_with_id, width).join(
                unique_ids, "id", "left_semi"
            )
        )
        summary_udf = text_udf(partial(_summarise_shingle_sets, width), _SUMMARY_TYPE)
        stats = lookup(
            with_struct_fields(docs, summary_udf("text")).select(
                "digest", "id", "size"
            ),
            private_counts,
            ["id"],
        )
        can_match = F.expr("size - nvl(n_private, 0)") >= self._least_overlap("size")
        digest = F.when(F.expr("id IS NOT NULL") & can_match, F.col("digest")).alias(
            "digest"
        )
        summaries = materialize(
            stats.select(
                F.monotonically_increasing_id().alias("row"), "id", "size", digest
            )
        )
        release(private_counts)
        return summaries

    def _distinct_sets(
        self, docs: DataFrame, summaries: DataFrame, width: int
    ) -> DataFrame:
        """Return one ``node`` per ``digest`` in the summaries, with the set's ``size`` and ``shingles``."""
        min_ids = (
            summaries.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("id").alias("id"))
        )
        representative_ids = materialize(min_ids.select("id").distinct())
        texts = lookup(
            bloom_prefilter(docs, representative_ids),
            representative_ids,
            ["id"],
            "left_semi",
        )
        sets = with_struct_fields(
            texts, text_udf(partial(_build_shingle_structs, width), _SET_TYPE)("text")
        ).drop("text")
        # A duplicate id matches all of its rows, which may have identical sets, so deduplicate by digest.
        row_number = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
        sets = (
            sets.where("digest IS NOT NULL")
            .withColumn("place", row_number)
            .where("place = 1")
        )
        distinct_sets = materialize(
            sets.select(
                F.monotonically_increasing_id().alias("node"),
                "digest",
                "size",
                "shingles",
            )
        )
        release(representative_ids)
        return distinct_sets

    def _rare_first(self, distinct_sets: DataFrame) -> DataFrame:
        """Encode shared shingles as tokens with their log frequency in the top byte, so rare ones sort first."""
        entries = distinct_sets.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = entries.groupBy("shingle").count().where("count > 1")
        token = F.expr(
            "shiftleft(least(floor(4 * log2(count)), 127), 56) | shiftrightunsigned(shingle, 8)"
        )
        sets = lookup(entries, shared_shingles, ["shingle"], "inner").groupBy(
            "node", "size"
        )
        sets = sets.agg(F.sort_array(F.collect_list(token)).alias("tokens"))
        return sets.where(F.size("tokens") >= self._least_overlap("size"))

    def _leaders(self) -> DataFrame:
        """Pick two entries per token: the highest ``rest`` / ``size``, and a random one, likely from a large group."""
        entry = F.struct("node", "size", "rest")
        earliest = F.max_by(entry, F.struct(F.col("rest") / F.col("size"), "node"))
        leaders = self.prefixes.groupBy("token").agg(
            F.array(earliest, F.min_by(entry, F.xxhash64("node"))).alias("two")
        )
        return leaders.selectExpr(
            "token", "inline(array_distinct(two))", "bigint(NULL) AS before"
        )

    def _least_overlap(self, size: str) -> Column:
        """Return the minimum overlap that a set of this size needs with any other to meet the threshold."""
        num, denom = self.threshold.as_integer_ratio()
        return F.expr(f"({num} * {size} + {denom - 1}) DIV {denom}")

    def _is_enough(self, overlap: Column, size: str, other_size: str) -> Column:
        num, denom = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (num + denom)
            >= (F.col(size) + F.col(other_size)) * num
        )


def _summarise_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = shingle_sets(texts, width)
    return to_struct_array(
        size=np.diff(offsets), digest=_compute_digests(hashes, offsets)
    )


def _build_shingle_structs(width: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = shingle_sets(texts, width)
    shingles = to_list_array(hashes.view(np.int64), offsets)
    return to_struct_array(
        size=np.diff(offsets),
        digest=_compute_digests(hashes, offsets),
        shingles=shingles,
    )


def _compute_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each set's digest, or null for an empty set so that it never matches."""
    sets = (hashes[start:stop] for start, stop in pairwise(offsets))
    return pa.array(
        [
            xxhash.xxh3_128_hexdigest(shingles) if len(shingles) else None
            for shingles in sets
        ],
        pa.string(),
    )


def _compute_overlaps(
    left: pa.Array, right: pa.Array, tokens: pa.Array, needed: pa.Array
) -> pa.Array:
    rows = zip(
        _iter_lists(left), _iter_lists(right), tokens.to_numpy(), needed.to_numpy()
    )
    return pa.array([_compute_overlap(*row) for row in rows], pa.int64())


def _iter_lists(column: pa.Array) -> Iterator[np.ndarray]:
    values = column.values.to_numpy()
    return (values[start:stop] for start, stop in pairwise(get_offsets(column)))


def _compute_overlap(
    left: np.ndarray, right: np.ndarray, token: int, needed: int
) -> int | None:
    """Return the overlap of two sorted sets that share ``token``, or None if it is less than ``needed``."""
    i = left.searchsorted(token)
    j = right.searchsorted(token)
    overlap = len(np.intersect1d(left[:i], right[:j], assume_unique=True))
    if overlap + suffix_bound(left[i:], right[j:], _SUFFIX_DEPTH) < needed:
        return None
    overlap += len(np.intersect1d(left[i:], right[j:], assume_unique=True))
    return overlap if overlap >= needed else None


def suffix_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return an upper bound on the overlap of sorted sets: split at a pivot and sum each side's smaller length."""
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    j = len(right) // 2
    i = int(left.searchsorted(right[j]))
    pivot_match = int(i < len(left) and left[i] == right[j])
    bound_before_pivot = suffix_bound(left[:i], right[:j], depth - 1)
    return (
        bound_before_pivot
        + pivot_match
        + suffix_bound(left[i + pivot_match :], right[j + 1 :], depth - 1)
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once its table is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
