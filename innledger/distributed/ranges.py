"""Range joins and overlap detection for closed integer ranges.

Each row has a range ``[lo, hi]`` and a unique id ``seq``. ``resource_keys`` are the columns that identify
the reserved resource, such as a room; only ranges on the same resource can overlap. Joins use the
resource and a range bucket as keys, so their cost scales with actual overlaps rather than quadratically
with rows per resource. Windows run over one row per resource and point, so the calendar bounds their size.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, get_max_task_rows
from innledger.distributed.sieve import bloom_prefilter
from innledger.session import SHUFFLE_PARTITIONS_KEY
from innledger.sources.scratch import materialize

# Default bucket width for date ranges: most stays span one or two buckets.
DAYS_PER_WEEK = 7


def overlapping_pairs(
    df: DataFrame, resource_keys: Sequence[str], bucket: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return each overlapping pair once, as the resource keys and structs ``a`` and ``b`` with ``a.lo <= b.lo``."""
    df, join_keys = materialize(df), [*resource_keys, "bucket"]
    payload = F.struct(*(name for name in df.columns if name not in resource_keys))
    spans_df = _explode_buckets(df, bucket).select(*join_keys, payload.alias("a"))
    starts_df = df.select(
        *resource_keys, F.expr(f"floor(lo / {bucket}) AS bucket"), payload.alias("b")
    )

    # A few thousand rows in one bucket produce millions of pairs, which adaptive query execution cannot predict.
    # Salt the range starts in each hot bucket into shards, and replicate the ranges spanning it to every shard.
    num_shards = F.ceil(F.count("*") / isqrt(get_max_task_rows(df.sparkSession))).alias(
        "shards"
    )
    hot_buckets_df = starts_df.groupBy(*join_keys).agg(num_shards).where("shards > 1")
    if not hot_buckets_df.isEmpty():
        hot_buckets_df = materialize(hot_buckets_df)
        starts_df = _repartition_by_shard(
            starts_df, hot_buckets_df, join_keys, "pmod(xxhash64(b.seq), shards)"
        )
        spans_df = _repartition_by_shard(
            spans_df, hot_buckets_df, join_keys, "explode(sequence(0L, shards - 1))"
        )
        join_keys = [*join_keys, "shard"]
    starts_inside = "b.lo <= a.hi AND (a.lo < b.lo OR a.lo = b.lo AND a.seq < b.seq)"
    return (
        spans_df.join(starts_df, join_keys)
        .where(starts_inside)
        .select(*resource_keys, "a", "b")
    )


def exclude_overlapping(
    df: DataFrame,
    reserved_df: DataFrame,
    resource_keys: Sequence[str],
    bucket: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Drop rows that overlap any range in ``reserved_df``. The reserved ranges must be disjoint."""
    reserved_buckets_df = _explode_buckets(reserved_df, bucket).selectExpr(
        *resource_keys, "bucket", "lo AS held_lo", "hi AS held_hi"
    )
    overlaps = F.expr("lo <= held_hi AND held_lo <= hi")
    bucketed_df = _explode_buckets(df, bucket)
    join_keys = [*resource_keys, "bucket"]
    conflicts_df = lookup(
        bucketed_df,
        bloom_prefilter(reserved_buckets_df, bucketed_df.select(*join_keys)),
        join_keys,
        "left_semi",
        overlaps,
    )
    return df.join(conflicts_df.select("seq"), "seq", "left_anti")


def find_overlapping_earlier(df: DataFrame, resource_keys: Sequence[str]) -> DataFrame:
    """Return rows that overlap a row with a lower ``seq``, without enumerating pairs.

    Each distinct range is assigned the minimum ``seq`` over the points it covers. A range that overlaps
    neither neighbour is exploded to a single point only.
    """
    window = Window.partitionBy(*resource_keys).orderBy("lo", "hi")
    prev_max_hi = F.max("hi").over(window.rowsBetween(Window.unboundedPreceding, -1))
    first_seq_df = (
        df.groupBy(*resource_keys, "lo", "hi")
        .agg(F.min("seq").alias("seq"), F.max("seq").alias("last_seq"))
        .withColumns({"reach": prev_max_hi, "next_lo": F.lead("lo").over(window)})
        .selectExpr(
            "*",
            "explode(sequence(lo, IF(lo <= reach OR next_lo <= hi, hi, lo))) AS point",
        )
        .withColumn(
            "first_seq", F.min("seq").over(Window.partitionBy(*resource_keys, "point"))
        )
        .where("first_seq < last_seq")
        .groupBy(*resource_keys, "lo", "hi")
        .agg(F.min("first_seq").alias("first_seq"))
    )
    return lookup(
        df,
        first_seq_df,
        [*resource_keys, "lo", "hi"],
        "left_semi",
        F.expr("first_seq < seq"),
    )


def overlap_edges(df: DataFrame, resource_keys: Sequence[str]) -> DataFrame:
    """Return edges ``a``-``b`` between ``seq`` values that preserve the overlap graph's connected components.

    Each row is linked to the first row of its island of overlapping ranges, giving at most one edge per row.
    """
    window = Window.partitionBy(*resource_keys).orderBy("lo")
    islands_df = (
        df.groupBy(*resource_keys, "lo")
        .agg(F.max("hi").alias("hi"), F.min("seq").alias("seq"))
        .withColumn(
            "reach", F.max("hi").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .select(
            *resource_keys,
            "lo",
            F.expr("last(IF(lo <= reach, NULL, seq), true)").over(window).alias("b"),
        )
    )
    return (
        lookup(df, islands_df, [*resource_keys, "lo"], "inner")
        .selectExpr(*resource_keys, "seq AS a", "b")
        .where("a != b")
    )


def free_ranges(
    resources_df: DataFrame, reserved_df: DataFrame, first: int, last: int
) -> DataFrame:
    """Return the maximal unreserved ranges within ``[first, last]`` for each resource in ``resources_df``."""
    resource_keys = resources_df.columns
    in_range_df = reserved_df.where(f"lo <= {last} AND hi >= {first}").select(
        *resource_keys, "lo", "hi"
    )
    sentinels_df = resources_df.selectExpr(
        *resource_keys, f"{last + 1} AS lo", f"{last + 1} AS hi"
    )
    preceding_window = (
        Window.partitionBy(*resource_keys)
        .orderBy("lo")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        in_range_df.unionByName(sentinels_df)
        .groupBy(*resource_keys, "lo")
        .agg(F.max("hi").alias("hi"))
        .withColumn("reach", F.max("hi").over(preceding_window))
        .selectExpr(
            *resource_keys,
            f"coalesce(reach + 1, {first}) AS free_lo",
            "lo - 1 AS free_hi",
        )
        .where("free_lo <= free_hi")
        .join(resources_df, resource_keys, "left_semi")
    )


def _repartition_by_shard(
    df: DataFrame, hot_buckets_df: DataFrame, join_keys: Sequence[str], shard_expr: str
) -> DataFrame:
    """Add a ``shard`` salt column and repartition with an explicit partition count, so AQE will not coalesce."""
    salted_df = (
        lookup(df, hot_buckets_df, join_keys)
        .fillna(1, ["shards"])
        .selectExpr(*df.columns, f"{shard_expr} AS shard")
    )
    return salted_df.repartition(
        int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), *join_keys, "shard"
    )


def _explode_buckets(df: DataFrame, width: int) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(sequence(floor(lo / {width}), floor(hi / {width}))) AS bucket"
    )
