"""Deterministic sampling based on row values, independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup


def uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n).drop("place")


def sample_per_group(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Sample up to ``n`` distinct rows per group. Large groups are downsampled first, as one task ranks each group."""
    df, sample_key = df.distinct(), uniform(*df.columns)
    with_group_size = lookup(
        df, df.groupBy(*keys).agg(F.count("*").alias("group_size")), keys, "inner"
    )
    downsampled = with_group_size.where(
        sample_key * F.col("group_size") < 2 * n + 30
    ).drop("group_size")
    return first_n_per_group(downsampled, keys, [sample_key], n)
