"""Skew-tolerant helpers for joins, deduplication and group size checks."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.sources.scratch import materialize

TASK_ROWS_CONF = "spark.innledger.taskRows"
_DEFAULT_TASK_ROWS = 100_000


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may process sequentially."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))


def find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Return the keys of groups with more than ``limit`` rows (default: the per-task row limit)."""
    return (
        rows.groupBy(*keys)
        .count()
        .where(f"count > {limit or get_max_task_rows(rows.sparkSession)}")
        .drop("count")
    )


def has_oversized_group(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> bool:
    return not find_oversized_groups(rows, keys, limit).isEmpty()


def split_oversized_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into groups that fit in a single task and oversized groups."""
    oversized_keys_df = materialize(find_oversized_groups(rows, keys))
    return lookup(rows, oversized_keys_df, keys, "left_anti"), lookup(
        rows, oversized_keys_df, keys, "left_semi"
    )


def first_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``seq``.

    Spark applies the rank limit both before and after the shuffle, so each map task emits at
    most one row for a hot key.
    """
    return first_n_per_key(rows, keys, 1).drop("place")


def first_n_per_key(rows: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest ``seq`` per key, with a 1-based row number in ``place``."""
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY seq)"
    )
    return rows.withColumn("place", row_number).where(f"place <= {n}")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime. Otherwise AQE splits
    the skewed partition across tasks, but only if both sides come directly from a shuffle whose
    partitioning no other operator relies on. Adding a hash of the key to the join keys guarantees that,
    even next to an aggregation on the same key. Null keys never match, so those rows hash their first
    column instead to avoid landing in a single partition.
    """
    dtypes = dict(rows.dtypes)
    right_aliases = {name: f"_their_{name}" for name in on}
    left_hash = f"hash({', '.join(on)})"
    if how in ("left", "left_anti"):
        left_hash = f"IF({' OR '.join(f'{name} IS NULL' for name in on)}, hash(`{rows.columns[0]}`), {left_hash})"
    right_hash = f"hash({', '.join(f'try_cast({right_aliases[name]} AS {dtypes[name]})' for name in on)})"
    keys_match = F.expr(
        " AND ".join(
            f"{left} = {right}"
            for left, right in [*right_aliases.items(), (left_hash, right_hash)]
        )
    )
    joined_df = rows.join(
        table.withColumnsRenamed(right_aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined_df.drop(*right_aliases.values())


def lookup_gathered(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Left join to a ``table`` with unique keys, partitioning the result on ``by``, a subset of the join keys.

    Downstream steps grouped on ``by`` need no further shuffle. Each group must fit in a single task.
    """
    value_cols = [name for name in table.columns if name not in on]
    entries_df = table.dropna(subset=list(on)).select(
        *on, F.struct(*value_cols).alias("_entry")
    )
    match_expr = f"first(_entry, true) OVER (PARTITION BY {', '.join(on)}) AS _found"
    combined_df = (
        union_all([rows, entries_df]).repartition(*by).selectExpr("*", match_expr)
    )
    joined_df = combined_df.where("_entry IS NULL").select(*rows.columns, "_found.*")
    if condition is None:
        return joined_df
    return joined_df.withColumns(
        {name: F.when(condition, F.col(name)) for name in value_cols}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
