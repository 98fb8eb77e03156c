"""Bloom filters that reduce shuffle volume when few rows of a large table can match in a join.

The filter is built from the join keys and broadcast as a table of 64-bit words, with a bounded size regardless
of key count. It has no false negatives, but false positives increase as it fills, so an exact join must still
follow. Each key DataFrame must contain only the key columns and should be cheap to re-read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = 2**19


def bloom_prefilter(df: DataFrame, key_df: DataFrame) -> DataFrame:
    """Return the rows whose key may be in ``key_df``."""
    bloom_df, join_condition, bits_match = _build_bloom_filter(key_df, df, "_sieve")
    return df.join(bloom_df, F.expr(f"{join_condition} AND {bits_match}"), "left_semi")


def bloom_split(df: DataFrame, *key_dfs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in any of ``key_dfs`` and rows that definitely do not."""
    joined_df, conditions = df, []
    for index, key_df in enumerate(key_dfs):
        bloom_df, join_condition, bits_match = _build_bloom_filter(
            key_df, df, f"_sieve{index}"
        )
        joined_df = joined_df.join(bloom_df, F.expr(join_condition), "left")
        conditions.append(bits_match)
    may_match = F.expr(f"({' OR '.join(conditions)}) IS TRUE")
    return joined_df.where(may_match).select(*df.columns), joined_df.where(
        ~may_match
    ).select(*df.columns)


def _build_bloom_filter(
    key_df: DataFrame, probe_df: DataFrame, prefix: str
) -> tuple[DataFrame, str, str]:
    """Return the broadcast filter, the condition joining a probe row to its word, and the three-bit membership test."""
    dtypes = dict(probe_df.dtypes)
    cast_key_df = key_df.selectExpr(
        *(
            f"try_cast({column} AS {dtypes[column]}) AS {column}"
            for column in key_df.columns
        )
    )
    key_hash = f"xxhash64({', '.join(key_df.columns)})"
    word_index = f"(shiftright({key_hash}, 18) & {_WORDS - 1})"
    bitmask = (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
        + ")"
    )
    bloom_df = cast_key_df.groupBy(F.expr(f"{word_index} AS {prefix}_word")).agg(
        F.expr(f"bit_or({bitmask}) AS {prefix}_bits")
    )
    return (
        F.broadcast(bloom_df),
        f"{word_index} = {prefix}_word",
        f"({bitmask} & ~{prefix}_bits) = 0",
    )
