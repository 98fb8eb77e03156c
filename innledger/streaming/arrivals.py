"""Streaming deduplication that emits each key exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_first_arrival(
    stream: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``seq`` from the first batch containing each key. Requires update mode.

    ``dropDuplicates`` would keep an arbitrary row from that batch and shuffle every duplicate of a
    hot key. An aggregation avoids both. All rows in a batch share a timestamp that is stable across
    restarts, so a key is new exactly when its minimum and maximum timestamps are equal. There is no
    watermark, so duplicates are dropped however late they arrive.
    """
    value_cols = [name for name in stream.columns if name not in key_cols]
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min_by(F.struct(*value_cols), "seq").alias("first"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .where("is_new")
        .select(*key_cols, "first.*")
    )
