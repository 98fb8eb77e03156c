"""Helpers for adding result columns to a DataFrame with an arbitrary schema."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_result{i}") not in existing_names)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten ``struct_col`` into top-level columns, overwriting any existing columns with the same names."""
    name = unused_column_name(df)
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_lookup_value(
    df: DataFrame, join_key: Column, table: DataFrame
) -> tuple[DataFrame, str]:
    """Look up ``join_key`` in a key-value ``table`` with unique keys.

    Return the joined DataFrame and the name of the added value column.
    """
    key_name = unused_column_name(df)
    df = df.withColumn(key_name, join_key)
    value_name = unused_column_name(df)
    return (
        lookup(df, table.toDF(key_name, value_name), [key_name]).drop(key_name),
        value_name,
    )
