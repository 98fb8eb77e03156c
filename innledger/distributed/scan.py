"""Apply a sequential processor to each group, using Spark to partition and sort the rows.

A processor receives one group's rows in order, as named tuples. Unlike ``applyInPandas``, this never loads
a whole group into memory and has no per-group overhead, which matters with millions of small groups.
Callers must still limit group size, because each group runs in a single task.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, tee
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

_BATCH_ROWS = 10_000

GroupProcessor = Callable[[Iterator[tuple]], Iterable]


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    processor: GroupProcessor,
    schema: str | None = None,
) -> DataFrame:
    """Apply ``processor`` to each group and return the tuples it yields. ``schema`` defaults to that of ``df``."""
    columns = df.columns
    output_schema = StructType.fromDDL(schema) if schema else df.schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = _process_groups(batches, columns, keys, processor)
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return _partition_and_sort(df, keys, order_by).mapInArrow(
        process_partition, output_schema
    )


def label_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    processor: GroupProcessor,
    input_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the string label that ``processor`` yields for each row as ``output_col``.

    The processor receives only ``keys`` and ``input_cols``; other columns stay in their Arrow buffers.
    """
    columns = list(dict.fromkeys([*keys, *input_cols]))

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, input_batches = tee(batches)
        labels = _process_groups(input_batches, columns, keys, processor)
        for batch in batches:
            yield batch.append_column(
                output_col, pa.array(list(islice(labels, batch.num_rows)), pa.string())
            )

    return _partition_and_sort(df, keys, order_by).mapInArrow(
        label_partition, StructType([*df.schema, StructField(output_col, StringType())])
    )


def _partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *order_by)


def _process_groups(
    batches: Iterator[pa.RecordBatch],
    columns: Sequence[str],
    keys: Sequence[str],
    processor: GroupProcessor,
) -> Iterator:
    record_type = namedtuple("Record", columns)
    records = chain.from_iterable(
        map(record_type, *(_to_pylist(batch[name]) for name in columns))
        for batch in batches
    )
    return chain.from_iterable(
        processor(group) for _, group in groupby(records, attrgetter(*keys))
    )


def _to_pylist(column: pa.Array) -> list:
    """Convert to a list much faster than ``to_pylist``. Integer nulls are masked so NumPy does not cast to float."""
    if not (column.null_count and pa.types.is_integer(column.type)):
        return column.to_numpy(zero_copy_only=False).tolist()
    return np.ma.array(
        column.fill_null(0).to_numpy(),
        mask=column.is_null().to_numpy(zero_copy_only=False),
    ).tolist()
