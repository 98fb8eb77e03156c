"""Helpers that expose Arrow columns as NumPy arrays for vectorised text processing."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of whole texts and matching rows of any other columns.

    Null texts are replaced with empty strings, and invalid UTF-8 with U+FFFD. A task's working memory
    scales with the chunk size or the longest text, not the partition size.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null("")
        other_cols = columns[1:]
        slices = chunks(get_offsets(texts), chunk_bytes)
        return pa.concat_arrays(
            [
                func(texts[chunk], *(col[chunk] for col in other_cols))
                for chunk in slices
            ]
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF for each filter on its result.
    udf = F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda text, *other_cols: udf(F.make_valid_utf8(text), *other_cols)


def chunks(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices of at most ``chunk_size`` items, not counting each slice's last row."""
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // chunk_size))
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def get_offsets(column: pa.Array) -> np.ndarray:
    """Return the start offset of each row in a string, binary or list column, plus the final end offset."""
    is_large = column.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(column.type)
    offsets = np.frombuffer(
        column.buffers()[1],
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    return offsets[column.offset :].astype(np.int64)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and the row offsets into them."""
    offsets = get_offsets(column)
    return (
        np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, using ``offsets`` as the row boundaries."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack_values(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column built by ``packed`` into a flat array of ``dtype``."""
    return get_bytes_and_offsets(column.combine_chunks())[0].view(dtype)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_rows(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each item within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the items in each row, returning 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    if not len(keys):
        return np.zeros(len(queries), np.intp)
    indices = np.searchsorted(keys, queries)
    return np.where(keys.take(indices, mode="clip") == queries, indices, len(keys))
