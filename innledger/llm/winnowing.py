"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every k-gram of code points. From each ``window`` consecutive hashes,
the minimum (rightmost on ties) is selected along with its position. Two texts with a common substring
of ``k + window - 1`` code points are guaranteed to share a hash from it, regardless of its position,
while substrings shorter than ``k`` never match. About 2 / (window + 1) of the hashes are retained.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.llm.arrays import (
    to_list_array,
    run_start_mask,
    to_struct_array,
    text_udf,
    to_offsets,
)
from innledger.llm.words import mix64

# These defaults guarantee a match for any common substring of 50 code points.
GRAM, WINDOW = 16, 35

# A k-gram's 48-bit hash and its 16-bit offset from the end of its chunk are packed into one uint64.
_POSITION_BITS = np.uint64(16)
_CHUNK_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


def fingerprint(text: Column | str, k: int = GRAM, window: int = WINDOW) -> Column:
    """Return the full text's selected k-grams as an ordered array of ``position`` (in code points) and ``hash``.

    A text too short for one window keeps its minimum hash, and one shorter than ``k`` is hashed as a single gram.
    A null or empty text has an empty fingerprint.
    """
    if k < 1 or window < 1 or k + window > _CHUNK_SIZE // 2:
        raise ValueError(
            f"k and window must be positive, and at most {_CHUNK_SIZE // 2} together"
        )
    return text_udf(
        partial(_fingerprint_batch, k, window),
        "array<struct<position:int,hash:bigint>>",
        1 << 22,
    )(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes. Two empty fingerprints score 1."""
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(
            F.size(F.array_intersect(left["hash"], right["hash"])), union_size
        ),
        F.lit(1.0),
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return the text positions of the k-grams in ``left`` whose hashes also appear in ``right``."""
    return F.arrow_udf(_matching_positions_batch, "array<int>")(
        left["position"], left["hash"], right["hash"]
    )


def fingerprint_documents(
    docs: DataFrame,
    text_column: str = "text",
    compare_with: Mapping[str, str] | None = None,
    k: int = GRAM,
    window: int = WINDOW,
) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle.

    ``compare_with`` maps names to additional text columns, such as an earlier revision. Each entry adds
    ``<name>_fingerprint`` and ``near_<name>``, its Jaccard similarity to the row's text.
    """
    comparisons = compare_with or {}
    texts = {"fingerprint": text_column} | {
        f"{name}_fingerprint": column for name, column in comparisons.items()
    }
    docs = docs.withColumns(
        {name: fingerprint(column, k, window) for name, column in texts.items()}
    )
    base = F.col("fingerprint")
    return docs.withColumns(
        {
            f"near_{name}": fingerprint_similarity(base, F.col(f"{name}_fingerprint"))
            for name in comparisons
        }
    )


def hash_kgrams(code_points: np.ndarray, k: int) -> np.ndarray:
    """Return the 48-bit hash of each k-gram of code points.

    Uses the Karp-Rabin polynomial hash followed by bit mixing. Instead of rolling one position at a time,
    it is vectorised over all positions and doubles the gram length for each binary digit of ``k``.
    """
    hashes = code_points.astype(np.uint64) + np.uint64(1)
    length = 1
    unigram_hashes = hashes
    for digit in bin(k)[3:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(_HASH_BASE, length, 1 << 64))
            + hashes[length:]
        )
        length = 2 * length
        if digit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + unigram_hashes[length:]
            length = length + 1
    return mix64(hashes) >> _POSITION_BITS


def _fingerprint_batch(k: int, window: int, texts: pa.Array) -> pa.Array:
    fingerprints = [
        _winnow(np.frombuffer(text.encode("utf-32-le"), "<u4"), k, window)
        for text in texts.to_pylist()
    ]
    positions, hashes = np.concatenate(fingerprints, axis=1)
    offsets = to_offsets([kgrams.shape[1] for kgrams in fingerprints])
    return to_list_array(
        to_struct_array(position=positions.astype(np.int32), hash=hashes), offsets
    )


def _winnow(code_points: np.ndarray, k: int, window: int) -> np.ndarray:
    """Return a (2, n) array of positions and hashes. Chunks overlap so that every window fits within one chunk."""
    if not len(code_points):
        return np.empty((2, 0), np.int64)
    k = min(k, len(code_points))
    window = min(window, len(code_points) - k + 1)
    overlap = k + window - 2
    chunks = []
    for start in range(0, len(code_points) - overlap, _CHUNK_SIZE - overlap):
        hashes = hash_kgrams(code_points[start : start + _CHUNK_SIZE], k)
        minima = _window_minima(
            hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)[::-1],
            window,
        )
        positions = (
            len(hashes)
            - 1
            - minima[run_start_mask(minima)].astype(np.uint16).astype(np.int64)
        )
        chunks.append([start + positions, hashes[positions].view(np.int64)])
    kgrams = np.concatenate(chunks, axis=1)
    return kgrams[:, run_start_mask(kgrams[0])]


def _window_minima(values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        step = min(width, window - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _matching_positions_batch(
    positions: pa.Array, hashes: pa.Array, other_hashes: pa.Array
) -> pa.Array:
    rows = zip(
        *(
            column.fill_null([]).to_numpy(zero_copy_only=False)
            for column in (positions, hashes, other_hashes)
        )
    )
    return pa.array(
        [row_positions[np.isin(left, right)] for row_positions, left, right in rows],
        pa.list_(pa.int32()),
    )
