"""Word shingle sets as sorted 64-bit hashes, and counts of the shingles unique to each document.

Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the shingle
width produces a single shingle of all its words, and a text with no words produces none.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm.arrays import (
    CHUNK_BYTES,
    get_bytes_and_offsets,
    chunks,
    get_offsets,
    packed,
    positions_within_rows,
    run_start_mask,
    to_offsets,
    unpack_values,
)
from innledger.llm.words import WHITESPACE_SPLIT_TABLE, mix64, split_words
from innledger.session import SHUFFLE_PARTITIONS_KEY

# Bytes of text whose shingles a task holds in memory at once, before (block) and after (bucket) the shuffle.
_BLOCK_BYTES = 1 << 22
_BUCKET_BYTES = 1 << 23

_OWNERS_SCHEMA = "block long, ids binary, owners binary"
_PACKED_BUCKET_SCHEMA = f"{_OWNERS_SCHEMA}, bucket int, tags binary, shared binary"
_DELTA_CONTINUATION = 255


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    offsets = to_offsets(shingle_counts)

    # Zero-pad each text to complete a short text's only shingle and keep shingles from crossing text boundaries.
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width), 0)
    combined = np.zeros(len(padded) - width, np.uint64)
    for position, multiplier in enumerate(
        mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        combined += padded[position : position + len(combined)] * multiplier
    text_starts = words.offsets[:-1] + width * np.arange(len(texts))
    hashes = mix64(
        combined[
            np.repeat(text_starts, shingle_counts) + positions_within_rows(offsets)
        ]
    )

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def count_private_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return ``n_private`` per ``id``: a lower bound on the number of ``text`` shingles found in no other row.

    This is the only step that shuffles all shingles, so they are packed as a bucket number and a 32-bit
    tag. Tag collisions can only make a shingle appear shared, so the lower bound still holds. To avoid
    bucket skew, a shingle that repeats within a block is emitted once, without an owner (its source row).

    In a large corpus, nearly every shingle of a text hashes to a different bucket. Owners are therefore
    stored as row indices within the block, about one byte each, rather than ids, and each bucket emits
    results per block rather than per text.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)),
        text_bytes // _BUCKET_BYTES,
    )
    packed_shingles = docs.mapInArrow(
        partial(_bucket_shingles, width, buckets), _PACKED_BUCKET_SCHEMA
    )
    singleton_owners = packed_shingles.groupBy("bucket").applyInArrow(
        _find_singleton_owners, _OWNERS_SCHEMA
    )
    counts = singleton_owners.groupBy("block").applyInArrow(
        _count_by_id, "id long, n_private long"
    )
    # Use max: a retried task may produce different block boundaries, so a sum could double-count shingles.
    return counts.groupBy("id").agg(F.max("n_private").alias("n_private"))


def _bucket_shingles(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].fill_null("")
        ids = batch["id"].to_numpy()
        for block in chunks(get_offsets(texts), _BLOCK_BYTES):
            block_texts = texts[block]
            chunk_shingles = [
                shingle_sets(block_texts[chunk], width)
                for chunk in chunks(get_offsets(block_texts), CHUNK_BYTES)
            ]
            sizes = np.concatenate([np.diff(offsets) for _, offsets in chunk_shingles])
            if sizes.any():
                yield _pack_buckets(
                    np.concatenate([hashes for hashes, _ in chunk_shingles]),
                    sizes,
                    ids[block],
                    buckets,
                )


def _pack_buckets(
    hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    order = np.argsort(hashes)
    is_first = run_start_mask(hashes[order])
    is_last = np.roll(is_first, -1)
    bucket_ids = (
        (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.int64)
    shared = order[is_first & ~is_last]
    # Keep each document's shingles contiguous within a bucket so that the owner indices compress well.
    singletons = order[is_first & is_last]
    singletons = np.sort(bucket_ids[singletons] << 32 | singletons) & 0xFFFFFFFF

    nonempty_buckets = bucket_ids[order][run_start_mask(bucket_ids[order])]
    singleton_offsets, shared_offsets = (
        np.searchsorted(bucket_ids[indices], np.append(nonempty_buckets, buckets))
        for indices in (singletons, shared)
    )
    tags = hashes.astype(np.uint32)
    owners = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    block_id = xxhash.xxh3_64_intdigest(ids, seed=xxhash.xxh3_64_intdigest(hashes)) >> 1
    # Store the block's ids in a single output row, chosen by block hash to avoid skewing one bucket.
    has_ids = np.arange(len(nonempty_buckets)) == block_id % len(nonempty_buckets)
    return pa.record_batch(
        {
            "block": np.full(len(nonempty_buckets), block_id, np.int64),
            "ids": packed(ids, to_offsets(has_ids * len(ids))),
            "owners": _delta_encode(owners[singletons], singleton_offsets),
            "bucket": nonempty_buckets.astype(np.int32),
            "tags": packed(tags[singletons], singleton_offsets),
            "shared": packed(tags[shared], shared_offsets),
        }
    )


def _find_singleton_owners(parcels: pa.Table) -> pa.Table:
    """For each packed row, return the owners of its tags that occur exactly once in the bucket."""
    owners, offsets = _delta_decode(parcels["owners"])
    tags = np.concatenate(
        [unpack_values(parcels[name], np.int32) for name in ("tags", "shared")],
        dtype=np.int64,
    )
    indexed_tags = np.sort(tags << 32 | np.arange(len(tags)))
    is_first = run_start_mask(indexed_tags >> 32)
    singletons = indexed_tags[is_first & np.roll(is_first, -1)] & 0xFFFFFFFF
    singletons = np.sort(singletons[singletons < len(owners)])
    singleton_owners = _delta_encode(
        owners[singletons], np.searchsorted(singletons, offsets)
    )
    return pa.table(
        {"block": parcels["block"], "ids": parcels["ids"], "owners": singleton_owners}
    )


def _count_by_id(replies: pa.Table) -> pa.Table:
    ids = unpack_values(replies["ids"], np.int64)
    counts = np.bincount(_delta_decode(replies["owners"])[0])[: len(ids)]
    row_indices = np.flatnonzero(counts)
    return pa.table({"id": ids[row_indices], "n_private": counts[row_indices]})


def _delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode ascending lists as binary rows, one byte per delta. A ``_DELTA_CONTINUATION`` byte adds to the next."""
    deltas = np.diff(values, prepend=0)
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[row_starts] = values[row_starts]
    n_continuations = deltas // _DELTA_CONTINUATION
    byte_offsets = to_offsets(n_continuations + 1)
    data = np.full(byte_offsets[-1], _DELTA_CONTINUATION, np.uint8)
    data[byte_offsets[1:] - 1] = deltas - n_continuations * _DELTA_CONTINUATION
    return packed(data, byte_offsets[offsets])


def _delta_decode(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a ``_delta_encode`` column into a flat array of values and the per-row offsets."""
    data, offsets = get_bytes_and_offsets(column.combine_chunks())
    prefix_sums = to_offsets(data)
    values = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    value_ends = np.flatnonzero(data != _DELTA_CONTINUATION)
    return values[value_ends], np.searchsorted(value_ends, offsets)
