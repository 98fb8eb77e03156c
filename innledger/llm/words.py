"""Vectorised word tokenisation and hashing for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from innledger.llm.arrays import (
    get_bytes_and_offsets,
    positions_within_rows,
    to_offsets,
)

SPACE = ord(" ")

# Byte translation tables that lowercase A-Z and map word delimiters to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
NON_LETTER_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Each word's hash, length and first eight bytes, and the offsets at which each text's words start."""

    hashes: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def split_words(texts: pa.Array, split_table: bytes) -> HashedWords:
    data, offsets = get_bytes_and_offsets(texts)
    normalised = data.tobytes().translate(split_table) + b" " * 8
    in_word = np.frombuffer(normalised, np.uint8)[: len(data) + 1] != SPACE
    is_continuation = in_word & np.roll(in_word, 1)
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation)
    lengths = np.flatnonzero(in_word[:-1] & ~is_continuation[1:]) + 1 - starts

    # Read each word in 8-byte blocks. The word hash is the sum of its position-dependent block hashes.
    block_counts = (lengths + 7) // 8
    block_offsets = to_offsets(block_counts)
    byte_offsets = 8 * positions_within_rows(block_offsets)
    remaining = np.repeat(lengths, block_counts) - byte_offsets
    uint64_view = np.ndarray(len(data) + 1, "<u8", normalised, strides=(1,))
    blocks = (
        uint64_view[np.repeat(starts, block_counts) + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + remaining.astype(np.uint64)), block_offsets[:-1]
    )
    return HashedWords(
        hashes, lengths, blocks[block_offsets[:-1]], np.searchsorted(starts, offsets)
    )


def split_letter_words(texts: pa.Array) -> HashedWords:
    """Tokenise texts into lowercase runs of letters and hash them. All non-ASCII characters count as letters."""
    return split_words(pc.utf8_lower(texts), NON_LETTER_SPLIT_TABLE)
