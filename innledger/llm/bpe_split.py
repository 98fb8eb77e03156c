"""BPE pre-tokenisation: split texts into the words within which merges are applied.

The words are the matches of ``SPLIT_PATTERN``. Each boundary depends only on a few neighbouring
characters, so splitting is vectorised across texts and runs several times faster than the regex.
"""

import sys

import numpy as np
import pyarrow as pa
import regex

from innledger.llm.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    packed,
    run_start_mask,
)

# Pre-tokenisation pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def build_character_classes() -> np.ndarray:
    """Build a lookup table from each Unicode code point to its character class in ``SPLIT_PATTERN``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_lookup = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            class_lookup[match.start() : match.end()] = char_class
    return class_lookup


def split_by_pattern(texts: pa.Array, class_lookup: np.ndarray) -> pa.Array:
    """Split each text into a list of its ``SPLIT_PATTERN`` matches, as UTF-8 bytes."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    offsets = np.searchsorted(char_starts, byte_offsets)
    char_classes = class_lookup[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    is_word_boundary = np.append(run_start_mask(char_classes), True) | is_text_boundary

    # Split off the last whitespace character before a word. If it is a space, attach it to that word.
    is_whitespace = char_classes == _BLANK
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    is_word_boundary[:-2] |= precedes_word
    is_word_boundary[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_word_boundary[matches + 1], is_word_boundary[matches + len(suffix) + 1] = (
            False,
            True,
        )

    word_starts = np.flatnonzero(is_word_boundary)
    return to_list_array(
        packed(data, char_starts[word_starts]), np.searchsorted(word_starts, offsets)
    )
