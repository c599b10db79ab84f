"""Split texts into pre-tokens, the pieces that byte-pair encoding processes independently."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import regex

from marquee.llm.arrays import (
    BYTE_MASKS,
    sliding_uint64_windows,
    opens_run,
    to_list_array,
)
from marquee.llm.words import TextBatch

# The split pattern used by public byte-level vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"

_LETTER, _NUMBER, _BLANK = 1, 2, 3
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _BLANK: r"\s+"}
_CODE_POINTS = 0x110000


def split(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of `pattern` in each text. Texts must be non-null, valid UTF-8.

    `SPLIT_PATTERN` uses a vectorized fast path that derives the matches from the classes of
    adjacent characters, without creating a Python object for each.
    """
    if pattern != SPLIT_PATTERN:
        matches = map(regex.compile(pattern).findall, texts.to_pylist())
        return pa.array(matches, pa.list_(pa.string()), size=len(texts))
    batch = TextBatch.of(texts)
    offsets = _find_split_offsets(batch).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(batch.data)
    )
    return to_list_array(pieces, np.searchsorted(offsets, batch.bounds))


def _find_split_offsets(texts: TextBatch) -> np.ndarray:
    """Return the starting byte offset of each `SPLIT_PATTERN` match, followed by the end offset."""
    data = texts.data
    char_classes = _classify_bytes(texts.data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.bounds] = True
    is_split = np.append(opens_run(char_classes), True) | is_text_boundary

    # Split off the last whitespace character before non-whitespace. A plain space becomes the
    # prefix of the next pre-token.
    is_whitespace = char_classes == _BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_split[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := (data[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace -= is_continuation
    is_split[last_whitespace] = True

    # Keep a contraction as one pre-token when its apostrophe starts a match.
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    remaining_bytes = (
        texts.bounds[np.searchsorted(texts.bounds, apostrophes, "right")] - apostrophes
    )
    windows = sliding_uint64_windows(data)[apostrophes]
    for contraction in _CONTRACTIONS:
        size = len(contraction)
        packed = int.from_bytes(contraction, "little")
        starts = apostrophes[
            ((windows & BYTE_MASKS[size]) == packed) & (remaining_bytes >= size)
        ]
        is_split[starts + 1], is_split[starts + size] = False, True
    return np.flatnonzero(is_split)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    char_classes = _build_char_class_table().take(data)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii = data[non_ascii_indices]
    code_points = np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes[non_ascii_indices] = _build_char_class_table()[code_points][
        np.cumsum(non_ascii >= 0xC0) - 1
    ]
    return char_classes


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its `regex` character class, or zero for punctuation and all others."""
    all_chars = (
        np.arange(_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.zeros(_CODE_POINTS, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
