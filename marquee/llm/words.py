"""Vectorized tokenization and shingling of text batches, avoiding a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from marquee.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    mix_hash64,
    sliding_uint64_windows,
    concat_ranges,
)

_LONG_WORD_THRESHOLD = 64


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts stored as concatenated UTF-8 bytes. Nulls are treated as empty strings."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        values = column.cast(pa.large_binary()).fill_null(b"")
        if not len(values):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def split_at_spaces(self) -> WordSpans:
        """Tokenize on ASCII whitespace."""
        return self._runs((self.data != 32) & ((self.data < 9) | (self.data > 13)))

    def letter_runs(self, digits: bool = False) -> WordSpans:
        """Return spans of Unicode letters, optionally including digits. Requires valid UTF-8."""
        lowercased = self.data | 32
        is_word_byte = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        if digits:
            is_word_byte |= (self.data >= ord("0")) & (self.data <= ord("9"))
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_indices]
        characters = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<U1"
        )
        is_word_char = (
            np.char.isalnum(characters) if digits else np.char.isalpha(characters)
        )
        is_word_byte[non_ascii_indices] = is_word_char[
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return self._runs(is_word_byte)

    def _runs(self, is_word_byte: np.ndarray) -> WordSpans:
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return WordSpans(
            self.data, starts, lengths, np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in `data`; `bounds` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64_windows(self.data)
        starts = self.starts
        lengths = self.lengths
        first_chunk = windows[starts] & BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix_hash64(first_chunk + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            bytes_left = lengths[pending] - offset
            chunk = windows[starts[pending] + offset] & BYTE_MASKS.take(
                bytes_left, mode="clip"
            )
            hashes[pending] = mix_hash64(hashes[pending] + chunk)
            pending = pending[bytes_left > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[starts[i] :][: lengths[i]])
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles and the shingle count per text.

        A text with fewer than `size` words has one shingle, or none if it has no words.
        """
        word_counts = self.counts
        padding = np.where(word_counts > 0, np.maximum(size - word_counts, 0), 0)
        hashes = np.insert(self.hashes(), np.repeat(self.bounds[1:], padding), 0)
        num_windows = max(len(hashes) - size + 1, 0)
        window_hashes = hashes[:num_windows].copy()
        for offset in range(1, size):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += hashes[offset : offset + num_windows]
        shingle_counts = np.maximum(word_counts + padding - size + 1, 0)
        text_starts = self.bounds[:-1] + np.cumsum(padding) - padding
        return (
            mix_hash64(window_hashes[concat_ranges(text_starts, shingle_counts)]),
            shingle_counts,
        )
