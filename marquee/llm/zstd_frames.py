"""Helpers for Zstandard frames (RFC 8878) and the seekable format's seek table."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers. The 16 values starting at SKIPPABLE_MAGIC mark frames that decoders skip.
COMPRESSED_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

SEEK_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80
_RUN_LENGTH_BLOCK = 1


class FormatError(ValueError):
    """Raised when a file does not conform to its format."""


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(content)) + content


def iter_frames(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each frame's offset, magic number and bytes, omitting skippable frames' headers."""
    while magic_bytes := stream.read(4):
        offset = stream.tell() - len(magic_bytes)
        magic = int.from_bytes(magic_bytes, "little")
        if magic & ~15 == SKIPPABLE_MAGIC:
            yield offset, magic, _read_exactly(
                stream, int.from_bytes(_read_exactly(stream, 4), "little")
            )
        elif magic == COMPRESSED_MAGIC:
            yield offset, magic, _read_compressed_frame(stream, magic_bytes)
        else:
            raise FormatError(f"no frame starts at byte {offset}")


def _read_compressed_frame(stream: BinaryIO, magic_bytes: bytes) -> bytes:
    header = magic_bytes + _read_exactly(stream, 1)
    header += _read_exactly(stream, zstandard.frame_header_size(header) - len(header))
    parts, is_last = [header], False
    while not is_last:
        parts.append(_read_exactly(stream, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        parts.append(
            _read_exactly(stream, 1 if block_type == _RUN_LENGTH_BLOCK else size)
        )
    if zstandard.get_frame_parameters(header).has_checksum:
        parts.append(_read_exactly(stream, 4))
    return b"".join(parts)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise FormatError("the file ends inside a frame")
    return content


def checksum(content: bytes) -> int:
    """Return the seek table checksum of a frame's content: the low 32 bits of its XXH64 hash."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def build_seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    """Build the trailing seek table frame from (compressed size, raw size, checksum) entries."""
    footer = _SEEK_FOOTER.pack(len(entries), _HAS_CHECKSUMS, SEEKABLE_MAGIC)
    return build_skippable_frame(
        SEEK_TABLE_MAGIC, np.array(entries, SEEK_ENTRY).tobytes() + footer
    )


def read_seek_table(stream: BinaryIO) -> np.ndarray:
    """Read the seek table entries and validate that they cover every byte before the table."""
    file_size = stream.seek(0, 2)
    stream.seek(max(file_size - _SEEK_FOOTER.size, 0))
    num_frames, flags, magic = _SEEK_FOOTER.unpack(
        _read_exactly(stream, _SEEK_FOOTER.size)
    )
    table_size = num_frames * SEEK_ENTRY.itemsize + _SEEK_FOOTER.size
    table_offset = file_size - table_size - SKIPPABLE_HEADER.size
    if magic != SEEKABLE_MAGIC or flags != _HAS_CHECKSUMS or table_offset < 0:
        raise FormatError("the file does not end in a seek table with checksums")
    stream.seek(table_offset)
    header = SKIPPABLE_HEADER.unpack(stream.read(SKIPPABLE_HEADER.size))
    entries = np.frombuffer(stream.read(table_size), SEEK_ENTRY, num_frames)
    if (
        header != (SEEK_TABLE_MAGIC, table_size)
        or entries["stored"].sum() != table_offset
    ):
        raise FormatError("the seek table does not match the file")
    return entries
