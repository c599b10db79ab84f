"""Read and write token ids in the seekable Zstandard format.

A file contains one independent frame per document, with its token ids as little-endian unsigned
32-bit integers; then a skippable frame with the document ids; then the seek table, with the sizes
and checksum of every frame. Readers fetch and decompress only the requested documents, and a plain
`zstd -d` yields the raw stream of token ids.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from marquee.llm import zstd_frames
from marquee.llm.arrays import lengths_to_offsets, find_in_sorted, slices_by_weight
from marquee.llm.piece_cache import PieceCache, encode_distinct_and_concat
from marquee.llm.storage import new_file, repartition_by_file, open_file
from marquee.llm.tables import deduplicate_by_id, sanitize_text
from marquee.llm.tasks import BLOCK_BYTES, Columns, map_tasks
from marquee.llm.zstd_frames import FormatError, checksum
from marquee.sources.files import Location
from marquee.sources.scratch import materialize

_DOCUMENT_IDS_FRAME = zstd_frames.SKIPPABLE_MAGIC + 1
_MANIFEST = "manifest"
_FILE_SCHEMA = (
    "name string, first_id long, last_id long, n_documents long, n_tokens long"
)
_MAX_DOCUMENTS_PER_FILE = 500_000
_WORDS_PER_CALL = 256
_LETTER_BEFORE_PUNCTUATION = r'([a-z])([.,;:!?")$%&*#])'
_PROBE_TEXT = 'The  Cat\'s "Hat", (A)b.c;d:e!f?g$h%i&j*k#l\n\tÉté 2024... unbelievably'


class TextEncoder:
    """Encodes texts into packed token ids using the `tokenizers` library."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            encode = self._tokenizer.encode
            encoded_texts = (
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            )
            return [np.array(token_ids, "<u4").tobytes() for token_ids in encoded_texts]
        words = pc.ascii_split_whitespace(texts)
        return encode_distinct_and_concat(words, self._encode_punctuated).to_pylist()

    def _encode_punctuated(self, words: pa.Array) -> pa.Array:
        """Split words before punctuation and encode the pieces.

        Only ASCII alphabetic pieces are lowercased, as case matters for special tokens and accents.
        """
        spaced_words = pc.replace_substring_regex(
            words, _LETTER_BEFORE_PUNCTUATION, r"\1 \2"
        )
        piece_lists = pc.ascii_split_whitespace(spaced_words)
        pieces = piece_lists.flatten()
        pieces = pc.if_else(pc.ascii_is_alpha(pieces), pc.ascii_lower(pieces), pieces)
        return self._cache.encode_lists(
            pa.ListArray.from_arrays(piece_lists.offsets, pieces)
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded_words = list(map(self._encode_plain, words))
        fallback_indices = [
            index
            for index, packed_ids in enumerate(encoded_words)
            if packed_ids is None
        ]
        for batch_start in range(0, len(fallback_indices), _WORDS_PER_CALL):
            batch_indices = fallback_indices[
                batch_start : batch_start + _WORDS_PER_CALL
            ]
            encoding = self._tokenizer.encode(
                [words[index] for index in batch_indices],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            packed_ids = np.array(encoding.ids, "<u4").tobytes()
            byte_offsets = (
                4
                * np.searchsorted(encoding.word_ids, np.arange(len(batch_indices) + 1))
            ).tolist()
            for index, start, end in zip(batch_indices, byte_offsets, byte_offsets[1:]):
                encoded_words[index] = packed_ids[start:end]
        return encoded_words

    def _encode_plain(self, word: str) -> bytes | None:
        """Encode an ASCII alphabetic word directly with the model; return None for other words.

        Words containing only a-z need no normalization or pre-tokenization.
        """
        if word.isascii() and word.isalpha():
            return array(
                "I", [token.id for token in self._model.tokenize(word)]
            ).tobytes()
        return None

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_words)

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class TokenFile:
    """Token file reader that loads the seek table and `doc_ids` on open, and documents on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._entries = zstd_frames.read_seek_table(stream)
        self._offsets = lengths_to_offsets(self._entries["stored"])
        self._decoder = zstandard.ZstdDecompressor()
        index_payload = self._frame(len(self._entries) - 1)[
            zstd_frames.SKIPPABLE_HEADER.size :
        ]
        if checksum(index_payload[4:]).to_bytes(4, "little") != index_payload[:4]:
            raise FormatError("the list of documents is damaged")
        self.doc_ids = np.frombuffer(index_payload[4:], "<i8")
        self.token_counts = self._entries["size"][:-1].astype(np.int64) // 4

    def packed_ids(self, index: int) -> bytes:
        """Decompress and verify the document at `index` in `doc_ids`."""
        try:
            content = self._decoder.decompress(self._frame(index))
        except zstandard.ZstdError as exc:
            raise FormatError(f"document {self.doc_ids[index]} is damaged") from exc
        _, expected_size, expected_checksum = self._entries[index].item()
        if (len(content), checksum(content)) != (expected_size, expected_checksum):
            raise FormatError(f"document {self.doc_ids[index]} is damaged")
        return content

    def _frame(self, index: int) -> bytes:
        self._stream.seek(self._offsets[index])
        return self._stream.read(self._offsets[index + 1] - self._offsets[index])


def write_file(
    stream: BinaryIO, documents: Iterable[tuple[int, bytes]], file_bytes: int
) -> tuple[int, int, int, int]:
    """Write (document id, packed token ids) pairs until the file is full or the input ends.

    Return the first and last document ids, the document count and the token count.
    """
    compressor = zstandard.ZstdCompressor()
    doc_ids, entries = [], []
    for doc_id, packed_ids in documents:
        frame = compressor.compress(packed_ids)
        stream.write(frame)
        doc_ids.append(doc_id)
        entries.append((len(frame), len(packed_ids), checksum(packed_ids)))
        if stream.tell() >= file_bytes or len(doc_ids) >= _MAX_DOCUMENTS_PER_FILE:
            break
    doc_id_bytes = np.array(doc_ids, "<i8").tobytes()
    index_frame = zstd_frames.build_skippable_frame(
        _DOCUMENT_IDS_FRAME, checksum(doc_id_bytes).to_bytes(4, "little") + doc_id_bytes
    )
    stream.write(index_frame)
    stream.write(
        zstd_frames.build_seek_table([*entries, (len(index_frame), 0, checksum(b""))])
    )
    return (
        doc_ids[0],
        doc_ids[-1],
        len(doc_ids),
        sum(size for _, size, _ in entries) // 4,
    )


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    file_bytes: int = 256 * 2**20,
) -> None:
    """Tokenize each `text` in full, append `end_id` and write the documents in `doc_id` order.

    `by_word` encodes each distinct word once. It is much faster, and exact for tokenizers that
    lowercase, drop whitespace and split letters from punctuation; other tokenizers are rejected.
    Null or empty text is encoded as just `end_id`. Ids are deduplicated with `deduplicate_by_id`,
    other columns are ignored, and empty input produces no token files.

    A Parquet manifest, written last, lists the files with their id ranges and their offsets in the
    token stream. Readers use the manifest, so they never see files from failed tasks or an
    incomplete run.
    """
    spark = documents.sparkSession
    if Location(spark, f"{folder}/{_MANIFEST}").exists():
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    probe = pa.array([_PROBE_TEXT])
    expected = TextEncoder(tokenizer_json, by_word=False).encode(probe)
    if TextEncoder(tokenizer_json, by_word).encode(probe) != expected:
        raise ValueError(f"{tokenizer_path} cannot be applied word by word")
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_json, by_word))
    root_uri = Location(spark, folder).uri()
    end_id_bytes = end_id.to_bytes(4, "little")

    def write_files(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_docs = (
            (doc_id, packed_ids + end_id_bytes)
            for block in blocks
            for doc_id, packed_ids in zip(
                block["doc_id"].to_pylist(), encoder.value.encode(block["text"])
            )
        )
        for first_doc in encoded_docs:
            file_name = f"{first_doc[0]:020d}-{uuid4().hex[:12]}.tokens.zst"
            with new_file(f"{root_uri}/{file_name}") as stream:
                file_stats = write_file(
                    stream, chain([first_doc], encoded_docs), file_bytes
                )
            yield [[value] for value in (file_name, *file_stats)]

    texts = deduplicate_by_id(documents.select("doc_id", sanitize_text())).orderBy(
        "doc_id"
    )
    files = materialize(map_tasks(texts, write_files, _FILE_SCHEMA, 2 * BLOCK_BYTES))
    # An unpartitioned window is safe: there is only one small row per file of hundreds of megabytes.
    token_offset = F.expr("sum(n_tokens) OVER (ORDER BY first_id) - n_tokens")
    files.withColumn("start", token_offset).write.parquet(f"{folder}/{_MANIFEST}")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in `doc_ids` that exist, and verify their checksums.

    The columns are `doc_id`, `start` (the token count of all preceding documents), `n_tokens` and
    `packed_ids`. Files whose id range contains no requested id are skipped, and a corrupt frame
    fails the job.
    """
    root_uri = Location(spark, folder).uri()
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_files(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(block.to_pylist() for block in blocks):
            first_id = entry["first_id"]
            last_id = entry["last_id"]
            if (
                requested_ids is None
                or ((requested_ids >= first_id) & (requested_ids <= last_id)).any()
            ):
                with open_file(entry["path"]) as stream:
                    yield from _read_documents(
                        TokenFile(stream), entry["start"], requested_ids
                    )

    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}")
    files = repartition_by_file(
        manifest.withColumn("path", F.concat(F.lit(f"{root_uri}/"), "name"))
    )
    return map_tasks(
        files, read_files, "doc_id long, start long, n_tokens long, packed_ids binary"
    )


def _read_documents(
    file: TokenFile, base_offset: int, requested_ids: np.ndarray | None
) -> Iterator[Columns]:
    token_offsets = base_offset + lengths_to_offsets(file.token_counts)
    indices = np.arange(len(file.doc_ids))
    if requested_ids is not None:
        indices = indices[find_in_sorted(requested_ids, file.doc_ids) >= 0]
    for block_slice in slices_by_weight(4 * file.token_counts[indices], BLOCK_BYTES):
        block_indices = indices[block_slice]
        contents = [file.packed_ids(index) for index in block_indices]
        yield file.doc_ids[block_indices], token_offsets[
            block_indices
        ], file.token_counts[block_indices], contents
