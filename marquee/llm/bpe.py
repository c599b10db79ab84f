"""Byte-level byte-pair encoding and decoding of a corpus.

Each task splits its texts into pre-tokens (`pretokens`), applies BPE merges to uncached ones using
a hierarchical-bitmap rank queue (`merges`), and reassembles the token ids by document.
"""

from __future__ import annotations

import base64
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marquee.llm.arrays import to_list_array
from marquee.llm.merges import PairMerger
from marquee.llm.piece_cache import PieceCache
from marquee.llm.pretokens import SPLIT_PATTERN, split
from marquee.llm.tables import sanitize_text
from marquee.llm.tasks import Columns, map_blocks
from marquee.llm.words import TextBatch


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its rank per line. The rank is the token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class BpeCodec:
    """BPE encoder and decoder for a given vocabulary and pre-tokenization pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = ranks
        self._pattern = pattern

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, packed as little-endian unsigned 32-bit integers."""
        return self._cache.encode_lists(split(texts, self._pattern))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        tokens = pa.ListArray.from_arrays(ids.offsets, self._tokens.take(masked_ids))
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)

    @cached_property
    def _cache(self) -> PieceCache:
        merger = PairMerger(self._ranks)
        return PieceCache(
            lambda pieces: merger.encode([piece.encode() for piece in pieces])
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack binary-encoded token ids into a list array."""
    flat = TextBatch.of(packed)
    return to_list_array(flat.data.view("<i4"), flat.bounds // 4)


def encode(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each full `text` without special tokens into `doc_id`, `n_tokens` and `token_ids`.

    `is_lossless` is true if the ids decode back to the text, as they do if `pattern` skips nothing.
    Returns one row per input row, including duplicates and null ids. Null or empty text yields no
    tokens. Other columns are ignored. The vocabulary is broadcast and no shuffle is needed.
    """
    codec = documents.sparkSession.sparkContext.broadcast(
        BpeCodec(read_ranks(ranks_path), pattern)
    )

    def encode_texts(batch: pa.RecordBatch) -> Columns:
        ids = unpack_ids(codec.value.encode(batch["text"]))
        is_lossless = pc.equal(codec.value.decode(ids), batch["text"].cast(pa.binary()))
        return batch["doc_id"], ids.value_lengths(), ids, is_lossless

    schema = "doc_id long, n_tokens long, token_ids array<int>, is_lossless boolean"
    return map_blocks(documents.select("doc_id", sanitize_text()), encode_texts, schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` to bytes, returning `doc_id`, `token_ids` and `decoded`.

    Returns one row per input row. `decoded` is null for a null list or any null or unknown id.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(
        BpeCodec(read_ranks(ranks_path))
    )

    def decode_ids(batch: pa.RecordBatch) -> Columns:
        ids = pa.concat_arrays([batch["token_ids"]])
        return batch["doc_id"], ids, codec.value.decode(ids)

    token_lists = encoded.select("doc_id", "token_ids")
    return map_blocks(
        token_lists, decode_ids, "doc_id long, token_ids array<int>, decoded binary"
    )


def round_trip(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode each document in one pass to audit a vocabulary.

    Returns `doc_id`, `packed_ids` (little-endian unsigned 32-bit token ids) and `decoded`.
    """
    codec = documents.sparkSession.sparkContext.broadcast(
        BpeCodec(read_ranks(ranks_path), pattern)
    )

    def encode_and_decode(batch: pa.RecordBatch) -> Columns:
        packed = codec.value.encode(batch["text"])
        return batch["doc_id"], packed, codec.value.decode(unpack_ids(packed))

    texts = documents.select("doc_id", sanitize_text())
    schema = "doc_id long, packed_ids binary, decoded binary"
    return map_blocks(texts, encode_and_decode, schema)
