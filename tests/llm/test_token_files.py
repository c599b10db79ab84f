"""Tests for seekable token files: round trips, selective reads and corruption handling."""

import io
import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from marquee.llm.queries import (
    WORD_TOKENIZER,
    read_table,
    stored_tokens,
    resolve_vocabulary_path,
)
from marquee.llm.token_files import (
    TextEncoder,
    TokenFile,
    read_tokens,
    write_file,
    write_tokens,
)
from marquee.llm.zstd_frames import FormatError
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, make_dirty_documents

CONTENTS = [np.arange(size, dtype="<u4").tobytes() for size in (1, 300, 7)]


@pytest.fixture(scope="module")
def packed():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_TOKENIZER))

    def encode_and_pack(text, *suffix_ids):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, *suffix_ids], "<u4").tobytes()

    return encode_and_pack


@pytest.fixture
def stored():
    stream = io.BytesIO()
    assert write_file(stream, zip((-5, 2, 9), CONTENTS), 2**20) == (-5, 9, 3, 308)
    return bytearray(stream.getvalue())


@pytest.mark.parametrize("by_word", [False, True])
def test_encoder_matches_reference_tokenizer(packed, by_word):
    rng = random.Random(0)
    fragments = [*"aB   e\n\t\x0b'1.,!éΣİ東🙂 \x1ć̸<", "'s", "The", "<|endoftext|>"]
    fragments += ["<|ENDOFTEXT|>", "J\u030c", "'S"]
    encoder = TextEncoder(
        Path(resolve_vocabulary_path(WORD_TOKENIZER)).read_text("utf-8"), by_word
    )
    for _ in range(4):
        texts = ["".join(rng.choices(fragments, k=size)) for size in range(80)]
        assert encoder.encode(pa.array(texts)) == list(map(packed, texts))


def test_standard_zstd_decoder_returns_only_token_ids(stored):
    reader = zstandard.ZstdDecompressor().stream_reader(stored, read_across_frames=True)
    assert reader.read() == b"".join(CONTENTS)


def test_corruption_is_isolated_to_affected_document(stored):
    stored[stored.index(b"\x28\xb5\x2f\xfd", 1) - 1] ^= 1
    token_file = TokenFile(io.BytesIO(stored))
    assert token_file.doc_ids.tolist() == [-5, 2, 9]
    assert [token_file.packed_ids(2), token_file.packed_ids(1)] == CONTENTS[:0:-1]
    with pytest.raises(FormatError, match="document -5"):
        token_file.packed_ids(0)


@pytest.mark.parametrize("part", [slice(0), slice(-1), slice(1, None)])
def test_rejects_truncated_file(stored, part):
    with pytest.raises(FormatError):
        TokenFile(io.BytesIO(stored[part]))


def test_round_trip_preserves_document_order_across_files(
    spark, tmp_path, packed, many_blocks
):
    texts = [*EDGE_CASE_TEXTS, *(make_text(seed, 60) for seed in range(30))]
    output_dir = str(tmp_path / "a b")
    documents_df = make_dirty_documents(spark, texts).repartition(3)
    tokenizer_path = resolve_vocabulary_path(WORD_TOKENIZER)
    write_tokens(
        documents_df,
        output_dir,
        tokenizer_path,
        end_id=1,
        by_word=True,
        file_bytes=1000,
    )
    contents = [packed(text, 1) for text in texts]
    token_counts = [len(content) // 4 for content in contents]
    expected = list(
        zip(
            itertools.count(),
            itertools.accumulate(token_counts, initial=0),
            token_counts,
            contents,
        )
    )
    assert sorted(map(tuple, read_tokens(spark, output_dir).collect())) == expected

    min(Path(output_dir).glob("*.zst")).write_bytes(
        b"deliberately corrupted, and not asked for"
    )
    selected_rows = read_tokens(spark, output_dir, [30, 20, 30, 999]).collect()
    assert sorted(map(tuple, selected_rows)) == [expected[20], expected[30]]
    with pytest.raises(FileExistsError):
        write_tokens(documents_df, output_dir, tokenizer_path, end_id=1)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    tokenizer_path = resolve_vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        write_tokens(
            documents(spark, []), str(tmp_path), tokenizer_path, end_id=1, by_word=True
        )


def test_empty_corpus_round_trip(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path),
        resolve_vocabulary_path(WORD_TOKENIZER),
        end_id=1,
    )
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_stored_token_checksums_match_reference(spark, small_folder, packed):
    corpus_df = read_table(spark, small_folder, "documents")
    for row in (
        stored_tokens(spark, small_folder).join(corpus_df, "doc_id", "full").collect()
    ):
        assert row.ids_crc32 == zlib.crc32(packed(row.text, 1))
