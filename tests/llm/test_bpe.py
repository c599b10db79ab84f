"""Test priority-queue BPE against a brute-force implementation and tiktoken."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from marquee.llm import bpe
from marquee.llm.merges import PairMerger
from marquee.llm.piece_cache import PieceCache
from marquee.llm.pretokens import SPLIT_PATTERN, split
from marquee.llm.queries import (
    BYTE_RANKS,
    bpe_round_trip,
    read_table,
    resolve_vocabulary_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_dirty_documents, words


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_vocabulary_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _brute_force_bpe(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return np.array([ranks[part] for part in parts], "<u4").tobytes()


@given(
    st.lists(st.text("ab", max_size=60)),
    st.lists(st.text("ab", min_size=2, max_size=5)),
)
@example(["abababab", "", "bababa"], ["aba", "bab", "ab"])
@settings(deadline=None, database=None)
def test_merges_lowest_rank_leftmost_pair_first(texts, tokens):
    ranks = {
        token.encode(): 100 * rank for rank, token in enumerate(["a", "b", *tokens])
    }
    pieces = [text.encode() for text in texts]
    assert PairMerger(ranks).encode(pieces) == [
        _brute_force_bpe(piece, ranks) for piece in pieces
    ]


_SPLIT_CASES = [
    *"' \n\t\x1c\x85\xa0\u3000stmdlrveS1²é東.",
    "'s",
    "'re",
    "'ve",
    "'ll",
    "  ",
]


@given(
    st.lists(st.lists(st.sampled_from(_SPLIT_CASES) | st.text(max_size=2)).map("".join))
)
@example(["a ", "b'", "s'l", "l", "", " 's", "\n's's", "!'s", "x\u3000\u3000y"])
@settings(deadline=None, database=None, max_examples=500)
def test_split_matches_regex_findall(texts):
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert split(pa.array(["not this", *texts])[1:]).to_pylist() == expected


def test_split_accepts_custom_pattern():
    assert split(pa.array(["a1 b", ""]), r"\w+|\s").to_pylist() == [
        ["a1", " ", "b"],
        [],
    ]


def test_token_ids_match_tiktoken(ranks, library):
    rng = random.Random(0)
    pieces = [*"ab e\n\t'1.é東🙂 \x1c\x85²́", "'s", "'ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(pieces, k=60)) for _ in range(300)] + [
        "".join(words(1, 5000))
    ]
    codec = bpe.BpeCodec(ranks)
    ids = bpe.unpack_ids(codec.encode(pa.array(texts)))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_cache_eviction_retains_frequent_pieces():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return [piece.upper().encode() for piece in pieces]

    cache = PieceCache(encode, most_bytes=1000)
    for seed in range(20):
        batch = [[*words(seed, 20), "usual"], [], ["usual"]]
        expected = ["".join(pieces).upper().encode() for pieces in batch]
        assert cache.encode_lists(pa.array(batch)).to_pylist() == expected
    assert cache_misses.count("usual") == 1


def test_edge_case_rows_round_trip(spark, library):
    vocab_path = resolve_vocabulary_path(BYTE_RANKS)
    encoded_df = bpe.encode(make_dirty_documents(spark, EDGE_CASE_TEXTS), vocab_path)
    rows = bpe.decode(
        encoded_df.filter("is_lossless AND n_tokens = size(token_ids)"), vocab_path
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        text = EDGE_CASE_TEXTS[-1 if row.doc_id is None else row.doc_id] or ""
        assert (row.token_ids, row.decoded) == (
            library.encode_ordinary(text),
            text.encode(),
        )
    assert bpe.encode(documents(spark, []), vocab_path).isEmpty()


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [64, None], [-1], [10**6], [], [64]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    rows = bpe.decode(
        encoded_df.coalesce(1), resolve_vocabulary_path(BYTE_RANKS)
    ).collect()
    assert [row.decoded for row in rows] == [None, None, None, None, b"", b"a"]


def test_round_trip_digests_match_tiktoken_and_source_text(
    spark, small_folder, library
):
    docs_df = read_table(spark, small_folder, "documents")
    for row in (
        bpe_round_trip(spark, small_folder).join(docs_df, "doc_id", "full").collect()
    ):
        ids = np.array(library.encode_ordinary(row.text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
