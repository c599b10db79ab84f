"""Tests for word splitting and hashing, L-BFGS, and input deduplication and sampling."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import lbfgs
from marquee.llm.tables import sample_labelled_documents, deduplicate_by_id
from marquee.llm.words import TextBatch
from tests.llm.corpus import documents

TEXTS = st.lists(st.none() | st.text("ab Z9\n\t.é東🙂 \x00", max_size=30), max_size=6)


def to_word_lists(words):
    data = words.data.tobytes()
    flat_words = [
        data[start : start + size].decode()
        for start, size in zip(words.starts, words.lengths)
    ]
    return [flat_words[start:end] for start, end in itertools.pairwise(words.bounds)]


def runs(text, is_word_char):
    return [
        "".join(chars)
        for is_word, chars in itertools.groupby(text or "", is_word_char)
        if is_word
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_splitting_matches_python_reference(texts):
    batch = TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert to_word_lists(batch.split_at_spaces()) == [
        runs(t, lambda c: c not in " \n\t") for t in texts
    ]
    assert to_word_lists(batch.letter_runs()) == [
        runs(text, str.isalpha) for text in texts
    ]
    assert to_word_lists(batch.letter_runs(digits=True)) == [
        runs(text, str.isalnum) for text in texts
    ]


def test_word_hash_depends_on_every_byte():
    words = {
        "a" * size + suffix for size in range(100) for suffix in ("a", "b", "\x00")
    }
    hashes = (
        TextBatch.of(pa.array([" ".join(words)] * 2))
        .split_at_spaces()
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(words)
    assert (hashes[0] == hashes[1]).all()


def test_shingles_do_not_cross_document_boundaries():
    texts = pa.array(["a b c d", "", "b c", "b c d", "b c"])
    hashes, counts = TextBatch.of(texts).split_at_spaces().shingles(3)
    assert counts.tolist() == [2, 0, 1, 1, 1]
    assert [hashes.tolist().index(value) for value in hashes] == [0, 1, 2, 1, 2]


def test_lbfgs_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)])
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, gradient

    assert np.allclose(lbfgs.minimize(rosenbrock, np.zeros(2), 200), [1, 1], atol=1e-2)


def test_deduplicate_by_id_keeps_max_text(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")]
    deduplicated_df = deduplicate_by_id(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_sample_is_bounded_and_balanced(spark):
    documents_df = documents(spark, ["0123456789"] * 400)
    labels_df = documents_df.selectExpr(
        "doc_id", "if(doc_id < 10, 'rare', 'common') AS label"
    )
    sample = sample_labelled_documents(
        documents_df, labels_df, most_rows=30, most_bytes=200, balanced=True
    ).collect()
    assert len(sample) == 20
    assert sum(row.label == "rare" for row in sample) >= 6
