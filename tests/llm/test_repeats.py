"""Test suffix sorting and repeated-passage removal against brute-force implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.repeats import strip_repeated_bytes, remove_repeats
from marquee.llm.suffixes import bucket_runs, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_text,
    make_dirty_documents,
)

CONTENT = st.text("ab", min_size=12, max_size=120).map(str.encode)


def brute_force_remove_repeats(texts, length):
    contents = [(text or "").encode() for text in texts]
    windows = [
        [c[i : i + length] for i in range(len(c) - length + 1)] for c in contents
    ]
    counts = Counter(itertools.chain.from_iterable(windows))
    for doc_id, (content, doc_windows) in enumerate(zip(contents, windows)):
        removed_mask = np.zeros(len(content), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(content), list(
            zip(boundaries[::2], boundaries[1::2])
        ), remaining_bytes


@given(CONTENT, st.integers(1, 130))
@settings(deadline=None, database=None)
def test_suffixes_are_sorted_up_to_given_depth(content, depth):
    suffix_array, ranks = sort_suffixes(np.frombuffer(content, np.uint8), depth)
    prefixes = [content[start : start + depth] for start in range(len(content))]
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    assert ranks.tolist() == list(map(sorted(prefixes).index, prefixes))


@given(CONTENT, st.integers(1, 12))
@settings(deadline=None, database=None)
def test_identical_windows_map_to_same_bucket(content, ngram_size):
    bucket_by_window, num_windows = {}, 0
    runs = bucket_runs(np.frombuffer(content, np.uint8), np.array([20]), 12, ngram_size)
    for start, count, bucket, may_have_repeats in zip(*runs):
        windows = [
            content[offset : offset + 12] for offset in range(start, start + count)
        ]
        assert all(
            bucket_by_window.setdefault(window, bucket) == bucket for window in windows
        )
        assert may_have_repeats or len(set(windows)) == count
        num_windows += count
    assert num_windows == len(content) - 11


@pytest.mark.parametrize("length, most_runs", [(400, 2000), (60, 3)])
def test_strip_repeated_bytes_matches_brute_force(spark, length, most_runs):
    passage = make_text(1, 100)
    base = make_text(2, 400)
    boundary_text = make_text(3, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_text(10 + k, 40 + k)} {passage} {make_text(50 + k, 70)}"
            for k in range(12)
        ),
        *(base, replace_words(base, 1, 3), replace_words(base, 2, 1)),
        *(f"1{boundary_text[:length]}2", f"3{boundary_text[:length]}4"),
        *(f"5{boundary_text[-length + 1 :]}6", f"7{boundary_text[-length + 1 :]}8"),
        *(passage[: length // 2], passage[length // 2 : length]),
        f"{make_text(4, 90)} and again {make_text(4, 90)}",
        *[make_text(5, 90)] * 3,
        make_text(6, 90),
    ]
    result_df = strip_repeated_bytes(
        make_dirty_documents(spark, texts), length=length, bucket_runs=most_runs
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_remove_repeats(texts, length)
    )


def test_overlapping_and_nested_repeats_merge_into_maximal_spans(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=300)) for _ in range(50)]
    text = make_text(1, 60)
    starts, counts, _, _ = bucket_runs(
        np.frombuffer(text.encode(), np.uint8), np.array([0]), 16, 4
    )
    start, count = next((a, n) for a, n in zip(starts, counts) if n >= 8)
    full_run = (0, count + 15)
    nested = (1, 17)
    overlapping = (20, 36)
    texts += [
        text,
        *(text[start + a : start + b] for a, b in (full_run, nested, overlapping)),
    ]
    result_df = strip_repeated_bytes(documents(spark, texts), length=16)
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_remove_repeats(texts, 16)
    )


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    passage = make_text(1, 20)
    docs_df = documents(
        spark, [f"one {passage}é two", f"three:{passage}è four", passage, None, ""]
    )
    result_df = remove_repeats(docs_df, length=50)
    assert result_df.columns == docs_df.columns
    texts = {row.doc_id: row.text for row in result_df.collect()}
    assert texts == {0: "one  two", 1: "three: four", 3: None, 4: ""}


def test_empty_input_returns_no_rows(spark):
    assert strip_repeated_bytes(documents(spark, [])).isEmpty()
