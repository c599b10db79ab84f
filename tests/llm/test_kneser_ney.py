"""Test the Kneser-Ney n-gram model against a dict-based implementation of the textbook formulas."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import kneser_ney
from marquee.llm.hash_arrays import HashArray, write_hash_array
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_dirty_documents, words


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def extract_ngrams(text, order):
    padded = ["start"] * (order - 1) + tokens(text)
    return list(zip(*(padded[shift:] for shift in range(order))))


def fit_reference_model(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])
    counts_by_context = defaultdict(list)
    discounts = {}
    for size, ngram_counts in counts.items():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)
        n = Counter(ngram_counts.values())
        ratio = n[1] / (n[1] + 2 * n[2])
        discounts[size] = [
            0,
            *(k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)),
        ]

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        successor_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        count = counts[len(ngram)][ngram]
        if not successor_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discount[min(c, 3)] for c in successor_counts)
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(successor_counts)

    return probability


def make_zipf_texts(seed, num_texts):
    vocabulary = words(0, 2000)
    rng = random.Random(seed)
    weights = [rank**-1.2 for rank in range(1, 2001)]
    return [" ".join(rng.choices(vocabulary, weights, k=80)) for _ in range(num_texts)]


@pytest.mark.parametrize("size", [1, 2, 50_000])
@pytest.mark.parametrize("exact", [False, True])
def test_hash_array_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, size, exact
):
    rng = np.random.default_rng(size)
    keys, missing_keys = np.sort(rng.integers(2**64, size=(2, size), dtype=np.uint64))
    values = rng.integers(1, [[300], [2**40]], size=(2, size))
    write_hash_array(f"file:{tmp_path}/a b%", keys, values, exact)
    hash_array = HashArray(f"{tmp_path}/a b%")
    assert (hash_array.lookup(keys[::-1]) == values[:, ::-1]).all()
    assert not hash_array.lookup(
        np.append(missing_keys, np.array([0, 2**64 - 1], np.uint64))
    ).any()


def test_hash_array_uses_under_five_bytes_per_key_for_skewed_counts(tmp_path):
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(2**64, size=60_000, dtype=np.uint64))
    counts = np.where(rng.random((1, len(keys))) < 0.95, 1, keys % 400 + 2).astype(
        np.uint32
    )
    write_hash_array(f"file:{tmp_path}/counts", keys, counts)
    assert (HashArray(f"{tmp_path}/counts").lookup(keys) == counts).all()
    assert (tmp_path / "counts").stat().st_size < 5 * len(keys)


@pytest.mark.parametrize("order, shard_bytes", [(1, 2**20), (3, 8000), (4, 2**20)])
def test_scores_match_reference_model(spark, tmp_path, order, shard_bytes):
    train_texts = [*make_zipf_texts(1, 120), *EDGE_CASE_TEXTS]
    eval_texts = [
        *EDGE_CASE_TEXTS,
        train_texts[0].upper(),
        "never seen words",
        *make_zipf_texts(2, 5),
    ]
    model = kneser_ney.train(
        documents(spark, train_texts), str(tmp_path), order, shard_bytes
    )
    reference_prob = fit_reference_model(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    rows = kneser_ney.score(make_dirty_documents(spark, eval_texts), model).collect()
    assert len(rows) == len(eval_texts) + 2
    for row in rows:
        text = eval_texts[-1 if row.doc_id is None else row.doc_id]
        token_counts = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert row.score == pytest.approx(
            sum(
                math.log10(reference_prob(ngram))
                for ngram in extract_ngrams(text, order)
            )
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))

    prefix = train_texts[0].encode().split()[:3]
    next_words = [b"" if word == "end" else word for word in [*counts, b"unknown"]]
    texts = pa.array([b" ".join([*prefix, word]) for word in next_words], pa.string())
    ids, _, offsets = model.vocabulary.read(texts, order - 1)
    assert model.probabilities(ids)[offsets[:-1] + order + 2].sum() == pytest.approx(1)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = kneser_ney.train(documents(spark, []), str(tmp_path))
    assert kneser_ney.score(documents(spark, []), model).isEmpty()
    assert kneser_ney.score(documents(spark, ["a b"]), model).first() == (
        0,
        3,
        0,
        0,
        0,
        1,
    )
