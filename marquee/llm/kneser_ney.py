"""An interpolated modified Kneser-Ney language model, for scoring texts by perplexity.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
The stored arrays hold counts, and workers interpolate at scoring time, so training needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.arrays import factorize, hash_columns, row_sums
from marquee.llm.ngram_counts import START, Vocabulary, count_ngrams, count_words
from marquee.llm.shards import Shards
from marquee.llm.tasks import Columns, map_blocks
from marquee.sources.files import Location

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORE_SCHEMA = """doc_id long, n_tokens long, n_known long, base_score double, score double,
    perplexity double"""


@dataclass(frozen=True)
class LanguageModel:
    """A small, picklable handle to the stored counts, with count statistics for each order."""

    vocabulary: Vocabulary
    ngrams: Shards
    tallies: np.ndarray

    @property
    def order(self) -> int:
        return len(self.tallies)

    def discounts(self, n: int) -> np.ndarray:
        """Return the discounts for n-grams of order `n` with counts of 0, 1, 2 and 3+."""
        count_freqs = self.tallies[n - 1, 1:5]
        if count_freqs.all():
            counts = np.arange(1, 4)
            ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
            estimates = (
                counts - (counts + 1) * ratio * count_freqs[1:] / count_freqs[:-1]
            )
            if (estimates > 0).all():
                return np.array([0, *estimates])
        return np.array([0, *_FALLBACK_DISCOUNTS])

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return the probability of each token given its preceding context, for padded texts."""
        probs = np.full(len(ids), 1 / (self.vocabulary.size + 1))
        total, n1, n2, *n3_plus = self.tallies[0]
        totals = total
        backoff_mass = self.discounts(1)[1:] @ [n1, n2, sum(n3_plus)]
        for n in range(1, self.order + 1):
            ngrams = [np.roll(ids, lag) for lag in reversed(range(n))]
            entries, codes = self._entries(ngrams)
            discounted = (entries[0] - self.discounts(n).take(entries[0], mode="clip"))[
                codes
            ]
            np.divide(
                discounted + backoff_mass * probs, totals, out=probs, where=totals > 0
            )
            if n < self.order:
                totals = np.roll(entries[1][codes], 1)
                backoff_mass = np.roll(
                    (self.discounts(n + 1)[1:] @ entries[2:])[codes], 1
                )
        return probs

    def _entries(
        self, ngrams: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray | slice]:
        """Return stored values and each n-gram's index into them, deduplicating unigram lookups."""
        indices, codes = (
            factorize(ngrams[0]) if len(ngrams) == 1 else (slice(None), slice(None))
        )
        ngrams = [row[indices] for row in ngrams]
        keys = hash_columns(ngrams)
        width = 1 if len(ngrams) == self.order else 5
        shards = self.vocabulary.shards_of(ngrams, keys)
        return self.ngrams.lookup(len(ngrams), shards, keys, width), codes


def train(
    documents: DataFrame, folder: str, order: int = 3, shard_bytes: int = 6 * 2**20
) -> LanguageModel:
    """Count all n-grams in the `text` column and write the model to new folders under `folder`.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Null
    text is treated as empty, duplicate rows count each time, and empty input gives an empty model.
    Each shard covers `shard_bytes` of text, which bounds task memory without affecting scores.
    """
    root = Location(documents.sparkSession, folder).uri()
    model_id = uuid4().hex
    texts = documents.select("text")
    vocabulary = count_words(texts, f"{root}/words-{model_id}", shard_bytes)
    ngrams, count_stats = count_ngrams(
        texts, vocabulary, order, f"{root}/ngrams-{model_id}"
    )
    return LanguageModel(vocabulary, ngrams, count_stats)


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full `text`, without a shuffle.

    `score` is the log10 probability of all `n_tokens`, of which `n_known` are in the vocabulary.
    `perplexity` is derived from it. `base_score` is the log10 probability under an add-half unigram
    model. Returns one row per input row, including duplicates and rows with a null id. Other
    columns are ignored.
    """

    def score_texts(batch: pa.RecordBatch) -> Columns:
        ids, counts, offsets = model.vocabulary.read(batch["text"], model.order - 1)
        is_token = ids != START
        n_tokens = np.diff(offsets) - (model.order - 1)
        smoothed_total = model.vocabulary.tokens + 0.5 * (model.vocabulary.size + 1)
        base_scores = row_sums(
            is_token * np.log10((counts + 0.5) / smoothed_total), offsets
        )
        scores = row_sums(is_token * np.log10(model.probabilities(ids)), offsets)
        n_known = row_sums(counts > 0, offsets)
        return (
            batch["doc_id"],
            n_tokens,
            n_known,
            base_scores,
            scores,
            10 ** (-scores / n_tokens),
        )

    return map_blocks(documents.select("doc_id", "text"), score_texts, _SCORE_SCHEMA)
