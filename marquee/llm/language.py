"""Word-level language identification, for texts that may switch between languages.

A linear-chain conditional random field labels each word from its affixes, byte n-grams and lexicon
membership. Each document has a single language label, so training sequences are built by
concatenating segments of different documents, which also lets the model learn the transitions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import crf
from marquee.llm.arrays import (
    BYTE_MASKS,
    lengths_to_offsets,
    factorize,
    find_in_sorted,
    mix_hash64,
    sliding_uint64_windows,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
)
from marquee.llm.tables import sample_labelled_documents, sanitize_text
from marquee.llm.tasks import BLOCK_BYTES, Columns, map_blocks
from marquee.llm.words import TextBatch, WordSpans

UNDETERMINED = "und"

_FEATURE_BITS = 18
_AFFIX_BYTES = (1, 2, 3, 4, 5)
_GRAM_BYTES = (2, 3)
_LEXICON_WORDS = 1000
_MIN_LEXICON_COUNT = 5
_MEAN_SEGMENT_WORDS = 15
_SEGMENTS_PER_SEQUENCE = 4


@dataclass(frozen=True)
class Lexicons:
    """Sorted hashes of frequent words, each with a code for the lexicons that contain it."""

    words: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, labels: np.ndarray) -> Lexicons:
        lexicons = []
        for label in range(labels.max() + 1):
            words, counts = np.unique(hashes[labels == label], return_counts=True)
            top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
            lexicons.append(
                words[top_indices[counts[top_indices] >= _MIN_LEXICON_COUNT]]
            )
        words, inverse = np.unique(np.concatenate(lexicons), return_inverse=True)
        codes = np.zeros(len(words) + 1, np.uint64)
        np.add.at(
            codes,
            inverse,
            mix_hash64(lengths_to_row_indices([len(lex) for lex in lexicons])),
        )
        return cls(words, codes)

    def features(self, words: WordSpans) -> crf.Features:
        """Extract hashed features for each distinct word."""
        hashes = words.hashes()
        unique_indices, tokens = factorize(hashes)
        windows = sliding_uint64_windows(words.data)
        starts = words.starts[unique_indices]
        lengths = words.lengths[unique_indices]
        word_ids = np.arange(len(unique_indices))
        feature_groups = [
            (word_ids, self.codes[find_in_sorted(self.words, hashes[unique_indices])])
        ]
        for size in _AFFIX_BYTES:
            sizes = np.minimum(lengths, size)
            for affix_starts in (starts, starts + lengths - sizes):
                feature_groups.append(
                    (word_ids, windows[affix_starts] & BYTE_MASKS[sizes])
                )
        for size in _GRAM_BYTES:
            counts = np.maximum(lengths - size + 1, 0)
            feature_groups.append(
                (
                    lengths_to_row_indices(counts),
                    windows[concat_ranges(starts, counts)] & BYTE_MASKS[size],
                )
            )
        factors = mix_hash64(np.arange(len(feature_groups))) | 1
        shift = 64 - _FEATURE_BITS
        ids = [
            values * factor >> shift
            for (_, values), factor in zip(feature_groups, factors)
        ]
        feature_word_ids = np.concatenate(
            [group_word_ids for group_word_ids, _ in feature_groups]
        )
        return crf.Features(
            feature_word_ids, np.concatenate(ids).view(np.int64), tokens
        )


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted tagger. Without usable training data, it predicts only `UNDETERMINED`."""

    languages: list[str]
    lexicons: Lexicons
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
        """Return the lowercased words and each word's marginal probability per language."""
        words = _tokenize_words(texts)
        if not len(words.starts):
            return words, np.zeros((0, len(self.languages)))
        features = self.lexicons.features(words)
        scores = features.scores(self.weights)
        tokens = features.tokens
        del features
        return words, crf.SequenceLayout(words.counts).marginals(
            scores, tokens, self.transitions
        )


def train_tagger(
    documents: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 8 * 2**20,
    training_words: int = 100_000,
    seed: int = 0,
) -> LanguageTagger:
    """Fit a tagger on the `text` of documents that have a `lang` label.

    Samples at most `sample_rows` documents and about `sample_bytes`, balanced across languages,
    and concatenates segments of them into sequences totalling about `training_words` words.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_labelled_documents(
        documents, labels, sample_rows, sample_bytes, balanced=True
    )
    sample = sample.toArrow().sort_by("doc_id")
    words = _tokenize_words(sample["text"])
    nonempty_docs = np.flatnonzero(words.counts)
    if not len(nonempty_docs):
        lexicons = Lexicons(np.zeros(0, np.uint64), np.zeros(1, np.uint64))
        weights = np.zeros((1, 2**_FEATURE_BITS))
        return LanguageTagger([UNDETERMINED], lexicons, weights, np.zeros((1, 1)))
    languages, codes = np.unique(
        sample["label"].to_numpy()[nonempty_docs], return_inverse=True
    )
    word_labels = np.repeat(codes, words.counts[nonempty_docs])
    lexicons = Lexicons.of(words.hashes(), word_labels)

    rng = np.random.default_rng(seed)
    n_segments = min(training_words, 2 * len(word_labels)) // _MEAN_SEGMENT_WORDS
    source_docs = np.resize(
        rng.permutation(nonempty_docs), max(n_segments, len(nonempty_docs))
    )
    n_words = words.counts[source_docs]
    sizes = np.minimum(
        rng.geometric(1 / _MEAN_SEGMENT_WORDS, len(source_docs)), n_words
    )
    indices = concat_ranges(
        words.bounds[source_docs] + rng.integers(n_words - sizes + 1), sizes
    )
    lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), _SEGMENTS_PER_SEQUENCE))
    sequences = WordSpans(
        words.data,
        words.starts[indices],
        words.lengths[indices],
        lengths_to_offsets(lengths),
    )
    shape = len(languages), 2**_FEATURE_BITS
    weights, transitions = crf.fit(
        lexicons.features(sequences), word_labels[indices], lengths, shape
    )
    return LanguageTagger(languages.tolist(), lexicons, weights, transitions)


def detect_languages(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Predict the dominant language for each row's `doc_id`, using only its full `text`.

    `score` is the expected fraction of words in `lang_pred`, and `n_switches` counts language
    changes between adjacent words. Ties are broken alphabetically. Text that is null or has no
    letters is `UNDETERMINED` with score 0. Returns one row per input row, including duplicates and
    rows with a null id. Other columns are ignored, and no shuffle is needed.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        words, marginals = broadcast_tagger.value.marginals(batch["text"])
        fractions = (
            row_sums(marginals, words.bounds) / np.maximum(words.counts, 1)[:, None]
        )
        labels = np.array([*broadcast_tagger.value.languages, UNDETERMINED])
        labels = labels[np.where(words.counts > 0, fractions.argmax(axis=1), -1)]
        scores = np.where(
            labels == UNDETERMINED, 0, np.minimum(fractions.max(axis=1), 1)
        )
        is_switch = np.diff(marginals.argmax(axis=1), prepend=0) != 0
        is_switch[words.bounds[:-1][words.counts > 0]] = False
        return batch["doc_id"], labels, scores, row_sums(is_switch, words.bounds)

    schema = "doc_id long, lang_pred string, score double, n_switches long"
    texts = documents.select("doc_id", sanitize_text())
    return map_blocks(texts, predict_batch, schema, 2 * BLOCK_BYTES)


def tag_words(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Like `detect_languages`, but return per-word predictions in a `words` array.

    Each element holds the lowercased `word`, its predicted `lang` and the probability (`chance`).
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def tag_texts(batch: pa.RecordBatch) -> Columns:
        words, marginals = broadcast_tagger.value.marginals(batch["text"])
        data = words.data.tobytes()
        ends = words.starts + words.lengths
        fields = [
            pa.array(
                [data[start:end] for start, end in zip(words.starts, ends)], pa.string()
            ),
            pa.array(broadcast_tagger.value.languages).take(marginals.argmax(axis=1)),
            marginals.max(axis=1),
        ]
        tagged_words = pa.StructArray.from_arrays(fields, ["word", "lang", "chance"])
        return batch["doc_id"], to_list_array(tagged_words, words.bounds)

    schema = (
        "doc_id long, words array<struct<word: string, lang: string, chance: double>>"
    )
    return map_blocks(documents.select("doc_id", sanitize_text()), tag_texts, schema)


def _tokenize_words(texts: pa.Array) -> WordSpans:
    return TextBatch.of(pc.utf8_lower(texts)).letter_runs()
