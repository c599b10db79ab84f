"""Grade document quality using ordinal regression with a cumulative logit link.

A linear model over hashed text features gives each document a latent score, and ordered
thresholds divide the scores into grades: P(grade > k) = sigmoid(score - threshold_k). See
McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import lbfgs
from marquee.llm.arrays import (
    BYTE_MASKS,
    flatten_list_array,
    mix_hash64,
    sliding_uint64_windows,
    opens_run,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
)
from marquee.llm.tables import (
    sample_labelled_documents,
    deduplicate_by_id,
    sanitize_text,
)
from marquee.llm.tasks import Columns, map_blocks
from marquee.llm.words import TextBatch
from marquee.operators.joins import broadcast_if_small
from marquee.sources.scratch import materialize

TOXIC, POOR, GOOD = 0, 1, 2

_FEATURE_BITS = 22
_BLOCK_BYTES = 2**19
_GAP_BYTES = 2
_STEM_BYTES = 6
# Structural metrics are thermometer-encoded: one binary feature for each threshold exceeded.
_SHARE_LEVELS = np.linspace(0.05, 0.95, 19)
_SIZE_LEVELS = 2 ** np.arange(1, 10.5, 0.5)
_NUM_STRUCTURAL_FEATURES = 256
# A word feature is selected if its association with a grade cutpoint exceeds this z-score.
_MIN_FEATURE_SCORE = 4.0


@dataclass(frozen=True)
class GradeModel:
    """A fitted model: sorted `grades`, the thresholds between them, and sparse feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Return P(grade >= g) for each latent score and grade g, plus a trailing zero column."""
        return _sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Derive each `doc_id`'s `grade` from its `quality` and `toxic` flags; null if undetermined."""
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, POOR)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), GOOD)
    )
    return labels.select("doc_id", grade.alias("grade"))


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature id) pairs as two parallel arrays.

    Features cover words, word stems, the separators after words, and structural metrics.
    """
    raw = TextBatch.of(texts)
    lowercased = TextBatch.of(pc.utf8_lower(texts))
    words = lowercased.letter_runs()
    row_indices = lengths_to_row_indices(words.counts)
    word_hashes = words.hashes()
    word_ends = words.starts + words.lengths
    separator_ends = np.minimum(
        np.append(words.starts[1:], word_ends[-1:] + 8),
        lowercased.bounds[1:][row_indices],
    )
    windows = sliding_uint64_windows(words.data)
    separators = mix_hash64(
        windows[word_ends]
        & BYTE_MASKS[np.minimum(separator_ends - word_ends, _GAP_BYTES)]
    )
    stems = mix_hash64(windows[words.starts] & BYTE_MASKS[_STEM_BYTES]) * (
        words.lengths >= _STEM_BYTES
    )

    def pack_unique_pairs(hashes: np.ndarray) -> np.ndarray:
        features = np.maximum(
            (hashes >> (64 - _FEATURE_BITS)).view(np.int64), _NUM_STRUCTURAL_FEATURES
        )
        packed = np.sort(row_indices << _FEATURE_BITS | features)
        return packed[opens_run(packed)]

    def count_chars_between(first: str, last: str) -> np.ndarray:
        positions = np.flatnonzero((raw.data >= ord(first)) & (raw.data <= ord(last)))
        return np.diff(np.searchsorted(positions, raw.bounds))

    pairs = pack_unique_pairs(word_hashes)
    num_bytes = np.maximum(np.diff(raw.bounds), 1)
    num_words = np.maximum(words.counts, 1)
    letter_bytes = row_sums(words.lengths, words.bounds)
    is_repeat = ~opens_run(word_hashes)
    is_repeat[words.bounds[:-1][words.counts > 0]] = False
    ratios = [
        letter_bytes / num_bytes,
        count_chars_between("A", "Z") / num_bytes,
        count_chars_between("0", "9") / num_bytes,
        count_chars_between("\n", "\n") / num_words,
        np.bincount(pairs >> _FEATURE_BITS, minlength=len(texts)) / num_words,
        row_sums(is_repeat, words.bounds) / num_words,
        row_sums(words.lengths <= 3, words.bounds) / num_words,
    ]
    metric_bins = [np.searchsorted(_SHARE_LEVELS, ratio) for ratio in ratios]
    metric_bins += [
        np.searchsorted(_SIZE_LEVELS, metric)
        for metric in (words.counts, letter_bytes / num_words)
    ]
    row_bases = np.arange(len(texts)) << _FEATURE_BITS
    structural = [
        concat_ranges(row_bases + len(_SHARE_LEVELS) * k, bins)
        for k, bins in enumerate(metric_bins)
    ]
    pairs = np.sort(
        np.concatenate(
            [
                pairs,
                pack_unique_pairs(stems),
                pack_unique_pairs(separators),
                *structural,
            ]
        )
    )
    pairs = pairs[opens_run(pairs)]
    return pairs >> _FEATURE_BITS, pairs & (2**_FEATURE_BITS - 1)


def train_grader(
    documents: DataFrame,
    ratings: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 48 * 2**20,
    penalty: float = 0.3,
) -> GradeModel:
    """Fit a model on the documents that have an integer `grade` in `ratings`.

    Training uses a sample of at most `sample_rows` documents and about `sample_bytes` of text.
    Null grades are ignored, and a document with several grades takes the highest. If the sample
    has only one distinct grade, the model always predicts it; if it has none, it predicts `GOOD`.
    """

    def featurize(block: pa.RecordBatch) -> Columns:
        row_indices, features = extract_text_features(block["text"])
        offsets = np.searchsorted(row_indices, np.arange(len(block) + 1))
        return (
            block["doc_id"],
            block["label"],
            to_list_array(features.astype(np.int32), offsets),
        )

    labels = ratings.select("doc_id", F.col("grade").alias("label"))
    sample = sample_labelled_documents(documents, labels, sample_rows, sample_bytes)
    schema = "doc_id long, grade long, features array<int>"
    training_data = (
        map_blocks(sample, featurize, schema, _BLOCK_BYTES).toArrow().sort_by("doc_id")
    )
    grades, ranks = np.unique(training_data["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        empty = np.zeros(0, np.int64)
        return GradeModel(
            grades if len(grades) else np.array([GOOD]), empty, empty, empty
        )
    features, counts = flatten_list_array(training_data["features"])
    is_selected = _select_informative_features(features, counts, ranks)
    selected_indices = np.flatnonzero(is_selected[features])
    row_indices = np.searchsorted(np.cumsum(counts), selected_indices, "right")
    selected_features, col_indices = np.unique(
        features[selected_indices], return_inverse=True
    )
    thresholds, weights = fit_cumulative_link(row_indices, col_indices, ranks, penalty)
    return GradeModel(grades, thresholds, selected_features, weights)


def fit_cumulative_link(
    row_indices: np.ndarray, col_indices: np.ndarray, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights on sparse binary features by L2-penalized maximum likelihood.

    The gaps between thresholds are fitted in log space to keep the thresholds ordered.
    """
    num_thresholds = ranks.max()
    num_features = col_indices.max(initial=-1) + 1
    frequencies = np.concatenate(
        [np.full(num_thresholds, len(ranks)), np.bincount(col_indices)]
    )
    scale = (frequencies + 100) ** -0.5

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_threshold, log_gaps, weights = np.split(
            params * scale, [1, num_thresholds]
        )
        return np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)])), weights

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack(params)
        scores = np.bincount(row_indices, weights[col_indices], len(ranks))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = edges[ranks] - scores
        upper = edges[ranks + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        ).sum()
        grad_lower = _sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = _sigmoid(upper) - 1 / gap_factor
        grad_edges = np.bincount(ranks, grad_lower, num_thresholds + 2) + np.bincount(
            ranks + 1, grad_upper
        )
        grad_gaps = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        grad_weights = penalty * weights - np.bincount(
            col_indices, (grad_lower + grad_upper)[row_indices], num_features
        )
        return (
            loss + penalty / 2 * weights @ weights,
            np.concatenate([grad_gaps, grad_weights]) * scale,
        )

    return unpack(
        lbfgs.minimize(
            objective, np.zeros(num_thresholds + num_features), iterations=200
        )
    )


def grade(
    documents: DataFrame,
    model: GradeModel,
    least_grade: int = GOOD,
    least_chance: float = 0.5,
) -> DataFrame:
    """Return each `doc_id` with its `expected_grade` and `tail_probability`.

    `tail_probability` is P(grade >= `least_grade`), and `kept` is true if it is at least
    `least_chance`. Null text is treated as empty. Each input row produces one output row, including
    duplicates and rows with null ids. Other columns are ignored, and no shuffle is needed.
    """
    dense_weights = np.zeros(2**_FEATURE_BITS, np.float32)
    dense_weights[model.features] = model.weights
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(dense_weights)

    def grade_texts(block: pa.RecordBatch) -> Columns:
        row_indices, features = extract_text_features(block["text"])
        tail_probs = model.tails(
            np.bincount(row_indices, broadcast_weights.value[features], len(block))
        )
        pass_probs = tail_probs[:, np.searchsorted(model.grades, least_grade)]
        return (
            block["doc_id"],
            -np.diff(tail_probs) @ model.grades,
            pass_probs,
            pass_probs >= least_chance,
        )

    schema = "doc_id long, expected_grade double, tail_probability double, kept boolean"
    return map_blocks(
        documents.select("doc_id", sanitize_text()), grade_texts, schema, _BLOCK_BYTES
    )


def drop_rejected(
    documents: DataFrame, model: GradeModel, **options: float
) -> DataFrame:
    """Apply `deduplicate_by_id`, then drop the documents that `grade` rejects. Keeps all columns."""
    deduplicated = deduplicate_by_id(documents)
    rejected_ids = materialize(
        grade(deduplicated, model, **options).filter("NOT kept").select("doc_id")
    )
    return deduplicated.join(
        broadcast_if_small(rejected_ids), "doc_id", "left_anti"
    ).to(documents.schema)


def _select_informative_features(
    features: np.ndarray, counts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return a mask of the structural features and the word features that predict the grade.

    Excluding the other words prevents their noise from accumulating in long documents.
    """
    is_selected = np.arange(2**_FEATURE_BITS) < _NUM_STRUCTURAL_FEATURES
    doc_freq = np.bincount(features)
    candidates = np.flatnonzero(doc_freq > 1)
    doc_freq = doc_freq[candidates]
    for cutpoint in range(ranks.max()):
        base_rate = np.mean(ranks <= cutpoint)
        observed = np.bincount(
            features[np.repeat(ranks <= cutpoint, counts)], minlength=len(is_selected)
        )[candidates]
        variance = base_rate * (1 - base_rate) * doc_freq * (1 - doc_freq / len(ranks))
        is_selected[candidates] |= np.abs(
            observed - base_rate * doc_freq
        ) > _MIN_FEATURE_SCORE * np.sqrt(variance)
    return is_selected


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
