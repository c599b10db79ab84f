"""Count all n-grams in a corpus and store them as sharded, sorted hash arrays, without pruning.

Words are counted first and assigned ids by frequency, so that n-grams compress well. The highest
order is counted next, and each lower order is derived from the distinct n-grams of the order above:
each adds one predecessor to its suffix and one successor to its context. Tasks pre-aggregate their
counts before each shuffle and emit one packed value per shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    factorize,
    hash_columns,
    mix_hash64,
    opens_run,
    approx_argsort,
    run_slices,
    unique_with_counts,
)
from marquee.llm.hash_arrays import write_hash_array
from marquee.llm.shards import Shards, shard_name
from marquee.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    map_blocks,
    map_groups,
    map_tasks,
    rows_to_columns,
)
from marquee.llm.words import TextBatch

# Word ids: 0 is out-of-vocabulary, START pads the start of a text, and real words follow.
START, _FIRST_WORD = 1, 2
_END_HASH = GOLDEN_RATIO_64
_SHARDS_PER_VOCABULARY_SHARD = 8
_BYTES_PER_HOT_TOKEN = 64
_FLUSH_INTERVAL_WORDS = 2**22
_MESSAGE_SCHEMA = "shard long, packed binary, order long, tally array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """Word ids and counts, plus the partitioning scheme that assigns n-grams to shards.

    N-grams are sharded by their second-to-last word, so that most of their contribution to the next
    lower order is aggregated locally. Frequent words are salted across several shards.
    """

    words: Shards
    word_shards: int
    gram_shards: int
    spreads: np.ndarray
    tokens: int
    size: int

    def read(
        self, texts: pa.Array, padding: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, corpus counts and text offsets, with `padding` START ids per text."""
        hashes, tokens_per_text = _hash_tokens(texts)
        unique_indices, codes = factorize(hashes)
        unique_hashes = hashes[unique_indices]
        entries = self.words.lookup(
            0, _assign_word_shards(unique_hashes, self.word_shards), unique_hashes, 2
        )
        codes = np.insert(
            codes,
            np.repeat(lengths_to_offsets(tokens_per_text)[:-1], padding),
            len(unique_hashes),
        )
        ids, counts = np.append(entries, [[START], [0]], axis=1).take(codes, axis=1)
        return ids, counts, lengths_to_offsets(tokens_per_text + padding)

    def shards_of(self, ngrams: Sequence[np.ndarray], keys: np.ndarray) -> np.ndarray:
        shard_keys = _get_shard_keys(ngrams)
        salts = (keys & 0xFFFFFF).view(np.int64) * self.spreads.take(
            shard_keys, mode="clip"
        ) >> 24
        return ((mix_hash64(shard_keys) >> 1).view(np.int64) + salts) % self.gram_shards


def count_words(texts: DataFrame, folder: str, shard_bytes: int) -> Vocabulary:
    """Build the vocabulary and allocate one n-gram shard per `shard_bytes` of text."""
    (total_bytes,) = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    gram_shards = total_bytes // shard_bytes + 1
    word_shards = gram_shards // _SHARDS_PER_VOCABULARY_SHARD + 1
    hot_threshold = shard_bytes // _BYTES_PER_HOT_TOKEN

    def encode_word_counts(buffer: list[np.ndarray]) -> Columns:
        hashes, counts = unique_with_counts(np.concatenate(buffer))
        shards = _assign_word_shards(hashes, word_shards)
        sort_order = approx_argsort(shards.view(np.uint64) << 32)
        return _encode_messages(
            shards[sort_order], [hashes[sort_order], counts[sort_order]]
        )

    def emit_word_counts(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for block in blocks:
            buffer.append(_hash_tokens(block["text"])[0])
            if sum(map(len, buffer)) > _FLUSH_INTERVAL_WORDS:
                yield encode_word_counts(buffer)
                buffer = []
        if buffer:
            yield encode_word_counts(buffer)

    def write_word_shard(group: pa.Table) -> Columns:
        shard = group["shard"][0].as_py()
        columns = _decode_messages(group)
        hashes, _, (counts,) = _sum_by_key(
            columns[0].astype(np.uint64, copy=False), columns[1:]
        )
        ids = np.empty(len(counts), np.int64)
        ids[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) * word_shards
        ids += _FIRST_WORD + shard
        write_hash_array(
            f"{folder}/{shard_name(0, shard)}", hashes, np.stack([ids, counts]), True
        )
        hot_words = [*zip(ids[counts > hot_threshold], counts[counts > hot_threshold])]
        hot_words += [(START, count) for count in counts[hashes == _END_HASH]]
        return [shard], [counts.sum()], [len(counts)], [hot_words]

    shard_stats = map_groups(
        map_tasks(texts, emit_word_counts, _MESSAGE_SCHEMA),
        ["shard"],
        write_word_shard,
        "shard long, tokens long, size long, hot map<long, long>",
    ).collect()
    hot_words = {word: count for row in shard_stats for word, count in row.hot.items()}
    salt_buckets = np.ones(max(hot_words, default=0) + 2, np.int64)
    salt_buckets[list(hot_words)] = [
        count // hot_threshold + 1 for count in hot_words.values()
    ]
    words = Shards.publish(
        texts.sparkSession, folder, [(0, row.shard) for row in shard_stats]
    )
    num_tokens = sum(row.tokens for row in shard_stats)
    vocab_size = sum(row.size for row in shard_stats)
    return Vocabulary(
        words, word_shards, gram_shards, salt_buckets, num_tokens, vocab_size
    )


def count_ngrams(
    texts: DataFrame, vocabulary: Vocabulary, max_order: int, folder: str
) -> tuple[Shards, np.ndarray]:
    """Count and store n-grams up to `max_order`, and return their shards and per-order statistics.

    Highest-order n-grams store their raw count. Lower-order n-grams store their continuation count
    (distinct predecessors) and, as contexts, the total count of their successors and the number of
    successors with a count of 1, 2 and 3+. Each order's statistics are its total count and the
    number of n-grams with a count of 1, 2, 3, 4 and 5+.
    """

    def emit_ngram_counts(block: pa.RecordBatch) -> Columns:
        ids, _, _ = vocabulary.read(block["text"], max_order - 1)
        ends = np.flatnonzero(ids != START)
        ngrams = [ids[ends - lag] for lag in reversed(range(max_order))]
        return _combine_ngram_counts(vocabulary, ngrams, [np.ones(len(ends), np.int64)])

    messages = map_blocks(texts, emit_ngram_counts, _MESSAGE_SCHEMA, 2 * BLOCK_BYTES)
    for order in range(max_order, 0, -1):
        messages = _write_order_shards(messages, vocabulary, order, folder)
    shard_stats = messages.collect()
    order_stats = np.zeros((max_order, 6), np.int64)
    for row in shard_stats:
        order_stats[row.order - 1] += row.tally
    shard_ids = [(row.order, row.shard) for row in shard_stats]
    return Shards.publish(texts.sparkSession, folder, shard_ids), order_stats


def _write_order_shards(
    messages: DataFrame, vocabulary: Vocabulary, order: int, folder: str
) -> DataFrame:
    """Write one order's shards, and emit the next lower order's counts and all statistics so far."""

    def write_ngram_shard(group: pa.Table) -> Columns:
        shard = group["shard"][0].as_py()
        output_rows = [
            tuple(row.values())
            for row in group.filter(pc.field("order") > 0).to_pylist()
        ]
        if len(output_rows) < len(group):
            columns = _decode_messages(group)
            keys, indices, values = _sum_by_key(
                hash_columns(columns[:order]), columns[order:]
            )
            write_hash_array(f"{folder}/{shard_name(order, shard)}", keys, values)
            nonzero = np.flatnonzero(values[0])
            ngrams = [column[indices[nonzero]] for column in columns[:order]]
            counts = values[0][nonzero]
            del columns, keys, indices, values
            stats = [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]]
            output_rows.append((shard, None, order, stats))
            if order > 1:
                suffix_values = [np.ones_like(counts), None, None, None, None]
                context_values = [None, counts, counts == 1, counts == 2, counts > 2]
                output_rows += zip(
                    *_combine_ngram_counts(vocabulary, ngrams[1:], suffix_values)
                )
                output_rows += zip(
                    *_combine_ngram_counts(vocabulary, ngrams[:-1], context_values)
                )
        return rows_to_columns(output_rows, 4)

    return map_groups(messages, ["shard"], write_ngram_shard, _MESSAGE_SCHEMA)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and the number of tokens per text.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    """
    words = TextBatch.of(pc.ascii_lower(texts)).split_at_spaces()
    return np.insert(words.hashes(), words.bounds[1:], _END_HASH), words.counts + 1


def _assign_word_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (hashes & 0xFFFFFF).view(np.int64) * num_shards >> 24


def _get_shard_keys(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    return ngrams[max(len(ngrams) - 2, 0)]


def _combine_ngram_counts(
    vocabulary: Vocabulary, ngrams: list[np.ndarray], values: list[np.ndarray | None]
) -> Columns:
    """Pre-aggregate `values` by n-gram into shuffle messages. A None column is treated as zeros.

    A single sort by shard, shard key and hash groups nearly all equal n-grams, and makes the
    shard keys highly compressible.
    """
    keys = hash_columns(ngrams)
    shards = vocabulary.shards_of(ngrams, keys)
    shard_bits = vocabulary.gram_shards.bit_length()
    secondary_keys = mix_hash64(_get_shard_keys(ngrams)) >> 52 << 52 | keys >> 12
    sort_order = approx_argsort(
        shards.view(np.uint64) << (64 - shard_bits) | secondary_keys >> shard_bits
    )
    starts = np.flatnonzero(opens_run(keys[sort_order]))
    first_indices = sort_order[starts]
    zeros = np.zeros(len(starts), np.int64)
    sums = [
        zeros if column is None else _run_sums(column[sort_order], starts)
        for column in values
    ]
    return _encode_messages(
        shards[first_indices], [column[first_indices] for column in ngrams] + sums
    )


def _sum_by_key(
    keys: np.ndarray, values: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, one input index per key, and the summed values."""
    sort_order = approx_argsort(keys)
    sort_order = sort_order[np.argsort(keys[sort_order], kind="stable")]
    starts = np.flatnonzero(opens_run(keys[sort_order]))
    sums = np.stack([_run_sums(column[sort_order], starts) for column in values])
    return keys[sort_order[starts]], sort_order[starts], sums


def _run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _encode_messages(shards: np.ndarray, columns: list[np.ndarray]) -> Columns:
    """Encode one message per run of equal shard ids: column widths, then compressed byte planes."""
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    planes = [
        column.view(np.uint8)[byte :: column.itemsize]
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    planes = np.array(planes)
    header = bytes([len(columns), *widths])
    encoder = zstandard.ZstdCompressor(level=1)
    messages = []
    for run in run_slices(shards):
        stream = encoder.compressobj(planes[:, run].size)
        blocks = [header]
        for plane in planes[:, run]:
            blocks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        messages.append((shards[run.start], b"".join(blocks) + stream.flush(), 0, None))
    return rows_to_columns(messages, 4)


def _decode_messages(group: pa.Table) -> list[np.ndarray]:
    """Decode all messages for a shard and concatenate them into one array per column."""
    decoder, parts = zstandard.ZstdDecompressor(), []
    for packed in group["packed"].drop_null().to_pylist():
        widths = list(packed[1 : packed[0] + 1])
        payload = np.frombuffer(decoder.decompress(packed[len(widths) + 1 :]), np.uint8)
        parts.append(np.split(payload.reshape(sum(widths), -1), np.cumsum(widths[:-1])))
    offsets = lengths_to_offsets([part[0].shape[1] for part in parts])
    columns = []
    for chunks in zip(*parts):
        column = np.zeros(offsets[-1], "<u8" if max(map(len, chunks)) > 4 else "<u4")
        byte_view = column.view(np.uint8).reshape(len(column), -1).T
        for planes, start, end in zip(chunks, offsets, offsets[1:]):
            for byte, plane in enumerate(planes):
                byte_view[byte, start:end] = plane
        columns.append(column)
    return columns
