"""Exact substring deduplication with a distributed suffix array.

A *window* is the first `length` bytes of a suffix. Suffixes are partitioned into initial buckets by
their window's minimizer (its minimum q-gram hash), so equal windows always share a bucket, and
adjacent suffixes are shuffled together as one *run*. A run that is alone in its bucket needs no
further work, so most of a corpus is never shuffled, and identical runs are shuffled only once.
Tasks sort the remaining buckets by bucket-pointer refinement; suffixes that are still tied at the
end are duplicates.

A bucket with too many distinct runs for one task, such as at the boundary of a very common passage,
is repartitioned using longer q-grams. At the full length, a bucket holds one distinct window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import suffixes
from marquee.llm.tables import deduplicate_by_id, utf8_bytes
from marquee.llm.tasks import Columns, map_blocks, map_groups, map_tasks
from marquee.llm.words import TextBatch
from marquee.operators.joins import broadcast_if_small, join_skewed
from marquee.sources.scratch import frees_scratch, materialize

_SCAN_BYTES = 2**16
_SORT_BYTES = 2**16
_NO_SPANS = "CAST(array() AS array<struct<start: long, end: long>>)"


@frees_scratch
def repeated_spans(
    documents: DataFrame, length: int = 400, bucket_runs: int = 2000
) -> DataFrame:
    """Return the byte `spans` covered by repeated windows, for each `doc_id` that has any.

    A window of `length` UTF-8 bytes is repeated if it also occurs at any other position, in the
    same text or another; all occurrences are reported. Spans are maximal, sorted and half-open.
    Null text is treated as empty. Ids are deduplicated with `deduplicate_by_id`, other columns are
    ignored, and empty input produces no rows. `bucket_runs` bounds memory use per task and does
    not affect the result.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    pieces = texts.select(
        F.col("doc_id").cast("long").alias("piece"), utf8_bytes("text")
    )
    gram_sizes = sorted({max(length // 4, 1), length - length // 12, length})
    runs = _find_repeated_runs(
        pieces.toDF("piece", "content"), length, gram_sizes, bucket_runs
    )

    window_spec = Window.partitionBy("piece").orderBy("start")
    # Runs can overlap: a duplicated run is matched in full, and sorting may match parts of it again.
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    return (
        runs.withColumn("end", F.col("start") + F.col("windows") + (length - 1))
        .withColumn("opens", is_span_start.cast("int"))
        .withColumn("span", F.sum("opens").over(window_spec))
        .groupBy("piece", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(F.col("piece").alias("doc_id"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def strip_repeated_bytes(documents: DataFrame, **options: int) -> DataFrame:
    """Return `n_bytes`, the repeated `spans` and the remaining bytes (`kept`) for every `doc_id`."""
    spans_df = _with_repeated_spans(documents.select("doc_id", "text"), **options)
    return spans_df.select(
        "row.doc_id",
        F.length(utf8_bytes("row.text")).cast("long").alias("n_bytes"),
        "spans",
        F.array_join(_extract_retained_segments(), "").cast("binary").alias("kept"),
    )


def remove_repeats(documents: DataFrame, **options: int) -> DataFrame:
    """Remove the `repeated_spans` from each document's `text`, preserving all columns.

    A character split by a span boundary is removed entirely. Documents that the removal reduces
    to whitespace are dropped.
    """
    segments = F.transform(
        _extract_retained_segments(),
        lambda segment: F.btrim(F.make_valid_utf8(segment), F.lit("�")),
    )
    text = F.when(F.size("spans") > 0, F.array_join(segments, "")).otherwise(
        F.col("row.text")
    )
    cleaned_df = _with_repeated_spans(documents, **options).withColumn(
        "row", F.col("row").withField("text", text)
    )
    return cleaned_df.filter(
        (F.size("spans") == 0) | F.col("row.text").rlike(r"\S")
    ).select("row.*")


def _with_repeated_spans(documents: DataFrame, **options: int) -> DataFrame:
    """Return each document as a `row` struct with its repeated `spans`.

    If few documents have repeats, the others are not shuffled.
    """
    spans = repeated_spans(documents, **options)
    affected_ids = broadcast_if_small(spans.select("doc_id"))
    deduplicated_df = deduplicate_by_id(documents).select(
        "doc_id", F.struct("*").alias("row")
    )
    unaffected_df = deduplicated_df.join(
        affected_ids, "doc_id", "left_anti"
    ).withColumn("spans", F.expr(_NO_SPANS))
    return unaffected_df.union(
        deduplicated_df.join(affected_ids, "doc_id", "left_semi").join(
            spans, "doc_id", "left"
        )
    )


def _extract_retained_segments() -> Column:
    """Return the segments outside a row's spans, as strings that may not be valid UTF-8."""
    content = utf8_bytes("row.text")
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.length(content))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )


def _find_repeated_runs(
    pieces: DataFrame, length: int, gram_sizes: Sequence[int], bucket_runs: int
) -> DataFrame:
    """Return the `piece`, `start` and `windows` count of runs that cover all repeated windows."""
    runs = _find_candidate_runs(pieces, length, gram_sizes[0])
    distinct_runs = runs.groupBy("bucket", "digest").agg(
        F.count("*").alias("copies"),
        *(
            F.first(name).alias(name)
            for name in ("piece", "start", "windows", "recurs")
        ),
    )
    bucket_sizes = distinct_runs.groupBy("bucket").agg(F.count("*").alias("variants"))
    distinct_runs = materialize(
        join_skewed(distinct_runs, bucket_sizes, ["bucket"], "left")
    )
    matches = distinct_runs.filter("copies > 1").selectExpr(
        "digest", "0L AS offset", "windows"
    )

    runs_to_sort = distinct_runs.filter("variants > 1 OR recurs")
    is_oversized = (F.col("variants") > bucket_runs) & F.lit(len(gram_sizes) > 1)
    byte_totals = (
        runs_to_sort.groupBy(is_oversized)
        .agg(F.sum(F.col("windows") + length))
        .collect()
    )
    if byte_totals:
        contents = materialize(_fetch_run_contents(runs_to_sort, pieces, length))
    for oversized, total_bytes in byte_totals:
        if oversized:
            pieces_to_rebucket = contents.filter(is_oversized).selectExpr(
                "digest AS piece", "content"
            )
            matches = matches.union(
                _find_repeated_runs(
                    pieces_to_rebucket, length, gram_sizes[1:], bucket_runs
                )
            )
        else:
            matches = matches.union(
                _sort_buckets(contents.filter(~is_oversized), length, total_bytes)
            )
    matched_runs = join_skewed(
        runs.select("piece", "start", "digest"), matches, ["digest"]
    )
    return matched_runs.selectExpr("piece", "start + offset AS start", "windows")


@frees_scratch
def _find_candidate_runs(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Return runs that share a `bucket` or whose minimizer recurs, with a 128-bit content `digest`."""

    def extract_runs(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            texts = TextBatch.of(block["content"])
            chunk_starts = range(0, len(texts.data) - length + 1, _SCAN_BYTES)
            if chunk_runs := [
                _scan(texts, chunk_start, length, gram) for chunk_start in chunk_starts
            ]:
                row_indices, starts, window_counts, buckets, minimizer_recurs = map(
                    np.concatenate, zip(*chunk_runs)
                )
                data, ends = (
                    memoryview(texts.data),
                    (starts + window_counts + length - 1).tolist(),
                )
                digests = [
                    xxhash.xxh3_128_digest(data[start:end])
                    for start, end in zip(starts.tolist(), ends)
                ]
                starts -= texts.bounds[row_indices]
                yield block["piece"].take(
                    row_indices
                ), starts, window_counts, buckets, minimizer_recurs, digests

    schema = f"""piece {pieces.schema["piece"].dataType.simpleString()}, start long, windows long,
        bucket long, recurs boolean, digest binary"""
    runs = materialize(
        map_tasks(pieces.filter(F.length("content") >= length), extract_runs, schema)
    )
    bucket_weights = runs.groupBy("bucket").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("weight")
    )
    candidate_buckets = materialize(
        bucket_weights.filter("weight > 1").select("bucket")
    )
    return runs.join(broadcast_if_small(candidate_buckets), "bucket", "left_semi")


def _scan(
    texts: TextBatch, chunk_start: int, length: int, gram: int
) -> list[np.ndarray]:
    """Return the runs that start in one chunk of a block and do not cross a text boundary."""
    chunk = texts.data[chunk_start : chunk_start + _SCAN_BYTES + length - 1]
    split_points = (
        np.concatenate([texts.bounds, texts.bounds - length + 1]) - chunk_start
    )
    starts, window_counts, buckets, minimizer_recurs = suffixes.bucket_runs(
        chunk, split_points, length, gram
    )
    starts += chunk_start
    row_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    in_bounds = starts + length <= texts.bounds[row_indices + 1]
    return [
        column[in_bounds]
        for column in (
            row_indices,
            starts,
            window_counts,
            buckets.view(np.int64),
            minimizer_recurs,
        )
    ]


def _fetch_run_contents(runs: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """Fetch the bytes of each run. Each piece is shuffled once, regardless of its number of runs."""

    def slice_runs(block: pa.RecordBatch) -> Columns:
        texts = TextBatch.of(block["content"])
        requested_runs = block["runs"].flatten()
        text_offsets = np.repeat(texts.bounds[:-1], block["runs"].value_lengths())
        starts = text_offsets + requested_runs.field("start").to_numpy()
        ends = starts + requested_runs.field("windows").to_numpy() + length - 1
        data = texts.data.tobytes()
        contents = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return *map(requested_runs.field, ("bucket", "variants", "digest")), contents

    run_struct = F.struct("bucket", "variants", "digest", "start", "windows")
    runs_by_piece = materialize(
        runs.groupBy("piece").agg(F.collect_list(run_struct).alias("runs"))
    )
    required_pieces = pieces.join(
        broadcast_if_small(runs_by_piece.select("piece")), "piece", "left_semi"
    )
    schema = "bucket long, variants long, digest binary, content binary"
    return map_blocks(
        required_pieces.join(runs_by_piece, "piece", "left"),
        slice_runs,
        schema,
        4 * _SCAN_BYTES,
    )


def _sort_buckets(contents: DataFrame, length: int, total_bytes: int) -> DataFrame:
    """Sort suffixes in small batches of buckets and return the repeated windows of each run."""

    def refine_buckets(group: pa.Table) -> Columns:
        texts = TextBatch.of(group["content"])
        row_indices, offsets, window_counts = suffixes.find_repeated_windows(
            texts.data, texts.bounds, length
        )
        return group["digest"].take(row_indices), offsets, window_counts

    batch_id = F.pmod(F.xxhash64("bucket"), total_bytes // _SORT_BYTES + 1).alias(
        "batch"
    )
    schema = "digest binary, offset long, windows long"
    batches = contents.select(batch_id, "digest", "content")
    return map_groups(batches, ["batch"], refine_buckets, schema)
