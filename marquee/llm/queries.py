"""Queries that run the operators with production settings on the tables in a corpus folder.

The folder holds `documents`, `labels`, `benchmark`, `pages` and `embeddings` as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import utc_now
from marquee.llm import (
    bpe,
    contamination,
    kneser_ney,
    language,
    near_duplicates,
    quality,
    range_join,
    repeats,
    token_files,
    warc,
)
from marquee.session import size_shuffles
from marquee.sources.files import Location
from marquee.sources.inputs import input_path
from marquee.sources.scratch import scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from `folder` and size the session's shuffle partitions for it."""
    path = input_path(folder, name)
    size_shuffles(spark, Location(spark, path).size())
    return spark.read.parquet(path)


def resolve_vocabulary_path(name: str, tokenizers: str | None = None) -> str:
    """Return the path to `name` in the `tokenizers` folder, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, with a quarter of them held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    tagger = language.train_tagger(documents.filter(~held_out))
    return language.detect_languages(documents, tagger).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_switches"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component."""
    return range_join.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    documents = read_table(spark, folder, "documents")
    return bpe.round_trip(
        documents, resolve_vocabulary_path(BYTE_RANKS, tokenizers)
    ).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    pages = read_table(spark, folder, "pages")
    files = warc.write_archives(pages, scratch_path(spark, "archives"), utc_now())
    return warc.read_archives(files).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def stored_tokens(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and CRC."""
    output_path = scratch_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, folder, "documents"),
        output_path,
        resolve_vocabulary_path(WORD_TOKENIZER, tokenizers),
        end_id=1,
        by_word=True,
    )
    return token_files.read_tokens(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from each document and return a digest of the remaining text."""
    return repeats.strip_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents, then grade all documents on the toxic/poor/good scale."""
    documents = read_table(spark, folder, "documents")
    ratings = quality.ratings_from_labels(read_table(spark, folder, "labels"))
    return quality.grade(documents, quality.train_grader(documents, ratings))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that each document contains."""
    items = read_table(spark, folder, "benchmark")
    return contamination.find_items(read_table(spark, folder, "documents"), items)


def document_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document under a trigram model, with a fifth of them held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 5)
    model = kneser_ney.train(documents.filter(~held_out), scratch_path(spark, "model"))
    return kneser_ney.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
