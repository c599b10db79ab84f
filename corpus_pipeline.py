"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All but
the last preserve their input columns. The first stage drops rows with a null `doc_id` and
deduplicates on `doc_id`, keeping the row with the maximum text value. Null text is treated as an
empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, contamination, near_duplicates, quality, repeats
from marquee.llm.queries import BYTE_RANKS, read_table, resolve_vocabulary_path
from marquee.sources.scratch import materialize

# About fifty short words. A shorter repeat is more likely a stock phrase than a copied passage.
REPEATED_PASSAGE_BYTES = 240


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic or low quality than good."""
    ratings = quality.ratings_from_labels(read_table(spark, sf_dir, "labels"))
    return quality.drop_rejected(docs, quality.train_grader(docs, ratings))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once and recompute `n_chars`."""
    deduplicated = repeats.remove_repeats(docs, length=REPEATED_PASSAGE_BYTES)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    return bpe.encode(docs, resolve_vocabulary_path(BYTE_RANKS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
