"""Input sanitization, deduplication and sampling shared by all operators."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_skewed
from marquee.sources.scratch import materialize


def sanitize_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def utf8_bytes(column_name: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(column_name, F.lit("")).cast("binary")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `value` for each key.

    Only the keys are shuffled to detect duplicates, and only the duplicate rows to resolve them.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    duplicate_keys = (
        non_null_df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if duplicate_keys.isEmpty():
        return non_null_df
    duplicate_keys = materialize(duplicate_keys)
    duplicates_df = join_skewed(non_null_df, duplicate_keys, [key], "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc_nulls_last(value))
    )
    deduplicated_df = duplicates_df.select(
        F.struct("*").alias("row"), row_number.alias("place")
    ).filter("place = 1")
    return join_skewed(non_null_df, duplicate_keys, [key], "left_anti").union(
        deduplicated_df.select("row.*")
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    most_rows: int,
    most_bytes: int,
    balanced: bool = False,
) -> DataFrame:
    """Sample labelled documents for model training, returning `doc_id`, `label` and the full `text`.

    Documents are selected in order of their hashed id until there are `most_rows` or their total
    text size reaches `most_bytes`. With `balanced`, all labels get about the same number of rows.
    """
    texts = deduplicate_by_id(documents.select("doc_id", sanitize_text()))
    valid_labels = deduplicate_by_id(
        labels.filter(F.col("label").isNotNull()), value="label"
    )
    candidates = texts.select("doc_id", F.octet_length("text").alias("bytes")).join(
        valid_labels, "doc_id"
    )
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast("double")
    if balanced:
        candidates = join_skewed(
            candidates, valid_labels.groupBy("label").count(), ["label"], "left"
        )
        sort_key *= F.col("count")
    candidate_rows = candidates.orderBy(sort_key, "doc_id").limit(most_rows).collect()
    cumulative_bytes = accumulate((row.bytes for row in candidate_rows), initial=0)
    sample_rows = [
        (row.doc_id, row.label)
        for row, used_bytes in zip(candidate_rows, cumulative_bytes)
        if used_bytes < most_bytes
    ]
    sample_df = documents.sparkSession.createDataFrame(
        sample_rows, candidates.select("doc_id", "label").schema
    )
    return texts.join(F.broadcast(sample_df), "doc_id")
