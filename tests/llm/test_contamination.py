"""Test benchmark contamination detection against a brute-force containment search."""

import re

import pyarrow as pa
import pytest

from marquee.llm.contamination import ItemIndex, drop_contaminated, find_items
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_text,
    make_dirty_documents,
    with_clashing_columns,
)

ITEMS = [
    *(make_text(size, size) for size in (5, 6, 12, 13, 21, 40, 90, 300)),
    "two words",
    "",
    None,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{make_text(500 + k, 3000 + k)} {ITEMS[k]} {make_text(600 + k, 40)}"
        for k in range(9)
    ),
    *(
        f"{make_text(700 + edits, 900)} {replace_words(ITEMS[6], 1, edits)}"
        for edits in range(1, 8)
    ),
    ITEMS[5].upper().replace(" ", ",\n"),
    "Two words.",
    f"{ITEMS[2]} {make_text(800, 100)} {ITEMS[3]}",
]


def brute_force_overlaps():
    def extract_shingles(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(extract_shingles, TEXTS))
        for item_id, item_shingles in enumerate(map(extract_shingles, ITEMS))
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
    ]


def items(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


def test_index_finds_items_of_varying_length_in_long_texts():
    matches = ItemIndex(pa.array(ITEMS), 5, 0.8, 1e-6).search(pa.array(TEXTS))
    assert list(zip(*matches)) == brute_force_overlaps()
    assert any(containment < 1 for containment in matches[2])


@pytest.mark.parametrize("index_bytes", [2**20, 2500])
def test_matches_are_independent_of_index_block_size(spark, index_bytes):
    items_df = items(spark, [*enumerate(ITEMS), (0, ITEMS[0])])
    matches_df = find_items(
        make_dirty_documents(spark, TEXTS), items_df, index_bytes=index_bytes
    )
    assert sorted(map(tuple, matches_df.collect())) == brute_force_overlaps()


def test_drop_contaminated_preserves_clean_documents_and_columns(spark):
    docs_df = documents(spark, [None, make_text(1, 50), f"see {ITEMS[4]}"])
    clean_df = drop_contaminated(docs_df, items(spark, [(None, ITEMS[4])]))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1]


def test_empty_input_returns_no_matches(spark):
    assert find_items(documents(spark, TEXTS), items(spark, [])).isEmpty()
    assert find_items(documents(spark, []), items(spark, enumerate(ITEMS))).isEmpty()
