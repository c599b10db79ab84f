"""Test the corpus pipeline with injected duplicates, repeated passages and benchmark items."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marquee.llm.queries import read_table
from marquee.sources.inputs import input_path
from marquee.sources.scratch import materialize
from tests.llm.corpus import replace_words, with_clashing_columns


@pytest.fixture(scope="module")
def tables(medium_folder):
    names = ("documents", "labels", "benchmark")
    return {name: pq.read_table(input_path(medium_folder, name)) for name in names}


def _folder(path, tables):
    for name, table in tables.items():
        pq.write_table(table, input_path(str(path), name))
    return str(path)


def test_each_stage_removes_expected_content(spark, tmp_path, tables):
    labels = {row["doc_id"]: row for row in tables["labels"].to_pylist()}
    good_ids = {i for i, row in labels.items() if row["quality"] and not row["toxic"]}
    rows = tables["documents"].to_pylist()
    source_texts = [
        row["text"]
        for row in rows
        if row["doc_id"] in good_ids and row["n_chars"] > 2500
    ]
    # Reverse the word order of high-quality documents to get texts that overlap with no others.
    a, b, c, d, e, f = (" ".join(text.split()[:300][::-1]) for text in source_texts[:6])
    passage = " ".join(f.split()[:60])
    benchmark_item = " ".join(e.split()[100:115])
    texts = [
        a,
        a,
        replace_words(a, 1, 1),
        f"{b} {passage}",
        f"{passage} {c}",
        d,
        e,
        None,
        "",
    ]
    injected_rows = [{"doc_id": -1 - n, "text": text} for n, text in enumerate(texts)]
    injected_rows += [injected_rows[5], {"doc_id": None, "text": d}]
    table_overrides = {
        "documents": pa.Table.from_pylist(
            rows + injected_rows, tables["documents"].schema
        ),
        "benchmark": pa.table({"item_id": [1], "text": [benchmark_item]}),
    }
    data_dir = _folder(tmp_path, tables | table_overrides)

    docs_df, stage_outputs = (
        with_clashing_columns(read_table(spark, data_dir, "documents")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
    filtered, deduped, repeats_removed, decontaminated = stage_outputs

    assert len(good_ids - filtered.keys()) <= 3
    assert len(filtered.keys() & labels.keys() - good_ids) <= 3
    assert {-1, -2, -3, -4, -5, -6, -7} <= filtered.keys()
    assert {-1, -2, -3, -4, -5, -6, -7} & deduped.keys() == {-3, -4, -5, -6, -7}
    assert [repeats_removed[i].text.strip() for i in (-4, -5, -6)] == [b, c, d]
    assert repeats_removed[-4].n_chars == len(repeats_removed[-4].text)
    assert repeats_removed.keys() - decontaminated.keys() == {-7}
    encoded_df = (
        corpus_pipeline.encode(spark, docs_df, data_dir)
        .filter("is_lossless")
        .select("doc_id")
    )
    assert sorted(row.doc_id for row in encoded_df.collect()) == sorted(decontaminated)


def test_empty_input_returns_no_rows(spark, tmp_path, tables):
    data_dir = _folder(
        tmp_path, {name: table.slice(0, 0) for name, table in tables.items()}
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert encoded_df.columns == ["doc_id", "n_tokens", "token_ids", "is_lossless"]
    assert encoded_df.isEmpty()
