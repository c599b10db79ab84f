"""Test the queries on a full corpus against reference SQL or brute-force results."""

import hashlib
import itertools
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from marquee.llm import queries, tasks
from marquee.llm.probminhash import WeightedShingleSets
from marquee.sources.inputs import input_path
from marquee.sqltext import statement
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import label_components


@pytest.fixture(scope="module")
def texts(medium_folder):
    rows = (
        pq.read_table(input_path(medium_folder, "documents"))
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    "name", ["near_duplicate_embeddings", "archived_pages", "benchmark_leaks"]
)
def test_query_matches_reference_sql(spark, medium_folder, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages", "embeddings"):
        connection.read_parquet(input_path(medium_folder, table)).create_view(table)
    expected = connection.sql(statement(name))
    result_df = getattr(queries, name)(spark, medium_folder)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected_rows := expected.fetchall())
    assert expected_rows


def _window_hashes(content, length):
    """Compute a polynomial rolling hash, modulo 2**64, of every window of `length` bytes."""
    base = 0x2545F4914F6CDD1D
    powers = np.full(len(content), base, np.uint64).cumprod()
    inverse_powers = np.full(len(content), pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.insert((powers * np.frombuffer(content, np.uint8)).cumsum(), 0, 0)
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return window_sums * inverse_powers[: len(window_sums)]


def test_repeated_passages_match_rolling_hash_reference(spark, medium_folder, texts):
    hashes = {
        doc_id: _window_hashes(text.encode(), 400) for doc_id, text in texts.items()
    }
    sorted_hashes = np.sort(np.concatenate(list(hashes.values())))
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    expected = []
    for doc_id, doc_hashes in hashes.items():
        content = np.frombuffer(texts[doc_id].encode(), np.uint8)
        starts = np.flatnonzero(
            duplicates.take(np.searchsorted(duplicates, doc_hashes), mode="clip")
            == doc_hashes
        )
        coverage_deltas = np.zeros(len(content) + 1, int)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + 400] -= 1
        removed_mask = coverage_deltas.cumsum()[:-1] > 0
        num_spans = (
            np.count_nonzero(np.diff(removed_mask, prepend=False, append=False)) // 2
        )
        digest = hashlib.sha256(content[~removed_mask]).hexdigest()
        expected.append((doc_id, len(content), removed_mask.sum(), num_spans, digest))
    assert_same_rows(queries.repeated_passages(spark, medium_folder), expected)


def test_near_duplicate_groups_match_inverted_index_reference(
    spark, medium_folder, texts
):
    doc_ids = list(texts)
    shingle_sets = WeightedShingleSets.of(pa.array(texts.values()), 5)
    inverted_index = defaultdict(list)
    for doc_index, (start, end) in enumerate(itertools.pairwise(shingle_sets.bounds)):
        for shingle in shingle_sets.keys[start:end].tolist() or [None]:
            inverted_index[shingle].append(doc_index)
    edges = list(itertools.pairwise(inverted_index.pop(None, [])))
    posting_lists = {
        tuple(postings) for postings in inverted_index.values() if len(postings) > 1
    }
    pairs = {
        pair
        for postings in posting_lists
        for pair in itertools.combinations(postings, 2)
    }
    edges += [pair for pair in pairs if shingle_sets.similarity(*pair) >= 0.8 - 1e-9]
    roots = [doc_ids[root] for root in label_components(len(doc_ids), edges)]
    expected = [(doc_id, root, doc_id == root) for doc_id, root in zip(doc_ids, roots)]
    assert_same_rows(queries.near_duplicate_documents(spark, medium_folder), expected)


def test_base_scores_use_only_training_counts(spark, medium_folder, texts):
    tokens = {
        doc_id: [*text.encode().lower().split(), "end"]
        for doc_id, text in texts.items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens.items():
        token_counts = np.array([counts[token] for token in doc_tokens])
        base_score = np.log10(
            (token_counts + 0.5) / (total + 0.5 * (len(counts) + 1))
        ).sum()
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(doc_tokens),
                np.count_nonzero(token_counts),
                total,
                base_score,
            )
        )
    scored_df = queries.document_perplexities(spark, medium_folder)
    assert_same_rows(scored_df.drop("score", "perplexity"), expected)


@pytest.mark.parametrize(
    "name", ["archived_pages", "stored_tokens", "document_perplexities"]
)
def test_task_retry_after_write_is_idempotent(
    spark, small_folder, monkeypatch, tmp_path, name
):
    query = getattr(queries, name)
    original_batch = tasks._batch
    baseline_rows = collect_rows(query(spark, small_folder))

    def fail_on_first_attempt(*args):
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "lost").touch()
            raise ConnectionError("made-up loss of a task")
        return original_batch(*args)

    monkeypatch.setattr(tasks, "_batch", fail_on_first_attempt)
    assert_same_rows(query(spark, small_folder), baseline_rows)
    assert (tmp_path / "lost").exists()
