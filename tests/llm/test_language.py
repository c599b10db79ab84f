"""Test CRF forward-backward against brute force, and the tagger on held-out and mixed texts."""

import itertools

import numpy as np
import pytest

from marquee.llm import crf
from marquee.llm.language import detect_languages, tag_words, train_tagger
from marquee.llm.queries import document_languages, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_dirty_documents


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1])
    emission_scores = rng.normal(size=(3, 5))
    transition_scores = rng.normal(size=(3, 3))
    tokens = rng.integers(5, size=lengths.sum())
    log_partition = 0
    marginals = np.zeros((len(tokens), 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(tokens)), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))), int)
        path_weights = np.exp(
            [
                emission_scores[p, tokens[positions]].sum()
                + transition_scores[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        log_partition += np.log(path_weights.sum())
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.SequenceLayout(lengths).expectations(
        emission_scores, tokens, transition_scores
    )
    assert all(map(np.allclose, actual, (log_partition, marginals, transition_counts)))


@pytest.fixture(scope="module")
def corpus(spark, medium_folder):
    return read_table(spark, medium_folder, "documents")


@pytest.fixture(scope="module")
def tagger(corpus):
    return train_tagger(corpus.filter("doc_id >= 200"))


def test_detects_language_of_held_out_documents(spark, medium_folder, corpus):
    held_out_df = document_languages(spark, medium_folder).filter("held_out")
    rows = held_out_df.join(corpus, "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_tags_each_word_in_mixed_language_text(spark, corpus, tagger):
    held_out_rows = (
        corpus.filter("doc_id < 200 AND n_chars > 500").orderBy("doc_id").collect()
    )
    labeled_words = [
        (w, row.lang)
        for row in held_out_rows
        for w in row.text.split()[20:32]
        if w.isalpha()
    ]
    mixed_df = documents(spark, [" ".join(word for word, _ in labeled_words)])
    tags = tag_words(mixed_df, tagger).first().words
    assert [tag.word for tag in tags] == [word.lower() for word, _ in labeled_words]
    assert (
        np.mean([tag.lang == lang for tag, (_, lang) in zip(tags, labeled_words)])
        >= 0.9
    )
    num_switches = sum(a.lang != b.lang for a, b in itertools.pairwise(tags))
    assert detect_languages(mixed_df, tagger).first().n_switches == num_switches
    assert (tagger.transitions.argmax(axis=1) == np.arange(len(tagger.languages))).all()


def test_texts_without_letters_are_undetermined(spark, tagger):
    rows = detect_languages(
        make_dirty_documents(spark, EDGE_CASE_TEXTS), tagger
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    undetermined = {row.doc_id: row.score for row in rows if row.lang_pred == "und"}
    assert undetermined == {0: 0, 1: 0, 2: 0, 4: 0}
    assert all(0 <= row.score <= 1 for row in rows)
    assert tag_words(documents(spark, [None]), tagger).first().words == []


def test_untrained_tagger_predicts_undetermined(spark, corpus):
    untrained = train_tagger(corpus.limit(0))
    assert detect_languages(documents(spark, ["some words"]), untrained).first() == (
        0,
        "und",
        0,
        0,
    )
    assert detect_languages(corpus.limit(0), untrained).isEmpty()
