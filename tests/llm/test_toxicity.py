"""Tests for toxicity labeling and scoring, using nonsense words in place of real insults."""

import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from landonce.llm import jobs
from landonce.llm.crf import LinearChainCRF
from landonce.llm.toxicity import fit_tagger, label_words, score_toxicity
from tests.llm.texts import EDGE_CASE_ROWS, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("tokens", [1, 2, 5, 8, 11])
def test_forward_backward_matches_brute_force(tokens):
    rng = np.random.default_rng(tokens)
    crf = LinearChainCRF(rng.normal(0, 2, 6), -0.5, 1.7)
    features = rng.integers(0, 6, (2, tokens))
    has_previous = np.arange(tokens) % 4 > 0
    taggings = np.array(list(product([0, 1], repeat=tokens)))
    pair_counts = (taggings[:, :-1] * taggings[:, 1:]) @ has_previous[1:]
    weights = np.exp(
        taggings @ (crf.weights[features].sum(axis=0) + crf.bias) + 1.7 * pair_counts
    )
    weights /= weights.sum()
    assert crf.marginals(features, has_previous) == pytest.approx(weights @ taggings)
    assert crf.expectations(features, has_previous)[1] == pytest.approx(
        weights @ pair_counts
    )


def test_spans_use_character_offsets_and_all_rows_are_scored(spark, corpus):
    labeled = [
        (
            f"{generate_text(n, n % 30)} vile grobnik {generate_text(-n, 40)}",
            [n % 30, n % 30 + 1],
        )
        for n in range(200)
    ]
    labeled += [
        (f"{generate_text(n, 9)} zarquonic", [9, 99, None]) for n in range(50)
    ] + [(None, None)]
    tagger = fit_tagger(
        spark.createDataFrame(labeled, "text string, toxic_words array<int>")
    )
    rows = [
        (1, "Déjà 語 — VILE grobnik! w1 w2, zarquonish"),
        (2, f"{generate_text(0, 30_000)} zarquonic"),
        *EDGE_CASE_ROWS,
    ]
    scored = score_toxicity(corpus(rows), tagger).collect()

    spans = {
        r.doc_id: [dict(rows)[r.doc_id][s.start : s.end] for s in r.spans]
        for r in scored
        if r.spans
    }
    assert spans == {1: ["VILE grobnik", "zarquonish"], 2: ["zarquonic"]}
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == bool(row.spans) for row in scored
    )
    assert {row.score for row in scored if row.doc_id in (9001, 9002, 9003)} == {0.0}


def test_rare_words_in_heavily_duplicated_toxic_text_are_not_labeled(
    spark, corpus, either_size
):
    rows = [(n, generate_text(n, 60, 200)) for n in range(200)]
    rows += [
        (n, f"{generate_text(n, 20, 200)} grobnik {generate_text(-n, 20, 200)}")
        for n in range(200, 220)
    ]
    rows += [(n, "w1 aardvark w2 grobnik") for n in range(220, 223)]
    rows += [(n, "w1 aardvark w2") for n in range(223, 260)]
    labels = [(n, int(n >= 200)) for n in range(260)] + [(200, 0), (1, None), (None, 1)]
    labeled = label_words(
        corpus(rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert [row.text.split()[n] for row in labeled for n in row.toxic_words] == [
        "grobnik"
    ] * 23


def test_predicts_non_toxic_without_labels(spark, corpus):
    scored = jobs.train_and_score(
        corpus(EDGE_CASE_ROWS), spark.createDataFrame([], LABELS_SCHEMA)
    ).collect()
    assert [row.predicted for row in scored] == [0] * len(EDGE_CASE_ROWS)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir):
    # The default sample holds out only six toxic documents, too few to measure recall.
    sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = dict(
        jobs.read_table(spark, sample_dir, "labels").select("doc_id", "toxic").collect()
    )
    scored = jobs.toxicity_scores(spark, sample_dir).collect()
    held_out = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in labels
    }
    assert np.mean([held_out[n] for n in held_out if labels[n]]) >= 0.8
    assert np.mean([held_out[n] for n in held_out if not labels[n]]) <= 0.02

    randomized_labels = [
        (n, random.Random(n).randrange(2) if n in held_out else toxic)
        for n, toxic in labels.items()
    ]
    docs = jobs.read_table(spark, sample_dir, "documents")
    rescored = jobs.train_and_score(
        docs, spark.createDataFrame(randomized_labels, LABELS_SCHEMA)
    ).collect()
    assert {r.doc_id: r.score for r in rescored} == pytest.approx(
        {r.doc_id: r.score for r in scored}
    )
