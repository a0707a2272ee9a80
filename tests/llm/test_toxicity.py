"""Tests for the toxicity classifier against a dense reference and on held-out data. The insults are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    run_duckdb_query,
    documents,
    edge_case_rows,
    generate_text,
    records,
)
from tests.networks import create_df
from voltfare.llm import queries
from voltfare.llm.per_text import normalize_letters
from voltfare.llm.toxicity import (
    TrainingConfig,
    ngram_buckets,
    score_toxicity,
    train_classifier,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_classifier_learns_insults_and_detects_inflected_forms(spark):
    rows = [
        (n, generate_text(n, 60) + " grumblewart" * (n % 4 == 0), "en", "web")
        for n in range(200)
    ] + edge_case_rows()
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (-1, 0),
        (-2, 0),
        (-4, 7),
        (-5, None),
        (None, 1),
    ]
    classifier = train_classifier(
        documents(spark, rows),
        create_df(spark, LABELS_SCHEMA, labels),
        training=TrainingConfig(150),
    )

    ratios = dict(zip(classifier.buckets, classifier.ratios))
    assert all(
        ratios[bucket] > 2
        for bucket in ngram_buckets(normalize_letters(b"grumblewart"))
    )
    unseen = [
        (1000, f"{generate_text(1000, 30)} GRUMBLEWARTS!", None, None),
        (1001, generate_text(1001, 60), None, None),
        *edge_case_rows(),
    ]
    scored = records(score_toxicity(documents(spark, unseen), classifier), "score")
    assert len(scored) == len(unseen) and all(0 <= row["score"] <= 1 for row in scored)
    assert [row["doc_id"] for row in scored if row["score"] >= 0.3] == [1000]
    assert records(score_toxicity(documents(spark, []), classifier)) == []


def test_ratios_weights_and_scores_match_dense_reference(spark):
    texts = [
        f"{generate_text(n, 6, 'ba de ki')} {'grumble' * (n % 3 == 0)}".strip()
        for n in range(60)
    ]
    labels = np.array([(n % 3 == 0) != (n % 11 == 0) for n in range(60)], int)
    docs_df = documents(spark, [(n, text, None, None) for n, text in enumerate(texts)])
    config = TrainingConfig(features=40, penalty=50, iterations=200)
    classifier = train_classifier(
        docs_df,
        create_df(spark, LABELS_SCHEMA, enumerate(labels.tolist())),
        training=config,
    )

    def count_buckets(text):
        ngrams = (
            f" {text} "[start : start + size]
            for size in range(4, 8)
            for start in range(len(text) + 3 - size)
        )
        return Counter(
            ngram_buckets(np.array(list(map(ord, ngram)), np.uint64))[-1]
            for ngram in ngrams
        )

    bucket_counts = list(map(count_buckets, texts))
    count_matrix = np.array(
        [
            [doc_counts[bucket] for bucket in classifier.buckets]
            for doc_counts in bucket_counts
        ]
    )
    class_shares = np.bincount(labels, list(map(len, bucket_counts))) / sum(
        map(len, bucket_counts)
    )
    clean, toxic = (
        (count_matrix[labels == label] > 0).sum(axis=0) / class_shares[label] + 4
        for label in (0, 1)
    )
    np.testing.assert_allclose(classifier.ratios, np.log(toxic / clean))

    rates = (
        1000
        * count_matrix
        * classifier.ratios
        / np.array([[len(text) + 302] for text in texts])
    )
    features = np.column_stack([rates, np.ones(60)])
    weights = np.zeros(41)
    penalties = np.diag([config.penalty] * 40 + [0])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (scores * (1 - scores)) @ features + penalties
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + penalties @ weights
        )
    actual_scores = dict(
        score_toxicity(docs_df, classifier).select("doc_id", "score").collect()
    )
    assert all(
        math.isclose(actual_scores[n], score, abs_tol=0.01)
        for n, score in enumerate(scores)
    )


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.1), ([(-4, 0)], 0.05), ([(-4, 1), (-1, 0)], 1.1 / 3)]
)
def test_classifier_falls_back_to_prior_without_two_classes(spark, labels, share):
    classifier = train_classifier(
        documents(spark, edge_case_rows()), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert (
        classifier.probability(b"any text")
        == classifier.probability(b"")
        == pytest.approx(share)
    )


def test_held_out_accuracy(spark, sample_folder):
    scores = queries.toxicity_scores(spark, sample_folder).toArrow()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in scores.to_pylist()
    )
    labelled = scores.join(
        run_duckdb_query("FROM labels", sample_folder), "doc_id", join_type="inner"
    ).to_pandas()
    held_out = labelled[labelled["held_out"]]
    toxic, clean = (held_out[held_out["toxic"] == label] for label in (1, 0))
    assert (toxic["score"].to_numpy()[:, None] > clean["score"].to_numpy()).mean() > 0.9
    assert toxic["predicted"].mean() > 0.6 and clean["predicted"].mean() < 0.03
