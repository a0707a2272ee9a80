"""Tests for language identification, using a string-based reference implementation and held-out accuracy."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    run_duckdb_query,
    documents,
    edge_case_rows,
    generate_text,
    records,
)
from voltfare.llm import queries
from voltfare.llm.language import identify_languages, learn_profiles

SYLLABLES = {
    "en": "ba de ki lo mu na re si to vu",
    "ru": "да не жи ло му",
    "xx": "ba de zé qu öx",
}


def grams(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())]
    ngrams = (
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def rank_ngrams(counts, top_k):
    sorted_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:top_k])}


def test_predicts_nearest_profile_by_out_of_place_distance(spark):
    rows = [
        (n, generate_text(n, 1 + n, SYLLABLES[lang]).title(), lang, "web")
        for n in range(30)
        for lang in SYLLABLES
    ]
    rows += [
        *edge_case_rows(),
        (90, "ᚠᚢᚦ", None, "web"),
        (91, "42", "digits", "web"),
        (92, "́", None, "web"),
    ]
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, _ in rows:
        counts_by_lang[lang] += grams(text)
    profiles = {lang: rank_ngrams(counts_by_lang[lang], 60) for lang in SYLLABLES}

    docs = documents(spark, rows)
    predictions = records(
        identify_languages(docs, learn_profiles(docs, grams=60), grams=25),
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        doc_profile = rank_ngrams(grams(row["text"]), 25)
        distance, lang = min(
            (
                sum(
                    abs(profile[ngram] - rank) if ngram in profile else 60
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / 60 / len(doc_profile)))
            if doc_profile
            else ("und", 0)
        )
        assert (row["lang_pred"], row["score"]) == expected


def test_empty_training_set_or_input(spark):
    profiles = learn_profiles(documents(spark, []))
    predictions = records(
        identify_languages(documents(spark, edge_case_rows()), profiles),
        "lang_pred",
        "score",
    )
    assert {(row["lang_pred"], row["score"]) for row in predictions} == {("und", 0)}
    assert records(identify_languages(documents(spark, []), profiles)) == []


def test_held_out_accuracy(spark, sample_folder):
    predictions = queries.document_languages(spark, sample_folder).toArrow()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions.to_pylist()
    )
    held_out = predictions.join(
        run_duckdb_query("SELECT doc_id, lang FROM documents", sample_folder), "doc_id"
    ).to_pandas()
    held_out = held_out[held_out["held_out"]]
    assert (
        len(held_out) > 150
        and (held_out["lang"] == held_out["lang_pred"]).mean() > 0.95
    )
