"""Tests for quality rules: text metrics, filtering decisions and cascade ordering."""

import re
import time
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    run_duckdb_query,
    documents,
    edge_case_rows,
    generate_text,
    records,
    count_by_columns,
)
from voltfare.llm import queries
from voltfare.llm.quality import TextMetrics, apply_rules, filter_by_rules, plan_cascade

CLEAN_TEXT = generate_text(1, 80)
# Synthetic low-quality texts, keyed by the rule that each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(1, 10)] * 8),
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 5,
    "one_word_dominates": CLEAN_TEXT.replace(" ", " spam "),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefghijk "),
    "few_letters": CLEAN_TEXT + " " + " ".join(map(str, range(1000, 1030))),
    "shouting": generate_text(1, 80, "да не жи ло му").upper(),
}


@given(st.text("ab É😀#|\n\t\r\x0b\x1c ", max_size=60))
def test_text_metrics_match_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    covered = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for n in range(3)
    }
    duplicate_count = sum(line in lines[:index] for index, line in enumerate(lines))
    expected = [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        duplicate_count,
        len(covered),
    ]
    assert [
        getattr(TextMetrics(text.encode()), name) for name in queries.BASE_COUNTS
    ] == expected


def test_overlapping_repeats_count_each_word_once():
    assert TextMetrics(b"a a a a x b c d y b c d").n_repeat_words == 10


def test_rules_reject_low_quality_text_and_keep_clean_text(spark):
    rows = [
        (n, text, name, "web")
        for n, (name, text) in enumerate(LOW_QUALITY_TEXTS.items())
    ] + [(20, CLEAN_TEXT, None, None)]
    docs_df = documents(spark, rows + edge_case_rows())
    result = records(apply_rules(docs_df, report=["n_words"]), "kept")
    assert all(
        row["rejected_by"] == row["lang"]
        for row in result
        if row["doc_id"] in range(21)
    )
    expected = Counter([(20,), (-6,), (-6,), (-7,), (-7,), (-5,), (None,)])
    assert (
        count_by_columns((row for row in result if row["kept"]), "doc_id") == expected
    )
    assert count_by_columns(records(filter_by_rules(docs_df)), "doc_id") == expected
    assert {row["n_words"] for row in result if row["doc_id"] in (-1, -2, -3)} == {0}


def test_rules_are_ordered_by_remaining_rejections_per_cost(spark):
    rules = {
        "never": lambda metrics: False,
        "slow": lambda metrics: time.sleep(0.03) or metrics.n_words <= 35,
        "covered_by_cheap": lambda metrics: time.sleep(0.005) or metrics.n_words <= 20,
        "cheap": lambda metrics: metrics.n_words <= 25,
    }
    docs_df = documents(
        spark, [(n, generate_text(n, n), "en", "web") for n in range(1, 41)]
    )
    assert plan_cascade(docs_df, rules) == [
        "cheap",
        "slow",
        "never",
        "covered_by_cheap",
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = {"always": lambda metrics: True, "must_not_run": lambda metrics: 1 / 0}
    assert (
        records(
            filter_by_rules(documents(spark, edge_case_rows()), rules, sample_rows=0)
        )
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert records(apply_rules(documents(spark, []))) == []


def test_query_matches_labels(spark, sample_folder):
    verdicts = queries.quality_verdicts(spark, sample_folder).toArrow()
    labelled = verdicts.join(
        run_duckdb_query("FROM labels", sample_folder), "doc_id", join_type="inner"
    ).to_pandas()
    assert (
        labelled["kept"] == (~labelled["base_failed"] & (labelled["quality"] == 1))
    ).all()
