"""Tests for ranked search against a brute-force reference that uses integer scores."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import run_duckdb_query, documents, edge_case_rows, generate_text
from tests.networks import create_df
from voltfare.llm import queries
from voltfare.llm.search import (
    IMPACT_UNITS,
    Postings,
    TilingConfig,
    search,
    tokenize,
    tile_scores,
)

ITEMS_SCHEMA = "item_id bigint, text string"
DUPLICATE_TEXT = generate_text(1, 40)
ROWS = [
    (37 * n % 211, f"the {generate_text(n, 5 + 7 * (n % 30))}", "en", "web")
    for n in range(120)
] + edge_case_rows()
ROWS += [
    (doc_id, DUPLICATE_TEXT, "en", "web") for doc_id in (None, *range(1_040, 1_000, -1))
]
ROWS += [(None, "solo act", None, None), (500, "SOLO_act", None, None)]
ITEMS = [(n, generate_text(n, 3 + 4 * n).upper().replace(" ", "-")) for n in range(12)]
ITEMS += [
    (20, None),
    (21, ""),
    (22, "?!"),
    (23, "unheard"),
    (24, "the the THE"),
    (25, "été ÉTÉ 日本語 12345"),
]
ITEMS += [
    (None, DUPLICATE_TEXT),
    (26, "solo"),
    (26, "word"),
    ITEMS[3],
    (27, generate_text(27, 3_000)),
]


def terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_ranking(rows, items):
    docs = [
        (row[0], term_freq, term_freq.total())
        for row in rows
        if (term_freq := Counter(terms(row[1])))
    ]
    total_terms = sum(doc[2] for doc in docs)
    doc_freq = Counter(term for doc in docs for term in doc[1])

    def score_document(query_terms, term_freq, length):
        length_norm = 10 + 90 * length * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * term_freq[term] // (1000 * term_freq[term] + 8 * length_norm))
            for term in query_terms & term_freq.keys()
        )

    for item_id, text in set(items):
        query_terms = set(terms(text))
        ranked = sorted(
            (-score_document(query_terms, term_freq, length), doc_id is None, doc_id)
            for doc_id, term_freq, length in docs
        )
        yield from (
            (item_id, rank, hit[2], -hit[0])
            for rank, hit in enumerate(ranked[:10], start=1)
            if hit[0]
        )


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(queries=3, docs=13, terms=50, block_bytes=16_000)],
)
def test_ranks_and_scores_match_reference_regardless_of_tiling(
    spark, without_broadcasts, tiling
):
    hits = search(
        documents(spark, ROWS).repartition(3),
        documents(spark, ITEMS, ITEMS_SCHEMA),
        tiling=tiling,
    ).collect()
    assert Counter(map(tuple, hits)) == Counter(reference_ranking(ROWS, ITEMS))
    assert sorted(hit.doc_id for hit in hits if hit.item_id is None) == list(
        range(1_001, 1_011)
    )


@given(st.text())
def test_tokenize_matches_reference_regex(text):
    assert tokenize(text.encode()) == [term.encode() for term in terms(text)]


def test_scores_are_exact_beyond_double_precision():
    count = 400_001
    weight = 29_999
    impact = IMPACT_UNITS - 1
    query, doc = (
        Postings.of(np.arange(count), np.full(count, value), np.array([count]))
        for value in (weight, impact)
    )
    assert (
        tile_scores(query, doc, max_terms=count).item()
        == count * weight * impact
        > 2**53
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], ITEMS), (ROWS, []), (ROWS[:3], [(1, "?")])]
)
def test_no_matches_returns_empty_result_with_schema(spark, rows, items):
    hits_df = search(documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items))
    assert hits_df.collect() == []
    assert hits_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_duckdb_query(queries.BENCHMARK_SEARCH_SQL, sample_folder)
    assert len(expected) > 100
    assert_same_rows(queries.benchmark_search(spark, sample_folder), expected)
