"""Tests for source mixing: targets against a reference redistribution, and systematic sampling guarantees."""

import math
import os
from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    records,
    count_by_columns,
)
from tests.networks import create_df
from voltfare.llm import queries
from voltfare.llm.mixing import (
    LONG_DOCS_PER_SOURCE,
    MixConfig,
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
)

WEIGHTS_SCHEMA = "source string, weight double"


def expected_source_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        size_per_weight = remaining_budget / sum(
            weights[name] for name in sizes if name not in capped
        )
        targets = {
            name: 3 * sizes[name] if name in capped else size_per_weight * weights[name]
            for name in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 3 * sizes[name]}
        ):
            return targets
        capped |= over_cap


def assert_sequential_sampling(docs):
    """Check each document's expected and actual copies by replaying one source against its remaining target."""
    position, remaining_target, remaining_size = (
        Decimal(docs[0].offset) / 10**9,
        docs[0].target,
        docs[0].source_size,
    )
    rate = remaining_target / remaining_size
    for doc in sorted(
        (doc for doc in docs if doc.size), key=lambda doc: (-doc.size, doc.lot)
    ):
        remaining_size -= doc.size
        is_long = doc.size * LONG_DOCS_PER_SOURCE > doc.source_size
        expected = min(max(rate, 0), 3)
        if is_long:
            errors = [
                max(
                    size - remaining_target,
                    remaining_target - size - 3 * remaining_size,
                    0,
                )
                for size in range(0, 4 * doc.size, doc.size)
            ]
            best_copies = [
                copies for copies, error in enumerate(errors) if error == min(errors)
            ]
            expected = min(max(expected, best_copies[0]), best_copies[-1])
        assert float(doc.expected) == pytest.approx(expected, abs=1e-9)
        assert doc.copies == math.floor(position + doc.expected) - math.floor(position)
        position, remaining_target = (
            position + doc.expected,
            remaining_target - doc.copies * doc.size,
        )
        rate = remaining_target / remaining_size if is_long and remaining_size else rate


def test_sources_reach_capped_targets_regardless_of_partitioning(
    spark, set_conf, without_broadcasts
):
    rng = Random(1)
    sources = ["hot"] * 12 + ["Zeta", "alpha", "é", "\U0001f600", "～"]
    rows = [
        (n, generate_text(n, rng.randint(1, 300)), "en", rng.choice(sources))
        for n in range(900)
    ] + list(set(edge_case_rows()))
    docs_df = documents(spark, rows)

    def collect_plan(df):
        seed = lit(MixConfig().seed)
        plan_df = plan_mix(df, assign_cyclic_weights(df, (5, 2, 1)))
        hash_columns = {
            "lot": xxhash64(seed, "row"),
            "offset": pmod(xxhash64(seed, "source"), 10**9),
        }
        return (
            plan_df.withColumns(hash_columns)
            .select("row.doc_id", "*")
            .drop("row")
            .collect()
        )

    plan = collect_plan(docs_df)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len((row[1] or "").encode().split())) for row in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in group) for name, group in by_source.items()}
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = expected_source_targets(
        sizes, {name: (5, 2, 1)[index % 3] for index, name in enumerate(sorted_sources)}
    )
    assert 1 < sum(targets[name] == 3 * sizes[name] for name in sizes) < len(sizes)
    for name, group in by_source.items():
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(targets[name]))
            for row in group
        )
        assert_sequential_sampling(group)
        assert abs(sum(row.copies - row.expected for row in group)) < 1
        assert (
            sum(row.size * row.copies for row in group)
            == pytest.approx(targets[name], rel=0.01)
            or len(group) < 9
        )
        assert abs(sum(row.size * row.copies for row in group) - targets[name]) <= max(
            row.size for row in group
        )

    set_conf("spark.sql.shuffle.partitions", "7")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert Counter(collect_plan(docs_df.repartition(5))) == Counter(plan)


def test_mix_repeats_full_rows_and_excludes_unweighted_sources(spark):
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("books", 1.0), (None, 1.0), ("web", 0.0), ("", None), ("absent", 9.0)],
    )
    mixed = records(
        mix_sources(
            documents(spark, edge_case_rows()),
            weights_df,
            MixConfig(budget=10, max_repeats=2),
        )
    )
    expected = [
        row[:2] for row in edge_case_rows() if row[1] and row[3] in ("books", None)
    ]
    assert count_by_columns(mixed, "doc_id", "text") == Counter(expected * 2)


def test_source_dominated_by_duplicates_reaches_target(
    spark, set_conf, without_broadcasts
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(0, generate_text(0, 10), f"lang{n % 7}", "web") for n in range(400)]
    rows += [
        (n, generate_text(n, 10), "en", "web" if n <= 20 else "books")
        for n in range(1, 201)
    ]
    docs_df = documents(spark, rows)
    weights_df = create_df(spark, WEIGHTS_SCHEMA, [("web", 1.0), ("books", 1.0)])

    planned_copies = (
        plan_mix(docs_df, weights_df).groupBy("source").agg(F.sum("copies")).collect()
    )
    mixed = records(mix_sources(docs_df, weights_df))
    assert (
        dict(planned_copies)
        == Counter(row["source"] for row in mixed)
        == {"web": 300, "books": 300}
    )
    repartitioned = records(mix_sources(docs_df.repartition(5), weights_df))
    assert count_by_columns(repartitioned, "doc_id", "lang") == count_by_columns(
        mixed, "doc_id", "lang"
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "", "en", "web")]], ids=["no documents", "no words"]
)
def test_empty_input_returns_no_rows(spark, rows):
    docs_df = documents(spark, rows)
    assert (
        records(mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))) == []
    )


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_query_meets_targets_within_tolerance_for_small_sources(spark, tables):
    mixed = queries.source_mix(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], tables)
    ).toPandas()
    totals = mixed.groupby("source").agg({"taken": "sum", "target": "first"})
    assert ((totals["taken"] / totals["target"] - 1).abs() <= 0.05).all()
    assert (
        totals["target"].sum() == pytest.approx(mixed["size"].sum())
        and (mixed["taken"] <= 3 * mixed["size"]).all()
    )
