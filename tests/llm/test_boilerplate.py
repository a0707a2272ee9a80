"""Tests for boilerplate removal, checked against exact distinct site counts."""

from collections import Counter, defaultdict

from pyspark.sql.functions import explode, lit, sequence, xxhash64

from tests.comparing import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    run_duckdb_query,
    documents,
    edge_case_rows,
    generate_text,
    records,
    count_by_columns,
)
from voltfare.llm import queries
from voltfare.llm.boilerplate import remove_boilerplate, find_boilerplate_lines


def test_removes_lines_by_site_count_not_document_count(spark, without_broadcasts):
    rows = [
        (
            n,
            f"{generate_text(n, 5)}\n  five sites \r\n\nfive sites",
            "en",
            f"site{n % 5}",
        )
        for n in range(20)
    ]
    rows += [
        (100 + n, f"four sites\n{generate_text(n + 50, 5)}\n", "en", f"site{n % 4}")
        for n in range(200)
    ]
    rows += [
        (400, "four sites\nfive sites", "en", None),
        (401, "five sites", "en", "site0"),
        *edge_case_rows(),
    ]
    rows += [
        (401, "another text\nfive sites", "en", "site0"),
        (None, "five sites\nno id", "en", "site1"),
        rows[0],
    ]

    sites_by_line = defaultdict(set)
    for _, text, _, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip()] |= {source} - {None}
    boilerplate_lines = {
        line for line, sites in sites_by_line.items() if line and len(sites) >= 5
    }
    assert boilerplate_lines == {"five sites"}

    def strip_boilerplate(text):
        return text and "\n".join(
            line for line in text.split("\n") if line.strip() not in boilerplate_lines
        )

    result = records(remove_boilerplate(documents(spark, rows)), "removed_lines")
    assert count_by_columns(result, "doc_id", "text") == Counter(
        (row[0], strip_boilerplate(row[1])) for row in rows
    )
    removed_lines = {row["doc_id"]: row["removed_lines"] for row in result}
    assert (removed_lines[0], removed_lines[400], removed_lines[-1]) == (
        [1, 3],
        [1],
        [],
    )


def test_only_lines_near_the_threshold_are_counted_exactly(spark):
    """With 256 registers, an estimate of 1,000 sites is off by dozens, so the sketch alone would misclassify lines."""
    site_counts = explode(lit([10, *range(990, 1011), 9000])).alias("line")
    lines_df = (
        spark.range(1)
        .select(site_counts)
        .select("line", explode(sequence(lit(1), "line")).alias("site"))
    )
    actual = sorted_rows(
        find_boilerplate_lines(
            lines_df.withColumn("site", xxhash64("line", "site")), 1000, sketch_bits=8
        )
    )
    assert actual[:-1] == [
        (site_count, site_count, True) for site_count in range(1000, 1011)
    ]
    assert (actual[-1][0], actual[-1][2]) == (9000, False)


def test_empty_input(spark):
    assert records(remove_boilerplate(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_duckdb_query(queries.BOILERPLATE_FREE_TEXTS_SQL, sample_folder)
    assert_same_rows(queries.boilerplate_free_texts(spark, sample_folder), expected)
