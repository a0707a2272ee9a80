"""Test corpora. All content, including personal data and credentials, is synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.networks import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that collide with the operators' own columns or need special handling.
CONFLICTING_COLUMNS = (
    "row set size score shard slot kept line words count copies node key license surrogates removed_lines lang_pred "
    "before item hash a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    """Generate text from random synthetic words, with almost no repeated word 5-grams."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(4)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and ids, and extreme ids."""
    return [
        (-1, None, None, None),
        (-2, "", "en", "web"),
        (-3, " \t\r\n\n", "en", "web"),
        (-4, "word", None, "web"),
        (-5, generate_text(-5, 60_000), "en", None),
        *[(-6, generate_text(600, 70), "en", "books")] * 2,
        (-7, generate_text(701, 80), "en", "books"),
        (-7, generate_text(702, 90), "en", "books"),
        (-(2**63), "größe 日本語 😀 \u0085 ÉTÉ", "en", "Ünï"),
        (2**63 - 1, "12345 ... !!!", "en", ""),
        (None, generate_text(800, 75), "en", "web"),
        (None, None, None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, adding each of ``CONFLICTING_COLUMNS`` with its name as its value."""
    return create_df(spark, schema, rows).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def records(df: DataFrame, *overwritten_columns: str) -> list[dict]:
    """Collect rows as dicts, asserting that the extra columns are preserved, except for ``overwritten_columns``."""
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    for name in set(CONFLICTING_COLUMNS) - set(overwritten_columns):
        assert set(table[name].to_pylist()) <= {name}
    return table.to_pylist()


def count_by_columns(rows: Iterable[dict], *columns: str) -> Counter:
    """Count the rows for each combination of values in the given columns."""
    return Counter(tuple(row[column] for column in columns) for row in rows)


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()
