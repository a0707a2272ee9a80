"""Helpers for comparing Spark results with reference SQL and with each other."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voltfare.queries import definitions
from voltfare.sources.schemas import INPUT_SCHEMAS

MAX_CONCURRENT_JOBS = 4


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(definitions.sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    sortable_fields = (
        field for field in expected.schema if not pa.types.is_list(field.type)
    )
    sort_keys = _ascending_sort_keys(
        [
            field.name
            for field in sorted(
                sortable_fields, key=lambda field: pa.types.is_floating(field.type)
            )
        ]
    )
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        _assert_same_values(actual[name], expected[name], name)


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual) == pc.list_value_length(expected), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    assert actual.is_null() == expected.is_null(), f"{name} has its nulls elsewhere"
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            1e-9,
            1e-9,
            equal_nan=False,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = df.select(*columns or df.columns).toArrow()
    sorted_table = table.sort_by(
        _ascending_sort_keys(table.column_names), null_placement="at_start"
    )
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def column_values(df: DataFrame, column: str, *order_by: str) -> list:
    """Return the values of ``column``, sorted by the ``order_by`` columns."""
    return [row[-1] for row in sorted_rows(df, *order_by, column)]


def _ascending_sort_keys(columns: list[str]) -> list[tuple[str, str]]:
    return [(name, "ascending") for name in columns]


@contextmanager
def computed_ahead(
    jobs: Mapping[Hashable, Callable[[], DataFrame]],
) -> Iterator[Callable[[Hashable], pa.Table]]:
    """Yield a lookup of job results by key. Each call prefetches the next few, as small jobs mostly wait on Spark."""
    keys, futures = list(jobs), {}

    def get_result(key: Hashable) -> pa.Table:
        for prefetch_key in keys[keys.index(key) :][:MAX_CONCURRENT_JOBS]:
            if prefetch_key not in futures:
                futures[prefetch_key] = pool.submit(
                    lambda job: job().toArrow(), jobs[prefetch_key]
                )
        return futures[key].result()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield get_result
