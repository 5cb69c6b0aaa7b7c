"""Helpers for comparing results against DuckDB queries and brute-force reference implementations."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests import brute_force


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(field.type) for field in actual.schema] == [
        _normalize_type_name(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_cols = [
        field.name
        for field in actual.schema
        if "double" in _normalize_type_name(field.type)
    ]
    actual, expected = (_sort_table(table, double_cols) for table in (actual, expected))
    for name in actual.column_names:
        actual_values, expected_values = (
            actual[name].to_pylist(),
            expected[name].to_pylist(),
        )
        if name in double_cols:
            assert [value is None for value in actual_values] == [
                value is None for value in expected_values
            ], name
            np.testing.assert_allclose(
                np.array(actual_values, float),
                np.array(expected_values, float),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif mismatches := [
            i
            for i in range(len(actual_values))
            if actual_values[i] != expected_values[i]
        ]:
            first_mismatch = [
                table.slice(mismatches[0], 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, first {first_mismatch[0]} against {first_mismatch[1]}"
            )


def assert_kmeans_quality(matrix: np.ndarray, labels, k: int) -> None:
    """Assert that no cluster is empty, the fit has converged, and inertia is at most 3% above the k-means++ median."""
    labels = np.asarray(labels)
    assert sorted(set(labels)) == list(range(k))
    assert brute_force.nearest_centroid_agreement(matrix, labels) >= 0.99
    assert brute_force.inertia(
        matrix, labels
    ) <= 1.03 * brute_force.median_kmeans_inertia(matrix, k)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_column_in_file_order(folder: str, column: str) -> list:
    return [
        value
        for part in sorted(Path(folder).glob("part-*"))
        for value in pq.read_table(part)[column].to_pylist()
    ]


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{_normalize_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_table(table: pa.Table, exclude_cols: list[str]) -> pa.Table:
    sort_keys = [repr(row) for row in table.drop_columns(exclude_cols).to_pylist()]
    return table.take(
        pa.array(sorted(range(table.num_rows), key=sort_keys.__getitem__), pa.int64())
    )
