"""Helpers for comparing a job's output with its DuckDB reference query."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the extracts in `source_dir`."""
    # Use one thread: with several, one of these queries returned a different result in about 1 run in 50.
    with duckdb.connect(config={"threads": 1}) as connection:
        for extract_path in Path(source_dir).glob("*.parquet"):
            file_pattern = (
                extract_path / "*.parquet" if extract_path.is_dir() else extract_path
            )
            connection.execute(
                f"CREATE VIEW {extract_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql).arrow())


def _row_counts(table: pa.Table, columns: list[str]) -> Counter:
    return Counter(zip(*(table[column].to_pylist() for column in columns)))


def assert_matches_sql(result_df: DataFrame, sql: str, source_dir: str | Path) -> int:
    """Assert that column names, types and rows (in any order) match the query, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, source_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema.types} {actual.column_names} differs from {expected.schema.types} {expected.column_names}"
    actual_rows = _row_counts(actual, actual.column_names)
    expected_rows = _row_counts(expected, actual.column_names)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (
        f"{extra.total()} extra rows, such as {sorted(extra, key=repr)[:2]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )
    return actual.num_rows
