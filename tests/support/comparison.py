"""Helpers for comparing Spark results with DuckDB SQL run on the same dataset."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
