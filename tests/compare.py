"""Compare a DataFrame with the result of a DuckDB reference query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: Path | str, query: str) -> pa.Table:
    """Run `query` with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert list(map(_normalize_nullability, actual.schema.types)) == list(
        map(_normalize_nullability, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_nullability(kind: pa.DataType) -> pa.DataType:
    """Make list elements nullable, since Spark can mark them non-nullable but DuckDB never does."""
    return pa.list_(kind.value_type) if pa.types.is_list(kind) else kind


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = (
        field for field in table.schema if not pa.types.is_nested(field.type)
    )
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
