"""Test helpers for building rows, files and DataFrames."""

import json
import os
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventstrata.operators.dedup import with_event_date
from eventstrata.schemas import EVENT_SCHEMA


def march(day: int) -> date:
    return date(2026, 3, day)


def at(day: int, time: str = "12:00") -> datetime:
    """Return a UTC timestamp on the given day of March 2026."""
    return datetime.fromisoformat(f"{march(day)}T{time}").replace(tzinfo=UTC)


def event(
    event_id: str | None,
    event_ts: datetime | None,
    value: float | None = 1.0,
    user: str | None = "u",
    kind: str | None = "VIEW",
) -> tuple:
    return event_id, user, kind, event_ts, value


def make_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def bronze_rows(spark: SparkSession, *events: tuple) -> DataFrame:
    return with_event_date(make_df(spark, list(events), EVENT_SCHEMA))


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def bag(*rows: tuple) -> Counter:
    return Counter(rows)


def to_json_line(row: tuple | str) -> str:
    if isinstance(row, str):
        return row
    return json.dumps(
        dict(zip(EVENT_SCHEMA.names, row, strict=True)), default=datetime.isoformat
    )


def write_lines(path: Path, *rows: tuple | str) -> str:
    """Write events and raw lines to a JSON Lines file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{to_json_line(row)}\n" for row in rows), encoding="utf-8")
    return str(path.parent)


def list_data_files(directory: Path | str) -> set[Path]:
    """List Parquet files recursively. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def list_all_files(directory: Path | str) -> set[Path]:
    """List all files under a directory recursively."""
    return {
        Path(parent, name) for parent, _, names in os.walk(directory) for name in names
    }


def write_corrupt_parquet(directory: Path | str) -> Path:
    """Write an invalid Parquet file of dummy bytes to a directory and return its path."""
    path = Path(directory) / "damaged.parquet"
    path.write_bytes(b"not parquet at all")
    return path


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
