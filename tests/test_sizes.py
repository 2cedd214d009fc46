"""Tests for the size check run before broadcasting any table that grows with the input."""

from pyspark.sql.functions import length, lit, repeat

from eventstrata.operators import sizes
from eventstrata.operators.sizes import fits_broadcast, is_small, measured_bytes
from eventstrata.operators.skew import filter_by, join_dimension
from eventstrata.runtime import materialise
from tests.builders import bag, make_df, get_physical_plan, collect_rows


def test_measured_bytes_includes_all_column_types(spark):
    schema = "`a.b` string, raw binary, n int, tags array<string>"
    df = make_df(
        spark, [("né", b"\xff\x00", 1, ["xyz"]), (None, None, None, None)], schema
    )
    assert measured_bytes(df) == 2 * 5 * 8 + 3 + 2 + len("[xyz]")
    assert measured_bytes(df.limit(0)) == 0


def test_table_that_is_small_only_on_disk_is_not_broadcast(spark):
    notes_df = spark.range(2000).withColumn("note", repeat(lit("x"), 20_000))
    notes_df = materialise(notes_df, "notes")
    fact_df = spark.range(1999, 2001)
    assert is_small(notes_df) and not fits_broadcast(notes_df)
    assert fits_broadcast(notes_df.select("id"))

    joined_df = join_dimension(fact_df, notes_df, "id").select("id", length("note"))
    assert sorted(map(tuple, joined_df.collect())) == [(1999, 20_000), (2000, None)]
    unmatched_df = filter_by(fact_df.withColumn("note", lit("x")), notes_df, "anti")
    assert collect_rows(unmatched_df) == bag((1999, "x"), (2000, "x"))
    assert "Broadcast" not in get_physical_plan(joined_df) + get_physical_plan(
        unmatched_df
    )


def test_table_size_is_cached_until_files_change(spark, tmp_path, monkeypatch):
    measured_row_counts = []
    monkeypatch.setattr(
        sizes, "measured_bytes", lambda df: measured_row_counts.append(df.count()) or 0
    )
    for _ in range(2):
        spark.range(5).write.mode("append").parquet(str(tmp_path))
        assert all(fits_broadcast(spark.read.parquet(str(tmp_path))) for _ in range(3))
    assert measured_row_counts == [5, 10]
