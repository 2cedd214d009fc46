"""Check that every query with a reference SQL statement matches DuckDB's result for it."""

import inspect

import pytest

from eventstrata.plans import layers
from eventstrata.plans.catalogue import discover_queries
from tests.compare import assert_same_table, run_duckdb_query

CASES = [
    pytest.param(query, statement, id=name)
    for name, query in discover_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
] + [
    pytest.param(
        layers.gold_custom_sql, layers.GOLD_EVENT_MIX_SQL, id="gold_custom_sql"
    )
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_duckdb_on_sample_data(spark, data_root, query, statement):
    data_dir = str(data_root / "sf0.001")
    assert_same_table(query(spark, data_dir), run_duckdb_query(data_dir, statement))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_duckdb_on_edge_cases_in_non_utc_time_zone(
    spark, configure, awkward_data, query, statement
):
    # This zone has a fractional-hour UTC offset and a DST transition within the data's date range.
    configure("spark.sql.session.timeZone", "America/St_Johns")
    assert_same_table(
        query(spark, awkward_data), run_duckdb_query(awkward_data, statement)
    )
