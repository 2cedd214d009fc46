"""Tests for reading event files and the users CSV. All input, valid or malformed, is synthetic."""

import math
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import LongType, StringType

from eventstrata.operators.users import cast_user_columns
from eventstrata.schemas import EVENT_SCHEMA, RAW_USER_SCHEMA, build_schema
from eventstrata.sources.events import (
    LINE_SCHEMA,
    EventFormat,
    parse_lines,
    read_events,
    read_lines,
)
from eventstrata.sources.inference import infer_event_schema
from eventstrata.sources.landing import land_event_lines, land_user_lines
from eventstrata.sources.users import BY_HEADER, read_users
from tests.builders import (
    at,
    bag,
    make_df,
    march,
    get_physical_plan,
    collect_rows,
    write_lines,
)

CSV_HEADER = "user_id,country,signup_date"


def parse(spark, lines, **form):
    """Parse lines, using each line's text as its file name to trace records to their input."""
    lines_df = make_df(spark, [(line, march(1), line) for line in lines], LINE_SCHEMA)
    return parse_lines(lines_df, EventFormat(**form))


def parse_json_field(spark, field_name, literals, **form):
    """Parse each JSON literal as `field_name` and map it to its (value, rejection reason)."""
    lines = {
        f'{{"event_id": "kept", "{field_name}": {literal}}}': literal
        for literal in literals
    }
    rows = collect_rows(
        parse(spark, lines, **form), "file_name", "event_id", field_name, "reason"
    )
    assert {row[1] for row in rows} == {"kept"}
    return {lines[line]: (value, reason) for line, _, value, reason in rows}


def test_parses_supported_timestamp_formats(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Jakarta")
    expected = {
        '"2026-03-02T10:00:00Z"': at(2, "10:00"),
        '"2026-03-02T05:30:00.123+05:30"': at(2, "00:00:00.123"),
        '"2026-03-02 10:00:00"': at(2, "10:00"),
        '"2026-03-02"': at(2, "00:00"),
        '"2026-03-02T10:00"': at(2, "10:00"),
        '"2026-03-02T10:00Z"': at(2, "10:00"),
        '"2026-03-02T10:00+07:00"': at(2, "03:00"),
        '"2026-03-02T10-0130"': at(2, "11:30"),
        '"20260302T100000Z"': at(2, "10:00"),
        '"20260302T100001,25"': at(2, "10:00:01.25"),
        "1772409600": at(2, "00:00"),
        "null": None,
    }
    actual = parse_json_field(spark, "event_ts", expected)
    assert actual == {
        literal: (timestamp, None) for literal, timestamp in expected.items()
    }


def test_timestamps_without_offset_use_event_format_time_zone(spark):
    literal = '"2026-03-02 10:00:00"'
    actual = parse_json_field(spark, "event_ts", [literal], zone="Asia/Jakarta")
    assert actual == {literal: (at(2, "03:00"), None)}


def test_rejects_invalid_timestamps(spark):
    strings = [
        "",
        "soon",
        "2026-02-30",
        "2026-03-02T27:00:00Z",
        "02/03/2026 10:00",
        "10:00",
    ]
    strings += [
        "2026-02-30T10:00Z",
        "2026-03-02T25:00Z",
        "2026-03-02T10:00+99:00",
        "20260302",
    ]
    literals = [
        *(f'"{text}"' for text in strings),
        '"1772409600"',
        '"2026"',
        "1772409600000",
        "true",
    ]
    assert parse_json_field(spark, "event_ts", literals) == dict.fromkeys(
        literals, (None, "bad_timestamp")
    )


def test_fallback_timestamp_parsing_does_not_mask_bad_value(spark):
    lines = ['{"event_ts": "2026-03-02T10:00Z", "value": "2"}']
    columns = ("event_ts", "value", "reason")
    assert collect_rows(parse(spark, lines), *columns) == bag(
        (at(2, "10:00"), None, "bad_value")
    )
    lenient_df = parse(spark, lines, quoted_numbers=True)
    assert collect_rows(lenient_df, *columns) == bag((at(2, "10:00"), 2.0, None))


def test_parses_numeric_values_and_rejects_others(spark):
    valid = {
        "3": 3.0,
        "-1.5e2": -150.0,
        '"Infinity"': math.inf,
        '"-Infinity"': -math.inf,
    }
    invalid = [
        '"30"',
        '""',
        '"free"',
        '"12,50"',
        "true",
        "[1]",
        '"+INF"',
        '"-INF"',
        '"+Infinity"',
    ]
    actual = parse_json_field(spark, "value", [*valid, *invalid, '"NaN"'])
    assert math.isnan(actual.pop('"NaN"')[0])
    assert actual == {
        **{literal: (value, None) for literal, value in valid.items()},
        **dict.fromkeys(invalid, (None, "bad_value")),
    }


def test_quoted_numbers_can_be_allowed(spark):
    invalid = ['"1e3"', '".5"', '"5."', '" 5"', '"5\\n"', '"12,50"', "true"]
    actual = parse_json_field(
        spark, "value", ['"30"', '"-0.5"', *invalid], quoted_numbers=True
    )
    assert actual == {
        '"30"': (30.0, None),
        '"-0.5"': (-0.5, None),
        **dict.fromkeys(invalid, (None, "bad_value")),
    }


def test_malformed_lines_keep_only_raw_text(spark):
    lines = [
        '{"event_id": "a", "value": 1',
        '{"event_id": "a"}{"event_id": "b"}',
        '{"event_id": "a"}] more',
        '{"event_id": "a\\q"}',
        '[{"event_id": "a"}, 1]',
        "plain text",
        "null",
    ]
    actual = collect_rows(
        parse(spark, lines), *EVENT_SCHEMA.names, "corrupt_record", "reason"
    )
    assert actual == bag(*((*[None] * 5, line, "malformed") for line in lines))


def test_array_elements_are_validated_individually(spark):
    line = '[{"event_id": "a", "value": 1}, {"event_id": "b", "value": "2"}]'
    actual = collect_rows(
        parse(spark, [line, "[]", "", "  "]), "event_id", "value", "corrupt_record"
    )
    assert actual == bag(("a", 1.0, None), ("b", None, line))


def test_accepts_missing_extra_and_string_coerced_fields(spark):
    lines = [
        "{}",
        '{"event_id": 7, "event_type": true, "VALUE": "x", "more": {"event_ts": "x"}}',
    ]
    assert collect_rows(parse(spark, lines), *EVENT_SCHEMA.names, "reason") == bag(
        (None, None, None, None, None, None), ("7", None, "true", None, None, None)
    )


def test_validates_additional_schema_fields(spark):
    lines = ['{"items": 2}', '{"items": "two"}', '{"items": "two", "value": "1"}']
    records_df = parse(
        spark,
        lines,
        schema=build_schema(*EVENT_SCHEMA, items=LongType()),
        quoted_numbers=True,
    )
    assert collect_rows(records_df, "items", "reason") == {
        (2, None): 1,
        (None, "bad_value"): 2,
    }


def test_schema_requires_event_fields_with_expected_types():
    with pytest.raises(ValueError, match="event_ts:timestamp"):
        EventFormat(build_schema(**dict.fromkeys(EVENT_SCHEMA.names, StringType())))


def test_filter_does_not_duplicate_json_parsing(spark, tmp_path):
    records_df = read_events(spark, write_lines(tmp_path / "a.jsonl", "{}"))
    plan = get_physical_plan(records_df.filter("reason IS NULL AND value > 0"))
    # Each line is parsed with event_ts; only uncommon timestamp formats need a reparse without it.
    assert plan.count("StructField(event_ts,TimestampType") == 1
    assert plan.count("columnNameOfCorruptRecord") == 2


def test_missing_and_empty_directories_have_no_records(spark, tmp_path, caplog):
    assert read_events(spark, str(tmp_path)).count() == 0
    assert read_events(spark, str(tmp_path / "missing")).count() == 0
    assert "does not exist" in caplog.text


def test_plain_files_preserve_source_file_name(spark, tmp_path):
    input_dir = write_lines(tmp_path / "web 1+%.jsonl", "{}")
    assert collect_rows(read_events(spark, input_dir), "file_name") == bag(
        ("web 1+%.jsonl",)
    )


@pytest.mark.parametrize("name", ["007", "_a/b=c %20"])
def test_landed_lines_round_trip_unchanged(spark, tmp_path, name):
    rows = [
        (' {"a": "ü\\n"} ', march(1), name),
        ("", march(2), name),
        ("", march(2), name),
    ]
    path = land_event_lines(make_df(spark, rows, LINE_SCHEMA), str(tmp_path / "landed"))
    assert collect_rows(read_lines(spark, path)) == bag(*rows)


def test_schema_inference_keeps_all_fields_and_renames_collisions(spark, tmp_path):
    line = '{"value": "1.5", "Value": 2, "country": "FR", "a.b": true, "more": {"k": 1, "K": 2}}'
    input_dir = write_lines(tmp_path / "a.jsonl", line)
    event_format = EventFormat(
        infer_event_schema(spark, input_dir, ["channel"]), quoted_numbers=True
    )
    record = read_events(spark, input_dir, event_format).first().asDict(recursive=True)
    assert {
        name: value for name, value in record.items() if value is not None
    }.items() >= {
        "value": 1.5,
        "Value_": 2,
        "country_": "FR",
        "a.b": True,
        "more": {"K": 2, "k_": 1},
    }.items()
    assert (record["channel"], record["reason"]) == (None, None)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_schema_inference_ignores_partition_columns(spark, tmp_path):
    write_lines(tmp_path / "batch_date=2026-03-01" / "a.jsonl", '{"event_id": "a"}')
    assert infer_event_schema(spark, str(tmp_path)) == EVENT_SCHEMA


def test_schema_inference_defaults_to_event_schema_without_input(spark, tmp_path):
    assert infer_event_schema(spark, str(tmp_path)) == EVENT_SCHEMA
    assert infer_event_schema(spark, str(tmp_path / "missing")) == EVENT_SCHEMA


def test_parses_users_csv_edge_cases(spark, tmp_path):
    lines = [
        "007,NA,2026-01-05,surplus",
        '"u"," a, b",""',
        "",
        CSV_HEADER,
        "short",
        ",,2026-1-5",
    ]
    users_df = cast_user_columns(
        read_users(spark, write_lines(tmp_path / "users.csv", CSV_HEADER, *lines))
    )
    assert collect_rows(users_df) == bag(
        ("007", "NA", date(2026, 1, 5)),
        ("u", " a, b", None),
        ("short", None, None),
        (None, None, None),
    )


def test_each_landed_users_part_file_has_a_header(spark, tmp_path):
    lines_df = make_df(
        spark, [(CSV_HEADER,), *((f"u{n},FR,",) for n in range(20))], "line string"
    )
    path = land_user_lines(lines_df.repartition(5), str(tmp_path / "users"))
    assert read_users(spark, path).count() == 20


def test_infers_user_column_types_from_sample(spark, tmp_path):
    lines = (f"FR,{n},2026-01-05,{n / 2}" for n in range(200))
    input_dir = write_lines(
        tmp_path / "users.csv", "country,user_id,signup_date,credit", *lines
    )
    users_df = read_users(spark, input_dir, schema=None)
    assert [dtype for _, dtype in users_df.dtypes] == [
        "string",
        "int",
        "date",
        "double",
    ]
    assert ("7", date(2026, 1, 5)) in collect_rows(
        cast_user_columns(users_df), "user_id", "signup_date"
    )
    assert users_df.count() == 200


@pytest.mark.parametrize("schema", [BY_HEADER, RAW_USER_SCHEMA, None])
def test_missing_users_file_is_logged_and_read_as_empty(
    spark, tmp_path, caplog, schema
):
    users_df = read_users(spark, str(tmp_path / "missing.csv"), schema)
    assert (users_df.schema, users_df.count()) == (RAW_USER_SCHEMA, 0)
    assert "no users file" in caplog.text


def test_header_schema_mismatch_fails_instead_of_swapping_columns(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "users.csv", "country,user_id,signup_date", "FR,u,"
    )
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_users(spark, input_dir, RAW_USER_SCHEMA).collect()


def test_user_columns_are_matched_by_header_and_read_as_strings(spark, tmp_path):
    header = "signup_date,plan,value,country,user_id"
    users_df = read_users(
        spark, write_lines(tmp_path / "users.csv", header, ",01,2,FR,007", header)
    )
    assert users_df.columns == ["signup_date", "plan", "value_", "country", "user_id"]
    assert collect_rows(users_df) == bag((None, "01", "2", "FR", "007"))


def test_rejects_users_csv_missing_required_column(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks signup_date"):
        read_users(
            spark, write_lines(tmp_path / "users.csv", "user_id,country", "u,FR")
        )
