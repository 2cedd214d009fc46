"""Tests for the CLI. All events, including the corrupt one, are synthetic."""

import pytest

from eventstrata.cli import main
from eventstrata.installation import PATH_SETTINGS
from eventstrata.jobs.lake import Lake
from eventstrata.jobs.medallion import CorruptThresholdError
from tests.builders import at, bag, event, march, collect_rows, write_lines

HEADER = "user_id,country,signup_date"


@pytest.fixture
def paths(tmp_path):
    write_lines(
        tmp_path / "raw_events" / "a.jsonl", event("a", at(2)), event("b", at(3), "2")
    )
    write_lines(tmp_path / "users", HEADER, "u,FR,")
    return [f"--{name.replace('_', '-')}={tmp_path / name}" for name in PATH_SETTINGS]


@pytest.fixture
def published(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "output"))
    return lambda: collect_rows(lake.gold(), "event_date", "country", "total_value")


def test_maintenance_commands_update_gold(tmp_path, paths, published):
    main(["run", *paths])
    assert published() == bag((march(2), "FR", 1.0))
    main(["replay", *paths])
    assert published() == bag((march(2), "FR", 1.0), (march(3), "FR", 2.0))
    write_lines(tmp_path / "users", HEADER, "u,DE,")
    main(["backfill", *paths, "2026-03-03", "2026-03-04"])
    main(["compact", *paths])
    assert published() == bag((march(2), "FR", 1.0), (march(3), "DE", 2.0))
    main(["reenrich", *paths])
    assert published() == bag((march(2), "DE", 1.0), (march(3), "DE", 2.0))

    write_lines(tmp_path / "users", HEADER, "u,BR,")
    main(["expire", *paths, "2026-03-03"])
    main(["repair", *paths])
    assert published() == bag((march(2), "DE", 1.0), (march(3), "BR", 2.0))


def test_follow_sweep_and_erase_commands(tmp_path, paths, published):
    main(["follow", *paths])
    write_lines(tmp_path / "raw_events" / "a.jsonl", event("only-if-read-again", at(9)))
    write_lines(tmp_path / "raw_events" / "b.jsonl", event("a", at(4), 5.0))
    main(["follow", *paths])
    assert published() == bag((march(2), "FR", 1.0), (march(4), "FR", 5.0))
    main(["sweep", *paths])
    assert published() == bag((march(4), "FR", 5.0))
    write_lines(tmp_path / "leavers.txt", "u")
    main(["erase", *paths, str(tmp_path / "leavers.txt")])
    assert published() == bag()


@pytest.mark.usefixtures("spark")
def test_run_fails_above_corrupt_threshold(paths):
    with pytest.raises(CorruptThresholdError):
        main(["run", *paths, "--max-corrupt-share", "0.4"])
    main(["run", *paths, "--max-corrupt-share", "0.4", "--infer-schema"])


def test_cli_options_override_config_file(tmp_path, paths, published):
    yaml = pytest.importorskip("yaml")
    settings = {
        "paths": {name: str(tmp_path / name) for name in PATH_SETTINGS},
        "zone": "Etc/GMT-12",
    }
    settings["paths"]["users"] = str(tmp_path / "missing")
    (tmp_path / "site.yaml").write_text(yaml.safe_dump(settings))
    main(["run", "--config", str(tmp_path / "site.yaml"), paths[1]])
    assert published() == bag((march(3), "FR", 1.0))


def test_configured_metrics_refresh_on_every_change(spark, tmp_path, paths):
    yaml = pytest.importorskip("yaml")
    metrics = {
        "spend": "SELECT event_date, user_id, sum(value) AS sum FROM {silver} GROUP BY ALL"
    }
    (tmp_path / "site.yaml").write_text(
        yaml.safe_dump({"paths": {}, "metrics": metrics})
    )
    cli_args = ["--config", str(tmp_path / "site.yaml"), *paths]
    spend_table = Lake(spark, str(tmp_path / "output"), metrics).metrics["spend"]

    main(["run", *cli_args])
    assert collect_rows(spend_table.read()) == bag((march(2), "u", 1.0))
    write_lines(
        tmp_path / "raw_events" / "b.jsonl",
        event("c", at(2)),
        event("d", at(4), user="v"),
    )
    main(["follow", *cli_args])
    assert collect_rows(spend_table.read()) == bag(
        (march(2), "u", 2.0), (march(4), "v", 1.0)
    )
    write_lines(tmp_path / "leavers.txt", "u")
    main(["erase", *cli_args, str(tmp_path / "leavers.txt")])
    assert collect_rows(spend_table.read()) == bag((march(4), "v", 1.0))


@pytest.mark.parametrize(
    "user_columns",
    ["plan string, user_id string, country string, signup_date string", "inferred"],
)
def test_extra_fields_and_columns_propagate_to_silver(
    spark, tmp_path, paths, user_columns
):
    line = '{"event_id": "c", "user_id": "u", "event_ts": "2026-03-04", "value": "1", "items": 2}'
    write_lines(tmp_path / "raw_events" / "a.jsonl", event("a", at(2)), line)
    write_lines(tmp_path / "users", f"plan,{HEADER}", "gold,u,FR,")
    for command in ("follow", "replay"):
        main(
            [
                command,
                *paths,
                "--event-fields",
                "items int",
                "--user-columns",
                user_columns,
            ]
        )
    silver_df = Lake(spark, str(tmp_path / "output")).silver.read_evolved()
    assert collect_rows(silver_df, "items", "plan") == bag((None, "gold"), (2, "gold"))


@pytest.mark.parametrize(
    "text", ["- a list", "paths: here", "metrics: [x]", "paths: {"]
)
def test_rejects_invalid_config_file(tmp_path, paths, text):
    (tmp_path / "site.yaml").write_text(text)
    with pytest.raises(SystemExit):
        main(["run", "--config", str(tmp_path / "site.yaml"), *paths])


def test_error_lists_missing_paths(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--users", "users.csv"])
    assert "raw_events, output, quarantine" in capsys.readouterr().err


def test_lists_queries_and_saves_result(spark, awkward_data, tmp_path, capsys):
    main(["list"])
    assert "user_dimension " in capsys.readouterr().out
    main(["query", "user_dimension", awkward_data, "--save", str(tmp_path / "result")])
    assert "source_rows" in spark.read.parquet(str(tmp_path / "result")).columns
