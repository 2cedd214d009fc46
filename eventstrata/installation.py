"""Deployment configuration: storage paths, input schemas and custom metrics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventstrata.jobs.lake import Lake
from eventstrata.operators.quarantine import get_quarantine_table
from eventstrata.operators.users import user_dimension
from eventstrata.schemas import EVENT_SCHEMA, build_schema
from eventstrata.sources.events import EventFormat
from eventstrata.sources.table import DatedTable
from eventstrata.sources.users import BY_HEADER, UserColumns, read_users

try:
    import yaml
except ImportError:
    yaml = None

INFERRED = "inferred"

# Required path settings and their help text.
PATH_SETTINGS = {
    "raw_events": "the folder of JSON-lines events",
    "users": "the users CSV",
    "output": "the root of bronze, silver and gold",
    "quarantine": "the table for corrupt records",
}

# Optional settings and their help text.
OPTIONAL_SETTINGS = {
    "zone": "the time zone in which days are cut; by default UTC",
    "event_fields": 'further fields of events to keep, such as "channel string, items int"',
    "user_columns": f"the users CSV's columns in that form, or `{INFERRED}`; by default all text",
}


@dataclass(frozen=True)
class Site:
    """A deployment's `PATH_SETTINGS`, `OPTIONAL_SETTINGS` and custom gold `metrics`."""

    spark: SparkSession
    raw_events: str
    users: str
    output: str
    quarantine: str
    zone: str = "UTC"
    event_fields: str | None = None
    user_columns: str | None = None
    metrics: Mapping[str, str] = field(default_factory=dict)

    def lake(self) -> Lake:
        """Return the lake containing the bronze, silver and gold tables."""
        return Lake(self.spark, self.output, self.metrics)

    def rejects(self) -> DatedTable:
        """Return the quarantine table."""
        return get_quarantine_table(self.spark, self.quarantine)

    def event_format(self) -> EventFormat:
        """Return the format used to parse event files, including any extra fields."""
        extra_fields = (
            StructType.fromDDL(self.event_fields) if self.event_fields else ()
        )
        return EventFormat(build_schema(*EVENT_SCHEMA, *extra_fields), self.zone)

    def users_schema(self) -> UserColumns:
        """Return the users CSV schema in the form that `read_users` expects."""
        if self.user_columns == INFERRED:
            return None
        return StructType.fromDDL(self.user_columns) if self.user_columns else BY_HEADER

    def load_users(self) -> DataFrame:
        """Load the user dimension from the current users file."""
        return user_dimension(read_users(self.spark, self.users, self.users_schema()))


def read_settings(path: str) -> dict[str, Any]:
    """Read `PATH_SETTINGS` (under `paths`), `OPTIONAL_SETTINGS` and `metrics` from a YAML file."""
    if yaml is None:
        raise ValueError("reading a settings file needs the package PyYAML")
    try:
        document = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
        raw_settings = {**document, **document.get("paths", {})}
        metrics = {**document.get("metrics", {})}
    except (OSError, yaml.YAMLError) as error:
        raise ValueError(str(error)) from error
    except TypeError as error:
        raise ValueError(
            f"{path}, its `paths` and its `metrics` must be mappings"
        ) from error
    settings = {
        name: str(raw_settings[name])
        for name in (*PATH_SETTINGS, *OPTIONAL_SETTINGS)
        if raw_settings.get(name)
    }
    return settings | {
        "metrics": {str(name): str(statement) for name, statement in metrics.items()}
    }
