"""Read the users CSV."""

import logging
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from eventstrata.runtime import create_empty_df
from eventstrata.schemas import SILVER_SCHEMA, RAW_USER_SCHEMA, USER_PROVENANCE_COLUMNS
from eventstrata.sources import files
from eventstrata.sources.inference import make_unique_name

log = logging.getLogger(__name__)

SAMPLING_RATIO = 0.2

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreCorruptFiles": False,
}

BY_HEADER = "header"

# The schema of a users file: explicit, string columns named by the header, or inferred (None).
UserColumns = StructType | Literal["header"] | None


def read_users(
    spark: SparkSession, path: str, schema: UserColumns = BY_HEADER
) -> DataFrame:
    """Read one row per line of the users CSV, skipping blank lines and headers.

    By default, columns are named by the header, may be in any order and are read as strings. An
    extra column whose name is reserved by the silver layer gets an underscore appended. The read
    fails if headers differ between files or from an explicit `schema`. With `schema=None`, types
    are inferred from a 20% sample; numeric ids then lose their leading zeros, and values that
    don't match the inferred type become null.

    A missing path logs a warning and returns an empty DataFrame, so events can still be
    processed. Any other error is raised.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    explicit_schema = schema if isinstance(schema, StructType) else None
    try:
        if schema is None:
            raw_df = reader.csv(path, inferSchema=True, samplingRatio=SAMPLING_RATIO)
        else:
            raw_df = reader.csv(path, schema=explicit_schema, enforceSchema=False)
    except AnalysisException as error:
        if not (files.is_missing_path_error(error) or files.is_no_files_error(error)):
            raise
        log.warning("There is no users file at %s; every country will be unknown", path)
        return create_empty_df(spark, explicit_schema or RAW_USER_SCHEMA)
    if not raw_df.columns:
        return create_empty_df(spark, RAW_USER_SCHEMA)
    required_columns = RAW_USER_SCHEMA.names
    if missing := set(required_columns) - set(map(str.lower, raw_df.columns)):
        raise ValueError(f"the header of {path} lacks {', '.join(sorted(missing))}")
    reserved_names = {*SILVER_SCHEMA.names, *USER_PROVENANCE_COLUMNS} - set(
        required_columns
    )
    # Drop the repeated header rows in concatenated files.
    row_values = array(*(col(name).cast("string") for name in required_columns))
    users_df = raw_df.filter(row_values != lit(required_columns))
    return users_df.toDF(
        *(make_unique_name(name, reserved_names) for name in raw_df.columns)
    )
