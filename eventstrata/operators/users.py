"""Build the user dimension, apply updates to it and track its history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    lead,
    lit,
    lower,
    max_by,
    regexp_replace,
    row_number,
    struct,
    trim,
    when,
)

from eventstrata.functions.dates import parse_strict_date
from eventstrata.functions.values import (
    quoted_col,
    country_or_unknown,
    empty_to_null,
    is_non_empty,
)
from eventstrata.operators.dedup import deduplicate_by_key
from eventstrata.operators.skew import with_slices
from eventstrata.operators.timelines import as_of_join
from eventstrata.schemas import UNKNOWN_COUNTRY, USER_SCHEMA, USER_UPDATE_SCHEMA

# Sort columns that determine a user's latest update; the greatest values take precedence.
UPDATE_ORDER = ("changed_at", "update_id")


def cast_user_columns(raw_users: DataFrame) -> DataFrame:
    """Convert empty strings to null and `signup_date` to a date or null. Values are not trimmed."""
    stringified = raw_users.withColumns(
        {name: col(name).cast("string") for name in USER_SCHEMA.names}
    )
    return stringified.withColumns(
        {
            "user_id": empty_to_null("user_id"),
            "country": empty_to_null("country"),
            "signup_date": parse_strict_date(col("signup_date")),
        }
    )


def user_dimension(raw_users: DataFrame) -> DataFrame:
    """Deduplicate to one typed row per user, so that joins never duplicate events.

    Keeps the entire row that sorts first by signup date and then country, with nulls last.
    `source_rows` is the user's row count before deduplication.
    """
    attribute_columns = [name for name in raw_users.columns if name != "user_id"]
    extra_columns = [
        quoted_col(name) for name in raw_users.columns if name not in USER_SCHEMA.names
    ]
    candidate = struct(
        isnull("signup_date"),
        "signup_date",
        isnull("country"),
        "country",
        *extra_columns
    )
    return (
        cast_user_columns(raw_users.filter(col("user_id").cast("string") != ""))
        .groupBy("user_id")
        .agg(F.min(candidate).alias("kept"), count("*").alias("source_rows"))
        .select(
            "user_id",
            *(col("kept")[name].alias(name) for name in attribute_columns),
            "source_rows"
        )
    )


def apply_updates(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each user's country and signup date from their latest update.

    The result retains that update's `changed_at` and `update_id`, so it can be passed back in as
    `users` and late-arriving older updates have no effect. `action` records whether a user was
    `kept` unchanged, `updated`, or `inserted` by an update.
    """
    if "action" not in users.columns:
        users = users.select(*USER_SCHEMA.names, lit("kept").alias("action"))
    changes = cast_user_columns(
        updates.filter(is_non_empty("user_id")).select(USER_UPDATE_SCHEMA.names)
    )
    latest = deduplicate_by_key(
        users.unionByName(changes, allowMissingColumns=True),
        ["user_id"],
        UPDATE_ORDER,
        was_listed=bool_or(col("action") != "inserted"),
    )
    action = (
        when(col("update_id").isNull(), "kept")
        .when(col("was_listed"), "updated")
        .otherwise("inserted")
    )
    return latest.select(*USER_SCHEMA.names, action.alias("action"), *UPDATE_ORDER)


def diagnose_unknown_countries(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Count rows and users per day by the outcome of the country lookup.

    `cause` is `known`, `no_user` (the event has no user id), `unlisted` (the user is not in the
    dimension) or `no_country` (the user's row has no country).
    """
    daily_counts = (
        bronze.filter(col("event_date").isNotNull())
        .groupBy("event_date", "user_id")
        .count()
    )
    user_countries = users.select("user_id", country_or_unknown().alias("country"))
    cause = (
        when(empty_to_null("user_id").isNull(), "no_user")
        .when(col("country").isNull(), "unlisted")
        .when(col("country") == UNKNOWN_COUNTRY, "no_country")
        .otherwise("known")
    )
    daily_total = F.sum("row_count").over(Window.partitionBy("event_date"))
    return (
        daily_counts.join(user_countries, "user_id", "left")
        .groupBy("event_date", cause.alias("cause"))
        .agg(F.sum("count").alias("row_count"), count("user_id").alias("users"))
        .withColumn("day_share", col("row_count") / daily_total)
    )


def find_near_match_user_ids(events: DataFrame, users: DataFrame) -> DataFrame:
    """Find user ids that match `users` only after normalizing padding, case and leading zeros.

    `listed_user_id` is the smallest matching id and `candidates` is the number of matches, so the
    mapping is unambiguous when `candidates` is 1.
    """
    cleaned_id = lower(trim("user_id"))
    normalized_id = regexp_replace(cleaned_id, r"\A0+(?=\d+\z)", "").alias("likeness")
    known_ids = users.groupBy(normalized_id).agg(
        F.min("user_id").alias("listed_user_id"), count("*").alias("candidates")
    )
    unmatched_ids = (
        events.filter(cleaned_id != "")
        .groupBy("user_id")
        .agg(count("*").alias("row_count"))
        .join(users, "user_id", "anti")
    )
    near_matches = unmatched_ids.select("*", normalized_id).join(known_ids, "likeness")
    return near_matches.select("user_id", "listed_user_id", "candidates", "row_count")


def with_country_as_of(
    events: DataFrame, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the user's `country` as of each event's timestamp, and the `update_id` that set it."""
    states = _build_country_states(users, updates).withColumnRenamed(
        "changed_at", "event_ts"
    )
    return as_of_join(events, states, "user_id", "event_ts").select(
        *events.columns,
        country_or_unknown("state.country").alias("country"),
        "state.update_id"
    )


def build_country_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 country history, versioned from 1, without gaps or overlaps.

    `valid_from` is null for the initial country, and `valid_to` is null for the current one.
    Consecutive runs of the same country are found within time slices and then merged, so that a
    user with very many updates is spread across tasks.
    """
    states = _build_country_states(users, updates)
    slice_window = Window.partitionBy("user_id", "slice").orderBy("changed_at")
    runs = (
        with_slices(states, "user_id", ["changed_at"])
        .withColumn(
            "is_move", ~lag("country").over(slice_window).eqNullSafe(col("country"))
        )
        .filter("is_move")
        .withColumn("position", row_number().over(slice_window))
        .withColumn("ends_at", lead("changed_at").over(slice_window))
    )
    return (
        runs.join(_resolve_slice_boundaries(runs), ["user_id", "slice"])
        .filter((col("position") > 1) | ~col("continues"))
        .select(
            "user_id",
            (col("offset") + col("position")).cast("int").alias("version"),
            "country",
            col("changed_at").alias("valid_from"),
            coalesce("ends_at", "next_move").alias("valid_to"),
        )
    )


def _resolve_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the per-slice metadata needed to merge a user's runs across slices.

    `continues` is true if the slice's first run extends the previous one, `offset` converts a
    run's position to its version, and `next_move` is the time of the first country change in a
    later slice.
    """
    slice_summaries = runs.groupBy("user_id", "slice").agg(
        count("*").alias("runs"),
        F.min(struct("position", "country", "changed_at", "ends_at")).alias("first"),
        max_by("country", "position").alias("last_country"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slice")
    later_slices_window = user_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = (
        lag("last_country").over(user_window).eqNullSafe(col("first.country"))
    )
    new_version_count = col("runs") - col("continues").cast("int")
    first_change_ts = when(col("continues"), col("first.ends_at")).otherwise(
        col("first.changed_at")
    )
    return slice_summaries.withColumn("continues", is_continuation).select(
        "user_id",
        "slice",
        "continues",
        (F.sum(new_version_count).over(user_window) - col("runs")).alias("offset"),
        F.min(first_change_ts).over(later_slices_window).alias("next_move"),
    )


def _build_country_states(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Union each user's initial country (null `changed_at`) with their deduplicated updates."""
    changes = updates.filter(is_non_empty("user_id")).select(
        "user_id", *UPDATE_ORDER, "country"
    )
    changes = deduplicate_by_key(changes, ["user_id", "changed_at"], ["update_id"])
    states = changes.unionByName(
        users.select("user_id", "country"), allowMissingColumns=True
    )
    return states.withColumn("country", country_or_unknown())
