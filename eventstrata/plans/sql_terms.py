"""DuckDB SQL fragments that mirror the library's logic, used to build the `_SQL` constants.

Table fragments are parenthesised subqueries for use in a FROM clause.
"""

EVENT_COLUMNS = "event_id, user_id, event_type, event_ts, value"

UTC_DATE = "CAST(event_ts AT TIME ZONE 'UTC' AS DATE)"

WEEK_START = "CAST(date_trunc('week', event_date) AS DATE)"

ACTIVITY_METRICS = """
    count(event_id) AS total_events, coalesce(sum(value), 0) AS total_value,
    count(*) FILTER (is_purchase) AS total_purchases, count(DISTINCT user_id) AS unique_users"""

TYPED_USER_COLUMNS = r"""
    nullif(user_id, '') AS user_id, nullif(country, '') AS country,
    CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') AND signup_date >= '0001'
         THEN TRY_CAST(signup_date AS DATE) END AS signup_date"""


def cleaned(events: str, tie_breaker: str = "event_id") -> str:
    """Return SQL that deduplicates events to their latest version and normalises them."""
    return f"""(
    SELECT * REPLACE (upper(event_type) AS event_type, coalesce(value, 0) AS value),
           {UTC_DATE} AS event_date
    FROM (SELECT * FROM {events} QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_ts DESC NULLS LAST, value DESC NULLS LAST, user_id DESC NULLS LAST,
                 event_type DESC NULLS LAST, {tie_breaker} DESC NULLS LAST) = 1))"""


def build_user_dimension(raw_users: str) -> str:
    """Return SQL that casts raw user records and deduplicates them to one row per user."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY user_id) AS source_rows
    FROM (SELECT {TYPED_USER_COLUMNS} FROM {raw_users}) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY signup_date NULLS LAST, country NULLS LAST) = 1)"""


def enrich_events(bronze: str, users: str, *extra_columns: str) -> str:
    """Return SQL for silver: bronze joined to users, with `extra_columns` from either side."""
    return f"""(
    SELECT b.user_id, event_id, event_type, event_ts, value, event_date,
           coalesce(country, 'UNKNOWN') AS country, signup_date,
           coalesce(event_type = 'PURCHASE', false) AS is_purchase,
           CAST(event_date - signup_date AS INTEGER) AS days_since_signup
           {"".join(f", {name}" for name in extra_columns)}
    FROM {bronze} b LEFT JOIN {users} u ON b.user_id = u.user_id WHERE event_date IS NOT NULL)"""


def merge_batch(target: str, batch: str, scope_column: str = "event_date") -> str:
    """Return SQL that upserts `batch` into `target`.

    Existing rows are deduplicated only if their `scope_column` value appears in the batch.
    """
    return f"""(
    WITH incoming AS {batch},
    marked AS (
        SELECT *, EXISTS (SELECT 1 FROM incoming i WHERE i.{scope_column} IS NOT DISTINCT FROM s.{scope_column})
               AS competes, false AS is_new
        FROM {target} s
        UNION ALL BY NAME SELECT *, true AS competes, true AS is_new FROM incoming)
    SELECT * EXCLUDE (competes, is_new) FROM marked
    QUALIFY NOT competes OR row_number() OVER (
        PARTITION BY event_id, competes
        ORDER BY event_ts DESC NULLS LAST, value DESC NULLS LAST, is_new DESC) = 1)"""


def aggregate_activity(silver: str) -> str:
    """Return SQL that aggregates activity metrics by date and country."""
    return (
        f"(SELECT event_date, country, {ACTIVITY_METRICS} FROM {silver} GROUP BY 1, 2)"
    )


def rounded_mean(expr: str) -> str:
    """Return SQL for the mean of non-negative integers, rounded half up to two decimals."""
    hundredths = f"(200 * sum({expr}) + count({expr})) // nullif(2 * count({expr}), 0)"
    return f"CAST({hundredths} AS DOUBLE) / 100"


def join_gold_tables(silver: str) -> str:
    """Return SQL for the combined metrics of both gold tables, by date and country."""
    days_to_purchase = (
        "CASE WHEN is_purchase AND days_since_signup >= 0 THEN days_since_signup END"
    )
    return f"""(
    SELECT event_date, country, {ACTIVITY_METRICS},
           {rounded_mean(days_to_purchase)} AS avg_days_to_purchase
    FROM {silver} GROUP BY 1, 2)"""


def sessionize(events: str) -> str:
    """Return SQL that selects events with a timestamp and user ID and adds `session_number`."""
    return f"""(
    SELECT *, CAST(count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS INTEGER)
           AS session_number
    FROM (
        SELECT *, coalesce(epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (
                      PARTITION BY user_id ORDER BY event_ts) > 1800000000, true) AS opens
        FROM {events} WHERE event_ts IS NOT NULL AND user_id <> ''))"""


def records(
    predicate: str = "true", quoted_numbers: bool = False, lines: str = "event_lines"
) -> str:
    """Return SQL that parses `lines` matching `predicate`, keeping each record's JSON `object`."""
    number_pattern = "NaN|-?Infinity" + (r"|-?\d+(\.\d+)?" if quoted_numbers else "")
    return rf"""(
    WITH documents AS (
        SELECT *, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS document
        FROM {lines} WHERE regexp_matches(line, '\S') AND {predicate}),
    objects AS (
        SELECT file_name, batch_date, line, unnest(CASE
            WHEN json_type(document) = 'OBJECT' THEN [document]
            WHEN json_type(document) = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]') ELSE [NULL] END) AS object
        FROM documents),
    texts AS (
        SELECT *, object ->> 'event_ts' AS sent_time, object ->> 'value' AS sent_value
        FROM objects),
    typed AS (
        SELECT *, CASE
            WHEN json_type(object, 'event_ts') IN ('BIGINT', 'UBIGINT')
            THEN to_timestamp(TRY_CAST(sent_time AS BIGINT))
            WHEN regexp_full_match(sent_time, '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(sent_time AS TIMESTAMP WITH TIME ZONE)
            WHEN regexp_full_match(sent_time, '\d{{4}}-\d\d-\d\d([T ][\d:.]+)?')
            THEN TRY_CAST(sent_time AS TIMESTAMP) AT TIME ZONE 'UTC' END AS event_ts,
        CASE WHEN json_type(object, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(sent_value, '{number_pattern}')
             THEN TRY_CAST(sent_value AS DOUBLE) END AS value
        FROM texts)
    SELECT file_name, batch_date, line, object, object ->> 'event_id' AS event_id,
           object ->> 'user_id' AS user_id, object ->> 'event_type' AS event_type, event_ts, value,
           object ->> 'channel' AS channel,
           CASE WHEN object IS NULL THEN 'malformed'
                WHEN sent_time IS NOT NULL AND event_ts IS NULL THEN 'bad_timestamp'
                WHEN sent_value IS NOT NULL AND value IS NULL THEN 'bad_value' END AS reason
    FROM typed)"""


def ingest_lines(predicate: str = "true", lines: str = "event_lines") -> str:
    """Return SQL for the valid, cleaned events parsed from `lines` matching `predicate`."""
    parsed = records(predicate, lines=lines)
    return cleaned(f"(SELECT {EVENT_COLUMNS} FROM {parsed} WHERE reason IS NULL)")


def count_rows_by_layer(rejected: str, bronze: str, silver: str) -> str:
    """Return SQL that counts rows per layer and date, using distinct lines for quarantine."""
    return f"""(
    WITH gold AS {join_gold_tables(silver)}, stored AS (
        SELECT 'quarantine' AS layer, event_date
        FROM (SELECT DISTINCT line, {UTC_DATE} AS event_date FROM {rejected})
        UNION ALL SELECT 'bronze', event_date FROM {bronze}
        UNION ALL SELECT 'silver', event_date FROM {silver}
        UNION ALL SELECT 'gold_activity', event_date FROM gold
        UNION ALL SELECT 'gold_days', event_date FROM gold WHERE avg_days_to_purchase IS NOT NULL)
    SELECT layer, event_date, count(*) AS row_count FROM stored GROUP BY 1, 2)"""


_CSV_CELL_PATTERN = '("[^"]*"|[^,]*)'

CSV_CELLS = f"""(
    SELECT trim(cells.a, '"') AS user_id, trim(cells.b, '"') AS country,
           trim(cells.c, '"') AS signup_date, line_id
    FROM (SELECT regexp_extract(line || ',,,', '^{_CSV_CELL_PATTERN},{_CSV_CELL_PATTERN},{_CSV_CELL_PATTERN},', ['a', 'b', 'c'])
                 AS cells, line_id
          FROM user_lines WHERE trim(line) <> '' AND line <> 'user_id,country,signup_date'))"""

CSV_USERS = build_user_dimension(CSV_CELLS)

HISTORY = f"(SELECT *, {UTC_DATE} AS event_date FROM stored_events)"

# Stored events with a timestamp and a non-empty user ID.
USER_EVENTS = f"(SELECT * FROM {HISTORY} WHERE event_ts IS NOT NULL AND user_id <> '')"

BATCH = cleaned(f"(SELECT {EVENT_COLUMNS} FROM raw_events)")

LATE_BATCH = cleaned(f"(SELECT {EVENT_COLUMNS} FROM late_events)")

USERS = build_user_dimension("user_ref")

CORRECTED_USERS = f"""(
    SELECT user_id, if(c.user_id IS NULL, u.country, c.country) AS country,
           if(c.user_id IS NULL, u.signup_date, c.signup_date) AS signup_date,
           CASE WHEN c.user_id IS NULL THEN 'kept' WHEN u.user_id IS NULL THEN 'inserted'
                ELSE 'updated' END AS action
    FROM {USERS} u FULL JOIN (
        SELECT {TYPED_USER_COLUMNS} FROM user_updates WHERE user_id <> ''
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
    ) c USING (user_id))"""

SILVER = enrich_events(HISTORY, USERS)
