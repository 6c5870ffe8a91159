"""Loading, validation and reshaping of sessions and their actions.

A session row holds three parallel arrays with one element per action. Rows with the same session_id are
duplicates. Arguments named `rows` may contain duplicates; arguments named `log` are deduplicated and include
`session_end`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.operators.numbering import number_rows, number_rows_by_group
from shortlist.sources.storage import exists, read_bytes
from shortlist.sources.tables import SESSION_TABLES, Tables

SESSION_KEY = ["session_id", "user_id"]
ACTION_LISTS = ["vacancy_id", "action_type", "action_dt"]

# Sort order of a user's sessions. session_id breaks ties between sessions with the same end time.
SESSION_ORDER = ["session_end", "session_id"]
OLDEST_FIRST = "session_end, session_id"
NEWEST_FIRST = "session_end DESC, session_id DESC"

# Window spec for the output of `chunk_sessions`, and the number of sessions per chunk.
CHUNK_WINDOW = "PARTITION BY user_id, stretch ORDER BY ordinal"
_SESSIONS_PER_CHUNK = 128

# Sidecar file in a stored log that holds the fingerprint of its source tables. Table readers ignore it.
SOURCES_FILE = "_sources"

_VALIDATION_ERROR_SQL = """CASE
    WHEN NOT coalesce(size(vacancy_id) = size(action_type) AND size(vacancy_id) = size(action_dt), false)
        THEN 'its lists differ in length'
    WHEN NOT coalesce(user_id RLIKE r'^u_[0-9]+\\z' AND forall(vacancy_id, id -> id RLIKE r'^v_[0-9]+\\z'), false)
        THEN 'an id lacks its number'
END"""


def validate_sessions(rows: DataFrame) -> None:
    """Raise if any row is malformed. Jobs call this first so that bad input never destroys their previous output."""
    invalid_rows = rows.selectExpr(
        "session_id", f"{_VALIDATION_ERROR_SQL} AS fault"
    ).filter("fault IS NOT NULL")
    count, example = invalid_rows.selectExpr(
        "count(*)", "min(struct(session_id, fault))"
    ).first()
    if count:
        raise ValueError(
            f"{count} malformed session rows, such as {example.session_id}: {example.fault}"
        )


def with_session_end(rows: DataFrame) -> DataFrame:
    """Add `session_end`, the latest action timestamp. The arrays need not be sorted by time."""
    return rows.withColumn("session_end", F.array_max("action_dt"))


def session_log(rows: DataFrame) -> DataFrame:
    """Deduplicate sessions and add `session_end`. Only columns used downstream are shuffled."""
    return with_session_end(rows).dropDuplicates(SESSION_KEY)


def load_full_log(tables: Tables) -> DataFrame:
    """Load the log of both session tables, using the stored session_log table if present to skip deduplication.

    Raises if the stored log is stale, meaning the session tables also exist and do not match its fingerprint.
    """
    if not tables.has("session_log"):
        return session_log(tables.session_rows())
    if all(map(tables.has, SESSION_TABLES)):
        fingerprint_path = f"{tables.path('session_log')}/{SOURCES_FILE}"
        stored_fingerprint = (
            read_bytes(tables.spark, fingerprint_path).decode()
            if exists(tables.spark, fingerprint_path)
            else None
        )
        if stored_fingerprint != tables.fingerprint(*SESSION_TABLES):
            raise ValueError(
                f"{tables.path('session_log')} is out of date; make it again with session_log_table"
            )
    return tables.read("session_log")


def union_session_logs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both tables into one deduplicated log, setting `in_test` for sessions that appear in `test`."""
    rows = train.selectExpr("*", "false AS in_test").unionByName(
        test.selectExpr("*", "true AS in_test")
    )
    dedup_aggs = [
        f"first({column}) AS {column}" for column in [*ACTION_LISTS, "session_end"]
    ]
    return (
        with_session_end(rows)
        .groupBy(SESSION_KEY)
        .agg(*exprs(*dedup_aggs, "max(in_test) AS in_test"))
    )


def actions(sessions: DataFrame) -> DataFrame:
    """Explode the action arrays into one row per action with its index `pos`, keeping all other columns.

    The arrays are indexed rather than zipped so that column pruning can skip unused ones.
    """
    other_columns = [column for column in sessions.columns if column != "vacancy_id"]
    exploded = sessions.selectExpr(
        *other_columns, "posexplode(vacancy_id) AS (pos, vacancy_id)"
    )
    select_exprs = [
        f"{column}[pos] AS {column}" if column in ACTION_LISTS else column
        for column in other_columns
    ]
    return exploded.selectExpr(*select_exprs, "pos", "vacancy_id")


def explode_dated_actions(log: DataFrame) -> DataFrame:
    """Return one row per action with its date and `time_pos`, its chronological position in the session."""
    sorted_actions = "sort_array(arrays_zip(action_dt, pos, vacancy_id, action_type))"
    indexed = log.selectExpr("*", "sequence(0, size(action_dt) - 1) AS pos")
    return indexed.selectExpr(
        "*", f"posexplode({sorted_actions}) AS (time_pos, action)"
    ).selectExpr(
        "session_id",
        "action.pos",
        "user_id",
        *(f"action.{column}" for column in ACTION_LISTS),
        "time_pos",
        "session_end",
        "date(action.action_dt) AS action_date",
    )


def chunk_sessions(log: DataFrame, lookback: int, *columns: str) -> DataFrame:
    """Split sessions into chunks, keeping `columns`, for windows that look back at most `lookback` sessions.

    Partitioning a window by user alone would put all of a crawler's sessions in one task. Instead, each user's
    sessions get a zero-based `ordinal` and are split into small chunks, each prefixed with copies of the preceding
    `lookback` sessions. Apply window functions over CHUNK_WINDOW, then drop the rows flagged `is_copy`.
    """
    numbered = number_rows_by_group(
        log.select("user_id", *SESSION_ORDER, *columns),
        ["user_id"],
        SESSION_ORDER,
        "ordinal",
    )
    first_chunk = f"ordinal DIV {_SESSIONS_PER_CHUNK}"
    last_chunk = f"(ordinal + {lookback}) DIV {_SESSIONS_PER_CHUNK}"
    replicated = numbered.selectExpr(
        "*", f"explode(sequence({first_chunk}, {last_chunk})) AS stretch"
    )
    return replicated.selectExpr("*", f"stretch <> {first_chunk} AS is_copy")


def split_by_time(log: DataFrame, train_percent: int = 70) -> DataFrame:
    """Number sessions by end time and flag exactly the first `train_percent` percent, rounded down, as `is_train`."""
    numbered, count = number_rows(
        log.select(*SESSION_KEY, "session_end"), SESSION_ORDER, "pos"
    )
    return numbered.selectExpr("*", f"pos < {count * train_percent // 100} AS is_train")
