"""Lagged features over each session's lookback window: the user's immediately preceding sessions."""

from pyspark.sql import DataFrame

from shortlist.functions.sql import exprs
from shortlist.operators.joins import lookup_join
from shortlist.operators.partitions import repartition_evenly
from shortlist.sessions.log import CHUNK_WINDOW, actions, chunk_sessions
from shortlist.sources.tables import APPLY, LIKE, VIEW

WINDOW = 5

# Approximate cap on sessions per task, since a task holds the window counts for all of its sessions in memory.
_SESSIONS_PER_TASK = 50_000

# Aggregates that count actions by type.
TYPE_COUNTS = [
    f"count_if(action_type = {action}) AS action_{action}"
    for action in (APPLY, VIEW, LIKE)
]

PROFILE_ATTRIBUTES = [
    "area_id",
    "region_id",
    "employment",
    "work_schedule",
    "work_experience",
    "name",
    "company_id",
    "currency_code",
]


def _lag_window_sql(window: int) -> str:
    return f"OVER ({CHUNK_WINDOW} RANGE BETWEEN {window} PRECEDING AND 1 PRECEDING)"


def build_window_features(log: DataFrame, window: int = WINDOW) -> DataFrame:
    """Compute action counts by type and lag positions for each session and vacancy in its lookback window.

    `lag_hist` is the position of the first session containing the vacancy, counted from the start of the window.
    `nearest_lag` is the position of the last such session, counted back from the current session.
    """
    session_cols = ["user_id", "stretch", "ordinal", "session_id"]
    history_expr = f"collect_list(struct(ordinal AS earlier, vacancy_id, action_type)) {_lag_window_sql(window)} AS gathered"
    chunks = chunk_sessions(log, window, "vacancy_id", "action_type")
    with_history = repartition_evenly(
        chunks, ["user_id", "stretch"], 1000, _SESSIONS_PER_TASK
    ).selectExpr("*", history_expr)
    prior_sessions = with_history.filter("NOT is_copy").selectExpr(
        *session_cols, "inline(gathered)"
    )
    lag_exprs = [
        f"int(min(earlier) - greatest(ordinal - {window}, 0) + 1) AS lag_hist",
        "int(ordinal - max(earlier)) AS nearest_lag",
    ]
    features = (
        actions(prior_sessions)
        .groupBy(*session_cols, "vacancy_id")
        .agg(*exprs(*lag_exprs, *TYPE_COUNTS))
    )
    return features.drop("stretch", "ordinal")


def build_window_profile(
    log: DataFrame, vacancies: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Compute attribute modes and the pay range of the catalogue vacancies in each session's lookback window.

    Ties for the mode resolve to the smallest value. Sessions with no catalogue vacancy in their window are dropped.
    """
    enriched = lookup_join(
        actions(chunk_sessions(log, window, "vacancy_id")),
        vacancies,
        "vacancy_id",
        "left",
    )
    mode_exprs = [
        f"mode({attribute}, true) {_lag_window_sql(window)} AS {attribute}"
        for attribute in PROFILE_ATTRIBUTES
    ]
    compensation_exprs = [
        f"{agg_func}(compensation_{bound}) {_lag_window_sql(window)} AS {bound}_{agg_func}"
        for bound in ("from", "to")
        for agg_func in ("min", "max")
    ]
    profiles = enriched.selectExpr(
        "user_id",
        "session_id",
        *mode_exprs,
        *compensation_exprs,
        "pos = 0 AND NOT is_copy AS is_first",
    )
    return profiles.filter("is_first AND name IS NOT NULL").drop("is_first")
