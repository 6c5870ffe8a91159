"""Prediction targets: the apply actions in each user's last session.

A target user has at least two sessions and an apply action in the last one, which is their target session.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.ids import is_held_out
from shortlist.functions.sql import exprs
from shortlist.operators.joins import lookup_join
from shortlist.sessions.log import (
    CHUNK_WINDOW,
    SESSION_KEY,
    actions,
    chunk_sessions,
    with_session_end,
)
from shortlist.sources.tables import APPLY


def target_sessions(rows: DataFrame) -> DataFrame:
    """Return one row per target user with session_id, session_end, dt, targets, target_id and is_test.

    `dt` is the session's end date and `target_id` is its first target. Partial aggregation reduces each task's
    rows to one per user before the only shuffle. Duplicates affect neither the maximum nor the check for two
    distinct session ids, so the input needs no deduplication.
    """
    applied_vacancies = (
        f"filter(vacancy_id, (vacancy, pos) -> action_type[pos] = {APPLY})"
    )
    users = (
        with_session_end(rows)
        .groupBy("user_id")
        .agg(
            *exprs(
                f"max(struct(session_end, session_id, {applied_vacancies} AS targets)) AS last",
                "min(session_id) <> max(session_id) AS came_back",
            )
        )
    )
    last_sessions = users.filter("came_back AND size(last.targets) > 0").selectExpr(
        "user_id",
        "last.*",
        "date(last.session_end) AS dt",
        "last.targets[0] AS target_id",
    )
    return last_sessions.withColumn("is_test", is_held_out())


def exclude_target_sessions(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all users' sessions, excluding the target sessions."""
    return log.join(targets.select(SESSION_KEY), SESSION_KEY, "left_anti")


def get_sessions_before_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the target users' sessions, excluding their target sessions."""
    target_keys = targets.selectExpr("user_id", "session_id AS target_session")
    return lookup_join(
        rows, target_keys, "user_id", "left_semi", "session_id <> target_session"
    )


def target_counts(targets: DataFrame) -> DataFrame:
    """Count the users who have each vacancy as their first target, as `times_target`."""
    return targets.groupBy(F.expr("target_id AS vacancy_id")).agg(
        F.expr("count(*) AS times_target")
    )


def target_concentration(targets: DataFrame) -> DataFrame:
    """Count the vacancies targeted by n users, with the cumulative count and share of targets for n or more."""
    frequencies = (
        target_counts(targets)
        .groupBy("times_target")
        .agg(F.expr("count(*) AS n_vacancies"))
    )
    # N targets have fewer than sqrt(2N) distinct counts, so the unpartitioned window stays small.
    cumulative_window = "OVER (ORDER BY times_target DESC)"
    target_sum = "sum(times_target * n_vacancies)"
    return frequencies.selectExpr(
        "*",
        f"sum(n_vacancies) {cumulative_window} AS vacancies_at_least",
        f"{target_sum} {cumulative_window} / {target_sum} OVER () AS target_share_at_least",
    )


def applies_after_first_session(log: DataFrame) -> DataFrame:
    """Return every apply action after a user's first session, with the previous session's end time."""
    previous_end = f"lag(session_end) OVER ({CHUNK_WINDOW}) AS previous_session_end"
    sessions = chunk_sessions(log, 1, "vacancy_id", "action_type").selectExpr(
        "*", previous_end
    )
    applies = actions(sessions.filter("ordinal > 0 AND NOT is_copy")).filter(
        f"action_type = {APPLY}"
    )
    return applies.select(
        "session_id",
        "pos",
        "user_id",
        "vacancy_id",
        "session_end",
        "previous_session_end",
    )
