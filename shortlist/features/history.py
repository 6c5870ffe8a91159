"""Frequency and recency features for user-vacancy interactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.operators.joins import lookup_join
from shortlist.operators.numbering import number_rows_by_group
from shortlist.operators.topk import top_rows
from shortlist.sessions.interactions import PAIR
from shortlist.sessions.log import actions

RECENT_SESSIONS = 10


def rank_actions_by_recency(actions_df: DataFrame, by: str, rank_col: str) -> DataFrame:
    """Rank actions newest first within each user and `by` group. Return the pair columns, `by` and `rank_col`."""
    # The hash tiebreaker only serves to spread large numbers of identical actions across partitions.
    projected = actions_df.selectExpr(
        *PAIR, by, "action_dt", "hash(session_id, pos) AS tie"
    )
    ranked = number_rows_by_group(
        projected, ["user_id", by], [F.desc("action_dt"), "vacancy_id", "tie"], rank_col
    )
    return ranked.select(*PAIR, by, rank_col)


def number_actions_by_type(log: DataFrame) -> DataFrame:
    """Return each action with `actions_back`, the number of newer actions of the same type by the same user."""
    return rank_actions_by_recency(actions(log), "action_type", "actions_back")


def build_position_features(log: DataFrame) -> DataFrame:
    """Compute `n_actions` and the latest action's `actions_back` per user, vacancy and action type."""
    aggregates = exprs("count(*) AS n_actions", "min(actions_back) AS actions_back")
    return number_actions_by_type(log).groupBy(*PAIR, "action_type").agg(*aggregates)


def compute_session_recency(
    log: DataFrame, n_sessions: int = RECENT_SESSIONS
) -> DataFrame:
    """Return the age of the latest session containing each user-vacancy pair, for ages below `n_sessions`.

    A session's age is the number of the user's sessions that end strictly later, so tied end times share an age.
    """
    latest = top_rows(
        log.select("user_id", "session_end"), "user_id", "session_end DESC", n_sessions
    )
    ages = latest.groupBy("user_id", "session_end").agg(F.expr("min(rank) - 1 AS age"))
    recent_sessions = lookup_join(
        log.select("user_id", "session_end", "vacancy_id"),
        ages,
        ["user_id", "session_end"],
    )
    return (
        actions(recent_sessions).groupBy(PAIR).agg(F.expr("min(age) AS sessions_back"))
    )
