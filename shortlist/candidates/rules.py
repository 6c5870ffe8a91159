"""Rule-based recommenders that rank each user's candidates without training.

Each takes one row per user-vacancy pair and returns user_id and `predictions`, in rank order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.candidates.sources import explode_retrieved_lists
from shortlist.functions.sql import exprs
from shortlist.operators.topk import collect_top_k
from shortlist.sessions.interactions import PAIR, pair_states
from shortlist.sessions.log import actions
from shortlist.sources.tables import APPLY, FACTOR, RETRIEVERS

# Number of recommendations delivered per user.
LIST_LENGTH = 100

# In `by_grade`, a vacancy that was only retrieved ranks between those viewed and those applied to.
_RETRIEVED_GRADE = 1.5


def build_pair_states_with_retrieval(
    session_rows: DataFrame, retrieved_lists: DataFrame
) -> DataFrame:
    """Build the state of each pair acted on or retrieved, with nullable tower_pos, factor_pos and factor_distance."""
    pos_exprs = [
        f"min(pos) FILTER (WHERE retriever = '{retriever}') AS {retriever}_pos"
        for retriever in RETRIEVERS
    ]
    distance_sql = (
        f"min(distance) FILTER (WHERE retriever = '{FACTOR}') AS factor_distance"
    )
    retrieved_pairs = (
        explode_retrieved_lists(retrieved_lists)
        .groupBy(PAIR)
        .agg(*exprs(*pos_exprs, distance_sql))
    )
    return pair_states(actions(session_rows)).join(retrieved_pairs, PAIR, "full")


def by_history(states: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank liked vacancies first, then viewed, then already applied to; most recent first within each group."""
    priority = f"CASE WHEN min_action_type = {APPLY} THEN 2 WHEN last_like_dt IS NULL THEN 1 ELSE 0 END"
    history = states.filter("min_action_type IS NOT NULL")
    return collect_top_k(
        history,
        "user_id",
        f"{priority}, last_action_dt DESC, vacancy_id",
        k,
        predictions="vacancy_id",
    )


def by_blend(states: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank the latest likes, then the latest views, then the two-tower list, excluding vacancies already applied to."""
    eligible = states.filter(
        f"coalesce(min_action_type <> {APPLY}, tower_pos IS NOT NULL)"
    )
    order = (
        "last_like_dt DESC NULLS LAST, if(last_like_dt IS NULL, last_view_dt, NULL) DESC NULLS LAST, "
        "if(min_action_type IS NULL, tower_pos, NULL), vacancy_id"
    )
    return collect_top_k(eligible, "user_id", order, k, predictions="vacancy_id")


def by_grade(states: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank vacancies that were only liked first, then viewed, then factorization candidates, then applied to."""
    eligible = states.filter(
        "min_action_type IS NOT NULL OR factor_distance IS NOT NULL"
    )
    grade = f"coalesce(min_action_type, {_RETRIEVED_GRADE}d)"
    order = f"{grade} DESC, last_action_dt DESC, factor_distance NULLS LAST, vacancy_id"
    return collect_top_k(eligible, "user_id", order, k, predictions="vacancy_id")


def rank_by_score(
    scored: DataFrame, score_col: str, count_col: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank by `score_col` descending. Also return `scores`, and each user's candidate count as `count_col`."""
    top_k = collect_top_k(
        scored,
        "user_id",
        f"{score_col} DESC, vacancy_id",
        k,
        predictions="vacancy_id",
        scores=score_col,
    )
    return (
        scored.groupBy("user_id")
        .agg(F.expr(f"count(*) AS {count_col}"))
        .join(top_k, "user_id")
    )


def fill_missing_users(recommendations: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per user in `users`, with an empty list for those without recommendations."""
    return users.join(recommendations, "user_id", "left").selectExpr(
        "user_id", "coalesce(predictions, array()) AS predictions"
    )
