"""Aggregations of the session log to one row per user-vacancy pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.ids import is_hash_sampled
from shortlist.functions.sql import exprs
from shortlist.operators.joins import lookup_join
from shortlist.operators.numbering import dense_index
from shortlist.sessions.log import actions
from shortlist.sources.tables import APPLY, LIKE, VIEW

PAIR = ["user_id", "vacancy_id"]

# Implicit feedback weight of each action type.
ACTION_WEIGHTS = {APPLY: 4, VIEW: 1, LIKE: 2}

# Maps each pair state column to its expression for a single action and the aggregate function that merges states.
_STATE_AGGREGATES = {
    "min_action_type": ("action_type", "min"),
    "last_action_dt": ("action_dt", "max"),
    "last_view_dt": (f"if(action_type = {VIEW}, action_dt, NULL)", "max"),
    "last_like_dt": (f"if(action_type = {LIKE}, action_dt, NULL)", "max"),
}


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per pair. The merge is idempotent, so duplicate states have no effect."""
    return states.groupBy(PAIR).agg(
        *exprs(
            *(
                f"{agg_func}({name}) AS {name}"
                for name, (_, agg_func) in _STATE_AGGREGATES.items()
            )
        )
    )


def pair_states(action_rows: DataFrame) -> DataFrame:
    """Return each pair's minimum action type and its latest action, view and like timestamps."""
    return merge_states(
        action_rows.selectExpr(
            *PAIR,
            *(f"{expr} AS {name}" for name, (expr, _) in _STATE_AGGREGATES.items()),
        )
    )


def pair_counts(log: DataFrame) -> DataFrame:
    """Count each pair's actions of any type as `n_actions`."""
    return actions(log).groupBy(PAIR).agg(F.expr("count(*) AS n_actions"))


def pair_weights(log: DataFrame) -> DataFrame:
    """Sum each pair's action weights as `weight`."""
    cases = " ".join(
        f"WHEN {action} THEN {weight}d" for action, weight in ACTION_WEIGHTS.items()
    )
    return (
        actions(log)
        .groupBy(PAIR)
        .agg(F.expr(f"sum(CASE action_type {cases} END) AS weight"))
    )


def with_matrix_indexes(pairs: DataFrame) -> DataFrame:
    """Add contiguous, zero-based `user_index` and `vacancy_index` columns."""
    users = dense_index(pairs, "user_id", "user_index")
    vacancies = dense_index(pairs, "vacancy_id", "vacancy_index")
    return lookup_join(lookup_join(pairs, users, "user_id"), vacancies, "vacancy_id")


def with_block_sample(pairs: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Flag a block sample of the matrix: `fraction` of the users by `fraction` of the vacancies.

    Unlike sampling individual pairs, block sampling preserves the density of the matrix.
    """
    sample_flags = {
        "user_picked": is_hash_sampled(fraction, "block users", "user_id"),
        "vacancy_picked": is_hash_sampled(fraction, "block vacancies", "vacancy_id"),
    }
    return pairs.withColumns(sample_flags).selectExpr(
        "*", "user_picked AND vacancy_picked AS in_sample"
    )
