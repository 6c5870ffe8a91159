"""The five candidate sources: a user's likes, applies and views, and the lists from two retrievers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.features.history import rank_actions_by_recency, number_actions_by_type
from shortlist.functions.sql import exprs
from shortlist.operators.joins import anti_join, lookup_join
from shortlist.sessions.interactions import PAIR
from shortlist.sessions.log import actions
from shortlist.sources.tables import APPLY, FACTOR, LIKE, TOWER, VIEW

HISTORY_SOURCES = {"likes": LIKE, "applies": APPLY, "views": VIEW}

# Maps action_type to the name of its history source.
ACTION_SOURCE_SQL = "CASE action_type {} END".format(
    " ".join(f"WHEN {action} THEN '{name}'" for name, action in HISTORY_SOURCES.items())
)

# Sentinel position and distance for a vacancy that is missing from a source.
MISSING_POSITION = 1000
MISSING_DISTANCE = 10

# Per-source features of a user-vacancy pair, aggregated over its actions and retrieved list entries.
SOURCE_FEATURE_EXPRS = {
    **{
        f"{name}_count": f"count_if(action_type = {action})"
        for name, action in HISTORY_SOURCES.items()
    },
    **{
        f"{name}_back": f"coalesce(min(actions_back) FILTER (WHERE action_type = {action}), {MISSING_POSITION})"
        for name, action in HISTORY_SOURCES.items()
    },
    "score": f"coalesce(min(distance) FILTER (WHERE retriever = '{TOWER}'), {MISSING_DISTANCE})",
    "score_pos": f"coalesce(min(pos) FILTER (WHERE retriever = '{TOWER}'), {MISSING_POSITION})",
    "fm_score": f"coalesce(min(distance) FILTER (WHERE retriever = '{FACTOR}'), {MISSING_DISTANCE})",
    "fm_score_pos": f"coalesce(min(pos) FILTER (WHERE retriever = '{FACTOR}'), {MISSING_POSITION})",
}


def explode_retrieved_lists(retrieved_lists: DataFrame) -> DataFrame:
    """Explode retrieved lists into one row per zero-based position `pos`, with its vacancy_id and distance."""
    entries = retrieved_lists.selectExpr(
        "* EXCEPT (vacancy_id)", "posexplode(vacancy_id) AS (pos, vacancy_id)"
    )
    return entries.withColumn("distance", F.expr("double(distance[pos])"))


def build_candidate_lists(log: DataFrame, retrieved_lists: DataFrame) -> DataFrame:
    """Return all five lists as one row per user, `list_name` and position, without truncating or deduplicating."""
    history = number_actions_by_type(log).selectExpr(
        "user_id",
        f"{ACTION_SOURCE_SQL} AS list_name",
        "actions_back AS pos",
        "vacancy_id",
    )
    retrieved = explode_retrieved_lists(retrieved_lists).selectExpr(
        *PAIR, "retriever AS list_name", "pos", "distance"
    )
    return history.unionByName(retrieved, allowMissingColumns=True)


def build_outcome_lists(log: DataFrame) -> DataFrame:
    """Build three action lists per user, with one row per position, most recent first and duplicates retained.

    'applied' contains the user's applies, 'open' contains all actions on vacancies they never applied to, and
    'open_likes' contains the likes in 'open'.
    """
    events = actions(log)
    applies = events.filter(f"action_type = {APPLY}")
    list_names = f"if(action_type = {LIKE}, array('open', 'open_likes'), array('open'))"
    unapplied = anti_join(events, applies.select(PAIR).distinct(), PAIR).selectExpr(
        "*", f"explode({list_names}) AS list_name"
    )
    entries = unapplied.unionByName(applies.selectExpr("*", "'applied' AS list_name"))
    return rank_actions_by_recency(entries, "list_name", "pos").select(
        "user_id", "list_name", "pos", "vacancy_id"
    )


def aggregate_source_features(
    log: DataFrame, retrieved_lists: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Return one row per user-vacancy pair in any source, with features from all five sources.

    A union followed by an aggregation takes one shuffle, whereas chained outer joins would take five.
    If `users` (one row per user) is given, filter to those users and include its other columns.
    """
    history, agg_exprs = number_actions_by_type(log), SOURCE_FEATURE_EXPRS
    if users is not None:
        history, retrieved_lists = (
            lookup_join(source, users, "user_id")
            for source in (history, retrieved_lists)
        )
        agg_exprs = SOURCE_FEATURE_EXPRS | {
            name: f"max({name})" for name in users.drop("user_id").columns
        }
    # Vacancies rarely repeat within a list, so map-side aggregation would remove few rows and spill all of them.
    combined = history.unionByName(
        explode_retrieved_lists(retrieved_lists), allowMissingColumns=True
    ).repartition(*PAIR)
    return combined.groupBy(PAIR).agg(
        *exprs(*(f"{aggregate} AS {name}" for name, aggregate in agg_exprs.items()))
    )


def union_source_pairs(
    session_rows: DataFrame, retrieved_lists: DataFrame
) -> DataFrame:
    """Union the user-vacancy pairs from all actions and retrieved lists, retaining duplicates."""
    return (
        actions(session_rows)
        .select(PAIR)
        .unionByName(explode_retrieved_lists(retrieved_lists).select(PAIR))
    )


def get_candidate_pairs(
    session_rows: DataFrame, retrieved_lists: DataFrame
) -> DataFrame:
    """Return the distinct user-vacancy pairs across all sources."""
    return union_source_pairs(session_rows, retrieved_lists).distinct()
