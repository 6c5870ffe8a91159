"""Training examples from replaying each user's latest sessions, to predict applies to previously seen vacancies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.features.lagged import TYPE_COUNTS
from shortlist.functions.ids import is_hash_sampled
from shortlist.functions.sql import exprs
from shortlist.operators.topk import top_rows
from shortlist.sessions.log import NEWEST_FIRST, SESSION_KEY, SESSION_ORDER, actions
from shortlist.sources.tables import APPLY

REPLAYED_SESSIONS = 5
NEGATIVE_SHARE = 0.01
REPLAY_FEATURES = [
    "action_1",
    "action_2",
    "action_3",
    "sessions_back_first",
    "sessions_back_last",
]


def get_latest_sessions(log: DataFrame, keep: int = REPLAYED_SESSIONS) -> DataFrame:
    """Return each user's last `keep` sessions, with `rank` 1 for the latest."""
    return top_rows(
        log.select("user_id", *SESSION_ORDER, "vacancy_id", "action_type"),
        "user_id",
        NEWEST_FIRST,
        keep,
    )


def build_replay_examples(latest_sessions: DataFrame) -> DataFrame:
    """Build one example per session and vacancy seen in an earlier session, using `get_latest_sessions` output."""
    cumulative_window = (
        "OVER (PARTITION BY user_id ORDER BY rank DESC ROWS UNBOUNDED PRECEDING)"
    )
    with_history = latest_sessions.selectExpr(
        "*",
        f"collect_list(struct(rank, vacancy_id, action_type)) {cumulative_window} AS sessions",
    )
    replayed_actions = actions(
        with_history.selectExpr(*SESSION_KEY, "rank AS now", "inline(sessions)")
    )
    # Labels come from the current session's applies; features use only actions from earlier sessions.
    example_actions = replayed_actions.filter(
        f"rank > now OR action_type = {APPLY}"
    ).selectExpr(
        *SESSION_KEY,
        "vacancy_id",
        "nullif(rank - now, 0) AS back",
        "if(rank > now, action_type, NULL) AS action_type",
    )
    recency_exprs = [
        "max(back) AS sessions_back_first",
        "min(back) AS sessions_back_last",
    ]
    examples = example_actions.groupBy("user_id", "session_id", "vacancy_id").agg(
        *exprs(*TYPE_COUNTS, *recency_exprs, "max(int(back IS NULL)) AS target")
    )
    return examples.filter("sessions_back_last IS NOT NULL")


def with_sample_flag(
    examples: DataFrame, negative_share: float = NEGATIVE_SHARE
) -> DataFrame:
    """Add `in_sample`: true for all positive examples and a `negative_share` fraction of the negatives."""
    is_sampled = is_hash_sampled(
        negative_share, "replay negatives", "session_id", "vacancy_id"
    )
    return examples.withColumn("in_sample", F.expr("target = 1") | is_sampled)
