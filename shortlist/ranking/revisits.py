"""A lightweight ranker for previously seen vacancies, trained on the replay examples."""

from pyspark.sql import DataFrame

from shortlist.evaluation.measures import mean_ndcg
from shortlist.operators.joins import lookup_join, semi_join
from shortlist.operators.numbering import number_rows
from shortlist.ranking.boosting import Boosting
from shortlist.ranking.ranker import Ranker, train_ranker

EXAMPLE_KEY = ["user_id", "session_id", "vacancy_id"]
NUMERIC_FEATURES = [
    "action_1",
    "action_2",
    "action_3",
    "sessions_back_last",
    "compensation_from",
    "compensation_to",
]
CATEGORICAL_FEATURES = [
    "vacancy_id",
    "name",
    "company_id",
    "currency_code",
    "area_id",
    "region_id",
    "employment",
    "work_schedule",
    "work_experience",
]

# Use a pointwise objective because sampling leaves most users with no negatives to rank against.
BOOSTING = Boosting(pointwise=True, learning_rate=0.5)


def build_revisit_rows(
    examples: DataFrame, vacancies: DataFrame, train_percent: int = 70
) -> DataFrame:
    """Join materialized examples to catalogue vacancy attributes, flagging the last users in id order as is_test."""
    known_users = (
        semi_join(examples, vacancies, "vacancy_id").select("user_id").distinct()
    )
    numbered_users, n_users = number_rows(known_users, ["user_id"], "pos")
    user_split = numbered_users.selectExpr(
        "user_id", f"pos >= {n_users * train_percent // 100} AS is_test"
    )
    vacancy_features = vacancies.selectExpr(
        *CATEGORICAL_FEATURES,
        "coalesce(compensation_from, 0) AS compensation_from",
        "coalesce(compensation_to, compensation_from, 0) AS compensation_to",
    )
    return lookup_join(
        lookup_join(examples, user_split, "user_id"), vacancy_features, "vacancy_id"
    )


def ndcg_per_user(scored: DataFrame) -> dict[int, float]:
    """Compute the mean per-user NDCG for each `n_trees`, breaking ties by hash to avoid ordering bias."""
    return mean_ndcg(
        scored, "n_trees", "rank_score DESC, xxhash64(session_id, vacancy_id)"
    )


def fit_revisit_ranker(
    dataset: DataFrame, model_dir: str, boosting: Boosting = BOOSTING
) -> Ranker:
    """Train on the materialized sample, with early stopping on NDCG over all rows of each validation user."""
    return train_ranker(
        dataset,
        EXAMPLE_KEY,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        model_dir,
        ndcg_per_user,
        boosting,
    )
