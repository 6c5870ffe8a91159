"""Ranker datasets: one row of 24 features per user and candidate vacancy."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.candidates.sources import (
    SOURCE_FEATURE_EXPRS,
    aggregate_source_features,
    union_source_pairs,
)
from shortlist.catalogue.popularity import AS_OF_DEFAULTS, with_stats_as_of
from shortlist.features.affinity import (
    AFFINITY_FEATURES,
    attribute_counts,
    with_affinity,
    with_attributes,
)
from shortlist.features.history import compute_session_recency
from shortlist.functions.ids import is_hash_sampled, is_held_out
from shortlist.operators.joins import semi_join
from shortlist.operators.summaries import numeric_profile
from shortlist.operators.topk import top_rows
from shortlist.sessions.interactions import PAIR, pair_counts
from shortlist.sources.storage import materialize

# The day after the last date in the log.
PREDICTION_DATE = datetime.date(2023, 11, 22)

# Fraction of negative rows sampled for training the ranker.
NEGATIVE_FRACTION = 0.1

# Fill value of the sessions_back column for vacancies absent from the user's recent sessions.
DEFAULT_SESSIONS_BACK = 20

FEATURES = [*SOURCE_FEATURE_EXPRS, *AFFINITY_FEATURES, "sessions_back", *AS_OF_DEFAULTS]


def _build_candidate_features(
    log: DataFrame,
    users: DataFrame,
    retrieved: DataFrame,
    vacancies: DataFrame,
    stats: DataFrame,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Build features, as of each user's `dt`, for the catalogue vacancies in their `log` or `retrieved` lists.

    The candidate set is by far the largest table, so it is never materialized here. It is shuffled only once for all
    pair-level data such as `labels`, once for all vacancy-level data, and once by user.
    """

    def add_vacancy_stats(pairs: DataFrame, catalogue: DataFrame) -> DataFrame:
        return with_stats_as_of(pairs, stats, catalogue)

    log = materialize(log)
    candidates = aggregate_source_features(log, retrieved, users).join(
        compute_session_recency(log), PAIR, "left"
    )
    candidates = candidates.fillna({"sessions_back": DEFAULT_SESSIONS_BACK})
    if labels is not None:
        candidates = candidates.join(labels, PAIR, "left")
    counts = materialize(attribute_counts(with_attributes(pair_counts(log), vacancies)))
    pairs = union_source_pairs(log, semi_join(retrieved, users, "user_id"))
    return with_affinity(
        candidates,
        pairs,
        users.select("user_id"),
        vacancies,
        counts,
        describe=add_vacancy_stats,
    )


def build_inference_rows(
    history: DataFrame,
    users: DataFrame,
    retrieved: DataFrame,
    vacancies: DataFrame,
    stats: DataFrame,
    as_of: datetime.date = PREDICTION_DATE,
) -> DataFrame:
    """Build candidate features for `users` from their session `history` and the latest daily `stats` before `as_of`."""
    user_dates = users.selectExpr("user_id", f"DATE '{as_of}' AS dt")
    # All users share one date, so the join needs only the latest row per vacancy.
    latest = top_rows(
        stats.filter(F.col("dt") < as_of), "vacancy_id", "dt DESC", 1
    ).drop("rank")
    return _build_candidate_features(
        history, user_dates, retrieved, vacancies, latest
    ).selectExpr(*PAIR, "dt", *FEATURES)


def build_training_rows(
    history: DataFrame,
    targets: DataFrame,
    retrieved: DataFrame,
    vacancies: DataFrame,
    stats: DataFrame,
    negative_fraction: float = NEGATIVE_FRACTION,
) -> DataFrame:
    """Build target users' candidate features from their prior `history`, labelled by target-session applications."""
    labels = targets.selectExpr(
        "user_id", "explode(array_distinct(targets)) AS vacancy_id", "1 AS target"
    )
    candidates = _build_candidate_features(
        history, targets.select("user_id", "dt"), retrieved, vacancies, stats, labels
    )
    labelled = candidates.selectExpr(
        *PAIR, "dt", *FEATURES, "coalesce(target, 0) AS target"
    )
    in_sample = F.expr("target = 1") | is_hash_sampled(
        negative_fraction, "ranking negatives", *PAIR
    )
    return labelled.withColumns({"is_test": is_held_out(), "in_sample": in_sample})


def select_fitting_rows(labelled: DataFrame) -> DataFrame:
    """Select the rows needed to fit a ranker: the training sample and all rows of the validation users."""
    return labelled.filter("in_sample OR is_test")


def label_profile(dataset: DataFrame) -> DataFrame:
    """Compute the class size, null count, min, max and mean per label and feature in a single pass."""
    profile = numeric_profile(
        dataset,
        "target",
        FEATURES,
        n_rows="count(*)",
        n_users="count(DISTINCT user_id)",
    )
    class_share = (
        "try_divide(n_rows, sum(n_rows) OVER (PARTITION BY feature)) AS class_share"
    )
    leading_columns = ["target", "feature", "n_rows", "n_users"]
    return profile.selectExpr(
        *leading_columns, class_share, *profile.drop(*leading_columns).columns
    )
