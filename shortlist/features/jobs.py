"""Jobs that build user and session features from interaction history."""

from pyspark.sql import DataFrame, SparkSession

from shortlist.features import affinity, history, lagged, replay
from shortlist.operators.summaries import histogram, scalar_aggregate
from shortlist.sessions.interactions import pair_counts
from shortlist.sessions.log import session_log, load_full_log
from shortlist.sources.storage import materialize, write_table
from shortlist.sources.tables import Tables


def history_position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the action count and recency (in actions of that type) per user, vacancy and action type."""
    return history.build_position_features(load_full_log(Tables(spark, data_dir)))


def session_recency(
    spark: SparkSession, data_dir: str, *, recent: int = history.RECENT_SESSIONS
) -> DataFrame:
    """Compute how many sessions ago each vacancy in a user's recent sessions last appeared."""
    return history.compute_session_recency(
        load_full_log(Tables(spark, data_dir)), recent
    )


def attribute_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's actions by the title, company, area, employment, schedule and experience of the vacancy."""
    tables = Tables(spark, data_dir)
    pairs = pair_counts(load_full_log(tables))
    return affinity.attribute_counts(
        affinity.with_attributes(pairs, tables.read("vacancies"))
    )


def lagged_history_features(
    spark: SparkSession, data_dir: str, *, window: int = lagged.WINDOW
) -> DataFrame:
    """Count the user's actions per vacancy over each training session's lookback window."""
    return lagged.build_window_features(
        session_log(Tables(spark, data_dir).read("train_sessions")), window
    )


def session_attribute_profile(
    spark: SparkSession, data_dir: str, *, window: int = lagged.WINDOW
) -> DataFrame:
    """Compute the most frequent vacancy attributes and the pay range over each training session's lookback window."""
    tables = Tables(spark, data_dir)
    return lagged.build_window_profile(
        session_log(tables.read("train_sessions")), tables.read("vacancies"), window
    )


def build_training_replay_examples(tables: Tables) -> DataFrame:
    """Build replay examples from the training sessions."""
    return replay.build_replay_examples(
        replay.get_latest_sessions(session_log(tables.read("train_sessions")))
    )


def session_replay_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    negative_share: float = replay.NEGATIVE_SHARE
) -> DataFrame:
    """Build labelled examples by replaying each user's last five training sessions.

    Writes the training sample with negatives downsampled, and returns all examples.
    """
    examples = materialize(
        replay.with_sample_flag(
            build_training_replay_examples(Tables(spark, data_dir)), negative_share
        )
    )
    write_table(examples.filter("in_sample"), out)
    return examples


def replay_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute replay feature histograms and the fraction of examples whose vacancy is in only one prior session."""
    examples = materialize(
        build_training_replay_examples(Tables(spark, data_dir)).select(
            replay.REPLAY_FEATURES
        )
    )
    single_session_share = scalar_aggregate(
        examples, "avg(double(sessions_back_first = sessions_back_last))"
    )
    return histogram(examples, replay.REPLAY_FEATURES, 0, 5).withColumn(
        "single_session_share", single_session_share
    )
