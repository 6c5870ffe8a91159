"""Jobs for candidate generation and rule-based recommendation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.candidates import rules, sources
from shortlist.candidates.rules import LIST_LENGTH
from shortlist.operators.joins import semi_join
from shortlist.sessions.interactions import pair_states
from shortlist.sessions.log import actions, session_log, load_full_log
from shortlist.sessions.targets import target_sessions, exclude_target_sessions
from shortlist.sources.storage import materialize, write_table
from shortlist.sources.tables import APPLICATION, FACTOR, TOWER, TRAINING, Tables


def load_test_user_sources(
    tables: Tables, retriever: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load session rows and application lists, filtered to test users before any other processing."""
    test_users = tables.test_users()
    retrieved_lists = tables.retrieved(APPLICATION, retriever)
    return semi_join(tables.session_rows(), test_users, "user_id"), semi_join(
        retrieved_lists, test_users, "user_id"
    )


def history_baseline(
    spark: SparkSession, data_dir: str, *, out: str | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend vacancies from each user's own history: liked first, then viewed, then applied to."""
    return write_table(
        rules.by_history(
            pair_states(actions(Tables(spark, data_dir).session_rows())), k
        ),
        out,
    )


def history_outcome_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate lists of each user's applies and of their actions and likes on vacancies never applied to."""
    return sources.build_outcome_lists(load_full_log(Tables(spark, data_dir)))


def history_plus_retrieval(
    spark: SparkSession, data_dir: str, *, out: str | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Blend each test user's likes, views and two-tower list, excluding vacancies they already applied to."""
    tables = Tables(spark, data_dir)
    states = rules.build_pair_states_with_retrieval(
        *load_test_user_sources(tables, TOWER)
    )
    return write_table(
        rules.fill_missing_users(rules.by_blend(states, k), tables.test_users()), out
    )


def hybrid_rule_ranker(
    spark: SparkSession, data_dir: str, *, out: str | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank each test user's history and factorization candidates together using a fixed rule."""
    states = rules.build_pair_states_with_retrieval(
        *load_test_user_sources(Tables(spark, data_dir), FACTOR)
    )
    return write_table(rules.by_grade(states, k), out)


def last_two_submission(
    spark: SparkSession, data_dir: str, *, out: str | None = None, k: int = 2
) -> DataFrame:
    """Recommend the last `k` distinct vacancies of each test session, as a minimal baseline submission."""
    sessions = session_log(Tables(spark, data_dir).read("test_sessions"))
    predictions_sql = (
        f"reverse(slice(reverse(array_distinct(vacancy_id)), 1, {k})) AS predictions"
    )
    return write_table(
        sessions.selectExpr("user_id", "session_id", predictions_sql), out
    )


def application_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each test user's five ordered candidate lists: likes, views, applies and both retrievers' lists."""
    session_rows, retrieved_lists = load_test_user_sources(Tables(spark, data_dir))
    return sources.build_candidate_lists(session_log(session_rows), retrieved_lists)


def training_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's five ordered candidate lists for ranker training, excluding the target sessions."""
    tables = Tables(spark, data_dir)
    history = materialize(
        exclude_target_sessions(
            load_full_log(tables), target_sessions(tables.session_rows())
        )
    )
    retrieved_lists = semi_join(
        tables.retrieved(TRAINING), history.select("user_id").distinct(), "user_id"
    )
    return sources.build_candidate_lists(history, retrieved_lists)


def candidate_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the five candidate sources into one row per test user and vacancy, with per-source features."""
    session_rows, retrieved_lists = load_test_user_sources(Tables(spark, data_dir))
    return sources.aggregate_source_features(session_log(session_rows), retrieved_lists)


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which test users are missing from the training sessions, stored factors or retrieved lists."""
    tables = Tables(spark, data_dir)
    test_users = tables.test_users()
    sessions = session_log(
        semi_join(tables.read("train_sessions"), test_users, "user_id")
    )
    retrieved_lists = tables.retrieved(APPLICATION).filter("size(distance) > 0")
    return (
        test_users.join(
            sessions.groupBy("user_id").agg(F.expr("count(*) AS n_sessions")),
            "user_id",
            "left",
        )
        .join(
            tables.read("user_factors").selectExpr("user_id", "true AS known"),
            "user_id",
            "left",
        )
        .join(
            retrieved_lists.groupBy("user_id").agg(F.expr("int(count(*)) AS n_lists")),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id",
            "coalesce(n_sessions, 0) AS n_train_sessions",
            "n_sessions IS NULL AS is_cold",
            "known IS NOT NULL AS has_factors",
            "coalesce(n_lists, 0) AS n_lists",
        )
    )
