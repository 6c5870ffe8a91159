"""Jobs that evaluate retrievers, recommenders, delivered lists and training runs."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.candidates.jobs import load_test_user_sources
from shortlist.candidates.rules import build_pair_states_with_retrieval
from shortlist.catalogue.popularity import POPULARITY_THRESHOLD, find_stale_vacancies
from shortlist.evaluation import deliveries, factors, retrievers, training
from shortlist.operators.clustered import ClusterIndex, Indexing
from shortlist.operators.distances import FAST_COSINE
from shortlist.operators.joins import anti_join, semi_join
from shortlist.operators.neighbours import exact_neighbours
from shortlist.ranking.datasets import PREDICTION_DATE
from shortlist.retrieval.lists import DEFAULT_RETRIEVAL_K, to_points
from shortlist.sessions.log import session_log, load_full_log
from shortlist.sessions.targets import get_sessions_before_targets, target_sessions
from shortlist.sources.metric_logs import read_metric_logs, write_metric_logs
from shortlist.sources.storage import materialize, new_folder_path
from shortlist.sources.tables import TRAINING, Tables


def _load_backtest_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the target users' prior session rows, targets and training lists."""
    rows = tables.session_rows()
    targets = materialize(target_sessions(rows))
    return (
        get_sessions_before_targets(rows, targets),
        targets,
        semi_join(tables.retrieved(TRAINING), targets, "user_id"),
    )


def retrieval_hit_rate_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retriever's hit rate and mean reciprocal rank for the next apply, at three cutoffs."""
    tables = Tables(spark, data_dir)
    return retrievers.compute_hit_rates(
        target_sessions(tables.session_rows()), tables.retrieved(TRAINING)
    )


def retrieval_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG per user and retriever, treating all vacancies applied to in the last session as relevant."""
    tables = Tables(spark, data_dir)
    return retrievers.compute_user_ndcg(
        target_sessions(tables.session_rows()), tables.retrieved(TRAINING)
    )


def candidate_source_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the candidate sources' recall of the next applies, which is an upper bound for any ranker."""
    return retrievers.compute_source_recall(
        *_load_backtest_inputs(Tables(spark, data_dir))
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three rule-based recommenders against the applies in each user's held-out last session."""
    history, targets, retrieved_lists = _load_backtest_inputs(Tables(spark, data_dir))
    return retrievers.backtest_rules(
        materialize(build_pair_states_with_retrieval(history, retrieved_lists)), targets
    )


def retriever_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retriever's coverage of the vacancies that test users viewed or liked without applying."""
    return retrievers.compute_history_coverage(
        build_pair_states_with_retrieval(
            *load_test_user_sources(Tables(spark, data_dir))
        )
    )


def retrieved_list_audit(
    spark: SparkSession, data_dir: str, *, length: int = DEFAULT_RETRIEVAL_K
) -> DataFrame:
    """Audit retriever output before ranking for short lists and entries that the catalogue join will drop."""
    tables = Tables(spark, data_dir)
    return retrievers.audit_retrieved_lists(
        tables.read("retrieved_lists"), tables.read("vacancies"), length
    )


def pair_score_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the stored factorization scores observed user-vacancy pairs higher than random pairings."""
    tables = Tables(spark, data_dir)
    return factors.compare_scores_to_shuffled(
        tables.session_rows(),
        tables.read("user_factors"),
        tables.read("vacancy_factors"),
    )


def popularity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how retrieval quality changes when candidates are restricted to frequent target vacancies."""
    tables = Tables(spark, data_dir)
    targets = materialize(target_sessions(tables.session_rows()))
    return factors.sweep_popularity_thresholds(
        targets, tables.read("user_factors"), tables.read("vacancy_factors")
    )


def clustered_search_recall(
    spark: SparkSession, data_dir: str, *, indexing: Indexing = Indexing()
) -> DataFrame:
    """Measure the recall of the `factor_retrieval` index against exact nearest-neighbour search for test users.

    The index is calibrated on non-test users. `share_seen` is the fraction of vacancies scanned per user.
    """
    tables = Tables(spark, data_dir)
    cutoffs = (10, 100, DEFAULT_RETRIEVAL_K)
    user_factors = tables.read("user_factors")
    vacancies = to_points(tables.read("vacancy_factors"))
    queries = materialize(
        to_points(semi_join(user_factors, tables.test_users(), "user_id"))
    )
    results = exact = exact_neighbours(
        queries, vacancies, DEFAULT_RETRIEVAL_K, FAST_COSINE
    )
    scan_ratio = 1.0
    if index := ClusterIndex.build(vacancies, FAST_COSINE, indexing):
        budget = index.calibrate(
            to_points(anti_join(user_factors, tables.test_users(), "user_id")),
            DEFAULT_RETRIEVAL_K,
        )
        results = index.search(queries, DEFAULT_RETRIEVAL_K, budget)
        scan_ratio = min(1.0, budget / int(index.sizes.sum()))
    return factors.compute_search_recall(results, exact, cutoffs).withColumn(
        "share_seen", F.lit(scan_ratio)
    )


def factor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all stored user and vacancy factors into a shared 2D space, to plot how they cluster."""
    tables = Tables(spark, data_dir)
    users, vacancies = (
        tables.read(f"{kind}_factors").selectExpr(
            f"'{kind}' AS kind", f"{kind}_id AS id", "factors"
        )
        for kind in ("user", "vacancy")
    )
    return factors.project_to_principal_plane(users.unionByName(vacancies))


def prediction_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each version's recommendations for missing users, short lists and duplicate vacancies."""
    tables = Tables(spark, data_dir)
    return deliveries.audit_delivered_lists(
        tables.read("past_predictions"), tables.test_users()
    )


def version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1 recommendation agreement between consecutive ranker versions."""
    return deliveries.compute_top1_agreement(
        Tables(spark, data_dir).read("past_predictions")
    )


def stale_recommendation_report(
    spark: SparkSession, data_dir: str, *, busy_limit: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Report how often and at what position each ranker version recommended vacancies that are probably closed."""
    tables = Tables(spark, data_dir)
    stale_vacancies = find_stale_vacancies(load_full_log(tables), busy_limit)
    return deliveries.summarize_stale_entries(
        tables.read("past_predictions"), stale_vacancies
    )


def past_prediction_quality(
    spark: SparkSession, data_dir: str, *, since: datetime.date = PREDICTION_DATE
) -> DataFrame:
    """Evaluate each ranker version's delivered lists against subsequent applies in the action feed."""
    tables = Tables(spark, data_dir)
    applies = deliveries.later_applies(tables.read("action_feed"), since)
    return deliveries.compute_ranking_metrics(tables.read("past_predictions"), applies)


def target_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a target session that crosses midnight leaks its own actions into the vacancy statistics."""
    rows = Tables(spark, data_dir).session_rows()
    return training.find_target_leakage(session_log(rows), target_sessions(rows))


def training_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dir: str | None = None,
    steps_per_bin: int = 100,
) -> DataFrame:
    """Smooth the validation loss and accuracy of the training runs whose CSV logs are in `log_dir`.

    If `log_dir` is not given, first export the training_metrics table as CSV logs to a new directory.
    """
    if not log_dir:
        log_dir = new_folder_path(spark, "metric-logs")
        write_metric_logs(Tables(spark, data_dir).read("training_metrics"), log_dir)
    return training.smooth_validation_curves(
        read_metric_logs(spark, log_dir), steps_per_bin
    )
