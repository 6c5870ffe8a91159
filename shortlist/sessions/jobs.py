"""Jobs that load, reshape and profile the session log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.catalogue.attributes import LONG_TEXTS
from shortlist.functions.ids import is_hash_sampled, parse_id_number
from shortlist.sessions import interactions, profile, targets
from shortlist.sessions.log import (
    SOURCES_FILE,
    actions,
    validate_sessions,
    explode_dated_actions,
    union_session_logs,
    session_log,
    split_by_time,
    load_full_log,
)
from shortlist.sessions.sequences import (
    SEQUENCE_LENGTH,
    history_sequences,
    retrieval_examples,
)
from shortlist.sources.storage import (
    materialize,
    new_folder_path,
    temporary_tables,
    write_bytes,
    write_table,
)
from shortlist.sources.tables import SESSION_TABLES, Tables


def session_log_table(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Validate both session tables and write them as one deduplicated log with session end times."""
    tables = Tables(spark, data_dir)
    validate_sessions(tables.session_rows())
    source_fingerprint = tables.fingerprint(*SESSION_TABLES)
    stored = write_table(
        union_session_logs(tables.read("train_sessions"), tables.read("test_sessions")),
        out,
    )
    if out:
        write_bytes(spark, f"{out}/{SOURCES_FILE}", source_fingerprint.encode())
    return stored


def flat_action_table(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the log as one row per action, partitioned by date to allow partition pruning."""
    rows = Tables(spark, data_dir).session_rows()
    validate_sessions(rows)
    return write_table(
        explode_dated_actions(session_log(rows)), out, partition_by=["action_date"]
    )


def session_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session table's size, duplicate rows, out-of-order timestamps and actions on unknown vacancies."""
    tables = Tables(spark, data_dir)
    session_tables = {name: tables.read(name) for name in SESSION_TABLES}
    return profile.profile_session_tables(session_tables, tables.read("vacancies"))


def last_session_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranking labels: the vacancies that each returning user applied to in their last session."""
    target_sessions = targets.target_sessions(Tables(spark, data_dir).session_rows())
    return target_sessions.select("user_id", "session_id", "dt", "targets", "is_test")


def training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log without the target sessions, to prevent label leakage into training features."""
    rows = Tables(spark, data_dir).session_rows()
    return targets.exclude_target_sessions(
        session_log(rows), targets.target_sessions(rows)
    )


def applies_with_previous_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every apply action in the training sessions that has an earlier session to use as history."""
    return targets.applies_after_first_session(
        session_log(Tables(spark, data_dir).read("train_sessions"))
    )


def frequent_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated the targets are among the most frequent vacancies."""
    return targets.target_concentration(
        targets.target_sessions(Tables(spark, data_dir).session_rows())
    )


def user_history_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    length: int = SEQUENCE_LENGTH,
    newest: bool = False,
) -> DataFrame:
    """Write each user's oldest (or newest) actions as inference input for the two-tower model."""
    log = load_full_log(Tables(spark, data_dir))
    return write_table(history_sequences(log, length, newest), out)


@temporary_tables()
def retrieval_train_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    length: int = SEQUENCE_LENGTH,
    newest: bool = False,
) -> DataFrame:
    """Write two-tower training examples: earlier actions as input, the last session's first apply as target."""
    rows = Tables(spark, data_dir).session_rows()
    target_sessions = materialize(targets.target_sessions(rows))
    history_log = session_log(
        targets.get_sessions_before_targets(rows, target_sessions)
    )
    return write_table(
        retrieval_examples(history_log, target_sessions, length, newest), out
    )


def user_vacancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log to the minimum action type and latest action time per user-vacancy pair."""
    states = interactions.pair_states(actions(Tables(spark, data_dir).session_rows()))
    return states.select("user_id", "vacancy_id", "min_action_type", "last_action_dt")


def weighted_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse preference matrix of the training sessions, with contiguous indexes, for factorization."""
    weights = materialize(
        interactions.pair_weights(
            session_log(Tables(spark, data_dir).read("train_sessions"))
        )
    )
    matrix = interactions.with_matrix_indexes(weights)
    return matrix.select(
        "user_id", "vacancy_id", "user_index", "vacancy_index", "weight"
    )


def pair_block_sample(
    spark: SparkSession, data_dir: str, *, share: float = 0.1
) -> DataFrame:
    """List all pairs by numeric id and flag a user-by-vacancy block sample for quick factorization experiments."""
    pairs = interactions.pair_counts(load_full_log(Tables(spark, data_dir)))
    return interactions.with_block_sample(pairs, share).select(
        parse_id_number("user_id").alias("user_number"),
        parse_id_number("vacancy_id").alias("vacancy_number"),
        "n_actions",
        "user_picked",
        "vacancy_picked",
        "in_sample",
    )


def ordered_session_split(
    spark: SparkSession, data_dir: str, *, train_percent: int = 70
) -> DataFrame:
    """Split the training sessions chronologically: the earliest for training, the rest for validation."""
    return split_by_time(
        session_log(Tables(spark, data_dir).read("train_sessions")), train_percent
    )


def user_sample_extract(
    spark: SparkSession, data_dir: str, *, out: str | None = None, share: float = 0.01
) -> DataFrame:
    """Extract all training sessions of a user sample, and the catalogue without long text columns, for exploration.

    Returns every user with their session counts in the source and in the written extract.
    """
    tables = Tables(spark, data_dir)
    out = out or new_folder_path(spark, "extract")
    rows = tables.read("train_sessions")
    is_sampled = is_hash_sampled(share, "extract", "user_id")
    extract = write_table(
        session_log(rows.filter(is_sampled)).select(rows.columns),
        f"{out}/train_sessions.parquet",
    )
    write_table(tables.read("vacancies").drop(*LONG_TEXTS), f"{out}/vacancies.parquet")
    source_counts = (
        session_log(rows).groupBy("user_id").agg(F.expr("count(*) AS n_sessions"))
    )
    extract_counts = extract.groupBy("user_id").agg(
        F.expr("count(*) AS extracted_sessions")
    )
    return (
        source_counts.withColumn("sampled", is_sampled)
        .join(extract_counts, "user_id", "left")
        .fillna(0)
    )


def sessions_per_user_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 100
) -> DataFrame:
    """Compute a histogram of training sessions per user."""
    return profile.session_count_histogram(
        session_log(Tables(spark, data_dir).read("train_sessions")), bins
    )


def activity_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of actions per session, user and vacancy, to choose history limits and detect skew."""
    return profile.activity_percentiles(load_full_log(Tables(spark, data_dir)))


def log_cardinalities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, vacancy and pair counts per day and overall, to size the models."""
    return profile.estimate_cardinalities(load_full_log(Tables(spark, data_dir)))
