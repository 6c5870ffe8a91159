"""Jobs that train retrieval models and retrieve vacancies with them."""

import datetime
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.candidates.jobs import load_test_user_sources
from shortlist.candidates.rules import LIST_LENGTH, rank_by_score
from shortlist.candidates.sources import get_candidate_pairs
from shortlist.catalogue.attributes import vacancy_codes
from shortlist.catalogue.jobs import vacancy_texts
from shortlist.catalogue.popularity import POPULARITY_THRESHOLD, find_stale_vacancies
from shortlist.catalogue.texts import TEXT_LENGTH, Encoder, text_vectors
from shortlist.functions.ids import id_code
from shortlist.operators.clustered import ClusterIndex, Indexing, approximate_neighbours
from shortlist.operators.distances import COSINE, DOT
from shortlist.operators.joins import anti_join, semi_join
from shortlist.operators.neighbours import exact_neighbours
from shortlist.operators.quantized import QuantizedIndex
from shortlist.retrieval import als, browsing, spectral, stored, two_tower, validation
from shortlist.retrieval.fold_in import fold_in
from shortlist.retrieval.lists import (
    DEFAULT_RETRIEVAL_K,
    explode_results,
    to_points,
    split_factors,
    search_index_with_updates,
    search_saved_index,
    nearest_vacancies,
)
from shortlist.retrieval.towers import Towers
from shortlist.sessions.interactions import (
    PAIR,
    pair_counts,
    pair_weights,
    with_block_sample,
)
from shortlist.sessions.jobs import retrieval_train_dataset, user_history_sequences
from shortlist.sessions.log import session_log, load_full_log
from shortlist.sessions.sequences import HISTORY_LENGTH, kept_actions
from shortlist.sessions.targets import target_sessions, exclude_target_sessions
from shortlist.sources.manifest import has_manifest, read_manifest
from shortlist.sources.storage import (
    materialize,
    new_folder_path,
    read_or_build,
    eager_shuffle_cleanup,
    temporary_tables,
    write_table,
)
from shortlist.sources.tables import SESSION_TABLES, STORED_FACTOR_DIM, Tables
from shortlist.streaming.feed import accepted_events

logger = logging.getLogger(__name__)


def pooled_history_vectors(
    spark: SparkSession, data_dir: str, *, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Pad each user's first actions to a fixed length and mean-pool the stored vacancy factors over that length."""
    tables = Tables(spark, data_dir)
    histories = kept_actions(load_full_log(tables), length)
    padding = F.expr(f"array_repeat(0L, {length} - size(vacancy_ids))")
    return stored.sum_history_factors(
        histories, tables.read("vacancy_factors"), STORED_FACTOR_DIM
    ).select(
        "user_id",
        F.concat(F.transform("vacancy_ids", id_code), padding).alias("padded_codes"),
        "n_vectors",
        F.expr(f"transform(vector, value -> value / {length}) AS pooled"),
    )


def exact_cosine_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_RETRIEVAL_K
) -> DataFrame:
    """Find each test user's exact nearest vacancies using the stored factors, as a baseline for approximate search."""
    tables = Tables(spark, data_dir)
    users = semi_join(tables.read("user_factors"), tables.test_users(), "user_id")
    return explode_results(
        exact_neighbours(
            to_points(users), to_points(tables.read("vacancy_factors")), k, COSINE
        )
    )


def history_vector_retrieval(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_RETRIEVAL_K
) -> DataFrame:
    """Retrieve catalogue vacancies for each test user from their history alone, which also works for new users."""
    tables = Tables(spark, data_dir)
    factors = tables.read("vacancy_factors")
    log = session_log(semi_join(tables.session_rows(), tables.test_users(), "user_id"))
    factor_sums = stored.sum_history_factors(
        kept_actions(log, HISTORY_LENGTH), factors, STORED_FACTOR_DIM
    )
    users = materialize(factor_sums.select("user_id", "vector")).filter(
        "exists(vector, value -> value <> 0)"
    )
    candidates = semi_join(factors, tables.read("vacancies"), "vacancy_id")
    return explode_results(
        exact_neighbours(to_points(users), to_points(candidates), k, COSINE)
    )


def inner_product_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    indexing: Indexing = Indexing(),
) -> DataFrame:
    """Retrieve vacancies for every user by approximate maximum inner product search over the stored factors."""
    tables = Tables(spark, data_dir)
    users = to_points(tables.read("user_factors"))
    vacancies = to_points(tables.read("vacancy_factors"))
    neighbours = explode_results(
        approximate_neighbours(users, vacancies, k, DOT, indexing)
    )
    return neighbours.selectExpr(
        "user_id", "pos", "vacancy_id", "0d - distance AS score"
    )


def rescored_top_candidates(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank each test user's candidates using the stored factors, without training a ranker."""
    tables = Tables(spark, data_dir)
    pairs = semi_join(
        get_candidate_pairs(*load_test_user_sources(tables)),
        tables.read("vacancies"),
        "vacancy_id",
    )
    scored = materialize(
        stored.score_pairs(
            pairs, tables.read("user_factors"), tables.read("vacancy_factors")
        )
    )
    return rank_by_score(scored, "score", "n_scored", k)


@temporary_tables()
def als_factorization(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    settings: als.Settings = als.Settings(),
) -> DataFrame:
    """Factorize the weighted interactions of the training sessions with alternating least squares (ALS)."""
    weights = materialize(
        pair_weights(session_log(Tables(spark, data_dir).read("train_sessions")))
    )
    return write_table(als.factorize(weights, settings), out)


@temporary_tables()
def als_submission(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    k: int = LIST_LENGTH,
    settings: als.Settings = als.Settings(),
) -> DataFrame:
    """Recommend unseen vacancies per test session with ALS; unknown users fall back to the session's vacancies."""
    tables = Tables(spark, data_dir)
    weights = materialize(pair_weights(session_log(tables.read("train_sessions"))))
    sessions = session_log(tables.read("test_sessions"))
    return write_table(
        als.submission(
            sessions, materialize(als.factorize(weights, settings)), weights, k
        ),
        out,
    )


@temporary_tables()
def factor_model_train(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    block_share: float = 1.0,
    settings: spectral.Settings = spectral.Settings(),
) -> DataFrame:
    """Train and save a factor model on the full log, so that the vacancies a user interacted with rank highest.

    A `block_share` below 1 samples that fraction of both users and vacancies for a quick trial run.
    """
    tables = Tables(spark, data_dir)
    pairs = pair_counts(load_full_log(tables))
    if block_share < 1:
        pairs = (
            with_block_sample(pairs, block_share)
            .filter("in_sample")
            .select(pairs.columns)
        )
    model_dir = model_dir or new_folder_path(spark, "factors")
    return spectral.save(
        spectral.factorize(pairs, settings),
        model_dir,
        without_targets=False,
        block_share=block_share,
    )


@temporary_tables()
def factor_model_train_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: spectral.Settings = spectral.Settings(),
) -> DataFrame:
    """Train and save a factor model with target sessions held out, to generate the ranker's training candidates."""
    sessions = Tables(spark, data_dir).session_rows()
    pairs = pair_counts(
        exclude_target_sessions(session_log(sessions), target_sessions(sessions))
    )
    model_dir = model_dir or new_folder_path(spark, "holdout-factors")
    return spectral.save(
        spectral.factorize(pairs, settings), model_dir, without_targets=True
    )


@temporary_tables()
def factor_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
) -> DataFrame:
    """Write each user's nearest vacancies by cosine distance, using `model_dir` if given or else the stored factors."""
    tables = Tables(spark, data_dir)
    if model_dir:
        users, vacancies = spectral.load(spark, model_dir)
    else:
        users = tables.read("user_factors")
        vacancies = tables.read("vacancy_factors")
    return write_table(nearest_vacancies(users, vacancies, k, indexing), out)


@temporary_tables()
def factor_retrieval_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
) -> DataFrame:
    """Write each user's nearest vacancies using a factor model trained with the target sessions held out.

    Loads the model from `model_dir`, training it first if it is missing.
    """
    model_dir = model_dir or new_folder_path(spark, "holdout-factors")
    if not has_manifest(spark, model_dir):
        factor_model_train_holdout(spark, data_dir, model_dir=model_dir)
    if not read_manifest(spark, model_dir)["without_targets"]:
        raise ValueError(f"the model in {model_dir} has seen the target sessions")
    targets = target_sessions(Tables(spark, data_dir).session_rows())
    retrieved = nearest_vacancies(*spectral.load(spark, model_dir), k, indexing).join(
        targets, "user_id", "left"
    )
    return write_table(
        retrieved.selectExpr(
            "user_id", "dt IS NOT NULL AS is_target", "vacancy_ids", "distances"
        ),
        out,
    )


@temporary_tables()
def saved_index_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
) -> DataFrame:
    """Write each user's nearest vacancies from the full-log factor model, using an index to limit exact comparisons.

    Loads the model from `model_dir`, training it first if it is missing. The quantized index is saved alongside it and
    rebuilt only when the model changes. Returns all user and vacancy factors along with the retrieved lists.
    """
    model_dir = model_dir or new_folder_path(spark, "factors")
    if not has_manifest(spark, model_dir):
        factor_model_train(spark, data_dir, model_dir=model_dir)
    users, vacancies = spectral.load(spark, model_dir)
    retrieved = write_table(
        search_saved_index(model_dir, QuantizedIndex, users, vacancies, k, indexing),
        out,
    )
    user_rows = users.join(
        retrieved.withColumnRenamed("user_id", "id"), "id"
    ).withColumnRenamed("vector", "factors")
    vacancy_rows = vacancies.selectExpr(
        "'vacancy'", "*", "0", "array()", "array()", "0"
    )
    return user_rows.selectExpr("'user' AS kind", "*").union(vacancy_rows)


def _count_feed_pairs(tables: Tables, through: datetime.date) -> DataFrame:
    events = accepted_events(
        tables.read("action_feed").filter(F.to_date("received_at") <= through)
    )
    return events.groupBy(PAIR).agg(F.count("*").alias("n_actions"))


@temporary_tables()
def factor_fold_in(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    through: datetime.date = datetime.date.max,
) -> DataFrame:
    """Fold in the feed's users and new vacancies without retraining, and write their updated factors.

    Loads the full-log factor model from `model_dir`, training it first if it is missing, and never modifies it.
    Only feed events received on or before `through` are used.
    """
    tables = Tables(spark, data_dir)
    model_dir = model_dir or new_folder_path(spark, "factors")
    if not has_manifest(spark, model_dir):
        factor_model_train(spark, data_dir, model_dir=model_dir)
    pairs = pair_counts(load_full_log(tables)), _count_feed_pairs(tables, through)
    return write_table(fold_in(*spectral.load(spark, model_dir), *pairs), out)


@temporary_tables()
def fresh_factor_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    through: datetime.date = datetime.date.max,
    busy_limit: int = POPULARITY_THRESHOLD,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
) -> DataFrame:
    """Write the nearest open vacancies for every user in the feed, including new users and new vacancies.

    Uses the factors from `factor_fold_in` and updates the saved index instead of rebuilding it. A vacancy is considered
    closed if it became inactive in the log after more than `busy_limit` actions and has no actions in the feed.
    """
    tables = Tables(spark, data_dir)
    model_dir = model_dir or new_folder_path(spark, "factors")
    updates = split_factors(
        factor_fold_in(spark, data_dir, model_dir=model_dir, through=through)
    )
    active = _count_feed_pairs(tables, through).select("vacancy_id").distinct()
    closed = anti_join(
        find_stale_vacancies(load_full_log(tables), busy_limit).select("vacancy_id"),
        active,
        "vacancy_id",
    )
    model = spectral.load(spark, model_dir)
    return write_table(
        search_index_with_updates(model_dir, model, updates, closed, k, indexing), out
    )


@temporary_tables()
def sequence_model_train(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    window: int = browsing.WINDOW,
    settings: spectral.Settings = spectral.Settings(),
) -> DataFrame:
    """Train and save vacancy embeddings from all users' action sequences, excluding the target sessions."""
    sessions = Tables(spark, data_dir).session_rows()
    log = materialize(
        exclude_target_sessions(session_log(sessions), target_sessions(sessions)).drop(
            "action_type", "action_dt"
        )
    )
    return browsing.save(
        browsing.fit(log, window, settings),
        model_dir or new_folder_path(spark, "browsing"),
        window=window,
    )


@temporary_tables()
def sequence_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
) -> DataFrame:
    """Write the vacancies nearest to the mean sequence-model embedding of each user's history.

    Loads the model from `model_dir`, training it first if it is missing. Users need not appear in the training data;
    one action on a vacancy known to the model is enough.
    """
    model_dir = model_dir or new_folder_path(spark, "browsing")
    if not has_manifest(spark, model_dir):
        sequence_model_train(spark, data_dir, model_dir=model_dir)
    vacancies = browsing.load(spark, model_dir)
    users = materialize(
        browsing.user_vectors(
            pair_counts(load_full_log(Tables(spark, data_dir))), vacancies
        )
    )
    return write_table(
        search_saved_index(model_dir, ClusterIndex, users, vacancies, k, indexing), out
    )


def _build_tower_inputs(
    tables: Tables, length: int, load_encoder: Callable[[], Encoder] | None
) -> DataFrame:
    vacancies = tables.read("vacancies")
    vectors = materialize(
        text_vectors(
            vacancy_texts(tables.spark, tables.data_dir, length=length), load_encoder
        )
    )
    return materialize(
        two_tower.vacancy_inputs(vacancy_codes(vacancies), vectors, vacancies)
    )


def _default_model_dir(
    tables: Tables, length: int, load_encoder: Callable[[], Encoder] | None
) -> str:
    """Return the default model directory. Models that use a custom encoder are not shared with other jobs."""
    if load_encoder:
        return new_folder_path(tables.spark, "two-tower")
    return tables.model_folder(f"two-tower-{length}", *SESSION_TABLES, "vacancies")


def _load_or_train_towers(
    tables: Tables, inputs: DataFrame, model_dir: str, examples: DataFrame | None = None
) -> Towers:
    if has_manifest(tables.spark, model_dir):
        return two_tower.load(tables.spark, model_dir)
    return two_tower.train(
        examples or retrieval_train_dataset(tables.spark, tables.data_dir),
        inputs,
        model_dir,
    )


def _embed_users_and_vacancies(
    model: Towers, examples: DataFrame, inputs: DataFrame
) -> DataFrame:
    users = two_tower.user_vectors(model, examples, inputs).selectExpr(
        "'user' AS kind", "user_id AS id", "vector"
    )
    vacancies = two_tower.vacancy_vectors(model, inputs).selectExpr(
        "'vacancy' AS kind", "vacancy_id AS id", "vector"
    )
    return users.unionByName(vacancies)


@temporary_tables()
def two_tower_train(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    checkpoint: str | None = None,
    schedule: two_tower.Schedule = two_tower.Schedule(),
    length: int = TEXT_LENGTH,
    load_encoder: Callable[[], Encoder] | None = None,
) -> DataFrame:
    """Train and save the two-tower model, and write embeddings for all vacancies and for the users in the examples.

    Pass `checkpoint`, the path of a file saved by an earlier run, to resume training from its weights.
    `length` and `load_encoder` work as in `vacancy_text_embeddings`; a length of 0 disables truncation.
    """
    tables = Tables(spark, data_dir)
    inputs = _build_tower_inputs(tables, length, load_encoder)
    examples = retrieval_train_dataset(spark, data_dir)
    warm_start = two_tower.load_checkpoint(spark, checkpoint) if checkpoint else None
    model = two_tower.train(
        examples,
        inputs,
        model_dir or _default_model_dir(tables, length, load_encoder),
        schedule,
        warm_start,
    )
    return write_table(_embed_users_and_vacancies(model, examples, inputs), out)


@temporary_tables()
def two_tower_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
    length: int = TEXT_LENGTH,
    load_encoder: Callable[[], Encoder] | None = None,
) -> DataFrame:
    """Write the catalogue vacancies nearest to each user's history using the two-tower model.

    Loads the model from `model_dir`, training it first if it is missing. Text options must match those used to train.
    """
    tables = Tables(spark, data_dir)
    inputs = _build_tower_inputs(tables, length, load_encoder)
    model = _load_or_train_towers(
        tables, inputs, model_dir or _default_model_dir(tables, length, load_encoder)
    )
    return write_table(
        two_tower.retrieve(
            model, user_history_sequences(spark, data_dir), inputs, k, indexing
        ),
        out,
    )


@temporary_tables()
def two_tower_retrieval_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
    length: int = TEXT_LENGTH,
    load_encoder: Callable[[], Encoder] | None = None,
) -> DataFrame:
    """Write two-tower candidates for the target users, with the target session held out of their history.

    Loads the model from `model_dir`, training it first if it is missing. Text options must match those used to train.
    """
    tables = Tables(spark, data_dir)
    inputs = _build_tower_inputs(tables, length, load_encoder)
    examples = retrieval_train_dataset(spark, data_dir)
    model = _load_or_train_towers(
        tables,
        inputs,
        model_dir or _default_model_dir(tables, length, load_encoder),
        examples,
    )
    labels = examples.selectExpr(
        "user_id", "is_test", "concat('v_', target - 1) AS target_id"
    )
    retrieved = two_tower.retrieve(model, examples, inputs, k, indexing)
    return write_table(labels.join(retrieved, "user_id").drop("n_retrieved"), out)


def _load_tower_inputs(
    tables: Tables, codes_dir: str | None, vectors_dir: str | None
) -> DataFrame:
    codes = read_or_build(
        tables.spark, codes_dir, lambda: vacancy_codes(tables.read("vacancies"))
    )
    vectors = (
        tables.spark.read.parquet(vectors_dir)
        if vectors_dir
        else tables.read("vacancy_factors")
    )
    return materialize(two_tower.vacancy_inputs(codes, vectors))


@temporary_tables()
def stored_inputs_training(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    examples_dir: str | None = None,
    codes_dir: str | None = None,
    vectors_dir: str | None = None,
    schedule: two_tower.Schedule = two_tower.Schedule(),
) -> DataFrame:
    """Train the two-tower model using only precomputed examples, vacancy codes and caller-supplied text embeddings.

    Examples and codes are built from the source tables only if missing. `vectors_dir` holds a table of vacancy_id
    and a vector of any fixed dimension, and defaults to vacancy_factors. The output is as in `two_tower_train`.
    """
    inputs = _load_tower_inputs(Tables(spark, data_dir), codes_dir, vectors_dir)
    examples = read_or_build(
        spark, examples_dir, lambda: retrieval_train_dataset(spark, data_dir)
    )
    model = two_tower.train(
        examples, inputs, model_dir or new_folder_path(spark, "two-tower"), schedule
    )
    with eager_shuffle_cleanup(spark):
        return write_table(_embed_users_and_vacancies(model, examples, inputs), out)


@temporary_tables()
def stored_inputs_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    sequences_dir: str | None = None,
    codes_dir: str | None = None,
    vectors_dir: str | None = None,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
) -> DataFrame:
    """Write the nearest vacancies for each precomputed sequence, using a model from `stored_inputs_training`.

    Loads the model from `model_dir`, training it first if it is missing.
    """
    model_dir = model_dir or new_folder_path(spark, "two-tower")
    if not has_manifest(spark, model_dir):
        stored_inputs_training(
            spark,
            data_dir,
            model_dir=model_dir,
            codes_dir=codes_dir,
            vectors_dir=vectors_dir,
        )
    inputs = _load_tower_inputs(Tables(spark, data_dir), codes_dir, vectors_dir)
    sequences = read_or_build(
        spark, sequences_dir, lambda: user_history_sequences(spark, data_dir)
    )
    return write_table(
        two_tower.retrieve(
            two_tower.load(spark, model_dir), sequences, inputs, k, indexing
        ),
        out,
    )


def two_tower_from_stored_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Train the two-tower model on caller-supplied text embeddings, run retrieval, and return the learned vectors.

    Writes the model, vectors and retrieved lists to `out`, plus the examples, sequences and codes if they are missing.
    """
    out = out or new_folder_path(spark, "two-tower")
    paths = {
        "model_dir": f"{out}/model",
        "codes_dir": f"{out}/codes",
        "vectors_dir": vectors_dir,
    }
    vectors = stored_inputs_training(
        spark, data_dir, out=f"{out}/vectors", examples_dir=f"{out}/examples", **paths
    )
    stored_inputs_retrieval(
        spark, data_dir, out=f"{out}/lists", sequences_dir=f"{out}/sequences", **paths
    )
    return vectors


@temporary_tables()
def two_tower_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    examples_dir: str | None = None,
    codes_dir: str | None = None,
    vectors_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank each example's target against the full catalogue by the trained model, untrained model and popularity.

    Takes the same inputs as `stored_inputs_training`, and trains first if `model_dir` has no model. Writes to `out` the
    `ranks` and a `report` of hit rate and MRR at `k`, computed separately for training and held-out users.
    """
    out = out or new_folder_path(spark, "validation")
    model_dir = model_dir or new_folder_path(spark, "two-tower")
    inputs = _load_tower_inputs(Tables(spark, data_dir), codes_dir, vectors_dir)
    examples = read_or_build(
        spark, examples_dir, lambda: retrieval_train_dataset(spark, data_dir)
    )
    if not has_manifest(spark, model_dir):
        two_tower.train(examples, inputs, model_dir)
    targets = examples.selectExpr(
        "user_id", "is_test", "concat('v_', target - 1) AS target_id"
    )
    ranked = validation.with_popular_rank(targets, inputs)
    for name, load_model in (
        ("trained", two_tower.load),
        ("untrained", two_tower.load_start),
    ):
        model = load_model(spark, model_dir)
        users = two_tower.user_vectors(model, examples, inputs)
        vacancies = two_tower.vacancy_vectors(model, inputs)
        target_metrics = validation.target_standings(
            targets, users, materialize(vacancies)
        )
        ranked = ranked.join(
            target_metrics.toDF("user_id", f"{name}_rank", f"{name}_loss"), "user_id"
        )
    ranked = write_table(
        ranked.selectExpr("* EXCEPT (popular_rank)", "popular_rank"), f"{out}/ranks"
    )
    for row in sorted(
        write_table(validation.report(ranked, k), f"{out}/report").collect()
    ):
        logger.info("two-tower validation: %s", row.asDict())
    return ranked
