"""Nearest-neighbour search that turns user and vacancy vectors into per-user candidate lists."""

from pyspark.sql import DataFrame

from shortlist.operators.clustered import ClusterIndex, Indexing, approximate_neighbours
from shortlist.operators.distances import FAST_COSINE
from shortlist.operators.quantized import QuantizedIndex, Reach
from shortlist.sources.manifest import (
    has_manifest,
    read_manifest,
    invalidate_manifest,
    write_manifest,
)

# Default number of candidates retrieved per user.
DEFAULT_RETRIEVAL_K = 300

# ClusterIndex suffices for well-clustered vectors. QuantizedIndex pays off when queries scan a large fraction of items.
IndexType = type[ClusterIndex] | type[QuantizedIndex]

# Version of the on-disk index format. Indexes saved with a different version are rebuilt.
_INDEX_FORMAT_VERSION = 2


def to_points(df: DataFrame) -> DataFrame:
    """Rename the key and vector columns to the (id, vector) schema that the search expects."""
    return df.toDF("id", "vector")


def split_factors(factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a (kind, id, factors) table into user and vacancy DataFrames of (id, vector)."""
    points = factors.withColumnRenamed("factors", "vector").select(
        "kind", "id", "vector"
    )
    return points.filter("kind = 'user'").drop("kind"), points.filter(
        "kind = 'vacancy'"
    ).drop("kind")


def _to_vacancy_lists(results: DataFrame) -> DataFrame:
    list_exprs = (
        "size(neighbours) AS n_retrieved",
        "neighbours AS vacancy_ids",
        "distances::array<float> AS distances",
    )
    return results.selectExpr("id AS user_id", *list_exprs, *results.columns[3:])


def nearest_vacancies(
    users: DataFrame,
    vacancies: DataFrame,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
) -> DataFrame:
    """Return each user's approximate nearest `vacancy_ids` and cosine `distances`. Both inputs must be materialized."""
    return _to_vacancy_lists(
        approximate_neighbours(
            to_points(users), to_points(vacancies), k, FAST_COSINE, indexing
        )
    )


def _load_or_build_index(
    model_dir: str,
    index_cls: IndexType,
    users: DataFrame,
    vacancies: DataFrame,
    k: int,
    indexing: Indexing,
) -> tuple[ClusterIndex | QuantizedIndex | None, int | Reach | None]:
    """Load the model's index, or build and save it. Also return its search depth if calibrated for `k` and recall."""
    spark = users.sparkSession
    index_dir = f"{model_dir}/index"
    cache_key = {"model": read_manifest(spark, model_dir), "kind": index_cls.__name__}
    search_params = [k, indexing.recall]
    manifest = read_manifest(spark, index_dir) if has_manifest(spark, index_dir) else {}
    if (
        manifest.get("of") == cache_key
        and manifest.get("layout") == _INDEX_FORMAT_VERSION
    ):
        return index_cls.load(spark, index_dir, FAST_COSINE, indexing), (
            manifest["reach"] if manifest["aim"] == search_params else None
        )
    index = index_cls.build(vacancies, FAST_COSINE, indexing)
    if index is None:
        return None, None
    search_depth = index.calibrate(users, k)
    invalidate_manifest(spark, index_dir)
    index.save(index_dir)
    write_manifest(
        spark,
        index_dir,
        of=cache_key,
        layout=_INDEX_FORMAT_VERSION,
        aim=search_params,
        reach=search_depth,
    )
    return index, search_depth


def search_saved_index(
    model_dir: str,
    index_cls: IndexType,
    users: DataFrame,
    vacancies: DataFrame,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
) -> DataFrame:
    """Search like `nearest_vacancies`, using an index saved alongside the model that produced `vacancies`.

    The index is built only if this exact model has none of type `index_cls`. The calibrated search depth is saved with
    it; a different `k` or recall target triggers a recalibration, which is not persisted.
    """
    users = to_points(users)
    vacancies = to_points(vacancies)
    index, search_depth = _load_or_build_index(
        model_dir, index_cls, users, vacancies, k, indexing
    )
    if index is None:
        return _to_vacancy_lists(index_cls.nothing_found(users, vacancies))
    return _to_vacancy_lists(
        index.search(users, k, search_depth or index.calibrate(users, k))
    )


def search_index_with_updates(
    model_dir: str,
    model: tuple[DataFrame, DataFrame],
    updates: tuple[DataFrame, DataFrame],
    closed_ids: DataFrame,
    k: int = DEFAULT_RETRIEVAL_K,
    indexing: Indexing = Indexing(),
) -> DataFrame:
    """Retrieve candidates for the users in `updates` from the vacancies in `model` and `updates`, minus `closed_ids`.

    `model` and `updates` are (users, vacancies) pairs of (id, vector) DataFrames. The saved quantized index is left
    unchanged, and the search depth is recalibrated for these users and vacancies.
    """
    (users, new_vacancies), (base_index, _) = updates, _load_or_build_index(
        model_dir, QuantizedIndex, *model, k, indexing
    )
    index = base_index and base_index.revised(new_vacancies, closed_ids.toDF("id"))
    if index is None:
        return _to_vacancy_lists(QuantizedIndex.nothing_found(users, new_vacancies))
    return _to_vacancy_lists(index.search(users, k, index.calibrate(users, k)))


def explode_results(results: DataFrame) -> DataFrame:
    """Explode search results into one row per user_id and 0-based `pos`, with its vacancy_id and distance."""
    exploded = results.selectExpr(
        "id AS user_id", "distances", "posexplode(neighbours) AS (pos, vacancy_id)"
    )
    return exploded.selectExpr(
        "user_id", "pos", "vacancy_id", "distances[pos] AS distance"
    )
