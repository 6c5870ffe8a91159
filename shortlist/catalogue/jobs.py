"""Jobs that process the vacancy catalogue and compute vacancy popularity."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shortlist.catalogue import attributes, encoder, popularity, texts, vectors
from shortlist.operators.summaries import null_profile, size_percentiles
from shortlist.sessions.log import load_full_log
from shortlist.sources.storage import new_folder_path, temporary_tables, write_table
from shortlist.sources.tables import STORED_FACTOR_DIM, Tables

_LENGTH_PERCENTILES = {
    "p50": 0.5,
    "p90": 0.9,
    "p99": 0.99,
    "p99.9": 0.999,
    "p99.99": 0.9999,
}


def vacancy_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes that rankers join, with long texts dropped and missing pay, currency and region filled."""
    return attributes.filled_attributes(Tables(spark, data_dir).read("vacancies"))


@temporary_tables()
def vacancy_features(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the catalogue's ids, categories and frequent titles as integer codes, ordered by vacancy."""
    codes = attributes.vacancy_codes(Tables(spark, data_dir).read("vacancies"))
    return write_table(codes.orderBy("vacancy_code"), out)


def vacancy_texts(
    spark: SparkSession, data_dir: str, *, length: int = texts.TEXT_LENGTH
) -> DataFrame:
    """Build each vacancy's plain text from its title, HTML description and skills, for a text encoder."""
    vacancies = Tables(spark, data_dir).read("vacancies")
    # Cleaning costs far more than reading, so repartition to use all cores when there are few input files.
    parallelism = spark.sparkContext.defaultParallelism
    if len(vacancies.inputFiles()) < parallelism:
        vacancies = vacancies.repartition(parallelism, "vacancy_id")
    return texts.plain_texts(vacancies, length)


def vacancy_text_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    length: int = texts.TEXT_LENGTH,
    load_encoder: Callable[[], texts.Encoder] | None = None,
    encoder_dir: str | None = None,
) -> DataFrame:
    """Write a text embedding for each vacancy, using an encoder if given and feature hashing otherwise.

    `load_encoder` takes precedence over the encoder that `text_encoder_train` saved in `encoder_dir`.
    """
    load_encoder = load_encoder or (
        encoder.saved_encoder(spark, encoder_dir) if encoder_dir else None
    )
    return write_table(
        texts.text_vectors(vacancy_texts(spark, data_dir, length=length), load_encoder),
        out,
    )


@temporary_tables()
def text_encoder_train(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_dir: str | None = None,
    length: int = texts.TEXT_LENGTH,
    settings: encoder.EncoderSettings = encoder.EncoderSettings(),
) -> DataFrame:
    """Train a text encoder on all untruncated vacancy texts, save it, and write each vacancy's embedding."""
    model_dir = model_dir or new_folder_path(spark, "text-encoder")
    encoder.fit_encoder(vacancy_texts(spark, data_dir, length=0), model_dir, settings)
    return vacancy_text_embeddings(
        spark, data_dir, out=out, length=length, encoder_dir=model_dir
    )


def aligned_vacancy_vectors(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write one vector per catalogue vacancy, keyed by its code, and fail unless all read back unchanged."""
    tables = Tables(spark, data_dir)
    aligned = vectors.align_vectors_to_catalogue(
        tables.read("vacancies"), tables.read("vacancy_factors"), STORED_FACTOR_DIM
    )
    stored = write_table(aligned, out)
    vectors.check_round_trip(aligned, stored)
    return stored


def vacancy_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vacancy's actions per day, with running totals by action type."""
    return popularity.compute_daily_stats(load_full_log(Tables(spark, data_dir)))


def vacancy_stats_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session's vacancies to their point-in-time popularity from before the session's end date."""
    log = load_full_log(Tables(spark, data_dir))
    session_vacancies = log.selectExpr(
        "session_id",
        "explode(array_distinct(vacancy_id)) AS vacancy_id",
        "date(session_end) AS dt",
    )
    return popularity.with_stats_as_of(
        session_vacancies, popularity.compute_daily_stats(log)
    )


def stale_vacancies(
    spark: SparkSession,
    data_dir: str,
    *,
    busy_limit: int = popularity.POPULARITY_THRESHOLD,
) -> DataFrame:
    """Find popular vacancies that had no actions on the log's last day and are therefore probably closed."""
    return popularity.find_stale_vacancies(
        load_full_log(Tables(spark, data_dir)), busy_limit
    )


def most_active_vacancies(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top `k` vacancies by action count, with their last action dates."""
    return popularity.get_most_active_vacancies(
        load_full_log(Tables(spark, data_dir)), k
    )


def vacancy_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null rate of each catalogue column, to show which need imputation for the models."""
    return null_profile(Tables(spark, data_dir).read("vacancies"))


def description_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the raw description length, to help choose a truncation limit."""
    lengths = (
        Tables(spark, data_dir)
        .read("vacancies")
        .selectExpr("length(description) AS description_length")
    )
    return size_percentiles(lengths, "description_length", _LENGTH_PERCENTILES)
