"""A vector store with exactly one vector per catalogue vacancy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.ids import id_code


def align_vectors_to_catalogue(
    vacancies: DataFrame, factors: DataFrame, dim: int
) -> DataFrame:
    """Return each catalogue vacancy with its code and factors, defaulting to a zero vector of length `dim`."""
    return (
        vacancies.select("vacancy_id")
        .join(factors, "vacancy_id", "left")
        .select(
            "vacancy_id",
            id_code("vacancy_id").alias("vacancy_code"),
            F.expr("factors IS NOT NULL AS has_vector"),
            F.expr(f"coalesce(factors, array_repeat(float(0), {dim})) AS vector"),
        )
    )


def check_round_trip(written: DataFrame, read_back: DataFrame) -> None:
    """Raise ValueError if the two tables differ. Both must have one row per vacancy."""
    before = written.selectExpr("vacancy_id", "struct(*) AS before")
    after = read_back.selectExpr("vacancy_id", "struct(*) AS after")
    n_mismatches = (
        before.join(after, "vacancy_id", "full")
        .filter("before IS DISTINCT FROM after")
        .count()
    )
    if n_mismatches:
        raise ValueError(
            f"{n_mismatches} vacancies were read back differently than they were written"
        )
