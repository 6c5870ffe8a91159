"""Helpers for comparing job outputs with the reference SQL queries."""

import math

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shortlist.sources.tables import SCHEMAS
from shortlist.specs import spec_sql


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return connect_duckdb(data_dir).sql(spec_sql(name)).to_arrow_table()


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list<{_type_name(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, list) and isinstance(wanted, list):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    return actual == wanted


def assert_same_rows(actual: DataFrame | pa.Table, wanted: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, wanted)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    assert len(actual) == len(wanted), f"{len(actual)} rows instead of {len(wanted)}"
    sort_keys = [
        (name, "ascending")
        for name, dtype in schemas[0]
        if not dtype.startswith(("list", "double", "float"))
    ]
    actual, wanted = actual.sort_by(sort_keys), wanted.sort_by(sort_keys)
    for name in wanted.column_names:
        if not actual[name].equals(wanted[name]):
            for row_index, pair in enumerate(
                zip(actual[name].to_pylist(), wanted[name].to_pylist())
            ):
                assert _is_close(
                    *pair
                ), f"{name}: {actual.slice(row_index, 1).to_pylist()} instead of {pair[1]}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=repr)


def vectors_by_key(
    table: pa.Table, key_col: str, vector_col: str
) -> dict[str, np.ndarray]:
    return {
        key: np.array(values, float)
        for key, values in zip(
            table[key_col].to_pylist(), table[vector_col].to_pylist()
        )
    }


def mean_reciprocal_rank(
    predictions: dict[str, list[str]], applies_by_user: dict[str, list[str]]
) -> float:
    """Return the mean reciprocal rank of each user's highest-ranked applied vacancy. Users with no hit score 0."""
    return np.mean(
        [
            max(
                (
                    1 / rank
                    for rank, vacancy in enumerate(ranking, 1)
                    if vacancy in applies_by_user.get(user, ())
                ),
                default=0,
            )
            for user, ranking in predictions.items()
        ]
    )


def feed_mrr(predictions: dict[str, list[str]], data_dir: str) -> float:
    """Return the mean reciprocal rank, using the applies in the feed as ground truth."""
    ground_truth = run_reference_query("later_applies", data_dir).to_pylist()
    return mean_reciprocal_rank(
        predictions, {row["user_id"]: row["applied"] for row in ground_truth}
    )
