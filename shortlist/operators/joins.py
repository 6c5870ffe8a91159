"""Joins that handle skewed join keys."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: str | None = None,
) -> DataFrame:
    """Join a large `df` to a `lookup_df` with few rows per key, spreading hot keys across tasks.

    Spark broadcasts `lookup_df` if it is small enough, and otherwise splits skewed shuffle partitions. However, it
    skips skew handling when an adjacent aggregate or window shares the join's partitioning, which is the usual case
    here. Joining on the key's hash as well as the key leaves the result unchanged, and gives the join a distinct
    partitioning that can always be split.

    `where` is an additional SQL join condition. Null keys never match.
    """
    key_aliases = {
        key: f"_sought_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    # The seed prevents consecutive lookup joins on the same key from sharing a partitioning.
    seed = zlib.crc32(f"{how} {lookup_df.columns}".encode())
    conditions.append(
        f"hash({seed}, {', '.join(key_aliases)}) = hash({seed}, {', '.join(key_aliases.values())})"
    )
    if where:
        conditions.append(f"({where})")
    lookup_df = lookup_df.toDF(
        *(key_aliases.get(column, column) for column in lookup_df.columns)
    )
    return df.join(lookup_df, F.expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is in `keys_df`, which should have unique keys."""
    return lookup_join(df, keys_df.select(on), on, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `keys_df`, which should have unique keys."""
    return lookup_join(df, keys_df.select(on), on, "left_anti")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str,
    dimension_df: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the version of its `key` with the latest `since` strictly before `at`.

    Rows without such a version get nulls. Versions are assigned non-overlapping validity intervals, so each row
    matches at most one, with no fan-out and no need to sort `df` by key. Assumes few versions per key, such as one
    per day.

    If `dimension_df` is given, the join also acts as an inner `lookup_join` with it, so `df` is shuffled only once.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY {since})"
    valid_to = f"lead({since}) {window} AS _until"
    in_interval = f"{since} < {at} AND (_until IS NULL OR {at} <= _until)"
    if dimension_df is None:
        return lookup_join(
            df, versions.selectExpr("*", valid_to), key, "left", in_interval
        ).drop("_until")

    # Add a placeholder interval per dimension key, for rows that precede all its versions or have a null timestamp.
    intervals = versions.filter(f"{since} IS NOT NULL").selectExpr(
        "*", valid_to, f"row_number() {window} > 1 AS _later"
    )
    padded = dimension_df.join(intervals, key, "left").selectExpr(
        "*", "explode(if(_later, array(0), array(0, 1))) AS _blank"
    )
    value_exprs = (
        f"if(_blank = 1, NULL, {name}) AS {name}" for name in versions.drop(key).columns
    )
    lookup_df = padded.selectExpr(
        *dimension_df.columns,
        *value_exprs,
        f"if(_blank = 1, {since}, _until) AS _until",
        "_blank",
    )
    condition = f"if(_blank = 1, coalesce({at} <= _until, true), {in_interval})"
    return lookup_join(df, lookup_df, key, where=condition).drop("_until", "_blank")
