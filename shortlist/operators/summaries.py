"""Summary statistics for large tables: histograms, percentiles and column profiles."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs


def scalar_aggregate(df: DataFrame, aggregate: str = "count(*)") -> Column:
    """Return an aggregate over `df` as a scalar subquery, for use in expressions on other DataFrames."""
    return df.selectExpr(aggregate).scalar()


def fill_missing_keys(
    report: DataFrame, count_columns: Sequence[str], **keys: Iterable[str | int]
) -> DataFrame:
    """Reindex `report` to one row per combination of `keys`. Added rows have 0 in `count_columns`, null elsewhere."""
    combinations = ", ".join(
        f"({', '.join(map(repr, values))})" for values in product(*keys.values())
    )
    all_keys = report.sparkSession.sql(
        f"SELECT * FROM VALUES {combinations} AS wanted({', '.join(keys)})"
    )
    return all_keys.join(report, list(keys), "left").fillna(0, list(count_columns))


def histogram(df: DataFrame, columns: Sequence[str], low: int, bins: int) -> DataFrame:
    """Count the values of integer `columns` in bins of width 1, returning (feature, bin_start, n_rows).

    The last bin includes its right edge, out-of-range values are ignored, and empty bins are included.
    """
    values = df.unpivot([], list(columns), "feature", "value").filter(
        f"value BETWEEN {low} AND {low + bins}"
    )
    bin_start = F.expr(f"int(least(value, {low + bins - 1})) AS bin_start")
    counts = values.groupBy("feature", bin_start).agg(F.expr("count(*) AS n_rows"))
    return fill_missing_keys(
        counts, ["n_rows"], feature=columns, bin_start=range(low, low + bins)
    )


def size_percentiles(
    df: DataFrame, size_column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of `size_column`, with one row per label in `quantiles`.

    Percentiles are computed from the frequency table of sizes, which stays small: sizes that sum to N have fewer than
    sqrt(2N) + 1 distinct values.
    """
    literals = ", ".join(f"{quantile}d" for quantile in quantiles.values())
    result = (
        df.groupBy(size_column)
        .count()
        .selectExpr(f"percentile({size_column}, array({literals}), count) AS found")
    )
    stack_args = ", ".join(
        f"'{label}', found[{i}]" for i, label in enumerate(quantiles)
    )
    return result.selectExpr(
        f"stack({len(quantiles)}, {stack_args}) AS (percentile, {size_column})"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Compute the null count and null fraction of every column in a single pass."""
    map_entries = ", ".join(
        f"'{column}', count(*) - count(`{column}`)" for column in df.columns
    )
    counts = df.selectExpr("count(*) AS n_rows", f"map({map_entries}) AS nulls")
    by_column = counts.selectExpr("n_rows", "explode(nulls) AS (column_name, n_null)")
    return by_column.selectExpr(
        "column_name", "n_rows", "n_null", "try_divide(n_null, n_rows) AS null_share"
    )


def numeric_profile(
    df: DataFrame, by: str, features: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute each numeric feature's null count, min, max and mean per value of `by`, along with any `extra_aggs`.

    Features are unpivoted only after aggregation, so the input is scanned once and never exploded.
    """
    stats_structs = ", ".join(
        f"struct('{name}' AS feature, count(*) - count({name}) AS n_null, double(min({name})) AS min_value, "
        f"double(max({name})) AS max_value, avg(double({name})) AS mean_value)"
        for name in features
    )
    extra_exprs = (f"{aggregate} AS {name}" for name, aggregate in extra_aggs.items())
    aggregated = df.groupBy(by).agg(
        *exprs(*extra_exprs, f"array({stats_structs}) AS features")
    )
    return aggregated.selectExpr(by, *extra_aggs, "inline(features)")
