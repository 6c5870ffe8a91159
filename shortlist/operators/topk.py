"""Top-k rows per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest k for which Spark applies the group limit on the map side (spark.sql.optimizer.windowGroupLimitThreshold).
_MAP_SIDE_LIMIT = 1000

# For a larger k, each group is first salted into this many buckets, which are limited separately.
_SALT_BUCKETS = 4096


def _first(rows: DataFrame, by: str, order: str, k: int) -> DataFrame:
    ranked = rows.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {by} ORDER BY {order}) AS rank"
    )
    return ranked.filter(f"rank <= {k}")


def top_rows(rows: DataFrame, by: str, order: str, k: int) -> DataFrame:
    """Return the top `k` rows per group by the SQL ordering `order`, with a 1-based `rank`.

    Each input partition is limited to `k` rows per group before the final shuffle, so no task
    receives a large group in full.
    """
    if k > _MAP_SIDE_LIMIT:
        salted = rows.selectExpr("*", f"pmod(hash(*), {_SALT_BUCKETS}) AS _salt")
        rows = _first(salted, f"{by}, _salt", order, k).drop("_salt", "rank")
    return _first(rows, by, order, k)


def collect_top_k(
    rows: DataFrame, by: str, order: str, k: int, **arrays: str
) -> DataFrame:
    """Collect each group's top `k` rows into parallel arrays; `arrays` maps each output name to its source column."""
    struct_fields = ", ".join(f"{column} AS {name}" for name, column in arrays.items())
    collect_expr = F.expr(
        f"sort_array(collect_list(struct(rank, {struct_fields}))) AS entries"
    )
    entries = top_rows(rows, by, order, k).groupBy(by).agg(collect_expr)
    return entries.selectExpr(by, *(f"entries.{name} AS {name}" for name in arrays))
