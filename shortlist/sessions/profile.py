"""Session log profiling: volumes, distributions and data quality metrics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.operators.summaries import histogram, scalar_aggregate, fill_missing_keys
from shortlist.sessions.log import SESSION_KEY, actions
from shortlist.sources.storage import materialize

# Approximate distinct counts use HyperLogLog sketches with 2^14 registers, giving a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def profile_session_tables(
    tables: Mapping[str, DataFrame], vacancies: DataFrame
) -> DataFrame:
    """Report each session table's size, duplicates, unordered sessions and actions on unknown vacancies."""
    rows = reduce(
        DataFrame.unionByName,
        (rows.withColumn("table_name", F.lit(name)) for name, rows in tables.items()),
    )
    dedup_aggs = exprs(
        "count(*) AS copies",
        "first(vacancy_id) AS vacancy_id",
        "first(action_dt) AS action_dt",
    )
    sessions = materialize(
        rows.groupBy("table_name", *SESSION_KEY).agg(*dedup_aggs).drop("session_id")
    )
    session_stats = sessions.groupBy("table_name").agg(
        *exprs(
            "sum(copies) AS n_rows",
            "count(*) AS n_sessions",
            "count(DISTINCT user_id) AS n_users",
            "count_if(action_dt <> sort_array(action_dt)) AS unordered_sessions",
        )
    )
    daily_counts = (
        actions(sessions)
        .groupBy("table_name", "vacancy_id", F.expr("date(action_dt) AS day"))
        .count()
    )
    action_stats = daily_counts.join(
        vacancies.selectExpr("vacancy_id", "true AS known"), "vacancy_id", "left"
    )
    action_stats = action_stats.groupBy("table_name").agg(
        *exprs(
            "sum(count) AS n_actions",
            "count(DISTINCT vacancy_id) AS n_vacancies",
            "count(DISTINCT day) AS n_dates",
            "sum(if(known, 0, count)) AS unknown_actions",
        )
    )
    count_columns = "n_rows n_sessions n_actions n_users n_vacancies n_dates unordered_sessions unknown_actions".split()
    report = session_stats.join(action_stats, "table_name", "left").select(
        "table_name", *count_columns
    )
    return fill_missing_keys(report, count_columns, table_name=list(tables))


def activity_percentiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of action counts per session, user and vacancy."""
    partial_counts = log.selectExpr(
        """inline(concat(
            array(
                named_struct('unit', 'session', 'id', session_id, 'n', size(vacancy_id)),
                named_struct('unit', 'user', 'id', user_id, 'n', size(vacancy_id))),
            transform(vacancy_id, vacancy -> named_struct('unit', 'vacancy', 'id', vacancy, 'n', 1))))"""
    )
    fractions = ", ".join(f"{percentile / 100}d" for percentile in percentiles)
    unit_stats = (
        partial_counts.groupBy("unit", "id")
        .agg(F.expr("sum(n) AS n"))
        .groupBy("unit")
        .agg(
            *exprs(
                "count(*) AS n_units",
                "max(n) AS max_actions",
                f"approx_percentile(n, array({fractions}), {_PERCENTILE_ACCURACY}) AS found",
            )
        )
    )
    stack_args = ", ".join(
        f"{percentile}, found[{index}]" for index, percentile in enumerate(percentiles)
    )
    return (
        fill_missing_keys(unit_stats, ["n_units"], unit=["session", "user", "vacancy"])
        .selectExpr(
            "*", f"stack({len(percentiles)}, {stack_args}) AS (percentile, n_actions)"
        )
        .select("unit", "percentile", "n_units", "max_actions", "n_actions")
    )


def estimate_cardinalities(log: DataFrame) -> DataFrame:
    """Estimate distinct user, vacancy and pair counts per date. The 'all' period merges the daily sketches."""
    metric_keys = {
        "n_users": "user_id",
        "n_vacancies": "vacancy_id",
        "n_pairs": "user_id, vacancy_id",
    }
    sketches = [
        f"hll_sketch_agg(xxhash64({key}), {_SKETCH_BITS}) AS {name}"
        for name, key in metric_keys.items()
    ]
    daily_sketches = (
        actions(log)
        .groupBy(F.expr("date(action_dt) AS day"))
        .agg(*exprs("count(*) AS n_actions", *sketches))
    )
    daily = daily_sketches.selectExpr(
        "string(day) AS period",
        "n_actions",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in metric_keys),
    )
    overall = daily_sketches.selectExpr(
        "'all' AS period",
        "coalesce(sum(n_actions), 0) AS n_actions",
        *(
            f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
            for name in metric_keys
        ),
    )
    return daily.unionByName(overall)


def session_count_histogram(log: DataFrame, bins: int = 100) -> DataFrame:
    """Return the number and share of users with 1, 2, ... `bins` sessions."""
    session_counts = log.groupBy("user_id").agg(F.expr("count(*) AS n_sessions"))
    bin_counts = histogram(session_counts, ["n_sessions"], 1, bins).selectExpr(
        "bin_start", "n_rows AS n_users"
    )
    return bin_counts.withColumn(
        "user_share", F.try_divide("n_users", scalar_aggregate(session_counts))
    )
