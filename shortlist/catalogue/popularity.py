"""Daily popularity statistics per vacancy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.operators.joins import as_of_join
from shortlist.operators.summaries import scalar_aggregate
from shortlist.sessions.log import actions
from shortlist.sources.tables import APPLY, LIKE, VIEW

VACANCY_DAY_KEYS = ["vacancy_id", "dt"]

# Maps each daily count column to its action type.
DAILY_COUNT_ACTIONS = {"applies": APPLY, "views": VIEW, "likes": LIKE}

# Point-in-time statistics and their defaults for a vacancy with no prior actions.
AS_OF_DEFAULTS = {
    "vacancy_action_1": 0,
    "vacancy_action_2": 0,
    "vacancy_action_3": 0,
    "vacancy_actions": 0,
    "vacancy_actions_last_day": 0,
    "vacancy_actions_last_day_share": 1.0,
    "vacancy_since_action": 30,
}

# A vacancy with more actions than this over three weeks has under a 1% chance of being inactive on a given day.
POPULARITY_THRESHOLD = 95


def count_daily_actions(events: DataFrame) -> DataFrame:
    """Count applies, views and likes per vacancy and date `dt`. Days without actions have no row."""
    count_exprs = exprs(
        *(
            f"count_if(action_type = {action}) AS {name}"
            for name, action in DAILY_COUNT_ACTIONS.items()
        )
    )
    return events.groupBy("vacancy_id", F.expr("date(action_dt) AS dt")).agg(
        *count_exprs
    )


def compute_running_totals(daily_counts: DataFrame) -> DataFrame:
    """Compute running totals from daily counts. Each vacancy has at most one row per day, regardless of popularity."""
    window = "OVER (PARTITION BY vacancy_id ORDER BY dt ROWS UNBOUNDED PRECEDING)"
    daily_total_sql = " + ".join(DAILY_COUNT_ACTIONS)
    totals = daily_counts.selectExpr(
        *VACANCY_DAY_KEYS,
        *(
            f"sum({name}) {window} AS vacancy_action_{action}"
            for name, action in DAILY_COUNT_ACTIONS.items()
        ),
        f"sum({daily_total_sql}) {window} AS vacancy_actions",
        f"{daily_total_sql} AS vacancy_actions_last_day",
    )
    return totals.selectExpr(
        "*",
        "vacancy_actions_last_day / vacancy_actions AS vacancy_actions_last_day_share",
    )


def compute_daily_stats(log: DataFrame) -> DataFrame:
    """Compute each vacancy's running totals for every date on which it has an action."""
    return compute_running_totals(count_daily_actions(actions(log)))


def compute_stats_upserts(stats: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the rows to upsert into `stats`: each vacancy's rows from its earliest date in `new_counts` onward."""
    window = "OVER (PARTITION BY vacancy_id ORDER BY dt)"
    total_cols = {
        name: f"vacancy_action_{action}" for name, action in DAILY_COUNT_ACTIONS.items()
    }
    delta_exprs = [
        f"{total_col} - lag({total_col}, 1, 0) {window} AS {name}"
        for name, total_col in total_cols.items()
    ]
    combined = stats.selectExpr(*VACANCY_DAY_KEYS, *delta_exprs).unionByName(new_counts)
    counts = combined.groupBy(VACANCY_DAY_KEYS).agg(
        *exprs(*(f"sum({name}) AS {name}" for name in DAILY_COUNT_ACTIONS))
    )
    start_dates = new_counts.groupBy("vacancy_id").agg(
        F.expr("min(dt) AS changed_from")
    )
    return (
        compute_running_totals(counts)
        .join(start_dates, "vacancy_id")
        .filter("dt >= changed_from")
        .drop("changed_from")
    )


def with_stats_as_of(
    df: DataFrame, stats: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """As-of join each row on vacancy_id to the latest statistics strictly before its date `dt`.

    If `catalogue` is given, filter to its vacancies and include its columns.
    """
    joined = as_of_join(
        df,
        stats.withColumnRenamed("dt", "active_dt"),
        "vacancy_id",
        "dt",
        "active_dt",
        catalogue,
    )
    with_recency = joined.withColumn(
        "vacancy_since_action", F.datediff("dt", "active_dt")
    )
    return with_recency.drop("active_dt").fillna(AS_OF_DEFAULTS)


def summarize_activity(log: DataFrame) -> DataFrame:
    """Compute `n_actions` and `last_action_date` per vacancy."""
    agg_exprs = exprs(
        "count(*) AS n_actions", "date(max(action_dt)) AS last_action_date"
    )
    return actions(log).groupBy("vacancy_id").agg(*agg_exprs)


def find_stale_vacancies(
    log: DataFrame, popularity_threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Find popular vacancies that had no actions on the log's last day and are therefore probably closed."""
    activity = summarize_activity(log)
    last_day = scalar_aggregate(activity, "max(last_action_date)")
    return activity.filter(f"n_actions > {popularity_threshold}").filter(
        F.col("last_action_date") < last_day
    )


def get_most_active_vacancies(log: DataFrame, k: int) -> DataFrame:
    """Return the top `k` vacancies by action count, with their one-based rank in `place`."""
    top_k = summarize_activity(log).orderBy(F.desc("n_actions"), "vacancy_id").limit(k)
    return top_k.selectExpr(
        "row_number() OVER (ORDER BY n_actions DESC, vacancy_id) AS place", "*"
    )
