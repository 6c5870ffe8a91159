"""Training diagnostics: target leakage checks and validation curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.operators.joins import as_of_join
from shortlist.sessions.interactions import PAIR
from shortlist.sessions.log import SESSION_KEY, actions
from shortlist.sources.tables import APPLY


def find_target_leakage(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Count target-session actions that precede the session's end date and therefore leak into its statistics.

    For comparison, each user-vacancy row includes the vacancy's total actions before that date, both including and
    excluding actions from any target session.
    """
    tagged_actions = actions(
        log.join(targets.select(*SESSION_KEY, "dt"), SESSION_KEY, "left")
    )
    tagged_actions = tagged_actions.selectExpr(
        *PAIR, "action_type", "dt", "date(action_dt) AS day"
    )
    leaks = (
        tagged_actions.filter("day < dt")
        .groupBy(*PAIR, "dt")
        .agg(
            *exprs(
                "count(*) AS leaked_actions",
                f"count_if(action_type = {APPLY}) AS leaked_applies",
            )
        )
    )
    daily_counts = tagged_actions.groupBy("vacancy_id", "day").agg(
        *exprs("count(*) AS n", "count_if(dt IS NULL) AS clean")
    )
    cumulative_window = "OVER (PARTITION BY vacancy_id ORDER BY day)"
    running_totals = daily_counts.selectExpr(
        "vacancy_id",
        "day",
        f"sum(n) {cumulative_window} AS vacancy_actions",
        f"sum(clean) {cumulative_window} AS clean_actions",
    )
    return as_of_join(leaks, running_totals, "vacancy_id", at="dt", since="day").drop(
        "day"
    )


def smooth_validation_curves(metrics: DataFrame, steps_per_bin: int = 100) -> DataFrame:
    """Average validation loss and accuracy per run and step bin, ignoring nulls and NaNs."""
    binned = metrics.select(
        "run_id",
        F.expr(f"step DIV {steps_per_bin} AS step_bin"),
        *exprs(
            "nanvl(val_loss_epoch, NULL) AS loss",
            "nanvl(val_accuracy, NULL) AS accuracy",
        ),
    )
    return (
        binned.filter("loss IS NOT NULL OR accuracy IS NOT NULL")
        .groupBy("run_id", "step_bin")
        .agg(
            *exprs(
                "count(loss) AS n_losses",
                "avg(loss) AS val_loss",
                "avg(accuracy) AS val_accuracy",
            )
        )
    )
