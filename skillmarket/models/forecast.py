"""Forecast each skill's share of postings in the next snapshot.

Shares are modelled as mean-reverting: the forecast is the historical mean plus a fraction of the last
value's deviation from it. A dozen points are too few to estimate that ``persistence`` per skill, so it is
fitted once, by least squares over the one-step errors of all skills.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lead,
    lit,
    max_by,
    sqrt,
    try_divide,
    when,
)

from skillmarket.functions.stats import Z_95, clamp
from skillmarket.sources.scratch import materialize

# With fewer snapshots, a trend cannot be distinguished from noise.
MIN_SNAPSHOTS = 8


def forecast_shares(trend: DataFrame, min_snapshots: int = MIN_SNAPSHOTS) -> DataFrame:
    """Return one row per skill in ``skill_trend`` with a forecast, its 95% interval and a backtest of the last value.

    ``previous_pct`` and ``earlier_mean_pct`` are the two naive baselines for the backtest.
    """
    skill_window = Window.partitionBy("skill_name").orderBy("snapshot_id")
    history = trend.withColumns(
        {
            "earlier_mean_pct": avg("pct").over(
                skill_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "is_last": lead("snapshot_id").over(skill_window).isNull(),
        }
    )
    history = materialize(history, "skill-shares")
    persistence = _estimate_persistence(history)
    backtest_persistence = _estimate_persistence(history.filter(~col("is_last")))

    def latest_value(name: str) -> Column:
        return max_by(name, "snapshot_id").alias(name)

    skill_stats = (
        history.withColumn(
            "miss", col("pct") - _blend("earlier_mean_pct", "previous_pct", persistence)
        )
        .groupBy("skill_name")
        .agg(
            count("*").cast("int").alias("snapshots"),
            avg("pct").alias("mean_pct"),
            sqrt(avg(col("miss") ** 2)).alias("typical_miss"),
            *map(latest_value, ("pct", "previous_pct", "earlier_mean_pct")),
        )
    )
    forecast = _blend("mean_pct", "pct", persistence)
    predictions = {
        "backtest_pct": _blend(
            "earlier_mean_pct", "previous_pct", backtest_persistence
        ),
        "forecast_pct": forecast,
        "low_pct": forecast - Z_95 * col("typical_miss"),
        "high_pct": forecast + Z_95 * col("typical_miss"),
    }
    has_min_snapshots = col("snapshots") >= min_snapshots
    return skill_stats.select(
        "skill_name",
        "snapshots",
        col("pct").alias("last_pct"),
        *[
            when(has_min_snapshots, clamp(value, 0.0, 100.0)).alias(name)
            for name, value in predictions.items()
        ],
        "previous_pct",
        "earlier_mean_pct",
    )


def _blend(mean_col: str, last_col: str, persistence: Column) -> Column:
    return col(mean_col) + persistence * (col(last_col) - col(mean_col))


def _estimate_persistence(history: DataFrame) -> Column:
    """Estimate the fraction of a deviation from the mean that persists to the next snapshot, clamped to [0, 1]."""
    lagged = col("previous_pct") - col("earlier_mean_pct")
    current = col("pct") - col("earlier_mean_pct")
    slope = coalesce(
        try_divide(F.sum(lagged * current), F.sum(lagged * lagged)), lit(0.0)
    )
    return history.agg(clamp(slope, 0.0, 1.0)).scalar()


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the backtest and both naive baselines, in percentage points."""
    prediction_cols = {
        "backtest_error": "backtest_pct",
        "previous_error": "previous_pct",
        "mean_error": "earlier_mean_pct",
    }
    errors = [
        avg(F.abs(col(column) - col("last_pct"))).alias(name)
        for name, column in prediction_cols.items()
    ]
    return forecasts.agg(count("backtest_pct").alias("skills"), *errors)
