"""Daily spend forecast per project for budget planning.

Per project, the recent history (default 8 whole weeks) is laid out day by
day, days without lines counting as zero spend. The model is a level, a
damped linear trend and a weekday effect: weekday effects are the weekday
means minus the overall mean, the level is the de-seasonalized mean of the
last 4 weeks, and the trend is the least-squares slope of the
de-seasonalized history, fit in closed form from per-project sums and
halved, since single spikes make raw slopes overshoot. The band is plus or
minus 1.96 standard deviations of the recent de-seasonalized days. Every
step is a group-by or a generated date sequence; nothing leaves the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.money import exact_sum, ratio, to_cents
from cloudspend.operators.budgets import attach_budget_table, budget_status, project_spend

HISTORY_DAYS = 56
LEVEL_DAYS = 28
HORIZON_DAYS = 30
TREND_DAMPING = 0.5
BAND_Z = 1.96


def project_daily_spend(usage: DataFrame) -> DataFrame:
    """Exact daily spend per named project and dated day."""
    return (
        usage.where(F.col("project").isNotNull() & F.col("billing_date").isNotNull())
        .groupBy("project", "billing_date")
        .agg(exact_sum("total_cost").cast("double").alias("spend"))
    )


def dense_history(daily: DataFrame, end: F.Column, history_days: int) -> DataFrame:
    """One row per project and day of the history window ending at ``end``, zero-filled.

    ``t`` counts days back from the end (0 on the last day).
    """
    projects = daily.select("project").distinct()
    start = F.date_sub(end, history_days - 1)
    grid = projects.select("project", F.explode(F.sequence(start, end)).alias("billing_date"))
    return grid.join(daily, ["project", "billing_date"], "left").select(
        "project",
        "billing_date",
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.datediff(end, "billing_date").alias("age"),
    )


def spend_forecast(
    usage: DataFrame,
    history_days: int = HISTORY_DAYS,
    horizon_days: int = HORIZON_DAYS,
    level_days: int = LEVEL_DAYS,
    trend_damping: float = TREND_DAMPING,
) -> DataFrame:
    """(project, forecast_date, forecast_cost, lower_cost, upper_cost) for the days after the data ends.

    forecast = level + damping * slope * (days ahead + level_days / 2) + weekday effect, where the
    level is the de-seasonalized mean of the last ``level_days`` days and the slope the least-squares
    trend over the whole history. The band is the level's residual spread.
    """
    daily = project_daily_spend(usage)
    end_date = daily.agg(F.max("billing_date")).scalar()
    history = dense_history(daily, end_date, history_days).withColumn("dow", F.dayofweek("billing_date"))

    overall = history.groupBy("project").agg(F.avg("spend").alias("_mean"))
    weekday = history.groupBy("project", "dow").agg(F.avg("spend").alias("_dow_mean"))
    effects = weekday.join(overall, "project").select("project", "dow", (F.col("_dow_mean") - F.col("_mean")).alias("effect"))

    adjusted = history.join(effects, ["project", "dow"]).withColumn("y", F.col("spend") - F.col("effect"))
    t = -F.col("age").cast("double")
    recent = F.col("age") < level_days
    sums = adjusted.groupBy("project").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(t).alias("st"),
        F.sum("y").alias("sy"),
        F.sum(t * F.col("y")).alias("sty"),
        F.sum(t * t).alias("stt"),
        F.avg(F.when(recent, F.col("y"))).alias("level"),
        F.stddev_samp(F.when(recent, F.col("y"))).alias("sigma"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    model = sums.select("project", (slope * trend_damping).alias("slope"), "level", F.coalesce("sigma", F.lit(0.0)).alias("sigma"))

    future = model.select(
        "*",
        F.explode(F.sequence(F.date_add(F.lit(end_date), 1), F.date_add(F.lit(end_date), horizon_days))).alias(
            "forecast_date"
        ),
    )
    ahead = F.datediff("forecast_date", F.lit(end_date)) + F.lit((level_days - 1) / 2.0)
    point = future.withColumn("dow", F.dayofweek("forecast_date")).join(effects, ["project", "dow"]).withColumn(
        "_yhat", F.col("level") + F.col("slope") * ahead + F.col("effect")
    )
    return point.select(
        "project",
        "forecast_date",
        F.round(F.greatest(F.col("_yhat"), F.lit(0.0)), 2).alias("forecast_cost"),
        F.round(F.greatest(F.col("_yhat") - BAND_Z * F.col("sigma"), F.lit(0.0)), 2).alias("lower_cost"),
        F.round(F.greatest(F.col("_yhat") + BAND_Z * F.col("sigma"), F.lit(0.0)), 2).alias("upper_cost"),
    )


def projected_budget_status(usage: DataFrame, budget_table: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per project: spend so far, forecast spend for the horizon, and the budget status both imply.

    Budgets come from ``budget_table`` (default amount for unlisted projects);
    the projected status applies the budget rule to spend plus forecast.
    """
    spend = attach_budget_table(project_spend(usage), budget_table)
    ahead = spend_forecast(usage, horizon_days=horizon_days).groupBy("project").agg(
        F.sum(F.col("forecast_cost").cast("decimal(38,2)")).alias("_ahead")
    )
    joined = spend.join(ahead, "project", "left")
    projected = (F.col("total_cost").cast("decimal(38,2)") + F.coalesce("_ahead", F.lit(0).cast("decimal(38,2)"))).cast(
        "double"
    )
    out = joined.select(
        "project",
        "team",
        "total_cost",
        F.coalesce(F.col("_ahead").cast("double"), F.lit(0.0)).alias("forecast_cost"),
        projected.alias("projected_cost"),
        "budget_amount",
    )
    return out.select(
        "*",
        ratio(to_cents("projected_cost"), F.col("budget_amount")).alias("projected_used_pct"),
        budget_status(F.col("total_cost"), F.col("budget_amount")).alias("budget_status"),
        budget_status(F.col("projected_cost"), F.col("budget_amount")).alias("projected_status"),
    )
