"""Cost anomaly scoring of daily spend per (service, project) series.

Each day is compared with the previous ``lookback_rows`` rows of its series
(rows, not calendar days: a sparse series reaches further back in time). The
baseline mean and sample standard deviation are computed from exact integer
moments of the daily cost in cents:

    n = count, S = sum(c), Q = sum(c * c)      over the frame
    E = n * c - S                               (n times the rise over the mean)
    V = n * Q - S * S                           (n^2 (n - 1) times the variance)

so the mean is S / n, the deviation sqrt(V / (n (n - 1))), and
``c > mean + k * stddev`` holds exactly when ``E > 0 and 4 E^2 (n - 1) > 4 k^2 n V``.
No floating point enters a threshold test, so a flat series never flags and
results do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.money import CENTS, money, money_sum, ratio, to_cents

SERIES_KEYS = ["service", "project"]
DAILY_KEYS = ["billing_date", "service", "project"]

# Baseline frame length in rows. The published column names say 14 days, but the
# frame holds the 13 rows before the current one.
LOOKBACK_ROWS = 13

# Severity thresholds: rises of more than k standard deviations, checked from the
# highest. The integers are 4 k^2 for k = 3, 2.5 and 2.
SEVERITY_LEVELS = [("HIGH", 36), ("MEDIUM", 25), ("LOW", 16)]


def daily_service_spend(usage: DataFrame) -> DataFrame:
    """Daily cost per (billing_date, service, project); days without lines have no row."""
    return usage.groupBy(*DAILY_KEYS).agg(money_sum("total_cost").alias("daily_cost"))


def daily_from_exact(exact: DataFrame) -> DataFrame:
    """:func:`daily_service_spend` summed from the exact fact (see ``models.exact_fact``)."""
    return exact.groupBy(*DAILY_KEYS).agg(money(F.sum("_sum")).alias("daily_cost"))


def baseline_window(lookback_rows: int = LOOKBACK_ROWS, within: tuple[str, ...] = ()) -> Window:
    """The trailing frame: up to ``lookback_rows`` earlier rows of the same series."""
    return (
        Window.partitionBy(*within, *SERIES_KEYS)
        .orderBy(F.col("billing_date").asc_nulls_last())
        .rowsBetween(-lookback_rows, -1)
    )


def exceeds(e: Column, v: Column, n: Column, k4: int) -> Column:
    """Whether a cost lies more than k deviations above its baseline mean; ``k4`` is 4 k^2."""
    return (e > 0) & (e * e * (n - 1).cast(CENTS) * 4 > v * n.cast(CENTS) * k4)


def score_daily_costs(
    daily: DataFrame, lookback_rows: int = LOOKBACK_ROWS, within: tuple[str, ...] = (), wanted: str | None = None
) -> DataFrame:
    """Score every row of a daily series table (billing_date, service, project, daily_cost).

    ``daily_cost`` must already be rounded to cents. Returns the anomaly columns:
    baseline mean and deviation (rounded to cents), the rise over the mean in
    dollars and percent, a severity and the anomaly flag. Columns named in
    ``within`` tell apart tables that are scored together, and are kept in front.
    Where the column ``wanted`` is false, a row only serves as baseline of others.
    """
    w = baseline_window(lookback_rows, within)
    c = F.col("_c")
    n = F.col("_n")
    s = F.col("_s")
    q = F.col("_q")
    e = F.col("_e")
    v = F.col("_v")

    needed = F.lit(True) if wanted is None else F.col(wanted)
    moments = daily.select(*within, *DAILY_KEYS, "daily_cost", to_cents("daily_cost").alias("_c"), needed.alias("_wanted")).select(
        "*",
        F.count(c).over(w).alias("_n"),
        F.sum(c).over(w).cast(CENTS).alias("_s"),
        F.sum(c * c).over(w).cast(CENTS).alias("_q"),
    )
    deviations = moments.where("_wanted").select(
        "*",
        (n.cast(CENTS) * c - s).alias("_e"),
        (n.cast(CENTS) * q - s * s).alias("_v"),
    )

    severity = F.lit("NORMAL")
    for label, k4 in reversed(SEVERITY_LEVELS):
        severity = F.when(exceeds(e, v, n, k4), label).otherwise(severity)
    severity = F.when(c.isNotNull() & (n > 1), severity).otherwise("NORMAL")

    return deviations.select(
        *within,
        *DAILY_KEYS,
        "daily_cost",
        F.when(n > 0, ratio(s, n * 100)).alias("avg_previous_14_days"),
        F.when(n > 1, F.round(F.sqrt(v.cast("double") / (n * (n - 1)).cast("double")), 0) / 100.0).alias(
            "stddev_previous_14_days"
        ),
        F.when(n > 0, ratio(e, n * 100) + 0.0).alias("anomaly_amount"),
        F.when(n > 0, ratio(e * 100, s) + 0.0).alias("anomaly_pct"),
        severity.alias("anomaly_severity"),
        (severity != "NORMAL").alias("is_anomaly"),
    )


def mart_cost_anomalies(usage: DataFrame, lookback_rows: int = LOOKBACK_ROWS) -> DataFrame:
    """Score every day of every (service, project) series of staged usage."""
    return score_daily_costs(daily_service_spend(usage), lookback_rows)


def flagged_anomalies(scores: DataFrame) -> DataFrame:
    """Only the days scored as anomalies."""
    return scores.where(F.col("is_anomaly"))
