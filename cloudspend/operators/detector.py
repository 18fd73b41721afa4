"""What drives a flagged anomaly, and how well other detector settings would do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.money import CENTS, exact_sum, money, ratio, to_cents
from cloudspend.operators.anomalies import DAILY_KEYS, LOOKBACK_ROWS, SERIES_KEYS, baseline_window, exceeds, flagged_anomalies, score_daily_costs
from cloudspend.operators.models import exact_mean_2dp

#: Baseline lengths in rows, and thresholds in deviations, that are compared.
LOOKBACKS, THRESHOLDS = (7, 13, 28), (2.0, 2.5, 3.0)


def _same(keys: list[str], left: str, right: str) -> Column:
    """Equality of keys of two aliased tables where NULL equals NULL."""
    condition = F.lit(True)
    for key in keys:
        condition &= F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}"))
    return condition


def baseline_days(daily: DataFrame) -> DataFrame:
    """The days that each flagged day is judged by, itself included.

    Every row of a series gets a position. A flagged day at position p is matched
    with positions p - 13 to p; rows without a cost are no part of a baseline.
    Columns: the day's keys, ``flagged_date`` and ``n``, the number of baseline rows.
    """
    order = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("billing_date").asc_nulls_last())
    placed = daily.select(*DAILY_KEYS, "daily_cost", F.row_number().over(order).alias("place"), F.count("daily_cost").over(baseline_window()).alias("n"))
    flagged = flagged_anomalies(score_daily_costs(daily)).select(*DAILY_KEYS)
    found = placed.alias("p").join(flagged.alias("f"), _same(DAILY_KEYS, "p", "f"), "left_semi")
    reach = F.explode(F.sequence(F.col("place") - LOOKBACK_ROWS, F.col("place"))).alias("place")
    reached = found.select(*SERIES_KEYS, F.col("billing_date").alias("flagged_date"), "n", reach)
    days = placed.where("daily_cost is not null").alias("d").join(reached.alias("r"), _same([*SERIES_KEYS, "place"], "d", "r"))
    return days.select(*[f"d.{key}" for key in DAILY_KEYS], "r.flagged_date", "r.n")


def anomaly_drivers(usage: DataFrame, daily: DataFrame) -> DataFrame:
    """Each flagged day's cost by resource against the resource's mean over the baseline days.

    A resource without lines on a baseline day counts as 0 there, so over all
    resources of a flagged day the excess adds up to the anomaly's amount.
    ``daily`` is the daily spend of ``usage``. Lines are first summed per day and
    resource; only days that a flagged day is judged by go on from there.
    """
    spend = usage.groupBy(*DAILY_KEYS, "resource_id").agg(exact_sum("total_cost").alias("cost"))
    judged = spend.alias("s").join(baseline_days(daily).alias("b"), _same(DAILY_KEYS, "s", "b"))
    own = F.col("s.billing_date").eqNullSafe(F.col("b.flagged_date"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("cost"))), F.lit(0)).cast("decimal(28,10)")
    sums = judged.groupBy(F.col("b.flagged_date").alias("billing_date"), "s.service", "s.project", "resource_id").agg(
        total(own).alias("day"), total(~own).alias("before"), F.first("n").alias("n")
    )
    return sums.select(
        *DAILY_KEYS, "resource_id", money(F.col("day")).alias("day_cost"), exact_mean_2dp(F.col("before"), F.col("n")).alias("baseline_cost"),
        exact_mean_2dp(F.col("day") * F.col("n") - F.col("before"), F.col("n")).alias("excess_cost"),
    )


def latest_verdicts(*reviews: DataFrame) -> DataFrame:
    """The last verdict on each day of a series over all review tables; of equal times, a confirmation counts."""
    columns = [*DAILY_KEYS, "verdict", "reviewed_at"]
    every = reviews[0].select(columns)
    for table in reviews[1:]:
        every = every.unionByName(table.select(columns))
    last = F.max_by("verdict", F.struct("reviewed_at", F.col("verdict") == "confirmed"))
    return every.groupBy(*DAILY_KEYS).agg(last.alias("verdict"))


def detector_tuning(daily: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Flagged days and their verdicts for every baseline length and threshold.

    Exact moments of the costs are summed up once along each series. The moments
    of any baseline are the difference of two such sums, so one sort serves all
    lengths.
    """
    series = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("billing_date").asc_nulls_last())
    c = F.col("c")
    sums = daily.select(*DAILY_KEYS, to_cents("daily_cost").alias("c")).select(
        "*", F.struct(F.count(c).over(series).cast(CENTS).alias("n"), F.coalesce(F.sum(c).over(series), F.lit(0)).cast(CENTS).alias("s"),
                      F.coalesce(F.sum(c * c).over(series), F.lit(0)).cast(CENTS).alias("q")).alias("upto"),
    )
    before = [F.lag("upto", 1).over(series).alias("last"), *[F.lag("upto", rows + 1).over(series).alias(f"first_{rows}") for rows in LOOKBACKS]]
    reviewed = sums.select("*", *before).join(verdicts, DAILY_KEYS, "left")

    counts, settings = [], []
    for rows in LOOKBACKS:
        n, s, q = (F.col(f"last.{m}") - F.coalesce(F.col(f"first_{rows}.{m}"), F.lit(0)).cast(CENTS) for m in "nsq")
        e, v = (n * c - s).cast(CENTS), (n * q - s * s).cast(CENTS)
        for threshold in THRESHOLDS:
            flagged = F.coalesce((n > 1) & exceeds(e, v, n, int(4 * threshold**2)), F.lit(False))
            confirmed, name = F.col("verdict") == "confirmed", f"{rows}_{int(threshold * 10)}"
            counts += [
                F.count_if(flagged).alias(f"flagged_{name}"), F.count_if(flagged & confirmed).alias(f"confirmed_{name}"),
                F.count_if(flagged & (F.col("verdict") == "dismissed")).alias(f"dismissed_{name}"), F.count_if(~flagged & confirmed).alias(f"missed_{name}"),
            ]
            found = [F.col(f"{kind}_{name}").alias(f"{kind}_days") for kind in ("flagged", "confirmed", "dismissed", "missed")]
            settings.append(F.struct(F.lit(rows).alias("lookback_rows"), F.lit(threshold).alias("threshold"), *found))
    share = lambda other: ratio(F.col("confirmed_days") * 100, F.col("confirmed_days") + F.col(other))
    return reviewed.agg(*counts).select(F.inline(F.array(*settings))).select(
        "*", share("dismissed_days").alias("precision_pct"), share("missed_days").alias("recall_pct")
    )
