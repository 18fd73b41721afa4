"""Dashboard panels for saved selections of providers, environments and projects.

A saved view holds three lists; an empty list means no filter. A row passes a
view when, for every filtered dimension, the row's value is in the list
(exact match, so a NULL value passes only an empty list).

Views are matched by sets: every value of a dimension has the set of views
that let it pass, and a row passes the views in all of its values' sets. The
sets are joined by value, so a row is looked up once per dimension and only
multiplied by the views that it passes.

Panels that only need totals first reduce the fact to the filter grain --
one row per (provider, environment, project), or per day as well -- and
join that to the views, so the join's size depends on the number of
dimension values, not on the number of billing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.money import exact_sum, money
from cloudspend.functions.ordering import asc, desc, top_k_per_group
from cloudspend.operators.report import anomaly_order

# Row column -> list column of a saved view.
ALL_DIMENSIONS = {"provider": "providers", "environment": "environments", "project": "projects"}
PROVIDER_ONLY = {"provider": "providers"}
PROJECT_ONLY = {"project": "projects"}


def _unfiltered(views: DataFrame, list_col: str) -> Column:
    """The views without a filter on a dimension, as one value for all rows."""
    return views.where(F.size(list_col) == 0).agg(F.collect_list("view_id")).scalar()


def views_by_value(views: DataFrame, list_col: str) -> DataFrame:
    """(value, _views): the views that let each listed value of a dimension pass; NULL passes none by being listed."""
    listed = views.select("view_id", F.explode(list_col).alias("value")).where(F.col("value").isNotNull())
    return listed.groupBy("value").agg(F.array_union(F.collect_set("view_id"), _unfiltered(views, list_col)).alias("_views"))


def apply_views(rows: DataFrame, views: DataFrame, dims: dict[str, str] = ALL_DIMENSIONS) -> DataFrame:
    """Pairs (view_id, row) for every row passing every saved view; row columns unchanged."""
    passed, found = None, rows
    for i, (row_col, list_col) in enumerate(dims.items()):
        sets = views_by_value(views, list_col).toDF(f"_value{i}", f"_views{i}")
        found = found.join(sets, found[row_col] == sets[f"_value{i}"], "left")
        own = F.coalesce(f"_views{i}", _unfiltered(views, list_col))
        passed = own if passed is None else F.array_intersect(passed, own)
    return found.select(F.explode(passed).alias("view_id"), *[rows[c] for c in rows.columns])


def filter_dimensions(views: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows passing each view, with the view id in front."""
    return apply_views(fact, views, ALL_DIMENSIONS)


FILTER_KEYS = list(ALL_DIMENSIONS)


def filter_grain(fact: DataFrame, by_day: bool = False) -> DataFrame:
    """The fact reduced to (provider, environment, project[, billing_date]) with exact totals.

    ``_sum`` is the exact sum of the fact's rounded totals, so per-view sums of
    it equal sums over the fact rows themselves.
    """
    keys = [*FILTER_KEYS, "billing_date"] if by_day else FILTER_KEYS
    return fact.groupBy(*keys).agg(
        exact_sum("total_cost").alias("_sum"),
        F.sum("usage_records").alias("_records"),
        F.min("billing_date").alias("_first"),
        F.max("billing_date").alias("_last"),
    )


def view_combinations(views: DataFrame, fact: DataFrame) -> DataFrame:
    """(view_id, provider, environment, project, totals) for every combination passing each view."""
    return apply_views(filter_grain(fact), views, ALL_DIMENSIONS)


def visible_projects(combos: DataFrame) -> DataFrame:
    """(view_id, project) for every non-NULL project shown by a view's passing rows."""
    return combos.where(F.col("project").isNotNull()).select("view_id", "project").distinct()


def visible_anomalies(
    views: DataFrame, fact: DataFrame, scores: DataFrame, combos: DataFrame | None = None
) -> DataFrame:
    """Flagged anomalies of the projects each view still shows; never rescored.

    ``combos`` may pass :func:`view_combinations` already built for the same views and fact.
    """
    flagged = scores.where(F.col("is_anomaly"))
    projects = visible_projects(view_combinations(views, fact) if combos is None else combos)
    return projects.join(flagged, "project", "inner").select("view_id", *scores.columns)


def filtered_kpis(views: DataFrame, fact: DataFrame, scores: DataFrame, combos: DataFrame | None = None) -> DataFrame:
    """Per view: spend, records, billing days and number of visible anomalies (zeros when empty).

    Anomalies are counted per project before they meet the views.
    """
    combos = view_combinations(views, fact) if combos is None else combos
    totals = combos.groupBy("view_id").agg(
        money(F.sum("_sum")).alias("total_spend"),
        F.sum("_records").cast("bigint").alias("total_records"),
        (F.datediff(F.max("_last"), F.min("_first")) + 1).cast("int").alias("billing_days"),
    )
    flagged = scores.where(F.col("is_anomaly")).groupBy("project").agg(F.count(F.lit(1)).alias("_flagged"))
    counts = visible_projects(combos).join(flagged, "project").groupBy("view_id").agg(F.sum("_flagged").alias("anomaly_count"))
    return (
        views.select("view_id")
        .join(totals, "view_id", "left")
        .join(counts, "view_id", "left")
        .select(
            "view_id",
            F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
            F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
            "billing_days",
            F.coalesce("anomaly_count", F.lit(0)).cast("bigint").alias("anomaly_count"),
        )
    )


def billing_window(views: DataFrame, fact: DataFrame, combos: DataFrame | None = None) -> DataFrame:
    """Per view: inclusive day span of the passing rows and its two labels."""
    combos = view_combinations(views, fact) if combos is None else combos
    span = combos.groupBy("view_id").agg(
        F.min("_first").alias("_d1"), F.max("_last").alias("_d2")
    )
    days = (F.datediff("_d2", "_d1") + 1).cast("int")
    return views.select("view_id").join(span, "view_id", "left").select(
        "view_id",
        days.alias("billing_days"),
        F.coalesce(F.concat(days.cast("string"), F.lit(" days")), F.lit("No data")).alias("billing_window_text"),
        F.coalesce(
            F.concat(F.date_format("_d1", "yyyy-MM-dd"), F.lit(" → "), F.date_format("_d2", "yyyy-MM-dd")),
            F.lit("No data available"),
        ).alias("billing_window_dates"),
    )


def daily_spend_trend(views: DataFrame, fact: DataFrame) -> DataFrame:
    """Per view and dated day: spend of the passing rows; gaps stay unfilled."""
    daily = filter_grain(fact.where(F.col("billing_date").isNotNull()), by_day=True)
    return (
        apply_views(daily, views, ALL_DIMENSIONS)
        .groupBy("view_id", "billing_date")
        .agg(F.coalesce(money(F.sum("_sum")), F.lit(0.0)).alias("total_cost"))
    )


def spend_by_project(views: DataFrame, fact: DataFrame, combos: DataFrame | None = None) -> DataFrame:
    """Per view and non-NULL project: spend of the passing rows."""
    combos = view_combinations(views, fact) if combos is None else combos
    return (
        combos.where(F.col("project").isNotNull())
        .groupBy("view_id", "project")
        .agg(F.coalesce(money(F.sum("_sum")), F.lit(0.0)).alias("total_cost"))
    )


def filtered_top_services(views: DataFrame, service_spend: DataFrame, k: int = 10) -> DataFrame:
    """Per view, the ``k`` service rows with most spend among its providers only."""
    rows = apply_views(service_spend, views, PROVIDER_ONLY)
    ranked = top_k_per_group(rows, ["view_id"], [desc("total_cost"), asc("service"), asc("provider")], k)
    return ranked.select("view_id", "rank", *service_spend.columns)


def budget_ranking(views: DataFrame, budget: DataFrame) -> DataFrame:
    """Per view, budget rows of its projects only, ranked by share of budget used."""
    rows = apply_views(budget, views, PROJECT_ONLY)
    ranked = top_k_per_group(rows, ["view_id"], [desc("budget_used_pct"), asc("project")], None)
    return ranked.select("view_id", "rank", *budget.columns)


TOP_VISIBLE_COLUMNS = [
    "billing_date",
    "service",
    "project",
    "daily_cost",
    "avg_previous_14_days",
    "anomaly_amount",
    "anomaly_pct",
    "anomaly_severity",
]


def filtered_top_anomalies(
    views: DataFrame, fact: DataFrame, scores: DataFrame, combos: DataFrame | None = None, k: int = 25
) -> DataFrame:
    """Per view, the ``k`` visible anomalies furthest above their baseline.

    They are among the ``k`` first of each project, so only those meet the views.
    """
    first = top_k_per_group(scores.where(F.col("is_anomaly")), ["project"], anomaly_order(), k).drop("rank")
    ranked = top_k_per_group(visible_anomalies(views, fact, first, combos), ["view_id"], anomaly_order(), k)
    return ranked.select("view_id", "rank", *TOP_VISIBLE_COLUMNS)


def recent_order(usage: DataFrame):
    """Most recent first, then every other column ascending, NULL last."""
    return [desc("billing_date"), *[asc(c) for c in usage.columns if c != "billing_date"]]


def recent_cutoffs(usage: DataFrame, k: int = 100) -> DataFrame:
    """Per (provider, environment, project): the oldest billing day its ``k`` most recent lines need.

    Lines are counted per combination and day (a partially aggregated group-by),
    then days are walked newest first; ``keep_all`` marks combinations whose
    dated lines number fewer than ``k``, so their undated lines are needed too.
    """
    per_day = usage.groupBy(*FILTER_KEYS, "billing_date").agg(F.count(F.lit(1)).alias("_lines"))
    newest_first = Window.partitionBy(*FILTER_KEYS).orderBy(F.col("billing_date").desc_nulls_last())
    before = F.sum("_lines").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    needed = per_day.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < k)
    return needed.groupBy(*FILTER_KEYS).agg(
        F.min("billing_date").alias("cutoff_date"),
        F.max(F.col("billing_date").isNull()).alias("keep_all"),
    )


def recent_records(views: DataFrame, usage: DataFrame, k: int = 100, cutoffs: DataFrame | None = None) -> DataFrame:
    """Per view, the ``k`` most recent typed billing lines passing all three filters.

    A view's best ``k`` lines are among the best ``k`` lines of the
    (provider, environment, project) combinations it passes. Lines older than
    their combination's cutoff day (see :func:`recent_cutoffs`) are dropped by
    a join with the small cutoff table, the survivors are cut to ``k`` per
    combination -- a grouped top-k that each task applies before the shuffle --
    and only those candidates are matched to the views and ranked.
    """
    order = recent_order(usage)
    cutoffs = recent_cutoffs(usage, k) if cutoffs is None else cutoffs
    cutoffs = cutoffs.select(*[F.col(c).alias(f"_cut_{c}") for c in FILTER_KEYS], "cutoff_date", "keep_all")
    cond = None
    for key in FILTER_KEYS:
        part = F.col(key).eqNullSafe(F.col(f"_cut_{key}"))
        cond = part if cond is None else cond & part
    recent = usage.join(cutoffs, cond, "inner").where(
        F.col("keep_all") | (F.col("billing_date") >= F.col("cutoff_date"))
    ).select(*usage.columns)
    candidates = top_k_per_group(recent, FILTER_KEYS, order, k, rank_col="_combo_rank").drop("_combo_rank")
    rows = apply_views(candidates, views, ALL_DIMENSIONS)
    ranked = top_k_per_group(rows, ["view_id"], order, k)
    return ranked.select("view_id", "rank", *usage.columns)
