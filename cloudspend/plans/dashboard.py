"""Jobs returning the dashboard panels for every saved view."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cloudspend.operators import dashboard
from cloudspend.plans.context import BillingData, run_folder


class DashboardData(BillingData):
    """Billing data plus the saved views and the per-view filtered fact.

    Panels that need both the fact and the anomaly scores pass
    ``shared=True``, so both are summed from one exact fact and the lines are
    scanned once.
    """

    @cached_property
    def views(self) -> DataFrame:
        return self.table("dashboard_views")

    @cached_property
    def passing(self) -> DataFrame:
        return dashboard.filter_dimensions(self.views, self.fact)

    @cached_property
    def combos(self) -> DataFrame:
        return dashboard.view_combinations(self.views, self.fact)

    @cached_property
    def visible(self) -> DataFrame:
        return dashboard.visible_anomalies(self.views, self.fact, self.scores, self.combos)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL providers, environments and projects of the daily fact."""
    from cloudspend.operators.explore import filter_options as options

    return options(BillingData(spark, data_dir).fact)


def filter_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fact rows passing each saved view."""
    return DashboardData(spark, data_dir).passing


def visible_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view, the flagged anomalies of projects the view still shows."""
    return DashboardData(spark, data_dir, shared=True).visible


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view: spend, records, billing days and visible anomaly count."""
    d = DashboardData(spark, data_dir, shared=True)
    return dashboard.filtered_kpis(d.views, d.fact, d.scores, d.combos)


def billing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view: billing day span and its labels."""
    d = DashboardData(spark, data_dir)
    return dashboard.billing_window(d.views, d.fact)


def daily_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view: spend per day."""
    d = DashboardData(spark, data_dir)
    return dashboard.daily_spend_trend(d.views, d.fact)


def spend_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view: spend per project."""
    d = DashboardData(spark, data_dir)
    return dashboard.spend_by_project(d.views, d.fact)


def filtered_top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view: the ten service rows with most spend among its providers."""
    d = DashboardData(spark, data_dir)
    return dashboard.filtered_top_services(d.views, d.service_spend)


def budget_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view: budget rows of its projects ranked by share used."""
    d = DashboardData(spark, data_dir)
    return dashboard.budget_ranking(d.views, d.budget)


def filtered_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view: the 25 visible anomalies furthest above baseline."""
    d = DashboardData(spark, data_dir, shared=True)
    return dashboard.filtered_top_anomalies(d.views, d.fact, d.scores, d.combos)


def recent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view: the 100 most recent billing lines passing all filters."""
    d = DashboardData(spark, data_dir)
    return dashboard.recent_records(d.views, d.usage, cutoffs=saved_cutoffs(spark, d.usage))


def saved_cutoffs(spark: SparkSession, usage: DataFrame, k: int = 100) -> DataFrame:
    """Recent-line cutoffs per filter combination, written once for all uses."""
    path = f"{run_folder(spark, 'recent-cutoffs')}/cutoffs"
    dashboard.recent_cutoffs(usage, k).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
