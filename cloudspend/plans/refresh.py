"""End-to-end jobs: build and test the models, publish the report, refresh the dashboard.

Marts are written as parquet tables into a warehouse folder, replacing the
previous version; staging models are exposed as temporary views over the
billing table. Model tests run on the written tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.operators import anomalies, budgets, dashboard, explore, models, quality, report
from cloudspend.plans.context import BillingData, run_folder
from cloudspend.plans.dashboard import saved_cutoffs

STAGING_MODELS = ["stg_cloud_usage", "stg_projects", "stg_services"]
MART_MODELS = ["fact_daily_cloud_cost", "mart_service_spend", "mart_budget_tracking", "mart_cost_anomalies"]
MODELS = STAGING_MODELS + MART_MODELS


class ModelTestFailure(RuntimeError):
    """Raised when a model test fails after the models were built."""

    def __init__(self, failed: list[tuple[str, str, int]]):
        self.failed = failed
        super().__init__(f"{len(failed)} model tests failed: {failed[:10]}")


def model_plans(lines: DataFrame, exact: DataFrame | None = None) -> dict[str, DataFrame]:
    """Logical plans of the seven models over a billing table.

    When ``exact`` (the exact fact aggregate of ``lines``) is given, the four
    marts are summed from it instead of from the lines.
    """
    usage = models.stg_cloud_usage(lines)
    if exact is None:
        fact = models.fact_daily_cloud_cost(usage)
        service_spend = models.mart_service_spend(usage)
        budget = budgets.mart_budget_tracking(usage)
        daily = anomalies.daily_service_spend(usage)
    else:
        fact = models.fact_from_exact(exact)
        service_spend = models.service_spend_from_exact(exact)
        budget = budgets.budget_tracking_from_spend(budgets.project_spend_from_exact(exact))
        daily = anomalies.daily_from_exact(exact)
    return {
        "stg_cloud_usage": usage,
        "stg_projects": models.stg_projects(usage),
        "stg_services": models.stg_services(usage),
        "fact_daily_cloud_cost": fact,
        "mart_service_spend": service_spend,
        "mart_budget_tracking": budget,
        "mart_cost_anomalies": anomalies.score_daily_costs(daily),
    }


@dataclass
class BuiltModels:
    """Models after a build: staging as views over the billing table, marts as written tables."""

    tables: dict[str, DataFrame]
    warehouse: str

    def checks(self) -> DataFrame:
        """Row count and test results of every model, from one pass over each (see ``quality.model_checks``)."""
        return quality.model_checks(self.tables)


def build_model_tables(spark: SparkSession, lines: DataFrame, warehouse: str) -> BuiltModels:
    """Expose the staging models as views and write the marts as tables, replacing earlier versions.

    The exact fact aggregate is written first and the four marts are summed
    from it, so the billing lines are scanned once for all marts.
    """
    models.exact_fact(models.stg_cloud_usage(lines)).write.mode("overwrite").parquet(f"{warehouse}/_exact_fact")
    plans = model_plans(lines, spark.read.parquet(f"{warehouse}/_exact_fact"))
    tables = {}
    for name in STAGING_MODELS:
        plans[name].createOrReplaceTempView(name)
        tables[name] = spark.table(name)
    for name in MART_MODELS:
        path = f"{warehouse}/{name}"
        plans[name].write.mode("overwrite").parquet(path)
        tables[name] = spark.read.parquet(path)
    return BuiltModels(tables, warehouse)


def run_tests(spark: SparkSession, built: BuiltModels) -> DataFrame:
    """Run the model tests, save their results next to the marts and return them."""
    path = f"{built.warehouse}/_model_tests"
    built.checks().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_and_test(spark: SparkSession, lines: DataFrame, warehouse: str, fail_on_test_failure: bool = True) -> BuiltModels:
    """Build the seven models, then run the model tests on them.

    Test results are written next to the marts. With ``fail_on_test_failure``
    a failing test raises :class:`ModelTestFailure` after the build, so that
    downstream steps do not run on data that broke a test.
    """
    built = build_model_tables(spark, lines, warehouse)
    failed = run_tests(spark, built).where(~F.col("passed"))
    if fail_on_test_failure and not failed.isEmpty():
        raise ModelTestFailure([tuple(r) for r in failed.select("model", "column_name", "failures").collect()])
    return built


def build_report(checks: DataFrame) -> DataFrame:
    """(model, row_count, failed_tests) of a tested build; any failed test marks the build as failed."""
    return checks.groupBy("model").agg(
        F.first("row_count").alias("row_count"), F.count_if(~F.col("passed")).alias("failed_tests")
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the models of a data folder; one row per model with its row count and failed tests.

    Test results are kept in the warehouse's ``_model_tests`` table. Failing
    tests are reported, not raised (see ``build_and_test`` for the failing mode).
    """
    built = build_model_tables(spark, BillingData(spark, data_dir).lines, run_folder(spark, "warehouse"))
    return build_report(run_tests(spark, built))


def model_not_null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 33 not-null assertions over the seven models."""
    return quality.model_not_null_tests(model_plans(BillingData(spark, data_dir).lines))


def model_accepted_values_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two accepted-values assertions."""
    return quality.model_accepted_values_tests(model_plans(BillingData(spark, data_dir).lines))


def read_tables(
    spark: SparkSession, warehouse: str, raw_table: str | None = None, persist: bool = False
) -> dict[str, DataFrame]:
    """The four written marts and, if its path is given, the raw table, for repeated querying.

    With ``persist`` the marts (small aggregates) are kept in executor memory,
    spilling to disk; the wide raw table is never cached, so queries on it
    keep column pruning.
    """
    tables = {"billing_lines": spark.read.parquet(raw_table)} if raw_table else {}
    for name in MART_MODELS:
        mart = spark.read.parquet(f"{warehouse}/{name}")
        tables[name] = mart.persist() if persist else mart
    return tables


REPORT_RESULTS = [
    "spend_summary",
    "anomaly_count",
    "top_service_providers",
    "top_projects",
    "budget_status_summary",
    "top_anomalies",
    "executive_summary",
]


def report_from_marts(marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven report results computed from built marts."""
    summary = report.spend_summary(marts["fact_daily_cloud_cost"])
    count = report.anomaly_count(marts["mart_cost_anomalies"])
    pairs = report.top_service_providers(marts["mart_service_spend"])
    projects = report.top_projects(marts["fact_daily_cloud_cost"])
    statuses = report.budget_status_summary(marts["mart_budget_tracking"])
    top = report.top_anomalies(marts["mart_cost_anomalies"])
    return {
        "spend_summary": summary,
        "anomaly_count": count,
        "top_service_providers": pairs,
        "top_projects": projects,
        "budget_status_summary": statuses,
        "top_anomalies": top,
        "executive_summary": report.executive_summary(summary, pairs, projects, count, statuses),
    }


def publish_report(spark: SparkSession, marts: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the seven report results and a display-formatted copy of each; (result, row_count)."""
    results = report_from_marts(marts)
    parts = []
    for name in REPORT_RESULTS:
        results[name].write.mode("overwrite").parquet(f"{out}/{name}")
        saved = spark.read.parquet(f"{out}/{name}")
        display = report.display_columns(saved) if name == "top_anomalies" else report.display_copy(saved)
        display.write.mode("overwrite").parquet(f"{out}/{name}_display")
        parts.append(saved.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("result"), "row_count"))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def publish_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts of a data folder and publish the cost report from them."""
    root = run_folder(spark, "report")
    built = build_model_tables(spark, BillingData(spark, data_dir).lines, f"{root}/warehouse")
    return publish_report(spark, built.tables, f"{root}/report")


DASHBOARD_PANELS = [
    "filter_options",
    "filter_dimensions",
    "visible_anomalies",
    "filtered_kpis",
    "billing_window",
    "daily_spend_trend",
    "spend_by_project",
    "filtered_top_services",
    "budget_ranking",
    "filtered_top_anomalies",
    "recent_records",
]


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save every dashboard panel for every saved view; (panel, row_count).

    The marts are written first and the filtered fact is saved once, so every
    panel reads materialized inputs instead of recomputing the models.
    """
    root = run_folder(spark, "dashboard")
    data = BillingData(spark, data_dir)
    views = data.table("dashboard_views")
    built = build_model_tables(spark, data.lines, f"{root}/warehouse")
    fact, scores = built.tables["fact_daily_cloud_cost"], built.tables["mart_cost_anomalies"]

    def save(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/panels/{name}")
        return spark.read.parquet(f"{root}/panels/{name}")

    passing = save("filter_dimensions", dashboard.filter_dimensions(views, fact))
    combos = save("_combinations", dashboard.view_combinations(views, fact))
    visible = save("visible_anomalies", dashboard.visible_anomalies(views, fact, scores, combos))
    panels = {
        "filter_options": explore.filter_options(fact),
        "filtered_kpis": dashboard.filtered_kpis(views, fact, scores, combos),
        "billing_window": dashboard.billing_window(views, fact, combos),
        "daily_spend_trend": dashboard.daily_spend_trend(views, fact),
        "spend_by_project": dashboard.spend_by_project(views, fact, combos),
        "filtered_top_services": dashboard.filtered_top_services(views, built.tables["mart_service_spend"]),
        "budget_ranking": dashboard.budget_ranking(views, built.tables["mart_budget_tracking"]),
        "filtered_top_anomalies": dashboard.filtered_top_anomalies(views, fact, scores, combos),
        "recent_records": dashboard.recent_records(
            views, built.tables["stg_cloud_usage"], cutoffs=saved_cutoffs(spark, built.tables["stg_cloud_usage"])
        ),
    }
    saved = {"filter_dimensions": passing, "visible_anomalies": visible}
    for name, df in panels.items():
        saved[name] = save(name, df)
    parts = [saved[p].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(p).alias("panel"), "row_count") for p in DASHBOARD_PANELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
