"""Shared inputs of the jobs: the stored tables and the derived models."""

from __future__ import annotations

import tempfile
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cloudspend.operators import anomalies, budgets, models
from cloudspend.sources.tables import read_table


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only
    when neither is set in a local session is a fresh local folder made and
    registered; on a cluster an unset folder is an error, since executors
    cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = current if current else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cloudspend-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cloudspend/{job}-{uuid.uuid4().hex[:16]}"


class BillingData:
    """Lazily built DataFrames over one data folder.

    Nothing is computed on construction; each property is a logical plan that
    Catalyst prunes and pushes down when a job finally runs an action. With
    ``shared=True`` the fact, daily series, service spend and budget marts are
    all summed from one exact fact aggregate, written once, so a job that
    needs several of them scans the lines once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, shared: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.shared = shared

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("billing_lines")

    @cached_property
    def usage(self) -> DataFrame:
        return models.stg_cloud_usage(self.lines)

    @cached_property
    def exact_fact(self) -> DataFrame:
        """The exact fact aggregate; written once to a run folder when shared.

        Branches of one plan prune the aggregate differently, so Spark would not
        reuse it; writing it cuts the lineage and every mart then reads the small
        written table instead of the lines.
        """
        exact = models.exact_fact(self.usage)
        if not self.shared:
            return exact
        path = f"{run_folder(self.spark, 'exact-fact')}/exact_fact"
        exact.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def fact(self) -> DataFrame:
        if self.shared:
            return models.fact_from_exact(self.exact_fact)
        return models.fact_daily_cloud_cost(self.usage)

    @cached_property
    def service_spend(self) -> DataFrame:
        if self.shared:
            return models.service_spend_from_exact(self.exact_fact)
        return models.mart_service_spend(self.usage)

    @cached_property
    def budget(self) -> DataFrame:
        if self.shared:
            return budgets.budget_tracking_from_spend(budgets.project_spend_from_exact(self.exact_fact))
        return budgets.mart_budget_tracking(self.usage)

    @cached_property
    def daily(self) -> DataFrame:
        if self.shared:
            return anomalies.daily_from_exact(self.exact_fact)
        return anomalies.daily_service_spend(self.usage)

    @cached_property
    def scores(self) -> DataFrame:
        return anomalies.score_daily_costs(self.daily)
