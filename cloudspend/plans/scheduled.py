"""The scheduled refresh: load new files, rebuild the models, test them, publish the report.

Everything that a later run needs is kept under one folder: the billing lines
added from landing files, a log of these files, the versions of the models and
of the report, and a journal of finished steps. A run that was stopped is simply
started again; it adds no file twice, and readers keep the last complete models
and the last report whose models passed every test.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.plans.context import BillingData, run_folder
from cloudspend.plans.ingest import LANDING_TABLE, IngestPaths, ingest_files, read_batches
from cloudspend.plans.refresh import build_model_tables, publish_report, run_tests
from cloudspend.schema import BILLING_COLUMNS
from cloudspend.sources.versions import Log, Versions

STEPS = ["load", "build", "test", "publish"]


def billing_columns(lines: DataFrame) -> DataFrame:
    """The 16 billing columns with the date as text, from billing lines or typed landing rows."""
    return lines.select(*[F.col(c).cast("string") if c == "billing_date" else F.col(c) for c in BILLING_COLUMNS])


class ScheduledRefresh:
    """The refresh whose state lies under ``root``; call :meth:`run` as often as files arrive."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.added = Log(spark, f"{self.root}/added_files", "batch_id long, row_count long")
        self.journal = Log(spark, f"{self.root}/journal", "run string, step_no int, step string, status string, items long, finished_at timestamp")
        self.models = Versions(spark, f"{self.root}/models")
        self.report = Versions(spark, f"{self.root}/report")
        self._ingest = IngestPaths(f"{self.root}/ingest")

    def load(self, landing: DataFrame, batches: DataFrame) -> int:
        """Add the rows of passing files that no run has added yet; returns their number.

        Rows count as added once their file is logged. A failing file stays out
        and is checked again by the next run.
        """
        waiting = landing.join(self.added.rows().select("batch_id"), "batch_id", "left_anti")
        if waiting.isEmpty():
            return 0
        files = ingest_files(self.spark, waiting, batches, self._ingest).join(waiting.select("batch_id").distinct(), "batch_id", "left_semi")
        passed = files.where("passed").select("batch_id", F.col("rows_loaded").alias("row_count"))
        rows = passed.agg(F.sum("row_count")).first()[0]
        if rows:
            self.added.add(passed)
        return rows or 0

    def lines(self, billing_lines: DataFrame) -> DataFrame:
        """The billing table so far and all added rows, which are read beside it and not copied."""
        own = billing_columns(billing_lines)
        added = self.added.rows().select("batch_id")
        if added.isEmpty():
            return own
        landed = read_batches(self.spark, self._ingest.landing_table, LANDING_TABLE).join(added, "batch_id", "left_semi")
        return own.unionByName(billing_columns(landed))

    def run(self, billing_lines: DataFrame, landing: DataFrame, batches: DataFrame) -> DataFrame:
        """One refresh; returns its journal: step_no, step, status and items.

        ``items`` counts the rows added, the rows that the models are built from,
        the failed tests and the saved results. A failed test skips publishing.
        """
        run = uuid.uuid4().hex
        self._done(run, "load", self.load(landing, batches))

        folder = self.models.new_folder()
        built = build_model_tables(self.spark, self.lines(billing_lines), folder)
        checks = run_tests(self.spark, built)
        self.models.switch(folder)
        self._done(run, "build", checks.where("model = 'stg_cloud_usage'").first()["row_count"])

        failed = checks.where("not passed").count()
        self._done(run, "test", failed, "failed" if failed else "done")
        if failed:
            self._done(run, "publish", 0, "skipped")
        else:
            folder = self.report.new_folder()
            saved = publish_report(self.spark, built.tables, folder).count()
            self.report.switch(folder)
            self._done(run, "publish", saved)
        return self.journal.rows().where(F.col("run") == run).select("step_no", "step", "status", "items")

    def _done(self, run: str, step: str, items: int, status: str = "done") -> None:
        self.journal.add([(run, STEPS.index(step) + 1, step, status, items, datetime.now(UTC))])


def daily_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the scheduled refresh on a data folder; one row per step.

    ``root`` names the folder that keeps the refresh's state from run to run;
    without it the refresh starts afresh.
    """
    data = BillingData(spark, data_dir)
    refresh = ScheduledRefresh(spark, root or run_folder(spark, "refresh"))
    return refresh.run(data.lines, data.table("landing_rows"), data.table("load_batches"))
