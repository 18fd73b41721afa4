"""Incremental jobs: deliveries loaded and scored run after run.

A delivery (batch) arrives at its ``delivered_at``. Each run handles the
deliveries that have arrived and are not yet recorded as done; the record is
durable, so a stopped run is simply run again. Reloading a batch replaces
its rows, so a run that stopped after writing data but before recording it
never duplicates anything.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudspend.operators.models import stg_cloud_usage
from cloudspend.plans.context import BillingData, run_folder
from cloudspend.plans.ingest import write_batches
from cloudspend.plans.store import DailySpendStore, daily_deltas
from cloudspend.schema import LINE_COLUMNS

# Scheduled runs over the delivery span when replaying the manifest.
DEFAULT_RUNS = 4

# Ranges of batch ids by which a load narrows its scan. More of them fit ids with gaps more closely.
ID_RANGES = 8


def arrived_pending(batches: DataFrame, done: DataFrame | None, now: datetime) -> DataFrame:
    """Batches delivered by ``now`` that are not recorded as done, in delivery order."""
    arrived = batches.where(F.col("delivered_at") <= F.lit(now)).select("batch_id", "delivered_at")
    return arrived if done is None else arrived.join(done, "batch_id", "left_anti")


def run_schedule(batches: DataFrame, runs: int) -> list[datetime]:
    """``runs`` evenly spaced run times over the delivery span; the last is the final delivery."""
    span = batches.agg(F.min("delivered_at").alias("lo"), F.max("delivered_at").alias("hi")).first()
    if span is None or span["lo"] is None:
        return []
    lo, hi = span["lo"], span["hi"]
    return [lo + (hi - lo) * (i / runs) for i in range(1, runs + 1)]


def in_id_ranges(pending: DataFrame) -> Column:
    """Whether a line's batch id lies in one of a few ranges that hold the ids of all pending batches.

    Tables that grow load by load hold a delivery's lines together, so a Parquet scan
    with this filter skips the files and row groups of other deliveries. Sources may
    number their deliveries far apart; therefore ranges end at the widest gaps.
    """
    ids = pending.where("batch_id is not null").select(
        F.col("batch_id").alias("first"),
        F.lag("batch_id").over(Window.orderBy("batch_id")).alias("before"),
        F.max("batch_id").over(Window.partitionBy()).alias("last"),
    )
    gap = F.col("first").cast("double") - F.col("before").cast("double")
    starts = sorted(ids.orderBy(gap.desc_nulls_first()).limit(ID_RANGES).collect(), key=lambda row: row["first"])
    ends = [row["before"] for row in starts[1:]] + [row["last"] for row in starts[:1]]
    found = F.lit(False)
    for row, end in zip(starts, ends):
        found |= F.col("batch_id").between(row["first"], end)
    return found


class DeliveryLoader:
    """Loads billing deliveries into a batch-partitioned table with a durable load log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_path = f"{self.root}/billing_lines"
        self.log_path = f"{self.root}/load_log"

    def loaded(self) -> DataFrame | None:
        """The load log: batch_id, delivered_at, run and load_order of every loaded batch."""
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return None

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path).select(*LINE_COLUMNS)

    def load_data(self, lines: DataFrame, pending: DataFrame) -> None:
        """Write (or rewrite) the rows of the pending batches; other batches are untouched."""
        near = lines.where(in_id_ranges(pending))
        rows = near.join((pending.select("batch_id")), "batch_id", "left_semi")
        write_batches(rows.select(*LINE_COLUMNS), self.table_path)

    def record(self, pending: DataFrame, run: str) -> None:
        """Append the pending batches to the load log, numbered in delivery order."""
        order = Window.orderBy("delivered_at", "batch_id")
        entries = pending.select(
            "batch_id", "delivered_at", F.lit(run).alias("run"), F.row_number().over(order).alias("load_order")
        )
        entries.write.mode("append").parquet(self.log_path)

    def run(self, lines: DataFrame, batches: DataFrame, now: datetime, run: str) -> int:
        """Load every delivery that arrived by ``now`` and is not logged yet; returns their number."""
        done = self.loaded()
        pending = arrived_pending(batches, None if done is None else done.select("batch_id"), now)
        pending = pending.cache()
        count = pending.count()
        if count:
            self.load_data(lines, pending)
            self.record(pending, run)
        pending.unpersist()
        return count


def incremental_billing_load(spark: SparkSession, data_dir: str, runs: int = DEFAULT_RUNS) -> DataFrame:
    """Replay the delivery manifest as scheduled runs and return the loaded table."""
    data = BillingData(spark, data_dir)
    batches = data.table("load_batches")
    loader = DeliveryLoader(spark, run_folder(spark, "incremental-load"))
    for i, now in enumerate(run_schedule(batches, runs)):
        loader.run(data.lines, batches, now, f"run-{i + 1}")
    return loader.table()


def refresh_scores(store: DailySpendStore, lines: DataFrame, batches: DataFrame, now: datetime) -> bool:
    """Add every delivery that arrived by ``now`` and is not yet applied; rescore touched series."""
    pending = arrived_pending(batches, store.applied_batches(), now).select("batch_id").cache()
    try:
        if pending.count() == 0:
            return False
        new_lines = lines.join((pending), "batch_id", "left_semi")
        latest = store.latest_version()
        version = 1 if latest is None else latest + 1
        return store.add(daily_deltas(stg_cloud_usage(new_lines)), version, pending)
    finally:
        pending.unpersist()


def incremental_anomaly_refresh(spark: SparkSession, data_dir: str, runs: int = DEFAULT_RUNS) -> DataFrame:
    """Replay the delivery manifest, refreshing stored scores after each run; return the final scores."""
    data = BillingData(spark, data_dir)
    batches = data.table("load_batches")
    store = DailySpendStore(spark, run_folder(spark, "anomaly-store"))
    for now in run_schedule(batches, runs):
        refresh_scores(store, data.lines, batches, now)
    scores = store.scores()
    if scores is None:
        return data.scores.limit(0)
    return scores
