"""Quarantined lines, conformed names and the incremental project model."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cloudspend.functions.dates import parse_date
from cloudspend.operators import names
from cloudspend.plans import cleaning, models
from cloudspend.plans.project_refresh import KEYS, ProjectModel
from cloudspend.schema import LINE_COLUMNS
from tests.conftest import data_dir, rows_of


def billing(spark, folder="odd"):
    return spark.read.parquet(f"{data_dir(folder)}/billing_lines.parquet")


def test_quarantine_keeps_every_line_and_lets_clean_ones_through(spark, tmp_path):
    lines = billing(spark)
    costs = F.when(F.col("line_id") % 97 == 0, float("nan")).when(F.col("line_id") % 101 == 0, float("-inf")).otherwise(F.col("total_cost"))
    lines = lines.withColumn("total_cost", costs).withColumn("billing_date", F.when(F.col("line_id") % 89 == 0, "2026-02-30").otherwise(F.col("billing_date")))
    accepted, set_aside = cleaning.split_lines(spark, lines, str(tmp_path / "lines"))
    both = accepted.unionByName(set_aside.select(LINE_COLUMNS))
    assert Counter(map(str, both.collect())) == Counter(map(str, lines.select(LINE_COLUMNS).collect()))
    days = {row["billing_date"] for row in lines.select("billing_date").where(parse_date("billing_date").isNull()).distinct().collect()}
    order = ["billing_date", "provider", "service", "project", "team", "environment", "resource_id", "usage_unit", "total_cost"]
    for row in set_aside.collect():
        bad = {c for c in order if row[c] is None} | ({"billing_date"} if row["billing_date"] in days else set())
        bad |= {"environment"} if row["environment"] not in ("dev", "staging", "prod") else set()
        bad |= {"total_cost"} if row["total_cost"] is not None and not math.isfinite(row["total_cost"]) else set()
        assert row["failed_columns"] == [c for c in order if c in bad] != []
    assert accepted.where("total_cost is null or environment not in ('dev', 'staging', 'prod')").isEmpty()


def test_report_is_published_from_accepted_lines(spark):
    # The job tests the models of the accepted lines and would stop at a failure.
    assert cleaning.quarantine_billing_lines(spark, data_dir("odd")).count() > 0


def test_names_get_their_most_frequent_spelling(spark):
    spellings = ["Web App", "web-app", "web-app", " web_ APP ", "web-app-", None, "Ärger", "ärger"]
    environments = ["PROD", "PROD", "prod ", "qa", "QA", "qa", "Staging", None]
    lines = spark.createDataFrame(
        [("AWS", "s3", p, "t", e, 1.005, i) for i, (p, e) in enumerate(zip(spellings, environments, strict=True))],
        "provider string, service string, project string, team string, environment string, total_cost double, line_id int",
    )
    variants = names.variant_spellings(lines)
    assert {tuple(row) for row in variants.collect()} == {
        ("project", "Web App", "web-app", 1, 1.01), ("project", " web_ APP ", "web-app", 1, 1.01), ("project", "ärger", "Ärger", 1, 1.01),
        ("environment", "PROD", "prod", 2, 2.01), ("environment", "prod ", "prod", 1, 1.01), ("environment", "QA", "qa", 1, 1.01),
        ("environment", "Staging", "staging", 1, 1.01),
    }
    conformed = names.conform(lines, variants)
    assert names.variant_spellings(conformed).isEmpty()
    assert conformed.drop("project", "environment").exceptAll(lines.drop("project", "environment")).isEmpty()
    assert [row["project"] for row in conformed.orderBy("line_id").collect()] == ["web-app"] * 4 + ["web-app-", None, "Ärger", "Ärger"]


def test_conforming_a_whole_table_changes_only_spellings(spark):
    found = cleaning.conform_billing_names(spark, data_dir("odd")).collect()
    key = lambda text: re.sub(r"[\s_-]+", "-", text.strip()).lower()
    assert found and all(key(row["spelling"]) == key(row["canonical_spelling"]) for row in found)


@pytest.mark.parametrize("runs", [1, 3])
def test_project_model_equals_a_full_build_whatever_the_runs(spark, tmp_path, runs):
    lines, batches = billing(spark), spark.read.parquet(f"{data_dir('odd')}/load_batches.parquet")
    days = sorted({row[0] for row in batches.select(F.to_date("delivered_at")).collect()})
    model = ProjectModel(spark, str(tmp_path))
    for run in range(runs):
        last = days[len(days) * (run + 1) // runs - 1]
        assert model.refresh(lines, batches.where(F.to_date("delivered_at") <= F.lit(last)))
    assert not model.refresh(lines, batches)
    full = models.stg_projects(spark, data_dir("odd"))
    assert rows_of(model.rows().select(full.columns).collect()) == rows_of(full.collect())

    # The log tells of every day with lines, and its new resources add up.
    log, seen = defaultdict(dict), defaultdict(lambda: defaultdict(set))
    for row in model.log().collect():
        log[tuple(row[k] for k in KEYS)][row["delivery_date"]] = (row["resource_count"], row["new_resources"])
    for row in lines.join(batches, "batch_id").select(*KEYS, "resource_id", F.to_date("delivered_at").alias("day")).distinct().collect():
        seen[tuple(row[k] for k in KEYS)][row["day"]].add(row["resource_id"])
    assert log.keys() == seen.keys()
    for key, by_day in seen.items():
        known, expected = set(), {}
        for day in sorted(by_day):
            new = by_day[day] - known - {None}
            known |= new
            expected[day] = (len(known), len(new))
        assert log[key] == expected


def test_quarantine_writes_without_sorting(spark, tmp_path):
    accepted, set_aside = cleaning.split_lines(spark, billing(spark), str(tmp_path / "lines"))
    # A table that is partitioned as it is written has its lines sorted first.
    assert not list((tmp_path / "lines").rglob("*=*"))
    assert accepted.columns == LINE_COLUMNS and set_aside.columns == [*LINE_COLUMNS, "failed_columns"]
