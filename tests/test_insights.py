"""Learned jobs: held-out accuracy, forecast backtest and nearest-centroid assignment."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cloudspend.operators import forecast, incidents
from cloudspend.plans.context import BillingData
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sf01(spark):
    return BillingData(spark, data_dir("sf0.1"))


def test_classifier_beats_majority_on_held_out_days(sf01):
    labelled = incidents.labelled_days(sf01.scores, sf01.table("anomaly_reviews")).withColumn(
        "_fold", F.abs(F.xxhash64("billing_date", "service", "project")) % 10
    )
    train, test = labelled.where("_fold >= 3"), labelled.where("_fold < 3")
    model = incidents.fit_incident_model(train)
    scored = incidents.incident_probability(model, test)
    r = scored.agg(
        F.avg(((F.col("incident_probability") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("pos"),
    ).first()
    assert r.acc > max(r.pos, 1 - r.pos)


def test_forecast_not_worse_than_repeating_last_four_weeks(sf01):
    usage = sf01.usage
    end = usage.agg(F.max("billing_date")).first()[0]
    ours, naive = 0.0, 0.0
    for back in (28, 56, 84):
        cut = end - datetime.timedelta(days=back)
        train = usage.where(F.col("billing_date") <= F.lit(cut))
        actual = (
            forecast.project_daily_spend(usage)
            .where((F.col("billing_date") > F.lit(cut)) & (F.col("billing_date") <= F.lit(cut + datetime.timedelta(days=28))))
            .groupBy("project")
            .agg(F.sum("spend").alias("a"))
        )
        repeat = (
            forecast.project_daily_spend(train)
            .where(F.col("billing_date") > F.lit(cut - datetime.timedelta(days=28)))
            .groupBy("project")
            .agg(F.sum("spend").alias("f"))
        )
        predicted = forecast.spend_forecast(train, horizon_days=28).groupBy("project").agg(F.sum("forecast_cost").alias("f"))

        def error(df):
            return df.join(actual, "project", "full").fillna(0.0).agg(F.sum(F.abs(F.col("f") - F.col("a")))).first()[0]

        ours += error(predicted)
        naive += error(repeat)
    assert ours <= naive * 1.05
