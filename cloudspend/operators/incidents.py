"""Learning which scored days are real cost incidents from analyst verdicts.

Each scored day becomes a small feature vector describing how far it rose
above its own baseline; a logistic regression is fit on the reviewed days
(latest verdict per day) and scores every unreviewed day. Fitting runs on
the labelled days only; scoring is a distributed transform of all days.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.operators.models import category_of
from cloudspend.operators.reviews import REVIEW_KEYS, latest_reviews

FEATURES = [
    "z_score",
    "log_rise",
    "log_pct",
    "log_cost",
    "has_baseline",
    "has_spread",
    "is_low",
    "is_medium",
    "is_high",
    "is_ml",
    "is_compute",
]
# Rises are clipped to this many standard deviations.
Z_CAP = 20.0


def _signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def incident_features(scores: DataFrame) -> DataFrame:
    """Scores with the numeric features of each day; NULL inputs become neutral values."""
    c, m, s = F.col("daily_cost"), F.col("avg_previous_14_days"), F.col("stddev_previous_14_days")
    rise = c - m
    z = F.when(s > 0, rise / s).when(rise > 0, F.lit(Z_CAP)).when(rise < 0, F.lit(-Z_CAP)).otherwise(F.lit(0.0))
    severity = F.col("anomaly_severity")
    return scores.select(
        "*",
        F.least(F.greatest(F.coalesce(z, F.lit(0.0)), F.lit(-Z_CAP)), F.lit(Z_CAP)).alias("z_score"),
        F.coalesce(_signed_log(rise), F.lit(0.0)).alias("log_rise"),
        F.coalesce(_signed_log(F.col("anomaly_pct")), F.lit(0.0)).alias("log_pct"),
        F.coalesce(_signed_log(c), F.lit(0.0)).alias("log_cost"),
        m.isNotNull().cast("double").alias("has_baseline"),
        s.isNotNull().cast("double").alias("has_spread"),
        (severity == "LOW").cast("double").alias("is_low"),
        (severity == "MEDIUM").cast("double").alias("is_medium"),
        (severity == "HIGH").cast("double").alias("is_high"),
        (category_of("service") == "ml").cast("double").alias("is_ml"),
        (category_of("service") == "compute").cast("double").alias("is_compute"),
    )


def labelled_days(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed days with features and label 1.0 for a confirmed latest verdict."""
    latest = latest_reviews(reviews).select(*REVIEW_KEYS, "verdict")
    joined = incident_features(scores).join(latest, REVIEW_KEYS, "inner")
    return joined.withColumn("label", (F.col("verdict") == "confirmed").cast("double"))


def incident_estimator(reg_param: float = 0.05) -> Pipeline:
    """Feature assembly, scaling and a regularized logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
        ]
    )


def fit_incident_model(labelled: DataFrame, reg_param: float = 0.05) -> PipelineModel:
    """Fit the incident model on labelled days."""
    return incident_estimator(reg_param).fit(labelled)


def incident_probability(model: PipelineModel, days: DataFrame) -> DataFrame:
    """Days (with features) plus the model's probability that each is a real incident."""
    return model.transform(days).withColumn("incident_probability", vector_to_array("probability")[1])


def score_unreviewed(scores: DataFrame, reviews: DataFrame, reg_param: float = 0.05) -> DataFrame:
    """Fit on reviewed days and score every scored day without a review."""
    model = fit_incident_model(labelled_days(scores, reviews), reg_param)
    reviewed_keys = reviews.select(*REVIEW_KEYS).distinct()
    unreviewed = incident_features(scores).join(reviewed_keys, REVIEW_KEYS, "left_anti")
    scored = incident_probability(model, unreviewed)
    return scored.select(
        *REVIEW_KEYS,
        "daily_cost",
        "avg_previous_14_days",
        "anomaly_amount",
        "anomaly_severity",
        "is_anomaly",
        F.round("incident_probability", 4).alias("incident_probability"),
        F.when(F.col("incident_probability") >= 0.5, "confirmed").otherwise("dismissed").alias("predicted_verdict"),
    )
