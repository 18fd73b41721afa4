"""Column lists and types of the billing tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 billing columns of an export file, in export order.
BILLING_COLUMNS = [
    "billing_date",
    "provider",
    "service",
    "project",
    "team",
    "environment",
    "region",
    "resource_id",
    "usage_quantity",
    "usage_unit",
    "unit_cost",
    "total_cost",
    "currency",
    "tag_owner",
    "tag_cost_center",
    "is_tagged",
]

NUMERIC_COLUMNS = ["usage_quantity", "unit_cost", "total_cost"]

# Loaded line items: the export columns plus the load bookkeeping.
LINE_COLUMNS = ["line_id", *BILLING_COLUMNS, "batch_id", "loaded_at"]

_TYPES = {
    "line_id": T.LongType(),
    "usage_quantity": T.DoubleType(),
    "unit_cost": T.DoubleType(),
    "total_cost": T.DoubleType(),
    "is_tagged": T.BooleanType(),
    "batch_id": T.LongType(),
    "loaded_at": T.TimestampNTZType(),
}

BILLING_LINES_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType())) for c in LINE_COLUMNS]
)

# Staged usage: the 16 columns with the date typed.
USAGE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c == "billing_date" else _TYPES.get(c, T.StringType()))
        for c in BILLING_COLUMNS
    ]
)

# Anomaly scores, one row per day of a (service, project) series.
ANOMALY_COLUMNS = [
    "billing_date",
    "service",
    "project",
    "daily_cost",
    "avg_previous_14_days",
    "stddev_previous_14_days",
    "anomaly_amount",
    "anomaly_pct",
    "anomaly_severity",
    "is_anomaly",
]

ALLOWED_ENVIRONMENTS = ["dev", "staging", "prod"]
ALLOWED_CURRENCIES = ["USD"]
BUDGET_STATUSES = ["OK", "AT_RISK", "OVER_BUDGET"]
