"""Data-quality checks: the ten input checks of a landing file, off-domain
values of loaded lines, and the not-null and accepted-values tests of the
built models.

All row-level checks of all files are computed in one aggregation pass;
off-domain values are collected only as distinct values per file.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.dates import parse_date
from cloudspend.functions.formatting import count_text
from cloudspend.schema import ALLOWED_CURRENCIES, ALLOWED_ENVIRONMENTS, BILLING_COLUMNS, BUDGET_STATUSES
from cloudspend.sources.landing import as_number

CHECK_NAMES = [
    "File exists",
    "Required columns exist",
    "Row count > 0",
    "total_cost is non-negative",
    "usage_quantity is non-negative",
    "billing_date has no nulls",
    "service has no nulls",
    "project has no nulls",
    "environment values are valid",
    "currency values are valid",
]
NON_NEGATIVE = ["total_cost", "usage_quantity"]
NOT_NULL = ["billing_date", "service", "project"]
DOMAINS = {"environment": ALLOWED_ENVIRONMENTS, "currency": ALLOWED_CURRENCIES}
DOMAIN_MESSAGES = {"environment": "Only dev, staging, and prod found", "currency": "Only USD found"}


def _has(c: str) -> Column:
    return F.array_contains(F.col("header"), c)


def _bad_number(text: Column) -> Column:
    """Negative, or present but not a number."""
    n = as_number(text)
    return text.isNotNull() & (n.isNull() | (n < 0))


def _off_domain(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(DOMAINS[c])


_COUNTS = ["data_rows", *[f"bad_{c}" for c in NON_NEGATIVE], *[f"null_{c}" for c in NOT_NULL]]


@cache
def _off_values() -> list[Column]:
    return [F.when(_off_domain(c), F.col(c)).alias(f"off_{c}") for c in DOMAINS]


@cache
def _line_counts() -> list[Column]:
    bad = [F.count_if(_bad_number(F.col(c))) for c in NON_NEGATIVE]
    null = [F.count_if(F.col(c).isNull()) for c in NOT_NULL]
    return [count.alias(name) for name, count in zip(_COUNTS, [F.count(F.lit(1)), *bad, *null])]


@cache
def _file_counts() -> list[Column]:
    values = {c: F.sort_array(F.collect_set(f"off_{c}")) for c in DOMAINS}
    listed = [F.when(F.size(v) > 0, F.array_join(v, ", ")).alias(f"off_{c}") for c, v in values.items()]
    return [F.sum(n).alias(n) for n in _COUNTS] + listed


def file_check_counts(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file: header, data line count, the counts behind checks 4 to 8 and the values behind checks 9 and 10.

    ``off_environment`` and ``off_currency`` list a file's distinct off-domain
    values, sorted by code point. Lines are counted per file and pair of these
    values first, so one pass finds both, and only the pairs are brought together.
    Files without data lines (header only) are included with zero counts.
    """
    pairs = records.groupBy("batch_id", *_off_values()).agg(*_line_counts())
    counts = pairs.groupBy("batch_id").agg(*_file_counts())
    return headers.join(counts, "batch_id", "left").fillna(0, _COUNTS)


def _check(no: int, passed: Column, ok: Column | str, fail: Column | str) -> Column:
    ok = F.lit(ok) if isinstance(ok, str) else ok
    fail = F.lit(fail) if isinstance(fail, str) else fail
    return F.struct(
        F.lit(no).alias("check_no"),
        F.lit(CHECK_NAMES[no - 1]).alias("check_name"),
        passed.alias("passed"),
        F.when(passed, ok).otherwise(fail).alias("detail"),
    )


@cache
def _checks() -> Column:
    """The ten results of a file, one row each."""
    missing = F.filter(F.array(*[F.lit(c) for c in BILLING_COLUMNS]), lambda c: ~F.array_contains(F.col("header"), c))

    checks = [
        _check(1, F.lit(True), F.concat(F.lit("Found "), F.coalesce(F.col("source_path"), F.lit(""))), ""),
        _check(
            2,
            F.size(missing) == 0,
            "All 16 columns present",
            F.concat(F.lit("Missing columns: "), F.array_join(missing, ", ")),
        ),
        _check(
            3,
            F.col("data_rows") > 0,
            F.concat(count_text(F.col("data_rows")), F.lit(" rows found")),
            "CSV has no data rows",
        ),
    ]
    no = 4
    for c in NON_NEGATIVE:
        bad = F.col(f"bad_{c}")
        checks.append(
            _check(
                no,
                _has(c) & (bad == 0),
                "No negative values",
                F.when(~_has(c), F.lit(f"Missing column: {c}")).otherwise(
                    F.concat(count_text(bad), F.lit(" negative values found"))
                ),
            )
        )
        no += 1
    for c in NOT_NULL:
        nulls = F.col(f"null_{c}")
        checks.append(
            _check(
                no,
                _has(c) & (nulls == 0),
                "No null values",
                F.when(~_has(c), F.lit(f"Missing column: {c}")).otherwise(
                    F.concat(count_text(nulls), F.lit(" null values found"))
                ),
            )
        )
        no += 1
    for c in DOMAINS:
        off = F.col(f"off_{c}")
        checks.append(
            _check(
                no,
                _has(c) & off.isNull(),
                DOMAIN_MESSAGES[c],
                F.when(~_has(c), F.lit(f"Missing column: {c}")).otherwise(F.concat(F.lit("Invalid values: "), off)),
            )
        )
        no += 1
    return F.inline(F.array(*checks))


def validation_report(records: DataFrame, headers: DataFrame, batches: DataFrame) -> DataFrame:
    """Ten check results with messages for every landing file.

    ``records`` are parsed data lines (text), ``headers`` one row per file with
    its column names, ``batches`` the delivery manifest with ``source_path``.
    """
    return check_results(file_check_counts(records, headers), batches)


def check_results(counts: DataFrame, batches: DataFrame) -> DataFrame:
    """The ten check results of every file in ``counts``, as :func:`file_check_counts` gives them.

    A check on a column the file lacks fails with 'Missing column: <name>'.
    """
    per_file = counts.join(batches.select("batch_id", "source_path"), "batch_id", "left")
    return per_file.select("batch_id", _checks())


def file_status(report: DataFrame) -> DataFrame:
    """Per file: number of failed checks and whether all ten passed."""
    return report.groupBy("batch_id").agg(
        F.count_if(~F.col("passed")).cast("int").alias("checks_failed"),
    ).withColumn("passed", F.col("checks_failed") == 0)


def invalid_values(lines: DataFrame) -> DataFrame:
    """(column_name, value, row_count) for each off-domain environment and currency value."""
    stacked = lines.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DOMAINS])
        ).alias("_o")
    ).select("_o.column_name", "_o.value")
    allowed = F.lit(False)
    for c, values in DOMAINS.items():
        allowed = allowed | ((F.col("column_name") == c) & F.col("value").isin(values))
    return (
        stacked.where(F.col("value").isNotNull() & ~allowed)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


# Not-null assertions per model, in model order.
NOT_NULL_TESTS = {
    "stg_cloud_usage": ["billing_date", "provider", "service", "project", "environment", "resource_id", "total_cost"],
    "stg_projects": ["project", "team", "first_billing_date", "last_billing_date", "total_cost", "resource_count"],
    "stg_services": [
        "provider",
        "service",
        "usage_unit",
        "first_billing_date",
        "last_billing_date",
        "total_cost",
        "usage_records",
    ],
    "fact_daily_cloud_cost": ["billing_date", "service", "project", "total_cost"],
    "mart_service_spend": ["service", "total_cost"],
    "mart_budget_tracking": ["project", "budget_status"],
    "mart_cost_anomalies": ["billing_date", "service", "project", "is_anomaly", "anomaly_severity"],
}

# Accepted-values assertions: (model, column) -> allowed values.
ACCEPTED_VALUES_TESTS = {
    ("stg_cloud_usage", "environment"): ALLOWED_ENVIRONMENTS,
    ("mart_budget_tracking", "budget_status"): BUDGET_STATUSES,
}


def model_not_null_tests(built: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, failures, passed): NULL counts of every asserted column.

    One aggregation pass per model counts all of its asserted columns.
    """
    parts = []
    for model, cols in NOT_NULL_TESTS.items():
        counts = built[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.select(
                F.lit(model).alias("model"),
                F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


def model_accepted_values_tests(built: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, failures, passed): distinct non-NULL values outside the accepted set."""
    parts = []
    for (model, c), values in ACCEPTED_VALUES_TESTS.items():
        col = F.col(c)
        parts.append(
            built[model]
            .agg(F.count_distinct(F.when(col.isNotNull() & ~col.isin(values), col)).alias("failures"))
            .select(F.lit(model).alias("model"), F.lit(c).alias("column_name"), "failures")
        )
    out = parts[0].unionByName(parts[1])
    return out.select("model", "column_name", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


def model_checks(built: dict[str, DataFrame]) -> DataFrame:
    """(model, row_count, test, column_name, failures, passed): all 35 model tests and the size of every model.

    The results equal those of :func:`model_not_null_tests` and
    :func:`model_accepted_values_tests`, but each model is read only once.
    """
    parts = []
    for model, not_null in NOT_NULL_TESTS.items():
        accepted = {c: values for (name, c), values in ACCEPTED_VALUES_TESTS.items() if name == model}
        off = lambda c: F.when(~F.col(c).isin(accepted[c]), F.col(c))
        counts = built[model].agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null],
            *[F.size(F.collect_set(off(c))).cast("bigint").alias(f"off_{c}") for c in accepted],
        )
        tests = [("not null", c, f"null_{c}") for c in not_null] + [("accepted values", c, f"off_{c}") for c in accepted]
        results = [
            F.struct(F.lit(test).alias("test"), F.lit(c).alias("column_name"), F.col(n).alias("failures"), (F.col(n) == 0).alias("passed"))
            for test, c, n in tests
        ]
        parts.append(counts.select(F.lit(model).alias("model"), "row_count", F.inline(F.array(*results))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def offending_columns(lines: DataFrame) -> DataFrame:
    """Billing lines with ``failed_columns``: the columns that would fail a model test, in table order.

    These are missing names, dates that are no dates, environments outside the
    accepted ones, and costs that are missing or no finite number.
    """
    missing = {c: F.col(c).isNull() for c in ("provider", "service", "project", "team", "environment", "resource_id", "usage_unit")}
    offends = missing | {
        "billing_date": parse_date("billing_date").isNull(),
        "environment": F.col("environment").isNull() | ~F.col("environment").isin(ALLOWED_ENVIRONMENTS),
        "total_cost": F.col("total_cost").isNull() | F.isnan("total_cost") | (F.abs("total_cost") == float("inf")),
    }
    found = F.array(*[F.when(offends[c], F.lit(c)) for c in BILLING_COLUMNS if c in offends])
    return lines.withColumn("failed_columns", F.array_compact(found))
