"""Estimators stay within their stated error bounds against exact brute force."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from cloudspend.plans import analysis
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _lines(folder):
    return pd.read_parquet(os.path.join(data_dir(folder), "billing_lines.parquet"))


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_resources_within_five_percent(spark, folder):
    pdf = _lines(folder)
    named = pdf[pdf["resource_id"].notna()]
    exact = named.groupby(named["project"].fillna("\0null"), dropna=False)["resource_id"].agg(["size", "nunique"])
    got = analysis.approx_distinct_resources(spark, data_dir(folder)).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact.loc[r.project if r.project is not None else "\0null"]
        assert r.exact_lines == e["size"]
        assert abs(r.resource_estimate - e["nunique"]) <= 0.05 * e["nunique"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cost_percentiles_rank_error(spark, folder):
    pdf = _lines(folder)
    costs = pdf[pdf["total_cost"].notna()]
    groups = {(_key(k[0]) if isinstance(k, tuple) else _key(k)): sorted(g["total_cost"]) for k, g in costs.groupby(costs["service"].fillna("\0null"))}
    groups = {(None if k == "\0null" else k): v for k, v in groups.items()}
    got = analysis.approx_cost_percentiles(spark, data_dir(folder)).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[r.service]
        n = len(values)
        assert r.line_count == n
        for q, est in [(0.5, r.p50_cost), (0.9, r.p90_cost), (0.99, r.p99_cost)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate must be one of the service's costs"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_resources_heavy_hitters(spark, folder):
    pdf = _lines(folder)
    named = pdf[pdf["resource_id"].notna()]
    n = len(named)
    f = named["resource_id"].value_counts()
    got = {r.resource_id: r for r in analysis.approx_top_resources(spark, data_dir(folder)).collect()}
    for rid, count in f.items():
        if count >= 0.01 * n:
            assert rid in got
        if count < 0.005 * n:
            assert rid not in got
    for rid, r in got.items():
        assert abs(r.line_estimate - f[rid]) <= 0.001 * n
        assert r.share_estimate == pytest.approx(r.line_estimate / n)
