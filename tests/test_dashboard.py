"""View matching and recent-line ranking against plain-Python versions."""

from __future__ import annotations

import random
from datetime import date, timedelta

from cloudspend.operators.dashboard import apply_views, recent_records

VIEWS_SCHEMA = "view_id long, providers array<string>, environments array<string>, projects array<string>"


def _passes(view, row):
    _, providers, envs, projects = view
    return all(
        (not lst) or (value is not None and value in lst)
        for lst, value in ((providers, row[0]), (envs, row[1]), (projects, row[2]))
    )


def _views(spark):
    views = [
        (1, [], [], []),
        (2, ["AWS", "AWS", "GCP"], ["prod"], []),
        (3, ["aws"], [], []),
        (4, ["Azure"], ["dev", "staging"], ["p1", "p2"]),
        (5, [], [], ["p3", None]),
        (6, ["Oracle"], [], []),
    ]
    return views, spark.createDataFrame(views, VIEWS_SCHEMA)


def test_apply_views_matches_definition(spark):
    rng = random.Random(5)
    values = {
        "provider": ["AWS", "GCP", "Azure", "aws", None],
        "environment": ["prod", "dev", "staging", "PROD", None],
        "project": ["p1", "p2", "p3", None],
    }
    rows = [(rng.choice(values["provider"]), rng.choice(values["environment"]), rng.choice(values["project"]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "provider string, environment string, project string, id int")
    views, vdf = _views(spark)
    got = sorted((r.view_id, r.id) for r in apply_views(df, vdf).collect())
    expected = sorted((v[0], r[3]) for v in views for r in rows if _passes(v, r))
    assert got == expected


def test_recent_records_matches_sort(spark):
    rng = random.Random(9)
    cols = ["billing_date", "provider", "environment", "project", "team"]
    rows = []
    for i in range(600):
        d = None if rng.random() < 0.1 else date(2026, 1, 1) + timedelta(days=rng.randrange(40))
        rows.append((d, rng.choice(["AWS", "GCP", None]), rng.choice(["prod", "dev"]), rng.choice(["p1", "p2", "p3"]), rng.choice(["a", "b", None])))
    rows += rows[:30]  # exact repeats take consecutive ranks
    usage = spark.createDataFrame(rows, "billing_date date, provider string, environment string, project string, team string")
    views, vdf = _views(spark)
    k = 7
    got = sorted((r.view_id, r.rank, tuple(r[c] for c in cols)) for r in recent_records(vdf, usage, k=k).collect())

    def key(r):
        # Newest first, NULL date last; other columns ascending, NULL last.
        return (r[0] is None, -(r[0].toordinal()) if r[0] else 0, *[(x is None, x or "") for x in r[1:]])

    expected = []
    for v in views:
        passing = sorted((r for r in rows if _passes(v, (r[1], r[2], r[3]))), key=key)[:k]
        expected += [(v[0], i + 1, r) for i, r in enumerate(passing)]
    assert got == sorted(expected)
