"""Duplicate removal against plain versions over all pairs or all substrings."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from cloudspend.llm import exact_dedup, ngram_join, repeated_spans
from cloudspend.llm.components import components
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_exact_duplicates_keep_the_largest_id(spark, docs):
    groups = defaultdict(list)
    for row in documents():
        groups[row[1] or ""].append(row[0])
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def test_repeated_rows_and_null_ids_leave_one_row_a_text(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(rows).count() == 5
    assert sorted(r["text"] for r in exact_dedup.drop_exact_duplicates(rows).collect()) == ["a", "b"]


def grams(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(sets):
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("block", [2000, 2])
def test_near_duplicates_equal_all_pairs(spark, docs, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    sets = {row[0]: grams(row[1]) for row in documents()}
    expected = {(i, len(sets[i]), g) for i, g in smallest_reachable(sets).items()}
    assert {tuple(r) for r in ngram_join.near_duplicates(docs).collect()} == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 120)}}


@pytest.mark.parametrize("size", [1_000_000, 700])
def test_repeated_strings_equal_all_substrings(spark, docs, monkeypatch, size):
    monkeypatch.setattr(repeated_spans, "CHUNK", size)
    monkeypatch.setattr(repeated_spans, "SLICE", size // 2)
    texts = {row[0]: (row[1] or "").encode() for row in documents()}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    expected = {}
    for doc, text in texts.items():
        covered = [False] * len(text)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered[i : i + 200] = [True] * 200
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        expected[doc] = (len(text), sum(covered), spans, bytes(b for b, c in zip(text, covered, strict=True) if not c))
    found = repeated_spans.remove_repeats(docs).collect()
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == expected


def test_empty_tables_give_no_rows(spark, docs):
    empty = docs.limit(0)
    for job in (exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, ngram_join.near_duplicates, repeated_spans.remove_repeats):
        assert job(empty).count() == 0


@pytest.mark.parametrize("bits", [ngram_join.FILTER_BITS, 64])
def test_filter_lets_all_needed_texts_through(spark, monkeypatch, bits):
    monkeypatch.setattr(ngram_join, "FILTER_BITS", bits)
    texts = spark.range(-5000, 5000).selectExpr("id", "'x' as text")
    needed = spark.range(-5000, 5000, 40)
    passed = {row["id"] for row in ngram_join._likely(texts, needed).collect()}
    assert passed >= set(range(-5000, 5000, 40))
    assert bits == 64 or len(passed) < 260
