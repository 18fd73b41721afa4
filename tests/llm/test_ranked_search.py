"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cloudspend.llm import ranked_search
from cloudspend.llm.ranked_search import best_documents, search, term_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def plain_search(docs, queries, k):
    """Every document's score for every query, in whole numbers."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    documents, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding, asked, found = Counter(t for _, c in counts for t in c), defaultdict(set), []
    for item, text in queries:
        asked[item] |= set(terms(text))
    for item, own in asked.items():
        scores = []
        for i, count in counts:
            length = 50 + 50 * count.total() * documents // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * count[t] // (1000 * count[t] + 20 * length)) for t in own if t in count), i))
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k]) if score < 0]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with copies (equal scores), odd texts and one long text."""
    draw = random.Random(11)
    prose = lambda n: " ".join(draw.choice(["Blue", "red", "GREEN", "über", "x1", "sky-high", "a_b", "rare"][: draw.randint(2, 8)]) for _ in range(n))
    docs = [(i, prose(draw.randint(1, 40))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(60)]
    return [*docs, (300, None), (301, ""), (302, "-- !?"), (303, "blue " * 50_000 + "lonely"), (304, "Über\x00RED red")]


def test_search_equals_scoring_everything(spark, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE", 1000)
    queries = [(1, "Blue rare"), (2, "über, über! X1"), (3, "nowhere"), (4, None), (5, "lonely"), (6, "red"), (6, "sky"), (None, "green high")]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in texts], "doc_id long, text string, score int, terms string")
    asked = spark.createDataFrame([(i, text, 1) for i, text in queries], "item_id long, text string, query int")
    for block in (ranked_search.QUERY_BYTES, 10):
        for k in (1, 50):
            found = search(docs, asked, k, query_bytes=block)
            assert found.columns == ["item_id", "rank", "doc_id", "score"]
            assert sorted((tuple(row) for row in found.collect()), key=str) == plain_search(texts, queries, k)


def test_several_shards_are_ranked_together(spark, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD", 20)
    docs, asked = spark.createDataFrame(texts, "doc_id long, text string"), [(1, "blue red rare")]
    found = search(docs, spark.createDataFrame(asked, "item_id long, text string"), 30)
    assert sorted((tuple(row) for row in found.collect()), key=str) == plain_search(texts, asked, 30)


def test_empty_tables_give_no_rows(spark, texts):
    docs, nothing = spark.createDataFrame(texts[:3], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    asked, silent = spark.createDataFrame([(1, "blue")], "item_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert search(nothing, asked).count() == search(docs, silent).count() == 0


def test_lists_are_read_until_ties_are_settled():
    draw = np.random.default_rng(4)
    for _ in range(50):
        size, sums, lists = 200, np.zeros(200, np.int64), []
        for _ in range(draw.integers(1, 8)):
            docs = draw.choice(size, draw.integers(1, size), replace=False)
            adds = -np.sort(-draw.integers(0, 4, len(docs)))
            sums[docs] += adds
            lists.append((docs, adds))
        expected = [i for i in np.lexsort((np.arange(size), -sums)) if sums[i] > 0][:10]
        found, scores = best_documents(lists, size, 10, first_read=3)
        assert found.tolist() == expected and scores.tolist() == sums[expected].tolist()


def test_terms_are_whole_at_the_edges_of_pieces(monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE", 3)
    assert term_counts("abcdefgh ab, cd AB") == Counter({b"ab": 2, b"abcdefgh": 1, b"cd": 1})
