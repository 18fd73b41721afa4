"""Encoding, learned scores, mixing, vectors and URLs on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from cloudspend.llm import bpe, class_lm, language_id, mixing, toxicity, url_filter, vector_graph
from cloudspend.llm.queries import RANK_FILE, URL_RULES
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_token_ids_equal_the_tokeniser_and_decode_back(spark, docs):
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    plain: tiktoken.Encoding = bpe.tokenizer(ranks)._split
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        assert row["token_ids"] == plain.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    assert bpe.round_trip(docs.limit(0), ranks).count() == 0


def test_long_texts_are_cut_only_where_nothing_changes(spark, monkeypatch):
    own = bpe.tokenizer(bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))
    draw = random.Random(3)
    pool = ["a", "é b", "'s", " ", "  ", "\n", "\x85", "\x1c", "7", " 12", "!", " " * 999, " " * 1000, " " * 1001, "word "]
    monkeypatch.setattr(bpe, "WHOLE_CHARS", 0)
    for _ in range(200):
        text = "".join(draw.choice(pool) for _ in range(30))
        assert own.encode(text) == own._split.encode_ordinary(text)
    assert own.decode(own.encode(" " * 1_000_000)) == b" " * 1_000_000


def test_languages_are_told_apart_in_held_out_texts(spark):
    draw = random.Random(1)
    parts = {"aa": ["the", "ing", "wh"], "bb": ["ung", "sch", "ö"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(20))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    trees = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(90, None, "und"), (91, "12 !", "und"), (92, "", "und")]
    found = language_id.identify(spark.createDataFrame(asked, "doc_id long, text string, lang string"), trees).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in asked}
    assert all(0 <= r["score"] <= 1 for r in found)


def test_toxic_texts_are_found_in_held_out_rows(spark):
    draw = random.Random(2)
    # Invented insults in invented prose.
    text = lambda toxic: " ".join(draw.choices(["mild", "calm", "tree", "stone", "river", "cloud"], k=30) + ["zorgwit", "blatmop"] * toxic)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(known.select("doc_id", "text"), known.select("doc_id", "toxic").where("doc_id < 200"))
    scored = toxicity.score(known.union(spark.createDataFrame([(900, None, 0), (901, "", 0)], known.schema)), model)
    assert {r["doc_id"]: r["predicted"] for r in scored.collect()} == {**{r[0]: r[2] for r in rows}, 900: 0, 901: 0}
    alone = toxicity.learn(known.select("doc_id", "text"), known.select("doc_id", "toxic").limit(0))
    assert toxicity.drop_toxic(known, alone).count() == 300


def test_votes_correct_wrong_labels(spark):
    draw = random.Random(6)
    insults = [f"zorg{a}{b}" for a in "abc" for b in "xyz"]  # made up for the test
    truth = [i % 5 == 0 for i in range(1000)]
    text = lambda toxic: " ".join(draw.choices(["mild", "calm", "tree", "stone", "river"], k=20) + draw.sample(insults, 4) * toxic)
    rows = [(i, text(toxic), int(toxic != (i % 11 == 0))) for i, toxic in enumerate(truth)]  # one label in eleven is wrong
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample = toxicity.training_sample(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    given = sum(r[2] for r in rows)
    lexicon = toxicity.telling_terms(sample, given, len(rows) - given)[1]
    judged = sample.join(toxicity.posterior_labels(sample, lexicon, given / len(rows)), "row").collect()
    assert all((r["p"] >= 0.5) == any(term.startswith("zorg") for term in r["terms"]) for r in judged)
    model = toxicity.learn(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    assert all(r["predicted"] == truth[r["doc_id"]] for r in toxicity.score(known, model).collect())


def test_voters_that_repeat_each_other_count_as_one():
    random_ = np.random.default_rng(3)
    toxic = random_.random(4000) < 0.3
    votes = np.array([random_.random(4000) < np.where(toxic, 0.5, 0.05) for _ in range(6)], float).T
    model = toxicity.fit_label_model(np.concatenate([votes, votes[:, :1], votes[:, :1]], 1), 0.3)
    assert np.allclose(model.weight, [1 / 3, 1, 1, 1, 1, 1, 1 / 3, 1 / 3])
    assert model.accuracy.min() > 0.6
    alone = toxicity.fit_label_model(votes[:, :1], 0.3)
    assert alone.accuracy == [toxicity.FIRST_ACCURACY]


def test_class_model_is_a_distribution_and_beats_word_frequencies(spark):
    draw = random.Random(4)
    text = lambda: " ".join(w for _ in range(30) for w in (draw.choice("abcd"), draw.choice("wxyz")))
    train = spark.createDataFrame([(i, text()) for i in range(60)], "doc_id long, text string")
    model = class_lm.learn(train)
    counts = model.words.lexicon
    assert np.allclose((10**model.transitions).sum(1), 1)
    asked = spark.createDataFrame([(1, text()), (1, text()), (2, None), (3, "new new a")], train.schema)
    rows = class_lm.score(asked, model).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"]) for r in rows] == [(61, 61), (61, 61), (1, 1), (4, 2)]
    assert all(r["score"] > r["base_score"] + 10 for r in rows[:2])
    count = {r["word"]: r["count"] for r in counts.collect()}
    size = sum(count.values()) + 0.5 * (len(count) + 1)
    expected = sum(np.log10((c + 0.5) / size) for c in (0, 0, count["a"], 60))
    assert rows[3]["base_score"] == pytest.approx(expected)


def test_other_words_join_the_class_that_fits_their_neighbours(spark):
    known = {**dict.fromkeys([b"a", b"b"], 1), **dict.fromkeys([b"x", b"y"], 2)}
    table = np.array([[0, 9, 0, 0], [0, 0, 90, 5], [9, 80, 0, 5], [0, 0, 0, 0]])
    rows = spark.createDataFrame([("a x left y b right a x",)] * 3 + [("once x",), ("",), (None,)], "text string")
    found = {tuple(r) for r in class_lm.place_words(rows, known, table).collect()}
    assert found == {("left", 3, 1), ("right", 3, 2), ("once", 1, 3)}


def test_words_beyond_the_exchange_are_classed_and_scored_alike_when_joined(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "CLASSED_WORDS", 8)
    draw = random.Random(5)
    left, right = ([*often] * 10 + [f"{often}{i}" for i in range(40)] for often in ("abcd", "wxyz"))
    rows = spark.createDataFrame([(i, " ".join(w for _ in range(30) for w in (draw.choice(left), draw.choice(right)))) for i in range(60)], "doc_id long, text string")
    scores = []
    for common in (100_000, 8):
        monkeypatch.setattr(class_lm, "COMMON_WORDS", common)
        model = class_lm.learn(rows)
        lexicon = model.words.lexicon
        assert all(r["class"] < len(model.emissions) - 1 for r in lexicon.collect() if r["count"] >= class_lm.CLASSED_COUNT)
        assert np.allclose((10**model.transitions).sum(1), 1)
        scores.append([tuple(r)[1:] for r in class_lm.score(rows, model).orderBy("doc_id").collect()])
        scores.append([tuple(r)[1:] for r in class_lm.learn_and_score(rows, F.lit(True)).orderBy("doc_id").collect()])
    assert all(np.allclose(scores[0], other) for other in scores[1:])


def test_mix_keeps_every_row_and_stays_within_a_block(spark):
    rows = [(i, "big" if i % 3 else "small") for i in range(3000)] + [(None, None), (5, "big")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string"), {"big": 0.75, "small": 0.25}, block_rows=1)
    order = [r["source"] for r in mixed.orderBy("mix_position").collect()]
    assert len(order) == len(rows) == mixed.select("mix_position").distinct().count()
    small = np.cumsum([s == "small" for s in order[:2000]])
    assert np.abs(small - 0.25 * np.arange(1, 2001)).max() < 1


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1, "c": 1}, {"a": 7, "b": 2**0.5, "c": 0.01}])
def test_shares_do_not_drift_in_a_long_mix(spark, weights):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"))
    order = np.array([r["source"] for r in mixing.mix(rows, weights, block_rows=1).orderBy("mix_position").collect()])
    assert len(order) == 30_000
    together = min(np.flatnonzero(order == s)[-1] for s in "abc")  # until the first source runs out
    for source, weight in weights.items():
        exact = weight / sum(weights.values()) * np.arange(1, together + 1)
        assert np.abs(np.cumsum(order[:together] == source) - exact).max() <= 1 + 1e-5


def test_any_number_of_sources_is_mixed(spark):
    rows = spark.range(2_000).select(F.col("id").alias("doc_id"), (F.col("id") % 700).cast("string").alias("source"))
    assert mixing.mix(rows).select("mix_position").distinct().count() == 2_000


def test_encoded_documents_keep_their_place_in_the_mix(spark, tmp_path):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    rows.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mixed")
    coded = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").repartition(7)
    assert [r["doc_id"] for r in coded.orderBy("mix_position").collect()] == list(range(400))


def test_nearest_vectors_reach_brute_force(spark):
    random_ = np.random.default_rng(1)
    x = random_.normal(size=(1500, 16)) * random_.uniform(0.5, 2, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0])]
    vectors = vector_graph.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_graph.nearest(vectors, vectors.where(F.col("id") % 20 == 0), k=10).collect()
    hits = {(r["query_id"], r["vec_id"]) for r in found}
    scores = x[::20] @ x.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    true = {(q * 20, int(v)) for q, row in enumerate(np.argsort(-scores, 1)[:, :10]) for v in row}
    assert len(hits & true) >= 0.9 * len(true)
    assert all(r["score"] == pytest.approx(x[r["query_id"]] @ x[r["vec_id"]]) for r in found)


@pytest.mark.parametrize("spread", [0.2, 0.4])
def test_vectors_of_uneven_length_are_found(spark, spread):
    random_ = np.random.default_rng(2)
    x = random_.normal(size=(4000, 64))
    x *= random_.lognormal(0, spread, (4000, 1)) / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = vector_graph.usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    found = vector_graph.nearest(vectors, vectors.where(F.col("id") % 20 == 0)).collect()
    scores = x[::20] @ x.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    true = {(q * 20, int(v)) for q, row in enumerate(np.argsort(-scores, 1)[:, :20]) for v in row}
    assert len({(r["query_id"], r["vec_id"]) for r in found} & true) >= 0.9 * len(true)


def test_groups_of_equal_vectors_are_found_whole(spark):
    random_ = np.random.default_rng(4)
    x = random_.normal(size=(930, 16))
    x = np.concatenate([x, np.repeat(x[:30], 19, 0), np.repeat(x[:1], 100, 0)]) / np.linalg.norm(x, axis=1).max()
    vectors = vector_graph.usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    found = vector_graph.nearest(vectors, vectors.where(F.col("id") % 20 == 0)).collect()
    hits: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        hits.setdefault(r["query_id"], []).append(r["vec_id"])
    common = 0
    for q, ids in hits.items():
        scores = np.round(x @ x[q], 12)
        common += len(set(ids) & set([i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:20]))
    assert len(hits) == len(x[::20]) and all(len(set(ids)) == 20 for ids in hits.values())
    assert common >= 0.98 * 20 * len(hits)


def test_longest_url_rule_decides(spark):
    urls = {
        "http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "https://b.com/de/#x": ("b.com", "/de/", "com/de/", "block"),
        "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
        "http://x.net": ("x.net", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row, expected in zip(url_filter.judge(pages, URL_RULES).orderBy("page_id").collect(), urls.values(), strict=True):
        assert (row["host"], row["path"], row["rule"]) == expected[:3]
        assert row["verdict"] == (expected[3] or row["verdict"]) and row["verdict"] in ("allow", "block")
