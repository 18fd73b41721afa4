"""Approximate nearest neighbours by inner product over graphs of vectors.

Vectors are dealt into shards. Each shard gets a directed graph: a greedy search
proposes neighbours for every vector, and relaxed pruning drops a neighbour that
another one stands clearly nearer to, so that edges lead in many directions. A
query follows each shard's graph with a beam of the best vectors so far; the
shards' finds are scored exactly and merged.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.llm.frames import blocks_of, written

#: Vectors of one shard and queries that search a shard together, on average.
SHARD, QUERIES = 5_000, 10_000

#: Shares of the vectors, shortest first, that end a range of lengths. Vectors are dealt by these ranges if
#: their lengths differ by more than a factor; together, the longest would hide the others from a search.
RANGES, UNEVEN = [1 - 0.7**i for i in range(1, 12)], 1.02

#: Edges from each vector, and vectors that a search keeps in view: for an insertion and for a query.
DEGREE, BEAM, QUERY_BEAM = 32, 64, 96

#: A candidate goes if a chosen neighbour is nearer to it by this factor, in squared distance.
RELAX = 1.2**2

#: Vectors that are searched or inserted at once.
BATCH = 512

#: Vectors from which every search starts.
ENTRIES = 8


def _search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The best ``beam`` vectors that each query finds, best first; -1 fills up."""
    n, entries = len(queries), np.arange(min(ENTRIES, len(x)))
    ids = np.full((n, beam), -1, np.int32)
    near = np.full((n, beam), -np.inf, np.float32)
    done = np.zeros((n, beam), bool)
    start = queries @ x[entries].T
    order = np.argsort(-start, axis=1)[:, :beam]
    ids[:, : order.shape[1]] = entries[order]
    near[:, : order.shape[1]] = np.take_along_axis(start, order, 1)
    rows = np.arange(n)
    while len(rows):
        open_ = ~done[rows] & (ids[rows] >= 0)
        rows, open_ = rows[open_.any(1)], open_[open_.any(1)]
        if not len(rows):
            break
        at = open_.argmax(1)
        done[rows, at] = True
        nexts = graph[ids[rows, at]]
        fresh = (nexts >= 0) & ~(nexts[:, :, None] == ids[rows][:, None, :]).any(2)
        score = np.where(fresh, np.matmul(x[nexts], queries[rows][:, :, None])[:, :, 0], -np.inf)
        all_near = np.concatenate([near[rows], score], 1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[rows] = np.take_along_axis(all_near, best, 1)
        all_ids = np.concatenate([ids[rows], np.where(fresh, nexts, -1)], 1)
        ids[rows] = np.take_along_axis(all_ids, best, 1)
        seen = np.concatenate([done[rows], np.zeros(nexts.shape, bool)], 1)
        done[rows] = np.take_along_axis(seen, best, 1)
    return ids


def _prune(x: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each node from its candidates; -1 fills up."""
    ordered = np.sort(candidates, 1)
    repeated = np.concatenate([np.zeros((len(nodes), 1), bool), ordered[:, 1:] == ordered[:, :-1]], 1)
    valid = (ordered >= 0) & ~repeated & (ordered != nodes[:, None])
    points = x[ordered]
    away = np.where(valid, ((points - x[nodes][:, None, :]) ** 2).sum(2), np.inf)
    order = np.argsort(away, 1, kind="stable")
    ordered, away = np.take_along_axis(ordered, order, 1), np.take_along_axis(away, order, 1)
    points = np.take_along_axis(points, order[:, :, None], 1)
    squares = (points**2).sum(2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(points, points.transpose(0, 2, 1))
    alive, rows = np.isfinite(away), np.arange(len(nodes))
    chosen = np.full((len(nodes), degree), -1, np.int32)
    for k in range(degree):
        if not alive.any():
            break
        pick, some = alive.argmax(1), alive.any(1)
        chosen[some, k] = ordered[rows, pick][some]
        alive &= RELAX * between[rows, pick] > away
        alive[rows, pick] = False
    return chosen


def build_graph(x: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """Neighbours of each vector, -1 where it has fewer; vectors are inserted in their order."""
    graph = np.full((len(x), degree), -1, np.int32)
    start = min(len(x), ENTRIES)
    size = start
    graph[:start, : min(start, degree)] = np.where(np.eye(start, dtype=bool), -1, np.arange(start))[:, :degree]
    while size < len(x):
        nodes = np.arange(size, min(len(x), size + min(BATCH, size)))
        found = _search(x[:size], graph, x[nodes], beam)
        graph[nodes] = _prune(x, nodes, found, degree)
        # The edges also lead back; a vector with too many is pruned again.
        sources, targets = np.repeat(nodes, degree), graph[nodes].ravel()
        order = np.argsort(targets[targets >= 0], kind="stable")
        sources, targets = sources[targets >= 0][order], targets[targets >= 0][order]
        touched, first, count = np.unique(targets, return_index=True, return_counts=True)
        for part in range(0, len(touched), BATCH):
            own = slice(part, part + BATCH)
            width = int(count[own].max())
            place = np.arange(width)
            back = np.where(place < count[own, None], sources[np.minimum(first[own, None] + place, len(sources) - 1)], -1)
            graph[touched[own]] = _prune(x, touched[own], np.concatenate([graph[touched[own]], back], 1), degree)
        size = int(nodes[-1]) + 1
    return graph


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all the same length, so near means a large inner product."""
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    rest = np.sqrt(np.maximum(squares.max() - squares, 0))
    return np.concatenate([vectors, rest[:, None]], 1).astype(np.float32)


def _shard_index(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id").sample(frac=1, random_state=0) if len(rows) > 1 else rows
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    graph = build_graph(_lifted(vectors / np.abs(vectors).max()))
    return pd.DataFrame({
        "dim": [vectors.shape[1]], "shard": [rows["shard"].iloc[0]],
        "ids": [np.concatenate(rows["ids"].to_numpy()).astype(np.int64).tobytes()],
        "copies": [rows["ids"].map(len).to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()], "graph": [graph.tobytes()],
    })


def _searched(index: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(index) and len(queries):
        shard = index.iloc[0]
        ids, copies = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["copies"], np.int64)
        first = np.cumsum(copies) - copies
        vectors = np.frombuffer(shard["vectors"], np.float64).reshape(len(copies), -1)
        graph = np.frombuffer(shard["graph"], np.int32).reshape(len(copies), -1)
        lifted = _lifted(vectors / np.abs(vectors).max())
        for start in range(0, len(queries), BATCH):
            part = queries.iloc[start : start + BATCH]
            asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
            level = np.pad(asked / np.abs(asked).max(1, keepdims=True), ((0, 0), (0, 1))).astype(np.float32)
            near = _search(lifted, graph, level, max(QUERY_BEAM, 2 * k))
            row, place = np.nonzero(near >= 0)
            hit = near[row, place]
            score = np.einsum("ij,ij->i", asked[row], vectors[hit])
            # Each vector found stands for all ids that have it.
            times = copies[hit]
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, score, vec_id = np.repeat(row, times), np.repeat(score, times), ids[np.repeat(first[hit], times) + within]
            query_id = part["id"].to_numpy()[row]
            order = np.lexsort((vec_id, -score, row))
            order = order[vec_id[order] != query_id[order]]
            row = row[order]
            top = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
            found.append(pd.DataFrame({"query_id": query_id[top], "vec_id": vec_id[top], "score": score[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared.

    Null ids, null, empty or zero vectors and those with a null or non-finite
    component are left out. Rows that repeat an id count once.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda v: v != 0))
    return usable.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector).alias("vector"))


def _length() -> Column:
    """The vector's length, made slightly different for each id so that equal lengths can be parted."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    return F.sqrt(squares) * (1 + F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 1e6)


def length_bounds(vectors: DataFrame) -> list[float]:
    """The lengths that part the vectors into :data:`RANGES`; none if lengths hardly differ."""
    found = vectors.select(_length().alias("length")).approxQuantile("length", [0.05, *RANGES, 0.95], 0.001)
    return found[1:-1] if found and found[-1] > UNEVEN * found[0] else []


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest found of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables come from :func:`usable_vectors`. Nearest is the largest inner
    product, ties go to the smaller id, and a query never finds its own id. Only
    vectors of the query's length count. An empty table gives no rows.
    """
    vectors, queries = written(vectors, "vectors"), written(queries, "queries")
    # Equal vectors are indexed once; only the k + 1 smallest of their ids can be in any answer.
    copies = Window.partitionBy("vector").orderBy("id")
    smallest = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    indexed = smallest.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids"))
    total, parts = vectors.count(), blocks_of(queries.count(), QUERIES)
    bounds = length_bounds(vectors)
    ends = [0.0, *RANGES, 1.0] if bounds else [0.0, 1.0]
    sizes = [blocks_of(total * (end - start), SHARD) for start, end in pairwise(ends)]
    shards, own = sum(sizes), sum(((_length() > bound).cast("int") for bound in bounds), F.lit(1))
    of_range = lambda numbers: F.element_at(F.array(*map(F.lit, numbers)), own)
    place = of_range([sum(sizes[:i]) for i in range(len(sizes))]) + F.pmod(F.xxhash64("id"), of_range(sizes))
    dealt = indexed.select("id", "ids", "vector", F.size("vector").alias("dim"), place.cast("int").alias("shard"))
    index = written(
        dealt.groupBy("dim", "shard").applyInPandas(_shard_index, "dim int, shard int, ids binary, copies binary, vectors binary, graph binary"),
        "vector-graphs",
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
    keys = ("dim", "shard", "part")
    found = index.withColumn("part", every(parts)).groupBy(*keys).cogroup(asked.withColumn("shard", every(shards)).groupBy(*keys))
    hits = found.applyInPandas(lambda shard, rows: _searched(shard, rows, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
