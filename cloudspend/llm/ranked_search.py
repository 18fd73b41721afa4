"""Ranked lexical search: the documents that score highest for each query.

A document scores the sum of its terms' weights, damped by how often a term
occurs and how long the document is. One pass over all texts keeps what the
queries' terms need. Documents are then searched in shards: for each term a
shard holds a list of documents sorted by what the term adds to their scores.
All lists of a query are read from the top in steps. What was read bounds every
document's score from below, and the highest entries still unread bound it from
above. Reading goes on until the best documents, their order and their scores
are certain. The best of every shard are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.ordering import top_k_per_group
from cloudspend.llm.frames import blocks_of, written

#: Documents that one task searches at once.
SHARD = 20_000

#: Bytes of query text searched in one pass over the documents; more queries take more passes.
QUERY_BYTES = 16_000_000

#: Entries first read from each list; every further step reads four times as many.
FIRST_READ = 1_024

#: Bytes of a text that are split into terms at once.
PIECE = 1_000_000

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
_KEPT = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)).lower()


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in the whole text."""
    clean = (text or "").encode().translate(_KEPT)
    counts: Counter[bytes] = Counter()
    start = 0
    while start < len(clean):
        end = clean.find(b" ", start + PIECE)
        end = len(clean) if end < 0 else end
        counts.update(clean[start:end].split())
        start = end
    return counts


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` with terms have; rare ones weigh more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, times: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term of each weight adds to a document that holds it so many ``times``, in whole numbers."""
    damping = 50 + (50 * lengths * documents) // total
    return weights * ((1_000_000_000 * times) // (1000 * times + 20 * damping))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, first_read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums above 0 (ties: the smaller number) and their sums.

    Each list holds (documents, impacts), the highest impact first. ``size``
    documents are numbered from 0. Lists are only read from the top.
    """
    low, seen = np.zeros(size, np.int64), np.zeros((len(lists), size), bool)
    alive, read, step = np.arange(size), 0, first_read
    while True:
        for own, (docs, adds) in zip(seen, lists, strict=True):
            part = docs[read : read + step]
            low[part] += adds[read : read + step]
            own[part] = True
        read, step = read + step, step * 4
        unread = np.array([adds[read] if len(adds) > read else 0 for _, adds in lists], np.int64)
        high = low[alive] + unread.sum()
        for add, own in zip(unread, seen, strict=True):
            if add:
                high -= add * own[alive]
        least = max(1, int(np.partition(low, -k)[-k])) if size >= k else 1
        alive, high = alive[high >= least], high[high >= least]
        if (low[alive] == high).all():
            found = alive[np.lexsort((alive, -low[alive]))][:k]
            return found, low[found]


def _search_shard(docs: pa.Table, queries: list[tuple[int, list[int]]], weights: np.ndarray, documents: int, total: int, k: int) -> pa.Table:
    """The best of one shard's documents for each query (its number and its terms' numbers)."""
    docs = docs.sort_by("doc_id").combine_chunks()
    ids, lengths = docs["doc_id"].to_numpy(), docs["n_terms"].to_numpy()
    held = np.repeat(np.arange(len(ids)), docs["terms"].combine_chunks().value_lengths().to_numpy())
    terms, times = (docs[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
    adds = impacts(weights[terms], times.astype(np.int64), lengths[held], documents, total)
    order = np.lexsort((-adds, terms))
    held, adds, ends = held[order], adds[order], np.searchsorted(terms[order], np.arange(len(weights) + 1))
    rows = []
    for query, own in queries:
        lists = [(held[ends[t] : ends[t + 1]], adds[ends[t] : ends[t + 1]]) for t in own if ends[t] < ends[t + 1]]
        if lists:
            found, scores = best_documents(lists, len(ids), k)
            rows.append((np.full(len(found), query), ids[found], scores))
    columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])


def _search_block(docs: DataFrame, queries: list[tuple[object, list[bytes]]], k: int) -> DataFrame:
    """(query, doc_id, score): at least the best ``k`` documents for each of the queries, by their place in the list."""
    vocabulary = {term: i for i, term in enumerate(sorted({term for _, terms in queries for term in terms}))}
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch["text"]:
                counts = term_counts(text.as_py())
                held = sorted((known[term], counts[term]) for term in counts.keys() & known.keys())
                lengths.append(counts.total())
                terms.append([t for t, _ in held])
                times.append([n for _, n in held])
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "times"])

    index = written(docs.mapInArrow(counted, "doc_id long, n_terms long, terms array<int>, times array<int>"), "search-index")
    documents, total = index.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.full(len(vocabulary), term_weight(documents, 0), np.int64)
    for term, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    numbered = [(i, [vocabulary[term] for term in terms]) for i, (_, terms) in enumerate(queries)]
    given = docs.sparkSession.sparkContext.broadcast((numbered, weights))
    shards = index.where(F.size("terms") > 0).withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(blocks_of(documents, SHARD))))
    search = lambda part: _search_shard(part.drop("shard"), *given.value, documents, total, k)
    return shards.groupBy("shard").applyInArrow(search, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Only documents with a score above 0 are returned, equal scores by ascending
    doc_id. A null text has no terms. Rows that share an item_id, null included,
    are one query with the terms of all; rows that share a doc_id are documents of
    their own. Without documents or queries there are no rows. Other columns are
    not read. Queries are taken in blocks of ``query_bytes``, a longer query alone.
    """
    session = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = written(queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")), "search-queries")
    blocks = blocks_of(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0, query_bytes)
    found = []
    for block in range(blocks):
        own: dict[object, set[bytes]] = {}
        for item, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            own.setdefault(item, set()).update(term_counts(text))
        items = list(own)
        hits = _search_block(docs, list(own.items()), k)
        names = session.createDataFrame(list(enumerate(items)), f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = top_k_per_group(hits, ["query"], [F.desc("score"), F.asc("doc_id")], k)
        found.append(written(best.join(names, "query").select("item_id", "rank", "doc_id", "score"), "search-results"))
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return result
