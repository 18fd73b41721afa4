"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts that share a min-hash key meet in a tile. Within a tile they are sorted by
the size of their n-gram sets, so each is compared only with a band of similar
sizes. Hashed bitmaps bound every overlap from above; pairs that pass are decided
by the exact intersection of the sorted sets. Only links that join two groups are
kept, so a tile returns fewer links than texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.components import components
from cloudspend.llm.frames import written
from cloudspend.llm.hashing import mixed

#: Words of an n-gram, and the similarity from which two texts are linked, in percent.
WORDS, PERCENT = 5, 75

#: Min-hash keys of a text and hashes in each. Two sets of similarity 0.75 share no
#: key once in four million times, and more similar ones hardly ever.
KEYS, HASHES = 40, 4

#: Texts that are compared in one task; larger tiles are dealt into blocks.
BLOCK = 2_000

#: 64-bit words of a bitmap, at most.
BITMAP_WORDS = 64

#: Bits of the filter that holds back texts without a similar one; 8 MB, however many texts there are.
FILTER_BITS = 2**26

#: Words whose hashes a process remembers.
REMEMBERED = 200_000


@lru_cache(maxsize=1)
def _constants() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    odd = lambda n: random.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return odd(WORDS), odd(KEYS * HASHES)


class Shingler:
    """Sets of hashed word n-grams; A-Z are lower-cased and words end at ASCII white space."""

    def __init__(self) -> None:
        self._known: dict[bytes, int] = {}

    def _hash(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self._known) < REMEMBERED:
            self._known[word] = found
        return found

    def grams(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct hashes; a text with fewer words than an n-gram has one for its whole sequence."""
        words = text.lower().split() if text else []
        known = self._known
        hashes = np.array([known.get(w) or self._hash(w) for w in words], np.uint64)
        factors, n = _constants()[0], max(1, len(hashes) - WORDS + 1)
        if not len(hashes):
            return hashes
        total = np.zeros(n, np.uint64)
        for i in range(min(WORDS, len(hashes))):
            total = mixed(total + hashes[i : i + n] * factors[i])
        return np.unique(total + np.uint64(min(WORDS, len(hashes))))


def min_hash_keys(grams: np.ndarray) -> np.ndarray:
    """The keys by which a set meets similar ones."""
    factors = _constants()[1]
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for start in range(0, len(grams), 2048):
        least = np.minimum(least, (grams[start : start + 2048, None] * factors).min(0))
    key = np.arange(KEYS, dtype=np.uint64)
    for part in least.reshape(KEYS, HASHES).T:
        key = mixed(key * factors[0] + part)
    return key.view(np.int64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own = Shingler()
    for batch in batches:
        sets = [own.grams(text.as_py()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [
                batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([min_hash_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ],
            ["id", "n", "digest", "keys"],
        )


def links_within(ids: np.ndarray, sets: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Links that join different groups among the given sets, enough to connect all that are similar."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes, groups, sets = ids[order], sizes[order], np.unique(groups[order], return_inverse=True)[1], [sets[i] for i in order]
    width = int(min(BITMAP_WORDS, max(1, sizes[-1] // 16)))
    maps = np.zeros((len(sets), width * 64), bool)
    for row, s in zip(maps, sets, strict=True):
        row[s % np.uint64(width * 64)] = True
    maps = np.packbits(maps, axis=1).view(np.uint64)
    links = []
    for i, own in enumerate(sets):
        end = np.searchsorted(sizes, sizes[i] * 100 // PERCENT, side="right")
        others = i + 1 + np.flatnonzero(groups[i + 1 : end] != groups[i])
        missing = np.bitwise_count(maps[i] & ~maps[others]).sum(1), np.bitwise_count(maps[others] & ~maps[i]).sum(1)
        overlap = np.minimum(sizes[i] - missing[0].astype(np.int64), sizes[others] - missing[1].astype(np.int64))
        for j in others[100 * overlap >= PERCENT * (sizes[i] + sizes[others] - overlap)]:
            if groups[i] != groups[j]:
                both = len(np.intersect1d(own, sets[j], assume_unique=True))
                if 100 * both >= PERCENT * (sizes[i] + sizes[j] - both):
                    links.append((int(ids[i]), int(ids[j])))
                    groups[groups == groups[j]] = groups[i]
    return links


def _tile_links(rows: pd.DataFrame) -> pd.DataFrame:
    own = Shingler()
    rows = rows.drop_duplicates("id")
    found = links_within(rows["id"].to_numpy(), [own.grams(text) for text in rows["text"]], rows["group"].to_numpy())
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` whose id is among ``ids``, and a few others, told apart before any text is moved.

    Every id sets one bit. With far more ids than bits the filter lets more of
    the other texts through, but never holds back one that is needed.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    parts = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(parts), part == F.col("part")).where(F.getbit(byte, bit % 8) == 1).select(texts.columns)


def _compared(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links found in each ``tile`` and ``block`` of ``members`` (tile, block, id, group)."""
    return members.join(_likely(texts, members), "id").groupBy("tile", "block").applyInPandas(_tile_links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets of 5-word sequences have a Jaccard
    similarity of 0.75 or more; a component is named by the smallest id that
    links reach. A null or empty text, or one of white space, has no sequences
    and is alone. Rows that repeat an id count as one document; a null id has a
    null component. Ids are whole numbers. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sets = written(rows.mapInArrow(_described, "id long, n long, digest binary, keys array<long>"), "ngram-sets")
    known = sets.where("n > 0 and id is not null")
    # Equal sets are one class, named by its smallest id.
    classes = written(known.groupBy("digest").agg(F.min("id").alias("id"), F.first("keys").alias("keys")), "ngram-classes")
    keys = classes.select("id", F.explode("keys").alias("key"))
    tiles = keys.groupBy("key").agg(F.min("id").alias("tile"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(keys.join(tiles, "key").select("tile", "id").distinct(), "ngram-tiles")
    blocks = members.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = written(
        members.join(blocks, "tile").select("tile", "id", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")),
        "ngram-blocks",
    )
    # The text that names a tile stands in each of its blocks, and so connects them where it can.
    hubs = dealt.where("id = tile").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    first = dealt.where("id <> tile").unionByName(hubs).select("tile", "block", "id", F.col("id").alias("group"))
    links = written(_compared(first, rows), "ngram-links")
    large = dealt.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(_across_blocks(large, links, rows))
    found = components(links)
    named = classes.select("digest", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("digest", F.coalesce("component", "id").alias("component"))
    # A document with several rows belongs to all their classes.
    repeated = known.groupBy("id").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least <> most")
    if not repeated.isEmpty():
        ids = known.join(named, "digest").select(F.col("id").alias("a"), F.col("component").alias("b"))
        merged = components(ids).select(F.col("node").alias("component"), F.col("component").alias("merged"))
        named = named.join(merged, "component", "left").select("digest", F.coalesce("merged", "component").alias("component"))
    result = sets.select("id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(named, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; all columns stay.

    Texts without words and rows with a null id all stay, and so do all rows of a kept id.
    """
    groups = near_duplicates(docs, id_col, text_col)
    dropped = groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)


def _across_blocks(large: DataFrame, links: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the blocks of large tiles, where members of one tile are still apart.

    The members outside a tile's largest group are compared with all members,
    block by block; those of the largest group are already connected.
    """
    grouped = large.join(components(links).withColumnRenamed("node", "id"), "id", "left")
    grouped = written(grouped.withColumn("group", F.coalesce("component", "id")).drop("component"), "ngram-groups")
    cores = grouped.groupBy("tile", "group").count().groupBy("tile").agg(F.max_by("group", "count").alias("core"))
    apart = grouped.join(cores, "tile").where("group <> core")
    parts = apart.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    other = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    all_members = grouped.join(parts, "tile").withColumn("part", every("parts"))
    few = apart.join(parts, "tile").withColumn("part", other).withColumn("block", every("blocks"))
    name = F.concat_ws("-", "block", "part").alias("block")
    both = all_members.select("tile", name, "id", "group").union(few.select("tile", name, "id", "group"))
    return written(_compared(both, texts), "ngram-links-across")
