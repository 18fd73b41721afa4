"""Interleaving of sources by target weights, without dropping a row.

Each source's rows are dealt into blocks in a stable random order. A block is
released when its source's exact share has reached the blocks before it, and due
when the share covers it too; filling each slot with the released block that is
due first keeps every source within one block of its share at all times, however
long the mix is. When a source runs out, the others go on in their proportions.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.llm.frames import blocks_of

#: Rows of one source that stand together in the mix.
BLOCK_ROWS = 32

#: Rows that are numbered together in one task.
NUMBERED_ROWS = 20_000

#: Slots that are handed on at once.
SLOTS_AT_ONCE = 100_000

#: Slots by which a computed time may miss a whole number.
ROUNDING = 1e-6


def in_turn(blocks: np.ndarray, weights: np.ndarray) -> Iterator[tuple[int, int]]:
    """Source and block number for each slot; all weights are positive."""
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    running = weights[order][::-1].cumsum()[::-1].tolist()  # weight of the sources that last until each end
    times = [0.0, *ends[order].tolist()]
    filled = [0.0, *np.cumsum(np.diff(times) * running).tolist()]

    def reached(source: int, block: int) -> float:
        """Slots that are filled when the source's share comes to so many blocks."""
        time = block / share[source]
        i = min(bisect_right(times, time), len(running)) - 1
        return filled[i] + (time - times[i]) * running[i]

    share, sizes, done = weights.tolist(), blocks.tolist(), [0] * len(blocks)
    waiting = [(0, source) for source in range(len(blocks))]
    due: list[tuple[int, int]] = []
    for slot in range(int(blocks.sum())):
        while waiting and (waiting[0][0] <= slot or not due):
            source = heapq.heappop(waiting)[1]
            heapq.heappush(due, (math.ceil(reached(source, done[source] + 1) - ROUNDING), source))
        source = heapq.heappop(due)[1]
        yield source, done[source]
        done[source] += 1
        if done[source] < sizes[source]:
            heapq.heappush(waiting, (math.floor(reached(source, done[source]) + ROUNDING), source))


def plan(sources: DataFrame, weights: Mapping[str, float] | None, block_rows: int) -> DataFrame:
    """The ``slot`` of every ``block`` of each ``source``, given the sources' row counts.

    One task makes the order, as each slot depends on those before it; it holds
    the sources, but not their blocks.
    """

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat([pd.DataFrame({"source": [], "count": []}), *batches]).sort_values("source")
        names, rows = found["source"].to_numpy(object), found["count"].to_numpy(np.int64)
        target = np.sqrt(rows) if weights is None else np.array([float(weights.get(n[1:], 0)) if n else 0.0 for n in names])
        slot = 0
        for group, share in ((np.flatnonzero(target > 0), target), (np.flatnonzero(~(target > 0)), np.ones(len(rows)))):
            turns = in_turn(-(-rows[group] // block_rows), share[group])
            while part := list(islice(turns, SLOTS_AT_ONCE)):
                own, block = np.array(part, np.int64).T
                yield pd.DataFrame({"source": names[group[own]], "block": block, "slot": np.arange(slot, slot + len(part))})
                slot += len(part)

    return sources.repartition(1).mapInPandas(placed, "source string, block long, slot long")


def mix(
    docs: DataFrame, weights: Mapping[str, float] | None = None, source_col: str = "source", id_col: str = "doc_id",
    block_rows: int = BLOCK_ROWS, position_col: str = "mix_position",
) -> DataFrame:
    """All rows of ``docs`` with their place in the mix in ``position_col``.

    Places are unique and rise with the mix; gaps stand for the ends of sources.
    Without ``weights`` a source weighs the square root of its rows, which lifts
    small sources. Sources without a positive weight come after the weighted
    ones. A null source counts as one source of its own, and rows with null or
    repeated ids are kept. An empty table stays empty.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    slots = plan(docs.groupBy(source.alias("source")).count(), weights, block_rows)
    parts = blocks_of(docs.count(), NUMBERED_ROWS)
    random = F.xxhash64(F.col(id_col), F.lit("mix"))
    dealt = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), source.alias("source"),
        random.alias("random"), F.pmod(random, F.lit(parts)).alias("part"),
    )
    sizes = dealt.groupBy("source", "part").count()
    before = sizes.select(
        "source", "part",
        (F.sum("count").over(Window.partitionBy("source").orderBy("part")) - F.col("count")).alias("before"),
    )
    within = F.row_number().over(Window.partitionBy("source", "part").orderBy("random")) - 1
    numbered = dealt.withColumn("within", within).join(before, ["source", "part"])
    number = F.col("before") + F.col("within")
    blocks = numbered.select("row", "source", F.floor(number / block_rows).alias("block"), (number % block_rows).alias("rest"))
    placed = blocks.join(slots, ["source", "block"]).select("row", (F.col("slot") * block_rows + F.col("rest")).alias("place"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != position_col]
    return placed.select(*kept, F.col("place").alias(position_col))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``docs`` sorted into the mix: read file by file, the rows come in target proportions."""
    place = "_place_in_mix"
    mixed = mix(docs, weights, source_col, id_col, position_col=place)
    return mixed.repartitionByRange(place).sortWithinPartitions(place).drop(place)
