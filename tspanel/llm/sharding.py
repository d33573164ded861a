"""Dealing documents to shards on a consistent-hash ring with bounded loads.

Each shard owns many arcs of the ring.  A document belongs to the arc its id
hashes to; what overflows a full shard continues clockwise to the next shard
with room.  Only the number of documents in each cell of the ring decides where
the overflow goes, so the driver sees a table that grows with the shards and
not with the documents, and one window per cell turns it into places for the documents.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tspanel.llm.storage import checkpointed, read

#: Cells of the ring for up to 64 shards; every virtual node starts at a cell.
CELLS = 16_384
VIRTUAL_NODES = 64


def cells_of(shards: int) -> int:
    """Cells of a ring for so many shards: at least 256 for each."""
    return max(CELLS, 256 << (shards - 1).bit_length())


def owners(shards: int, nodes: int = VIRTUAL_NODES) -> np.ndarray:
    """Shard that owns each cell: that of the next virtual node clockwise.  Of
    two nodes on one cell the lower shard keeps it; a shard that lost all its
    cells that way takes the next free one."""
    cells = cells_of(shards)
    ring = np.full(cells, -1)
    for shard in reversed(range(shards)):
        for node in range(nodes):
            ring[xxhash.xxh64_intdigest(f"{shard}/{node}") % cells] = shard
    for shard in np.setdiff1d(np.arange(shards), ring).tolist():
        cell = xxhash.xxh64_intdigest(f"{shard}/0") % cells
        while ring[cell] >= 0:
            cell = (cell + 1) % cells
        ring[cell] = shard
    last = ring[np.flatnonzero(ring >= 0)[0]]
    for cell in reversed(range(cells)):
        last = ring[cell] = ring[cell] if ring[cell] >= 0 else last
    return ring


def deal(counts: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each cell go, given their numbers: rows (cell,
    first, end, shard, slot) place the documents ``first`` to ``end - 1`` of a
    cell in a shard from ``slot`` on.  Shards hold equal numbers, the first
    ones one more if need be."""
    total, ring = int(counts.sum()), owners(shards)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)])
    filled, out = np.zeros(shards, dtype=np.int64), []

    def place(cell: int, first: int, end: int, shard: int) -> int:
        n = int(min(end - first, room[shard] - filled[shard]))
        if n:
            out.append((cell, first, first + n, int(shard), int(filled[shard])))
            filled[shard] += n
        return first + n

    # Everyone's own documents first; then the overflow walks clockwise.
    left = {c: place(c, 0, int(counts[c]), ring[c]) for c in np.flatnonzero(counts).tolist()}
    waiting = deque()
    for cell in [*range(len(ring)), *range(len(ring))]:
        if cell in left and (first := left.pop(cell)) < counts[cell]:
            waiting.append((cell, first, int(counts[cell])))
        while waiting and filled[ring[cell]] < room[ring[cell]]:
            origin, first, end = waiting.popleft()
            if (first := place(origin, first, end, ring[cell])) < end:
                waiting.appendleft((origin, first, end))
    return out


def assign(docs: DataFrame, shards: int, key: str = "doc_id", tie: str = "text_crc32") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within a
    shard); numbers of rows differ by one at most.  Rows without a key, and
    repeated keys, are spread by the column ``tie``."""
    spark, cells = docs.sparkSession, cells_of(shards)
    placed = checkpointed(docs.withColumn("_cell", F.pmod(F.xxhash64(key, tie), F.lit(cells)).cast("int")))
    counts = np.zeros(cells, dtype=np.int64)
    for cell, n in placed.groupBy("_cell").count().collect():
        counts[cell] = n
    runs = spark.createDataFrame(deal(counts, shards), "_cell int, _first long, _end long, shard int, _slot long")
    spots = runs.groupBy("_cell").agg(F.collect_list(F.struct("_first", "_end", "shard", "_slot")).alias("_runs"))
    place = F.row_number().over(Window.partitionBy("_cell").orderBy(key, tie)).cast("long") - 1
    # At most one row a cell and one more run for each shard that fills up.
    found = placed.withColumn("_place", place).join(F.broadcast(spots), "_cell")
    run = F.filter("_runs", lambda r: (r["_first"] <= F.col("_place")) & (F.col("_place") < r["_end"]))[0]
    return found.withColumn("_run", run).withColumns({"shard": F.col("_run.shard"), "slot": F.col("_run._slot") + F.col("_place") - F.col("_run._first")}).drop("_cell", "_place", "_runs", "_run")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read(spark, data_dir, "documents").select("doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign(docs, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
