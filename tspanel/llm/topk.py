"""Exact top-k inner products by MaxScore over sharded vectors.

Every component is a query term.  Within a block of vectors its largest
possible contribution is known, so a query's terms are split: the essential
ones are scored for every vector, the others only while a vector could still
reach the k-th best score seen so far.  Each shard returns its best k, and
the shards' lists are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tspanel.llm.storage import read

#: Queries that one pass over the vectors answers.
QUERY_BLOCK = 4096
#: Terms that are probed between two looks at which vectors stay competitive.
PROBE = 8
#: Vectors scored in full by a task that has no k-th best score yet.
FIRST = 256


class Best:
    """The k best (score, id) of one query, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def search(vectors: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, own: int, query: np.ndarray, best: Best) -> None:
    """Adds the competitive rows of ``vectors`` (terms by rows) to ``best``;
    ``low`` and ``high`` are each term's extremes in them."""
    bound = np.maximum(query * low, query * high)
    order = np.argsort(-np.abs(query) * (high - low), kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # bound of all terms from here on
    n = len(order) if best.least == -np.inf else min(len(order), max(PROBE, int(np.argmax(rest < best.least / 2))))
    scores, alive = query[order[:n]] @ vectors[order[:n]], np.flatnonzero(ids != own)
    scores = scores[alive]
    while True:
        competitive = scores + rest[n] >= best.least
        scores, alive = scores[competitive], alive[competitive]
        if n == len(order) or not len(alive):
            break
        terms = order[n : n + PROBE]
        scores = scores + query[terms] @ vectors[np.ix_(terms, alive)]
        n += len(terms)
    if len(alive):
        best.add(scores.astype(np.int64), ids[alive])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as an array of ``width`` columns, short ones padded with 0."""
    ends = column.offsets.to_numpy()
    out = np.zeros((len(column), width))
    lengths = np.diff(ends)
    rows, places = np.repeat(np.arange(len(column)), lengths), np.arange(ends[0], ends[-1]) - np.repeat(ends[:-1], lengths)
    fits = places < width  # a query has no term beyond its own width
    out[rows[fits], places[fits]] = column.values.to_numpy()[ends[0] : ends[-1]][fits]
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries``: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``.  Both tables have ``vec_id`` and
    ``terms`` (array of whole numbers, without nulls).

    Scores are exact while they stay below 2^53.  Ties go to the smaller id.
    A query never finds rows with its own id; rows without an id take no part;
    shorter vectors are padded with zeros.  Queries are read in blocks of at
    most ``QUERY_BLOCK``, so neither the driver nor a task holds them all."""
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id is not null").select("vec_id", "terms")
    queries = queries.where("vec_id is not null").select("vec_id", "terms").dropDuplicates(["vec_id"])
    n_blocks = 1 + queries.count() * 5 // 4 // QUERY_BLOCK
    parts = []
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).toArrow()
        if rows.num_rows:
            parts.append(vectors.mapInArrow(_shard(spark.sparkContext.broadcast(rows), k), "query_id long, vec_id long, score long"))
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _shard(queries, k: int):
    """Function finding each broadcast query's best rows in one partition."""

    def run(batches):
        own = queries.value["vec_id"].to_numpy()
        terms = queries.value["terms"].combine_chunks()
        width = max(1, int(np.diff(terms.offsets.to_numpy()).max()))
        asked, best = _matrix(terms, width), [Best(k) for _ in own]
        for batch in (part for b in batches for part in (b[:FIRST], b[FIRST:])):
            if batch.num_rows:
                ids, block = batch.column(0).to_numpy(), np.ascontiguousarray(_matrix(batch.column(1), width).T)
                low, high = block.min(axis=1), block.max(axis=1)
                for q, query in enumerate(asked):
                    search(block, ids, low, high, own[q], query, best[q])
        n = [len(b.ids) for b in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, n)), pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))], names=["query_id", "vec_id", "score"])

    return run


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by
    the inner product of components scaled by 256 and rounded down."""
    sound = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = read(spark, data_dir, "embeddings").where(sound).select("vec_id", terms.alias("terms"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
