"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on ``PROJECTIONS`` random lines. An index block keeps
one sorted array per line. A query opens a window around its own projection
on every line and widens all of them together; nothing is hashed again. Each line on which a
vector falls into the window is a collision, and a vector that collides on
``COLLISIONS`` lines is verified: its exact distance is taken.

A vector at distance d lies within a window of half-width h with a
probability that depends on h / d alone. The search of a block ends when the
half-width has reached ``REACH`` times the distance of the k-th neighbour found:
then a nearer vector would have been verified with high probability.

Vectors are dealt into blocks of bounded size, and the stated queries too. Each
pair of blocks is one group of work, and returns k candidates per query.
No cap is set on candidates, and equal vectors are verified together.

Results on odd input: vectors that are null, zero, or hold null or
non-finite components take no part; repeated ids are candidates of their own except
for a query with the same id; an empty table gives an empty result; only the id and vector columns are used.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import read_corpus_table, settled

PROJECTIONS = 48
COLLISIONS = 24
REACH = 0.95
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (vec_id, v) of the vectors that can be compared."""
    v = F.col(vector).cast("array<double>")
    sound = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN counts as largest
    return vectors.select(F.col(key).cast("long").alias("vec_id"), v.alias("v")) \
        .where(F.col("vec_id").isNotNull() & sound & F.exists("v", lambda x: x != 0))


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.lines = np.random.default_rng(7).standard_normal((PROJECTIONS, vectors.shape[1]))
        projected = self.lines @ self.vectors.T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, ties to the smaller id."""
        centre = self.lines @ query
        size = len(self.ids)
        collisions = np.zeros(size, np.int16)
        distances = np.full(size, np.inf)
        waiting = self.ids != query_id
        wanted = min(k, int(waiting.sum()))
        low = high = [int(np.searchsorted(line, c)) for line, c in zip(self.sorted, centre)]
        half = float(np.linalg.norm(query)) / 16 or float(np.abs(query).max())  # squares of tiny numbers are 0
        while wanted:
            new_low = [int(np.searchsorted(line, c - half, "left")) for line, c in zip(self.sorted, centre)]
            new_high = [int(np.searchsorted(line, c + half, "right")) for line, c in zip(self.sorted, centre)]
            for order, a, b, c, d in zip(self.order, new_low, low, high, new_high):
                collisions[order[a:b]] += 1
                collisions[order[c:d]] += 1
            low, high = new_low, new_high
            verified = np.flatnonzero(waiting & (collisions >= COLLISIONS))
            distances[verified] = np.sqrt(((self.vectors[verified] - query) ** 2).sum(axis=1))
            waiting[verified] = False
            farthest = np.partition(distances, wanted - 1)[wanted - 1]
            if half >= REACH * farthest or not waiting.any():
                break
            half *= 1.5
        nearest = np.lexsort((self.ids, distances))[:wanted]
        return self.ids[nearest], distances[nearest]


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    matrix = lambda table: np.stack(table["v"].to_numpy())
    found: list[tuple[np.ndarray, np.ndarray]] = []
    asking = queries["vec_id"].to_numpy()
    if len(asking) and vectors.num_rows:
        index = CollisionIndex(vectors["vec_id"].to_numpy(), matrix(vectors))
        found = [index.search(query_id, query, k) for query_id, query in zip(asking, matrix(queries))]
    counts = [len(ids) for ids, _ in found]
    return pa.table({"query_id": np.repeat(asking[:len(found)], counts),
                     "vec_id": np.concatenate([np.empty(0, np.int64), *[ids for ids, _ in found]]),
                     "score": np.concatenate([np.empty(0), *[scores for _, scores in found]])})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (rows of ``usable``), other than itself."""
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    dealt = lambda count: F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    length = F.size("v").alias("length")  # only vectors of the same length can be compared
    asked = queries.select("vec_id", "v", length, dealt(query_blocks).alias("query_block"), every(blocks).alias("block"))
    index = vectors.select("vec_id", "v", length, dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    group = ["query_block", "block", "length"]
    found = asked.groupBy(*group).cogroup(index.groupBy(*group)) \
        .applyInArrow(lambda left, right: _search_block(left, right, k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = settled(usable(read_corpus_table(spark, data_dir, "embeddings")))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
