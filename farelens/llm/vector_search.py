"""Exact top-k search by inner product with an impact-ordered index.

The vectors are dealt into blocks. In a block, each dimension keeps its components as
postings, grouped into segments of like size, the quantised impact. The segments are added to
the scores of all queries from the largest impact down. What is still missing from a score is
then at most the next impact times the sum of the query's absolute components. A query stops
when this bound proves that only a few vectors can still be among its best; those are scored
exactly. Without such a proof all segments are added, and the scores are exact as well.

Every query meets every block, so the work grows with queries times vectors. Each task holds
one block and one part of the queries, whatever the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 50_000  # vectors that a task searches
INDEXED = 4_000  # of which so many at a time are indexed, to stay in the processor's cache
PART = 20_000  # queries that a task answers
TOGETHER = 64  # queries whose scores are built at a time
STEP = 12  # width of a quantised impact
FEW = 40  # vectors that are worth scoring one by one


def whole_components(vector: Column | str, factor: int = 256) -> Column:
    """The components as whole numbers, ``floor(factor * x)``; null if one is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    numbers = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(numbers, lambda x: F.floor(x * factor)))


class ImpactIndex:
    """Postings of a block of whole-number vectors, in segments of descending impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        impacts = np.abs(vectors) // STEP
        orders = np.argsort(impacts, axis=0, kind="stable").T
        sizes = [column[order] for column, order in zip(impacts.T, orders, strict=True)]
        levels = np.unique(impacts)
        self.levels: list[tuple[int, list[tuple[int, np.ndarray, np.ndarray]]]] = []
        for k in range(len(levels) - 1, -1, -1):
            segments = []
            for d, order in enumerate(orders):
                ids = order[slice(*np.searchsorted(sizes[d], [levels[k], levels[k] + 1]))]
                segments.append((d, ids, vectors[ids, d, None]))
            largest_left = (levels[k - 1] + 1) * STEP - 1 if k else 0
            self.levels.append((largest_left, segments))

    def search(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, all vectors that can be among its ``k`` best; their scores are still to be taken."""
        found = [np.arange(len(self.vectors))] * len(queries)
        if len(self.vectors) <= k:
            return found
        active, weight = np.arange(len(queries)), np.abs(queries).sum(axis=1)
        scores = np.zeros((len(self.vectors), len(queries)), np.int64)
        for largest_left, segments in self.levels:
            for d, ids, values in segments:
                scores[ids] += values * queries[active, d]
            missing = weight[active] * largest_left
            if not np.any(np.ptp(scores, axis=0) >= 2 * missing):
                continue
            least = np.partition(scores, -k, axis=0)[-k] - missing
            possible = scores + missing >= least
            proven = (possible.sum(axis=0) <= FEW) | (missing == 0)
            for column in np.flatnonzero(proven):
                found[active[column]] = np.flatnonzero(possible[:, column])
            active, scores = active[~proven], scores[:, ~proven]
            if not len(active):
                break
        return found


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; a shorter vector has no postings in the last dimensions."""
    sizes = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def best_in_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of one block for each query: ``query_id, vec_id, score``."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64),) * 3]
    if len(vectors) and len(queries):
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (vectors, queries))
        candidates, ids = _matrix(vectors["vector"], width), vectors["vec_id"].to_numpy()
        wanted, names = _matrix(queries["vector"], width), queries["vec_id"].to_numpy()
        for first in range(0, len(ids), INDEXED):
            index, own = ImpactIndex(candidates[first : first + INDEXED]), ids[first : first + INDEXED]
            for start in range(0, len(names), TOGETHER):
                part = wanted[start : start + TOGETHER]
                # One more than k, since the query itself may be among them.
                for name, query, possible in zip(names[start:], part, index.search(part, k + 1)):
                    possible = possible[own[possible] != name]
                    out.append((np.full(len(possible), name), own[possible], index.vectors[possible] @ query))
            out = [_best(*map(np.concatenate, zip(*out)), k)]
    return pa.table([pa.array(c, pa.int64()) for c in out[0]], ["query_id", "vec_id", "score"])


def _best(names: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each name; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, names))
    names = names[order]
    kept = np.arange(len(names)) - np.searchsorted(names, names) < k
    return names[kept], ids[order][kept], scores[order][kept]


def top_k(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``queries`` tells which of
    its rows are queries. All other rows are candidates of a query; equal scores go to the smaller
    id, and a query with fewer candidates than ``k`` gets them all. Rows without an id or a vector
    take no part. Missing last components count as 0. Of an id that repeats, the smallest vector
    counts. Other columns are ignored.
    """
    rows = vectors.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    rows = rows.agg(F.min("vector").alias("vector"))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if(queries)).first()
    blocks, parts = 1 + n // BLOCK, 1 + n_queries // PART
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    everywhere = [F.explode(F.sequence(F.lit(0), F.lit(m - 1))) for m in (parts, blocks)]
    index = rows.select("vec_id", "vector", block.alias("block"), everywhere[0].alias("part"))
    asked = rows.where(queries).select("vec_id", "vector", part.alias("part"), everywhere[1].alias("block"))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        return best_in_block(a, b, k)

    found = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest stored vectors of every fiftieth one."""
    stored = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return top_k(stored.select("vec_id", whole_components("embedding").alias("vector")), F.col("vec_id") % 50 == 0)
