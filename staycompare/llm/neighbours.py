"""Find the vectors with the largest inner product by a hash-prefix forest.

Every tree of the forest gives each vector a long string of hash bits, the sides of
random hyperplanes it lies on, and keeps the strings sorted. Vectors that share a
longer prefix with the query are likelier to be near. A search descends every tree to
the longest matching prefix, then ascends all trees together, one bit at a time, until
the shared prefixes hold enough candidates. Candidates are scored exactly.

Rows are dealt into shards of bounded size, each with its own forest, and the queries
into blocks; a task searches one shard for one block and returns its best rows only.
Equal vectors have equal strings, so a prefix always holds all copies, none are cut off.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite components take
no part, neither as queries nor as candidates, and rows without an id neither. Only
vectors of equal length are compared. Rows that repeat an id count once. Ties go to the
smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
BITS = 32
#: Share of a shard that the shared prefixes of a query must hold, all trees together.
SHARE = 1.5
SHARD_ROWS = 8_192
BLOCK_QUERIES = 4_096


class Forest:
    """Sorted hash strings of the same vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.vectors, self.bits = vectors, bits
        norms = np.linalg.norm(vectors, axis=1)
        # One more component gives all rows the same length, so the nearest by angle have the largest inner product.
        self.fill = np.sqrt(np.maximum(norms.max() ** 2 - norms**2, 0))
        self.planes = np.random.default_rng(7).standard_normal((trees, vectors.shape[1] + 1, bits))
        strings = [self.strings(np.column_stack([vectors, self.fill]), t) for t in range(trees)]
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order)]

    def strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        sides = vectors @ self.planes[tree] > 0
        return sides @ (np.int64(1) << np.arange(self.bits, dtype=np.int64)[::-1])

    def ranges(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query and tree the rows that share its prefix, as long as all trees together hold `wanted`."""
        strings = [self.strings(np.column_stack([queries, np.zeros(len(queries))]), t) for t in range(len(self.order))]
        low = np.zeros((len(queries), len(strings)), np.int64)
        high = np.zeros_like(low)
        open_ = np.arange(len(queries))
        for length in range(self.bits, -1, -1):
            span = np.int64(1) << (self.bits - length)
            for t, s in enumerate(strings):
                begin = s[open_] // span * span
                low[open_, t] = np.searchsorted(self.sorted[t], begin)
                high[open_, t] = np.searchsorted(self.sorted[t], begin + span)
            open_ = open_[(high[open_] - low[open_]).sum(axis=1) < wanted]
            if not len(open_):
                break
        return low, high

    def candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        found = np.zeros(len(self.vectors), bool)
        for order, a, b in zip(self.order, low, high):
            found[order[a:b]] = True
        return np.flatnonzero(found)


def nearest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, best first, equal ones by id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def search_shard(rows: pa.Table, k: int, trees: int, share: float) -> pa.Table:
    """The k best rows of one shard for every query of one block."""
    matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
    sides = []
    for is_query in (False, True):
        side = rows.filter(pc.equal(rows["is_query"], is_query))
        ids, place = np.unique(side["id"].to_numpy(), return_index=True)
        sides.append((ids, matrix(side)[place] if side.num_rows else np.empty((0, 1))))
    (ids, vectors), (queries, wanted) = sides
    out = []
    if len(ids) and len(queries):
        forest, fast = Forest(vectors, trees), vectors.astype(np.float32)
        low, high = forest.ranges(wanted, min(int(share * len(ids)) + k, trees * len(ids)))
        slack = 1e-5 * np.linalg.norm(vectors, axis=1).max()
        for i, query in enumerate(queries):
            found = forest.candidates(low[i], high[i])
            found = found[ids[found] != query]
            rough = fast[found] @ wanted[i].astype(np.float32)
            if len(found) > k:  # double precision only for those that can be among the best
                found = found[rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - slack * np.linalg.norm(wanted[i])]
            scores = (vectors[found] * wanted[i]).sum(axis=1)
            best = nearest(scores, ids[found], k)
            out.append((np.full(len(best), query), ids[found][best], scores[best]))
    query_id, vec_id, score = map(np.concatenate, zip(*out)) if out else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})


def takes_part(vector: Column) -> Column:
    """Whether a vector is finite throughout and not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def find_nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, trees: int = TREES, share: float = SHARE,
    shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best found for each query among all other rows.

    `vectors` has vec_id and embedding; `is_query` picks the queries from it.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & takes_part(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-asked // block_queries))
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    numbers = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    stored = rows.select(part(shards).alias("shard"), numbers(blocks).alias("block"), F.lit(False).alias("is_query"), "id", "vector")
    asking = rows.filter("asks").select(numbers(shards).alias("shard"), part(blocks).alias("block"), F.lit(True).alias("is_query"), "id", "vector")
    found = (
        stored.unionByName(asking)
        .groupBy("shard", "block", F.size("vector"))
        .applyInArrow(lambda table: search_shard(table, k, trees, share), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
