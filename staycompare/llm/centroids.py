"""Group vectors around k centroids, in exact integer arithmetic.

Components are scaled to integers, so sums and distances have no rounding, and the result
does not depend on how Spark spreads the rows.

Most distances to centroids need not be computed. For any two pivots p and q, Ptolemy's
inequality gives a lower bound of the distance between a vector v and a centroid c:

    |d(v, p) d(c, q) - d(v, q) d(c, p)| / d(p, q) <= d(v, c)

The first centroids serve as pivots for all rounds, so the distances between vectors and
pivots are computed once and stored beside the vectors. A centroid whose bound, rounded
down, lies above a distance already found is skipped; the others are checked exactly.

A round reads the stored vectors once and returns one row of sums per centroid and task,
which Spark adds up. Only centroids pass through the driver.

Defined results: vectors that are NULL, of another length or hold a NULL or non-finite
component are left out. Scaled components beyond 2**27 are cut to that. Of vectors at equal
distance the centroid with the smaller number wins. Fewer vectors than k make fewer
centroids. Rows that repeat a vec_id count each. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycompare.llm.storage import shared_folder

CENTROIDS, ROUNDS = 8, 10
COMPONENTS, SCALE = 64, 1024
LARGEST = 1 << 27
PIVOTS = 6
# Products of distances are off by less than this share of themselves.
ROUNDING = 1e-13


def whole_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """The usable vectors as `point`, with components floor(scale * x)."""
    x = F.col("embedding")
    finite = lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))  # NaN counts as larger
    usable = vectors.filter((F.size(x) == components) & F.forall(x, finite))
    whole = lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, whole).alias("point"))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


def add_pivots(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = matrix(batch["point"], batch.num_rows).astype(np.int64)
        far = np.sqrt(np.stack([squared(points, p) for p in pivots], axis=1))
        ends = pa.array(np.arange(len(far) + 1, dtype=np.int32) * len(pivots))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(far.ravel()))], names=[*batch.schema.names, "to_pivots"])


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector and centroid a number that their squared distance does not go below."""
    far = np.sqrt(np.stack([squared(centroids, p) for p in pivots], axis=1))
    bound = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        gap = np.sqrt(squared(pivots[p : p + 1], pivots[q])[0])
        if gap:
            one, two = np.outer(to_pivots[:, p], far[:, q]), np.outer(to_pivots[:, q], far[:, p])
            np.maximum(bound, (np.abs(one - two) - ROUNDING * (one + two)) / gap, out=bound)
    return bound * bound * (1 - ROUNDING)


def assign(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and the squared distance to it."""
    bound = lower_bounds(to_pivots, centroids, pivots)
    cluster = bound.argmin(axis=1)
    guess, best = cluster.copy(), squared(points, centroids[cluster])
    for c, centre in enumerate(centroids):
        open_ = np.flatnonzero((bound[:, c] <= best) & (guess != c))
        found = squared(points[open_], centre)
        nearer = (found < best[open_]) | ((found == best[open_]) & (c < cluster[open_]))
        cluster[open_[nearer]], best[open_[nearer]] = c, found[nearer]
    return cluster, best


def assign_batches(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        cluster, distance = assign(matrix(batch["point"], n).astype(np.int64), matrix(batch["to_pivots"], n), centroids, pivots)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])


def sum_clusters(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The number of vectors nearest to each centroid and their sum, over all batches of a task."""
    sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
    for batch in batches:
        points = matrix(batch["point"], batch.num_rows).astype(np.int64)
        cluster, _ = assign(points, matrix(batch["to_pivots"], batch.num_rows), centroids, pivots)
        for c in np.unique(cluster):
            sums[c] += points[cluster == c].sum(axis=0)
            counts[c] += (cluster == c).sum()
    full = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full]), pa.array(list(sums[full]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])


def move_centroids(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    parts = stored.mapInArrow(partial(sum_clusters, centroids=centroids, pivots=pivots), "cluster long, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, *sums in parts.groupBy("cluster").agg(F.sum("n"), *totals).collect():
        moved[cluster] = [x // n for x in sums]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS, scale: int = SCALE, seed: int = 3
) -> DataFrame:
    """One row per usable vector: vec_id, cluster, squared distance to its centroid, the sum of such distances
    over its cluster (cluster_inertia) and over all vectors (inertia), and a hash of its centroid.

    The first centroids are the k vectors whose vec_id has the smallest hash under `seed`.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, components, scale)
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(chance, "point").limit(k).collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(-1, components)
    pivots = centroids[:PIVOTS]
    folder = shared_folder(spark, "points")
    if first:
        points = points.mapInArrow(partial(add_pivots, pivots=pivots), "vec_id long, point array<int>, to_pivots array<double>")
    else:
        points = points.withColumn("to_pivots", F.array().cast("array<double>"))
    points.write.parquet(f"{folder}/points")
    stored = spark.read.parquet(f"{folder}/points")
    for _ in range(rounds if first else 0):
        moved = move_centroids(stored, centroids, pivots)
        if (moved == centroids).all():
            break  # later rounds would change nothing
        centroids = moved
    nearest = stored.mapInArrow(partial(assign_batches, centroids=centroids, pivots=pivots), "vec_id long, cluster int, distance long")
    nearest.write.parquet(f"{folder}/nearest")
    nearest = spark.read.parquet(f"{folder}/nearest")
    within = dict(nearest.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    inertia = [int(within.get(c, 0)) for c in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return nearest.select(
        "*", of_cluster(inertia, "bigint").alias("cluster_inertia"), F.lit(sum(inertia)).cast("bigint").alias("inertia"),
        of_cluster(names, "string").alias("centroid_sha256"),
    )
