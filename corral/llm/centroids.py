"""Centroid clustering: k-means on exact integers, searching the nearest centroid coarse to fine.

Vectors and centroids go through the Walsh-Hadamard transform, which keeps distances (times the
number of components) and needs only sums and differences. Its first coefficients describe
whole stretches of components, later ones ever finer detail. Differences are added up in that
order, and a centroid is given up once it is already farther than another one is in full; those
left are compared in all coefficients. All arithmetic is exact, so results do not depend on how
the vectors are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corral.session import cut_lineage

DIMENSION = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
# A component must be smaller in size, or distances would not fit a 64-bit integer.
LIMIT = 2**19
_LEVELS = (4, 8, 16, 32, DIMENSION)
_ROWS = 256  # vectors searched at a time, so that their differences stay in the processor's cache
# Coarse first: coefficient i of the transform describes detail as fine as its reversed bits say.
_COARSE_FIRST = np.array([int(f"{i:06b}"[::-1], 2) for i in range(DIMENSION)])


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, coarse first. Applied twice it multiplies by 64."""
    out, width = vectors[:, _COARSE_FIRST], 1
    while width < DIMENSION:
        halves = out.reshape(len(out), -1, 2, width)
        out = np.concatenate([halves[:, :, :1] + halves[:, :, 1:], halves[:, :, :1] - halves[:, :, 1:]], axis=2)
        width *= 2
    return out.reshape(-1, DIMENSION)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance.

    Both are given by their coefficients.
    """
    if len(vectors) > _ROWS:
        parts = [nearest(vectors[i : i + _ROWS], centroids) for i in range(0, len(vectors), _ROWS)]
        best, distance = zip(*parts)
        return np.concatenate(best), np.concatenate(distance)
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= 1 << 27:
        vectors, centroids = vectors.astype(object), centroids.astype(object)  # squares beyond 64 bits
    done = _LEVELS[0]
    sums = ((vectors[:, None, :done] - centroids[None, :, :done]) ** 2).sum(axis=2)
    leader = vectors - centroids[sums.argmin(axis=1)]
    bound = (leader * leader).sum(axis=1)
    worse = sums > bound[:, None]
    for level in _LEVELS[1:]:
        row, centroid = np.nonzero(~worse)
        detail = vectors[row, done:level] - centroids[centroid, done:level]
        sums[row, centroid] += (detail * detail).sum(axis=1)
        worse[row, centroid] = sums[row, centroid] > bound[row]
        done = level
    sums[worse] = DIMENSION * ((DIMENSION * 4 * SCALE * LIMIT) ** 2) if sums.dtype == object else np.iinfo(np.int64).max
    best = sums.argmin(axis=1)
    return best, (sums[np.arange(len(sums)), best] // DIMENSION).astype(np.int64)


def _matrix(lists: pa.Array, dtype: type) -> np.ndarray:
    return np.asarray(lists.flatten(), dtype).reshape(-1, DIMENSION)


def _coefficients(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(scale * _matrix(batch["vector"], np.float64)).astype(np.int64)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * DIMENSION
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(transform(whole).ravel()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], lists], names=["vec_id", "vector"])

    return run


def _cluster_sums(centroids: np.ndarray):
    """Per batch and cluster: number of vectors and the sum of each coefficient."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], np.int64)
            cluster, _ = nearest(vectors, centroids)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            sums = np.add.reduceat(vectors[order], first, axis=0) if len(found) else vectors
            sizes = np.diff(np.append(first, len(order)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), pa.array(sizes.astype(np.int64)), pa.array(list(sums), pa.list_(pa.int64()))],
                names=["cluster", "size", "sums"],
            )

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch["vector"], np.int64), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    return run


def _moved(centroids: np.ndarray, vectors: DataFrame) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors; one without vectors stays."""
    sums = vectors.mapInArrow(_cluster_sums(centroids), "cluster int, size long, sums array<long>")
    wide = sums.groupBy("cluster").agg(
        F.sum("size").alias("size"), *[F.sum(F.col("sums")[i].cast("decimal(28,0)")).alias(f"c{i}") for i in range(DIMENSION)]
    )
    moved = centroids.copy()
    for row in wide.collect():  # one row for each cluster
        total = transform(np.array([[int(row[f"c{i}"]) for i in range(DIMENSION)]], dtype=object)) // DIMENSION
        moved[row.cluster] = transform((total // row["size"]).astype(np.int64))[0]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, salt: str = "2") -> DataFrame:
    """Group vectors of 64 components around ``clusters`` centroids.

    ``vectors`` needs vec_id and embedding. Components are taken as whole numbers, the floor of
    ``scale`` times each. Vectors of another length, or with a component that is NULL, not finite
    or 2**19 or more in size, are left out. The first centroids are the vectors whose id, after
    ``salt`` and a colon, has the smallest SHA-256, so with fewer vectors there are fewer; rows
    that repeat an id count as vectors of their own.

    Returns per vector: vec_id, cluster, distance (squared, to its centroid), cluster_inertia and
    inertia (sums of distance over its cluster and over all), centroid_sha256 (of its centroid's
    components, joined by commas).
    """
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT)
    usable = F.coalesce((F.size("embedding") == DIMENSION) & F.forall("embedding", fits), F.lit(False))
    chosen = vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    stored = cut_lineage(chosen.mapInArrow(_coefficients(scale), f"vec_id {id_type}, vector array<long>"), "coefficients")

    rank = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not first:
        empty = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, {empty}")
    centroids = np.array([row.vector for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(centroids, stored)

    assigned = cut_lineage(stored.mapInArrow(_assigned(centroids), f"vec_id {id_type}, cluster int, distance long"), "assigned-vectors")
    inertia = {row.cluster: int(row.inertia) for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in (transform(centroids) // DIMENSION).tolist()]
    total = sum(inertia.values())
    summary = [(c, own, total, digests[c]) for c, own in inertia.items()]
    summary = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return assigned.join(F.broadcast(summary), "cluster").select(*columns)  # at most one row for each cluster


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
