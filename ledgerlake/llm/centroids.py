"""K-means over integer vectors, exact at any number of partitions.

Vectors become whole numbers first, so distances and sums are exact and the
result doesn't depend on how the rows are spread.  The nearest centroid is found
by equal-average equal-variance search: the centroids are scanned outwards from a
vector's mean, and one is passed over if the difference of the means, or of means
and deviations together, already puts it farther away than the best one so far.

Each round reads the vectors once and sends one row of sums for each cluster and
partition; only the centroids travel to the driver and back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: With up to 64 components below this, squared distances fit a long.
LARGEST = 1 << 26


def whole_numbers(vector: Column, size: int = 64, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component as ARRAY<INT>.

    NULL for vectors that are missing, have another number of components, or hold a
    component that is missing, not finite or at least 2^26 in whole numbers.
    """

    @F.arrow_udf("array<int>")
    def of(vectors: pa.Array) -> pa.Array:
        right_size = np.flatnonzero(np.equal(vectors.value_lengths().fill_null(-1).to_numpy(), size))
        chosen = vectors.take(pa.array(right_size)).flatten().cast(pa.float64())
        points = np.floor(scale * chosen.to_numpy(zero_copy_only=False).reshape(-1, size))
        kept = (np.abs(points) < LARGEST).all(axis=1)  # false for missing and infinite ones
        rows = np.full(len(vectors), len(right_size))
        rows[right_size[kept]] = np.flatnonzero(kept)
        missing = rows == len(right_size)
        values = pa.array(np.where(kept[:, None], points, 0).astype(np.int32).ravel())
        offsets = np.arange(0, len(values) + 1, size, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, values).take(pa.array(rows, mask=missing))

    return of(vector)


def _outline(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each vector, scaled so that they bound squared distances."""
    means = points.mean(axis=1, keepdims=True)
    return means[:, 0] * points.shape[1] ** 0.5, np.sqrt(((points - means) ** 2).sum(axis=1))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid; ties go to the smaller number."""
    cluster = np.zeros(len(points), dtype=np.int64)
    distance = np.full(len(points), np.iinfo(np.int64).max)
    mean, deviation = _outline(points)
    centroid_mean, centroid_deviation = _outline(centroids)
    apart = np.abs(mean[:, None] - centroid_mean)
    outwards = np.argsort(apart, axis=1, kind="stable")
    left = np.arange(len(points))
    for step in range(len(centroids)):
        tried = outwards[left, step]
        by_mean = apart[left, tried] ** 2
        # A small allowance keeps rounding from passing over an equal distance.
        in_reach = by_mean * (1 - 1e-6) - 1 <= distance[left]
        left, tried, by_mean = left[in_reach], tried[in_reach], by_mean[in_reach]
        both = by_mean + (deviation[left] - centroid_deviation[tried]) ** 2
        close = both * (1 - 1e-6) - 1 <= distance[left]
        rows, tried = left[close], tried[close]
        exact = ((points[rows] - centroids[tried]) ** 2).sum(axis=1)
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (tried < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = tried[better], exact[better]
    return cluster, distance


def _matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1).astype(np.int64)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; centroids without vectors stay."""
    number, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(number, dtype=np.int64), np.zeros((number, size), dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0))
            cluster, _ = nearest(vectors, centroids)
            counts += np.bincount(cluster, minlength=number)
            np.add.at(totals, cluster, vectors)
        yield pa.record_batch({"cluster": pa.array(range(number), pa.int32()), "n": counts, "sums": totals.tolist()})

    partial = points.select("point").mapInArrow(sums, "cluster int, n long, sums array<long>")
    total = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(size)]
    moved = centroids.copy()
    for row in partial.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*total).alias("sums")).collect():
        if row["n"]:
            moved[row["cluster"]] = [int(component) // row["n"] for component in row["sums"]]
    return moved


def first_centroids(points: DataFrame, number: int, seed: int) -> np.ndarray:
    """The vectors whose ids, after the seed, have the smallest SHA-256 digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = points.orderBy(digest.asc_nulls_last(), "point").limit(number).collect()
    return np.array([row["point"] for row in first], dtype=np.int64)


def clusters(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    size: int = 64,
    number: int = 8,
    rounds: int = 10,
    seed: int = 3,
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each usable vector.

    Vectors that ``whole_numbers`` can't give are left out.  Repeated rows count
    each; rows without an id belong to clusters but start none before others.  With
    fewer than ``number`` vectors there are as many clusters.  The distances are
    squared; inertia is their sum, by cluster and in all.
    """
    given = vectors.select(F.col(id_column).alias("id"), whole_numbers(F.col(vector_column), size).alias("point"))
    points = given.where("point is not null").checkpoint()
    centroids = first_centroids(points, number, seed)
    if not len(centroids):
        centroids = np.zeros((1, size), dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    @F.arrow_udf("struct<cluster:int,distance:long>")
    def assigned(column: pa.Array) -> pa.Array:
        cluster, distance = nearest(_matrix(column), centroids)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    found = points.select("id", assigned("point").alias("found")).select("id", "found.*")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = F.array(*[F.struct(F.lit(inertia.get(i, 0)).cast("long"), F.lit(digest)) for i, digest in enumerate(digests)])
    return found.withColumn("about", F.get(about, F.col("cluster"))).select(
        F.col("id").alias(id_column),
        "cluster",
        "distance",
        F.col("about.col1").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.col("about.col2").alias("centroid_sha256"),
    )
