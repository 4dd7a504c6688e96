"""K-means on whole numbers, with a table of distances to pivots that spares most exact distances.

The distance of every vector to a few fixed pivots is worked out once and kept
beside the vector. In each round only the distances of the centroids to the
pivots are new. By the triangle inequality a vector is at least as far from a
centroid as their distances to any pivot differ, so a centroid whose bound lies
beyond a distance already found is passed over. The others get exact integer
distances. The clusters are those of plain k-means, bit for bit.

A round is one pass over the table. Tasks send sums for each cluster, never
vectors, so a vector that fills a third of the table is no burden to any task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import work_area
from starloom.sources.tables import read_table

#: Squared distances of vectors with larger components could pass 64 bits.
LARGEST = 2**27
#: Vectors that a task works on at once.
ROWS = 4096


class Near(NamedTuple):
    """For each vector its nearest centroid, the squared distance, and how many exact distances it took."""

    cluster: np.ndarray
    distance: np.ndarray
    exact: int


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(vectors, p) for p in pivots], axis=1).astype(np.float64))


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> Near:
    """The nearest centroid of every vector; of equally near ones, the one with the smallest number."""
    of_centroids = pivot_distances(centroids, pivots)
    least = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - of_centroids[None, :, p]), out=least)
    # Rounding may lift a bound a little above the true distance.
    least = np.square(np.maximum(least * (1 - 1e-9) - 1e-6, 0))
    cluster = least.argmin(axis=1)
    distance = _squared(vectors, centroids[cluster])
    tried, exact = cluster.copy(), len(vectors)
    for c in range(len(centroids)):
        rows = np.flatnonzero((least[:, c] <= distance) & (tried != c))
        exact += len(rows)
        found = _squared(vectors[rows], centroids[c])
        closer = (found < distance[rows]) | ((found == distance[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = c, found[closer]
    return Near(cluster, distance, exact)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def _whole_numbers(vector: Column, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null if the vector isn't one of ``size`` numbers that allow exact distances."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.when((F.size(vector) == size) & fits, scaled)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            distances = pivot_distances(_matrix(part.column(1), np.int64), pivots)
            lists = pa.ListArray.from_arrays(np.arange(0, distances.size + 1, len(pivots), dtype=np.int32), distances.ravel())
            yield pa.RecordBatch.from_arrays([*part.columns, lists], ["id", "vector", "to_pivots"])

    return vectors.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, vector array<long>, to_pivots array<double>")


def _assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """``(id, cluster, distance)`` of every vector of the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            near = nearest(_matrix(part.column(1), np.int64), _matrix(part.column(2), np.float64), centroids, pivots)
            columns = [part.column(0), pa.array(near.cluster, pa.int32()), pa.array(near.distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return table.mapInArrow(run, f"id {table.schema['id'].dataType.simpleString()}, cluster int, distance long")


def _totals(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, list[int], list[int]]:
    """For each centroid the sum of its vectors, their number and the sum of their squared distances."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 2), np.int64)
        for part in _parts(batches):
            vectors = _matrix(part.column(0), np.int64)
            near = nearest(vectors, _matrix(part.column(1), np.float64), centroids, pivots)
            for c in range(k):
                own = near.cluster == c
                sums[c] += [*vectors[own].sum(axis=0), own.sum(), near.distance[own].sum()]
        at = np.arange(sums.size)
        columns = [pa.array(at // (size + 2), pa.int32()), pa.array(at % (size + 2), pa.int32()), pa.array(sums.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "total"])

    sums = np.zeros((k, size + 2), object)
    parts = table.select("vector", "to_pivots").mapInArrow(run, "cluster int, place int, total long")
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.cluster, row.place] = int(row.total)
    return sums[:, :size], list(sums[:, size]), list(sums[:, size + 1])


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = 64,
    k: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    n_pivots: int = 8,
    seed: int = 3,
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid)`` of every vector after ``rounds`` of k-means.

    Components become ``floor(scale * x)``. The ``k`` vectors whose SHA-256 of
    ``seed:id`` is smallest are the first centroids, in that order. A round
    gives every vector to its nearest centroid and moves each centroid to the
    mean of its vectors, rounded down; one without vectors stays. ``distance``
    is squared, and the two inertias are its sums over the cluster and over
    all vectors. ``n_pivots`` changes the speed alone.

    Left out are null vectors, those of another size, and those with a
    component that is null, not finite or at least ``2**27 / scale`` in size,
    whose squared distances need more than 64 bits. Rows with equal or null
    ids are vectors of their own; a null id counts as an empty text. With fewer
    than ``k`` vectors each starts a cluster. An empty table gives no rows.
    Other columns aren't read.
    """
    spark, path = vectors.sparkSession, f"{work_area(vectors.sparkSession, 'clusters')}/vectors"
    kept = vectors.select(F.col(id_col).alias("id"), _whole_numbers(F.col(vector_col), size, scale).alias("vector")).where("vector is not null")
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [row.vector for row in kept.orderBy(order, "vector").limit(max(k, n_pivots)).collect()]
    first = np.array(first, np.int64).reshape(len(first), size)
    centroids, pivots = first[:k], first[:n_pivots]

    if len(first):
        _with_pivot_distances(kept, pivots).write.parquet(path)
        table = spark.read.parquet(path)
    else:
        table = kept.withColumn("to_pivots", F.array().cast("array<double>"))
    inertias = []
    for last in [False] * rounds + [True] if len(first) else []:
        sums, counts, inertias = _totals(table, centroids, pivots)
        if not last:
            centroids = np.array([s // n if n else c for s, n, c in zip(sums, counts, centroids, strict=True)], np.int64)

    clusters = [(c, inertia, sum(inertias), centroids[c].tolist()) for c, inertia in enumerate(inertias)]
    about = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    found = _assigned(table, centroids, pivots).join(F.broadcast(about), "cluster")
    return found.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    found = cluster_vectors(read_table(spark, tables, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
