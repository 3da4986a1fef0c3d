"""Clustering whole-number vectors around centroids with scalar lookup tables.

Vectors are scaled and rounded down to whole numbers, so a dimension takes few
different values.  In every round a task tabulates, for each dimension, the
squared difference between each value that occurs and each centroid.  The
distance of a vector to all centroids is then a sum of table rows, without any
arithmetic on the vectors themselves.

Tables are built for one batch of vectors at a time, so their size is bounded
whatever values occur.  A task sends one sum per cluster and dimension to the
aggregation, and the driver sees those totals only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

# Largest whole number that squared distances in 64 bits leave room for.
MAX_VALUE = 1 << 27


def whole_numbers(vector: Column, scale: float) -> Column:
    """Every component times ``scale``, rounded down; far too large ones stop just above MAX_VALUE."""
    beyond = float(MAX_VALUE + 1)
    return F.transform(
        vector, lambda x: F.floor(F.greatest(F.lit(-beyond), F.least(F.lit(beyond), x.cast("double") * scale))).cast("int")
    )


def _usable(vector: Column, n_components: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == n_components) & finite, F.lit(False))


def _matrix(column: pa.ListArray, n_components: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_components)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, read from tables of the values that occur."""
    found = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, centres in zip(vectors.T, centroids.T):
        occurring, position = np.unique(values, return_inverse=True)
        table = (occurring[:, None].astype(np.int64) - centres) ** 2
        found += table[position]
    return found


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    n_clusters, n_components = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_clusters, n_components + 1), np.int64)
        for batch in batches:
            values = _matrix(batch.column(0), n_components)
            nearest = squared_distances(values, centroids).argmin(axis=1)
            np.add.at(totals[:, 0], nearest, 1)
            for cluster in np.unique(nearest):
                totals[cluster, 1:] += values[nearest == cluster].sum(axis=0, dtype=np.int64)
        cells = np.indices(totals.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*cells, totals.ravel())], names=["cluster", "cell", "total"])

    summed = vectors.select("_vector").mapInArrow(run, "cluster long, cell long, total long")
    totals = np.zeros((n_clusters, n_components + 1), np.int64)
    for cluster, cell, total in summed.groupBy("cluster", "cell").agg(F.sum("total")).collect():
        totals[cluster, cell] = total
    filled = totals[:, :1] > 0
    return np.where(filled, totals[:, 1:] // np.maximum(totals[:, :1], 1), centroids)


def cluster_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    n_components: int = 64,
    n_clusters: int = 16,
    scale: float = 64.0,
    rounds: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Assign every usable row of ``vectors`` to the nearest centroid after some rounds of moving them.

    Centroids start at the vectors whose id has the smallest SHA-256 together
    with ``seed``.  Returns ``vec_id``; ``cluster``, the centroid's number;
    ``distance``, squared; ``cluster_inertia`` and ``inertia``, the distances
    summed over the cluster and over all; and ``centroid``, its components.

    Left out are vectors that are NULL, of another length, or hold a NULL, NaN
    or infinite component, and those beyond :data:`MAX_VALUE` after scaling.
    Equally near centroids: the smaller number counts.  Repeated rows count
    once each, a NULL id comes last among the starting points, and with fewer
    vectors than clusters there are fewer clusters.  An empty table gives an
    empty result.  Other columns are ignored.
    """
    own = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("_raw")).where(_usable(F.col("_raw"), n_components))
    own = own.select("vec_id", whole_numbers(F.col("_raw"), scale).alias("_vector"))
    own = stored(own.where(F.forall("_vector", lambda x: F.abs(x) <= MAX_VALUE)), "whole-vectors")

    start_order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    starts = own.orderBy(start_order, "_vector").limit(n_clusters).collect()
    centroids = np.array([row["_vector"] for row in starts], np.int64).reshape(-1, n_components)
    for _ in range(rounds if len(starts) else 0):
        centroids = _moved(own, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = squared_distances(_matrix(batch.column(1), n_components), centroids)
            nearest = found.argmin(axis=1)
            columns = [batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(found[np.arange(len(found)), nearest])]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    id_type = own.schema["vec_id"].dataType.simpleString()
    assigned = stored(own.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clustered-vectors")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = own.sparkSession.createDataFrame(
        [(n, sums.get(n, 0), sum(sums.values()), centre.tolist()) for n, centre in enumerate(centroids)],
        "_cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(clusters), F.col("cluster") == F.col("_cluster")).drop("_cluster")


def centroid_digest(centroid: Column) -> Column:
    """Lower-case hex SHA-256 of the components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
