"""K-means clustering of dense vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nearkin.kernels.dense import to_matrix
from nearkin.kernels.matching import SEEDS_PER_BATCH


def fit_centres(vectors: DataFrame, n_clusters: int, max_iter: int = 50) -> np.ndarray:
    """Fit k-means on the non-empty column `vec` and return up to `n_clusters` centroids, one per row."""
    features = vectors.select(array_to_vector(col("vec")).alias("features"))
    return np.array(
        KMeans(k=n_clusters, maxIter=max_iter, seed=0).fit(features).clusterCenters()
    )


def with_closest_centre(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add `cluster_id`, the index of the centroid nearest to `vec`."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squared_norms = (broadcast_centroids.value**2).sum(axis=1)
        for batch in batches:
            for start in range(0, len(batch), SEEDS_PER_BATCH):
                chunk = batch.slice(start, SEEDS_PER_BATCH)
                cluster_ids = np.argmin(
                    squared_norms
                    - 2 * to_matrix(chunk["vec"]) @ broadcast_centroids.value.T,
                    axis=1,
                )
                yield chunk.append_column(
                    "cluster_id", pa.array(cluster_ids, pa.int32())
                )

    return vectors.mapInArrow(
        assign_clusters, vectors.withColumn("cluster_id", lit(0)).schema
    )
