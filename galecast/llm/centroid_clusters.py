"""Exact k-means over whole-number vectors with few distance computations.

Centroids are kept in order of their component means. A vector starts at the
centroids whose mean is nearest its own and walks outward on both sides. It
stops where the means alone are too far apart for a nearer centroid, and skips
centroids whose deviation differs too much. What is left is compared in whole
numbers, so every run gives the same clusters however the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.llm.storage import Scratch
from galecast.llm.vector_sets import matrix
from galecast.session import ship_library

# Vectors compared at once, which bounds the work arrays of a task.
SLICE_ROWS = 16_384


class CentroidSearch:
    """Nearest centroid of each vector by squared Euclidean distance, ties to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        means, deviations = self._shape(centroids)
        self.order = np.lexsort((np.arange(len(centroids)), means))
        self.centroids, self.means, self.deviations = centroids[self.order], means[self.order], deviations[self.order]

    @staticmethod
    def _shape(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Component sum and, in the same unit, the length of the deviation from the mean."""
        total = vectors.sum(axis=1)
        return total, np.sqrt((vectors.shape[1] * (vectors * vectors).sum(axis=1) - total * total).astype(np.float64))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid numbers, squared distances) of integer ``vectors``."""
        width, last = vectors.shape[1], len(self.means) - 1
        means, deviations = self._shape(vectors)
        best = np.full(len(vectors), (1 << 62) // width)
        label = np.full(len(vectors), len(self.means))
        high = np.searchsorted(self.means, means)
        low = high - 1
        rows = np.arange(len(vectors))
        while len(rows):
            below, above = low[rows], high[rows]
            to_low = np.abs(means[rows] - self.means[np.maximum(below, 0)])
            to_high = np.abs(self.means[np.minimum(above, last)] - means[rows])
            down = (below >= 0) & ((above > last) | (to_low <= to_high))
            at, gap = np.where(down, below, above), np.where(down, to_low, to_high)
            # Neither side can hold a nearer centroid once the closer mean is too far away.
            near = ((below >= 0) | (above <= last)) & (gap * gap <= width * best[rows])
            rows, at, gap, down = rows[near], at[near], gap[near], down[near]
            low[rows[down]] -= 1
            high[rows[~down]] += 1
            # The deviations are rounded, so a little is taken off the bound.
            own, other = deviations[rows], self.deviations[at]
            apart = np.maximum(np.abs(own - other) - 1e-14 * (own + other), 0)
            bound = (gap.astype(np.float64) ** 2 + apart ** 2) * (1 - 1e-12)
            left = bound <= width * best[rows]
            tried, at = rows[left], at[left]
            gaps = vectors[tried] - self.centroids[at]
            distance, number = (gaps * gaps).sum(axis=1), self.order[at]
            better = (distance < best[tried]) | ((distance == best[tried]) & (number < label[tried]))
            best[tried[better]], label[tried[better]] = distance[better], number[better]
        return label, best

    def slices(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(vectors, centroid numbers, squared distances) of an Arrow column, some rows at a time."""
        for start in range(0, len(column), SLICE_ROWS):
            vectors = matrix(column.slice(start, SLICE_ROWS)).astype(np.int64)
            yield vectors, *self.nearest(vectors)


def whole_number_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, vector) with every component x as floor(``scale`` * x).

    Vectors that are null, have another width or hold null or non-finite
    components are left out, and so are those with a component of
    2^30 / ``width`` or more after scaling: their distances don't fit in 64 bits.
    """
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float((1 << 30) // width), F.lit(False)))
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * F.lit(float(scale)))
    return embeddings.select("vec_id", scaled.alias("vector")).where((F.size("vector") == width) & usable).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector"))


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise floor of the mean of each centroid's vectors; a centroid without vectors stays."""
    search, (k, width) = CentroidSearch(centroids), centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            for part, label, _ in search.slices(batch["vector"]):
                sizes += np.bincount(label, minlength=k)
                for c in np.unique(label):
                    sums[c] += part[label == c].sum(axis=0)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(used, pa.int32()), "size": pa.array(sizes[used], pa.int64()),
            "total": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = vectors.select("vector").mapInArrow(totals, "cluster int, size long, total array<long>")
    # At most one row for each centroid and component.
    rows = parts.select("cluster", "size", F.posexplode("total").alias("place", "part")).groupBy(
        "cluster", "place").agg(F.sum("size").alias("size"), F.sum("part").alias("total")).collect()
    out = centroids.copy()
    for r in rows:
        out[r["cluster"], r["place"]] = r["total"] // r["size"]
    return out


def cluster_vectors(embeddings: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) for each usable vector, final centroids).

    Takes ``vec_id`` and ``embedding``; ``whole_number_vectors`` says which
    vectors take part. The first centroids are the vectors whose
    ``seed``:``vec_id`` has the smallest SHA-256 digests, fewer than ``k`` if
    there are fewer vectors. ``distance`` is squared Euclidean between whole
    numbers. Rows that repeat a ``vec_id`` count as vectors of their own. An
    empty table gives no rows and no centroids.
    """
    ship_library(embeddings.sparkSession)
    scratch = Scratch(embeddings.sparkSession, "centroid-clusters")
    vectors = scratch.store(whole_number_vectors(embeddings, width, scale), "vectors")
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    first = vectors.orderBy(digest, "vector").limit(k).collect()
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros(
            (0, width), dtype=np.int64)
    centroids = np.array([r["vector"] for r in first], dtype=np.int64)
    for _ in range(rounds):
        centroids = _next_centroids(vectors, centroids)
    search = CentroidSearch(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(label, distance) for _, label, distance in search.slices(batch["vector"])]
            if found:
                label, distance = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "cluster": pa.array(label, pa.int32()),
                                                  "distance": pa.array(distance, pa.int64())})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return scratch.store(vectors.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every embedding of a folder, with the inertia of its cluster and of all."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(c, s, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for c, s in sorted(sums.items())]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
