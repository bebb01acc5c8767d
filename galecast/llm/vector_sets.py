"""Common steps of the vector operators: numbering and checking rows, sampling, matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.llm.storage import Scratch

SAMPLE_VECTORS = 16_384


def numbered_vectors(embeddings: DataFrame, scratch: Scratch) -> DataFrame:
    """(row, vec_id, vector) for all rows, stored once.

    ``row`` tells rows apart even if they repeat a ``vec_id``. ``vector`` is null
    unless it has finite components only and is not all zero: such rows take
    no part in a comparison.
    """
    e = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
                             e.alias("vector"))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    return scratch.store(rows.withColumn("vector", F.when(usable, F.col("vector"))), "vectors")


def by_width(rows: DataFrame) -> list[tuple[int, int, DataFrame]]:
    """(width, number, rows) of the usable vectors of each width; only those of one width can be compared."""
    widths = rows.where(F.col("vector").isNotNull()).groupBy(F.size("vector").alias("w")).count().collect()
    return [(r["w"], r["count"], rows.where(F.size("vector") == r["w"])) for r in sorted(widths)]


def sample_matrix(vectors: DataFrame, n: int, size: int = SAMPLE_VECTORS) -> np.ndarray:
    """About ``size`` of the ``n`` usable vectors, chosen by a hash of their row number."""
    share = F.shiftrightunsigned(F.xxhash64("row"), 11) / F.lit(float(1 << 53))
    rows = vectors.where(share < size / max(n, 1)).select("row", "vector").limit(2 * size).collect()
    return np.array([r["vector"] for r in sorted(rows, key=lambda r: r["row"])], dtype=np.float64)


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column of equal lengths as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances by matrix product, exact enough to choose candidates by."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T), 0)
