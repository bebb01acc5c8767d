"""Approximate nearest neighbours with balanced posting lists.

A sample is halved again and again into lists of equal size, whose centres
are linked in a neighbour graph that every task holds in memory. A vector near
a border is stored in several lists. A query walks the graph to the closest
centres and reads every list whose centre is not much farther than the
nearest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.llm.storage import Scratch
from galecast.llm.vector_sets import by_width, matrix, numbered_vectors, sample_matrix, squared_distances
from galecast.session import ship_library

LIST_VECTORS = 512
MOST_LISTS = 2048
MOST_COPIES = 4
# Centres that a walk through the graph keeps at least, and vectors of the sample whose neighbours are looked up.
BEAM = 32
SAMPLE_QUERIES = 512
# A list holding more vectors is searched in several tasks.
BLOCK_ROWS = 20_000


@dataclass
class CentreGraph:
    """List centres, each linked to its nearest ones and to a few far ones."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, sample: np.ndarray, lists: int, seed: int = 3) -> CentreGraph:
        rng = np.random.default_rng(seed)
        parts = [np.arange(len(sample))]
        while len(parts) < lists:
            halves = []
            for part in parts:
                points = sample[part]
                a, b = points[rng.choice(len(part), 2, replace=False)]
                for _ in range(5):
                    lean = points @ (b - a)
                    order = np.argsort(lean, kind="stable")
                    low, high = order[:len(order) // 2], order[len(order) // 2:]
                    a, b = points[low].mean(axis=0), points[high].mean(axis=0)
                halves += [part[low], part[high]]
            parts = halves
        centres = np.stack([sample[p].mean(axis=0) for p in parts])
        near = np.argsort(squared_distances(centres, centres), axis=1, kind="stable")[:, 1:13]
        far = rng.integers(0, len(centres), (len(centres), 4))
        return cls(centres, np.concatenate([near, far], axis=1))

    def search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(list numbers, distances) of about the ``beam`` nearest centres of each vector, nearest first."""
        beam = min(beam, len(self.centres))
        n, rows = len(vectors), np.arange(len(vectors))
        known = np.zeros((n, len(self.centres)), dtype=bool)
        done = np.zeros_like(known)
        distance = np.full((n, len(self.centres)), np.inf)
        reached = np.tile(np.linspace(0, len(self.centres) - 1, 4).astype(np.int64), (n, 1))
        while True:
            gaps = self.centres[reached] - vectors[:, None, :]
            distance[rows[:, None], reached] = np.sqrt(np.einsum("ijk,ijk->ij", gaps, gaps))
            known[rows[:, None], reached] = True
            # Walk on from the closest centre not yet left, while it is among the best of the beam.
            limit = np.partition(distance, beam - 1, axis=1)[:, beam - 1]
            waiting = np.where(known & ~done, distance, np.inf)
            best = waiting.argmin(axis=1)
            moving = waiting[rows, best] <= limit
            moving &= np.isfinite(waiting[rows, best])
            if not moving.any():
                break
            done[rows[moving], best[moving]] = True
            reached = np.where(moving[:, None], self.links[best], reached[:, :1])
        order = np.argsort(distance, axis=1, kind="stable")[:, :beam]
        return order, np.take_along_axis(distance, order, axis=1)

    def homes(self, vectors: np.ndarray, ratio: float) -> list[np.ndarray]:
        """Lists that store each vector: the nearest, and those up to ``ratio`` times as far, ``MOST_COPIES`` at most."""
        out: list[np.ndarray] = []
        for start in range(0, len(vectors), 1024):
            distances = np.sqrt(squared_distances(vectors[start:start + 1024], self.centres))
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :MOST_COPIES]
            distances = np.take_along_axis(distances, nearest, axis=1)
            out += [a[b] for a, b in zip(nearest, distances <= distances[:, :1] * ratio)]
        return out

    def within(self, vectors: np.ndarray, ratio: float, held: np.ndarray | None = None,
               least: int = 0) -> list[np.ndarray]:
        """Lists that each query reads: those whose centres are at most ``ratio`` times as far as the nearest.

        With the number of vectors ``held`` by each list, further lists are
        added until those chosen hold ``least`` vectors.
        """
        out: list[np.ndarray] = []
        for start in range(0, len(vectors), 256):
            part = vectors[start:start + 256]
            beam = BEAM
            while True:
                lists, distances = self.search(part, beam)
                near = (distances <= distances[:, :1] * ratio) & np.isfinite(distances)
                if held is not None:
                    near |= (np.cumsum(held[lists], axis=1) - held[lists] < least) & np.isfinite(distances)
                if beam >= len(self.centres) or not near[:, -1].any():
                    break
                beam *= 2
            out += [a[b] for a, b in zip(lists, near)]
        return out

    def ratio_for(self, sample: np.ndarray, k: int, recall: float, copies_ratio: float) -> float:
        """The ratio at which queries among ``sample`` read lists with ``recall`` of their ``k`` nearest in it."""
        queries = np.arange(0, len(sample), max(len(sample) // SAMPLE_QUERIES, 1))
        near = squared_distances(sample[queries], sample)
        near[np.arange(len(queries)), queries] = np.inf
        nearest = np.argsort(near, axis=1, kind="stable")[:, :min(k, len(sample) - 1)]
        stored = dict(zip(np.unique(nearest).tolist(), self.homes(sample[np.unique(nearest)], copies_ratio)))
        centres = np.sqrt(squared_distances(sample[queries], self.centres))
        needed = [d[stored[i]].min() / max(d.min(), 1e-300) for d, found in zip(centres, nearest) for i in found.tolist()]
        return float(np.quantile(needed, recall, method="higher")) if needed else 1.0


def _nearest(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest members by exact distance, ties to the smaller id."""
    x, ids, rows = matrix(members["vector"]), members["vec_id"].to_numpy(), members["row"].to_numpy()
    # Ids are null only in damaged tables; they rank last.
    ids = np.where(np.isnan(ids), np.inf, ids) if ids.dtype.kind == "f" else ids
    out = []
    for row, q in zip(queries["row"].to_numpy(), matrix(queries["vector"])):
        rough = squared_distances(q[None, :], x)[0]
        rough[rows == row] = np.inf
        kth = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
        scale = max(float((q * q).sum()), 1e-300)
        close = np.flatnonzero((rough <= kth + 1e-9 * (scale + kth if np.isfinite(kth) else scale)) & np.isfinite(rough))
        gaps = x[close] - q
        exact = np.sqrt((gaps * gaps).sum(axis=1))
        for i in np.lexsort((ids[close], exact))[:k]:
            out.append((row, rows[close[i]], exact[i]))
    q_rows, m_rows, scores = zip(*out) if out else ((), (), ())
    return pa.table({"q": pa.array(q_rows, pa.int64()), "row": pa.array(m_rows, pa.int64()),
                     "score": pa.array(scores, pa.float64())})


def _found(vectors: DataFrame, n: int, is_query, k: int, recall: float, copies_ratio: float, scratch: Scratch,
           name: str) -> DataFrame:
    """(q, row, score): candidates for the ``k`` nearest of each query among ``n`` vectors of one width."""
    sample = sample_matrix(vectors, n)
    wanted = min(n // LIST_VECTORS, MOST_LISTS, len(sample) // 8)
    graph = CentreGraph.over(sample, 1 << max(wanted, 1).bit_length() - 1)

    def lists(choose):
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in batches:
                yield pa.array(choose(matrix(column)), pa.list_(pa.int32()))
        return F.arrow_udf(run, "array<int>").asNondeterministic()

    stored = scratch.store(vectors.withColumn("lists", lists(lambda x: graph.homes(x, copies_ratio))("vector")), f"lists-{name}")
    stored = stored.withColumn("list", F.explode("lists")).drop("lists")
    # At most MOST_LISTS rows.
    counts = stored.groupBy("list").count().collect()
    held = np.zeros(len(graph.centres), dtype=np.int64)
    held[[r["list"] for r in counts]] = [r["count"] for r in counts]
    sizes = F.broadcast(vectors.sparkSession.createDataFrame(
        [(r["list"], -(-r["count"] // BLOCK_ROWS)) for r in counts], "list int, n int"))
    stored = stored.join(sizes, "list").withColumn("block", F.pmod(F.xxhash64("row"), "n").cast("int"))
    # A vector may be in several lists, and the query itself is in some.
    ratio, least = graph.ratio_for(sample, k, recall, copies_ratio), (k + 1) * MOST_COPIES
    asked = vectors.where(is_query).withColumn("lists", lists(lambda x: graph.within(x, ratio, held, least))("vector"))
    asked = (asked.withColumn("list", F.explode("lists")).join(sizes, "list")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n") - 1))))
    # Fresh names for columns that both sides have from one table.
    columns = [F.col(c).alias(c) for c in ("list", "block", "row", "vec_id", "vector")]

    def nearest(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not queries.num_rows or not members.num_rows:
            return pa.table({"q": pa.array([], pa.int64()), "row": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return _nearest(queries, members, k)

    return (asked.select(columns).groupBy("list", "block").cogroup(stored.select(columns).groupBy("list", "block"))
            .applyInArrow(nearest, "q long, row long, score double").distinct())


def nearest_vectors(embeddings: DataFrame, is_query, k: int = 10, recall: float = 0.97,
                    copies_ratio: float = 1.05) -> DataFrame:
    """(query_id, rank, vec_id, score): for rows where ``is_query`` holds, the nearest other rows found.

    ``score`` is the Euclidean distance in double precision; equal distances rank
    by ``vec_id``. Vectors that are null, all zero or not finite take no part,
    and only vectors of one width are compared. Rows that repeat a ``vec_id``
    are candidates for each other. How many lists a query reads follows from a
    sample, so that the share ``recall`` of its own neighbours is found there. A
    vector is also stored in lists whose centres are up to ``copies_ratio``
    times as far as its nearest, in ``MOST_COPIES`` at most.
    """
    spark = embeddings.sparkSession
    ship_library(spark)
    scratch = Scratch(spark, "posting-lists")
    rows = numbered_vectors(embeddings, scratch)
    widths = by_width(rows)
    if not widths:
        return rows.where("vector IS NOT NULL").select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    found = reduce(DataFrame.union, [_found(vectors, n, is_query, k, recall, copies_ratio, scratch, str(width))
                                     for width, n, vectors in widths])
    names = rows.select("row", "vec_id")
    found = found.join(names, "row").join(names.select(F.col("row").alias("q"), F.col("vec_id").alias("query_id")), "q")
    best = Window.partitionBy("q").orderBy("score", F.col("vec_id").asc_nulls_last(), "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector id of a folder."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(embeddings, F.col("vec_id") % 100 == 0)
