"""Near-duplicate vectors by an inverted multi-index.

Each half of the vectors has its own codebook; a pair of codewords names a
cell of the product grid. Every vector visits cells in order of their distance
from it, as many as it takes to meet the target share of vectors at the
threshold similarity, and is compared exactly with the vectors in them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.llm.components import connected_components, linked_groups
from galecast.llm.storage import Scratch
from galecast.llm.vector_sets import by_width, matrix, numbered_vectors, sample_matrix, squared_distances, unit
from galecast.session import ship_library

CELL_VECTORS = 50
MOST_CODEWORDS = 2048
# Rows on either side of one comparison task.
BLOCK_ROWS = 20_000


def _codebook(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), k, replace=False)].copy()
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=k)
        for d in range(points.shape[1]):
            sums = np.bincount(nearest, weights=points[:, d], minlength=k)
            centres[counts > 0, d] = sums[counts > 0] / counts[counts > 0]
    return centres


def nearest_cells(first: np.ndarray, second: np.ndarray, n: int) -> list[int]:
    """Multi-sequence traversal: the ``n`` cells with the smallest sums of one distance from each half.

    Both sequences are walked in ascending order; a cell enters the queue when
    the cells before it in both directions have been visited.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    queue, out = [(first[a[0]] + second[b[0]], 0, 0)], []
    reached = {(0, 0)}
    while queue and len(out) < n:
        _, i, j = heapq.heappop(queue)
        out.append(int(a[i]) * len(second) + int(b[j]))
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in reached:
                reached.add((x, y))
                heapq.heappush(queue, (first[a[x]] + second[b[y]], x, y))
    return out


@dataclass
class MultiIndex:
    """Codebooks of both halves and the number of cells that each vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return squared_distances(vectors[:, :half], self.first), squared_distances(vectors[:, half:], self.second)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.halves(vectors)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)


def fit_index(sample: np.ndarray, n: int, threshold: float, recall: float, seed: int = 7) -> MultiIndex:
    """Train codebooks for ``n`` unit vectors and find how many cells reach the target ``recall``.

    The hardest links are those at the threshold, so the visits are counted
    for partners placed at exactly that similarity in random directions.
    """
    rng = np.random.default_rng(seed)
    k = int(min(max(round((n / CELL_VECTORS) ** 0.5), 1), MOST_CODEWORDS, len(sample)))
    half = max(sample.shape[1] // 2, 1)
    index = MultiIndex(_codebook(sample[:, :half], k, rng), _codebook(sample[:, half:], k, rng))
    some = sample[rng.choice(len(sample), min(len(sample), 1000), replace=False)]
    away = rng.normal(size=some.shape)
    away -= (away * some).sum(axis=1, keepdims=True) * some
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    homes = index.homes(threshold * some + (1 - threshold ** 2) ** 0.5 * away)
    a, b = index.halves(some)
    own = (a[np.arange(len(some)), homes // k] + b[np.arange(len(some)), homes % k])[:, None, None]
    before = np.array([(x[:, None] + y[None, :] < o).sum() for x, y, o in zip(a, b, own)])
    index.visits = int(np.quantile(before, recall)) + 1
    return index


def _compare(visitors: pa.Table, members: pa.Table, band: int, width: int, threshold: float) -> pa.Table:
    """Links between visitors and the members of the cells they visit in one band of the grid.

    A link is counted for the visitor, and for the member only if the member
    does not visit the visitor's cell itself, so each side counts it once.
    """
    v, m = unit(matrix(visitors["vector"])), unit(matrix(members["vector"]))
    v_row, m_row = visitors["row"].to_numpy(), members["row"].to_numpy()
    v_home, m_home = visitors["home"].to_numpy(), members["home"].to_numpy()
    v_cells, m_cells = matrix(visitors["cells"]), matrix(members["cells"])
    v_links, m_links = np.zeros(len(v), np.int64), np.zeros(len(m), np.int64)
    edges: list[tuple[np.ndarray, int]] = []
    who, slot = np.nonzero(v_cells // width == band)
    cell = v_cells[who, slot]
    order = np.argsort(cell, kind="stable")
    who, cell = who[order], cell[order]
    for c in np.unique(m_home):
        inside = np.flatnonzero(m_home == c)
        near = who[np.searchsorted(cell, c):np.searchsorted(cell, c, side="right")]
        for part in np.array_split(near, max(1, len(near) * len(inside) // 4_000_000)):
            links = (v[part] @ m[inside].T >= threshold) & (v_row[part][:, None] != m_row[inside])
            linked, found = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
            if not len(linked):
                continue
            links, rows, columns = links[linked][:, found], part[linked], inside[found]
            v_links[rows] += links.sum(axis=1)
            for home in np.unique(v_home[rows]):
                unaware = ~(m_cells[columns] == home).any(axis=1)
                m_links[columns[unaware]] += links[v_home[rows] == home][:, unaware].sum(axis=0)
            for a, b in linked_groups(links):
                group = np.concatenate([v_row[rows[a]], m_row[columns[b]]])
                edges.append((group, int(group.min())))
    counted = np.concatenate([v_row[v_links > 0], m_row[m_links > 0]])
    found = np.concatenate([v_links[v_links > 0], m_links[m_links > 0]])
    nodes = np.concatenate([g for g, _ in edges]) if edges else np.empty(0, np.int64)
    roots = np.concatenate([np.full(len(g), r) for g, r in edges]) if edges else np.empty(0, np.int64)
    return pa.table({
        "row": pa.array(np.concatenate([counted, nodes]).astype(np.int64)),
        "n": pa.array(np.concatenate([found, np.zeros(len(nodes), np.int64)])),
        "root": pa.array(np.concatenate([counted, roots]).astype(np.int64))})


def _links(vectors: DataFrame, n: int, threshold: float, recall: float, scratch: Scratch, name: str) -> DataFrame:
    """(row, n, root) in parts: numbers of links to add up, and links that hold groups of ``n`` vectors together."""
    index = fit_index(unit(sample_matrix(vectors, n)), n, threshold, recall)
    width = len(index.second)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = index.halves(unit(matrix(batch.column("vector"))))
            cells = [nearest_cells(x, y, index.visits) for x, y in zip(a, b)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c[0] for c in cells], pa.int32()), pa.array(cells, pa.list_(pa.int32())),
                 pa.array([sorted({x // width for x in c}) for c in cells], pa.list_(pa.int32()))],
                names=["row", "vector", "home", "cells", "bands"])

    placed = scratch.store(vectors.select("row", "vector").mapInArrow(
        place, "row long, vector array<double>, home int, cells array<int>, bands array<int>"), f"placed-{name}")
    members = placed.withColumn("band", F.floor(F.col("home") / width).cast("int")).drop("bands")
    visitors = placed.withColumn("band", F.explode("bands")).drop("bands")

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    # At most MOST_CODEWORDS rows: how many blocks each band needs on either side.
    sizes = F.broadcast(blocks(visitors, "n_v").join(blocks(members, "n_m"), "band"))
    number = F.xxhash64("row")
    visitors = visitors.join(sizes, "band").withColumns({
        "v": F.pmod(number, "n_v").cast("int"), "m": F.explode(F.sequence(F.lit(0), F.col("n_m") - 1))})
    members = members.join(sizes, "band").withColumns({
        "m": F.pmod(number, "n_m").cast("int"), "v": F.explode(F.sequence(F.lit(0), F.col("n_v") - 1))})
    # Fresh names for columns that both sides have from one table.
    columns = [F.col(c).alias(c) for c in ("band", "v", "m", "row", "vector", "home", "cells")]

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("row", "n", "root")})
        return _compare(left, right, key[0].as_py(), width, threshold)

    return scratch.store(
        visitors.select(columns).groupBy("band", "v", "m").cogroup(members.select(columns).groupBy("band", "v", "m"))
        .applyInArrow(compare, "row long, n long, root long"), f"found-{name}")


def vector_groups(embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (``vec_id``, ``embedding``).

    Rows link when their cosine similarity, in double precision, is at least
    ``threshold``. ``component_id`` is the smallest ``vec_id`` reachable by links,
    ``kept`` marks the rows that have it. Vectors that are null, all zero or not
    finite have no links, and none link across widths. Rows that repeat a ``vec_id`` count as different vectors. No pair below the threshold
    links; of those at the threshold at least ``recall`` are found, of closer
    ones more.
    """
    spark = embeddings.sparkSession
    ship_library(spark)
    scratch = Scratch(spark, "vector-groups")
    rows = numbered_vectors(embeddings, scratch)
    widths = by_width(rows)
    alone = rows.select("row", "vec_id")
    if not widths:
        return alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    found = reduce(DataFrame.union, [_links(vectors, n, threshold, recall, scratch, str(width))
                                     for width, n, vectors in widths])
    groups = connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b")), scratch, "groups")
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    named = (alone.join(counts, "row", "left").join(groups, F.col("row") == F.col("node"), "left")
             .withColumn("_group", F.coalesce("component", "row")))
    least = named.groupBy("_group").agg(F.min("vec_id").alias("component_id"))
    return named.join(least, "_group").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings of a folder, whatever their labels."""
    return vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
