"""Connected components of large link lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.llm.storage import Scratch


def linked_groups(links: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Connected groups (rows, columns) of a boolean link matrix."""
    open_rows = links.any(axis=1)
    while open_rows.any():
        rows = np.zeros(len(links), dtype=bool)
        rows[open_rows.argmax()] = True
        while True:
            columns = links[rows].any(axis=0)
            more = links[:, columns].any(axis=1)
            if (more == rows).all():
                break
            rows = more
        open_rows &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for every node of ``links`` (``a``, ``b``): the smallest node reachable.

    Alternates two steps that keep the components and pull every node towards
    its smallest neighbour, until the links are stars around the smallest nodes:
    first each node's larger neighbours are tied to its smallest one, then its
    smaller neighbours and itself. Minima combine before the shuffle, joins of
    a much linked node are split by adaptive execution, and every round is
    written to the shared folder, so lost executors cost one round at most.
    """
    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        # Edges run from a larger node ``a`` to a smaller ``b``.
        seen = edges.union(edges.select("b", "a")) if larger else edges
        least = seen.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("_node"), F.least("m", "a").alias("m"))
        joined = seen.join(least, seen["a"] == least["_node"])
        if larger:
            moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
                least.select(F.col("_node").alias("a"), F.col("m").alias("b")))
        return moved.where("a > b").distinct()

    def mark(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = scratch.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a > b").distinct(), f"{name}-0")
    before, step = mark(edges), 0
    while before[0]:
        step += 1
        edges = scratch.store(tied(tied(edges, True), False), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        now = mark(edges)
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
