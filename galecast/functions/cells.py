"""Cells of similar vectors, so that a search reads only those near its query."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from galecast.functions.blocks import unit_rows

# Vectors that the cells are laid out by, and those of them whose neighbours are looked up.
SAMPLE_VECTORS = 8192
SAMPLE_QUERIES = 512
# A query travels to every cell that it reads, so cells are few and large.
MOST_CELLS = 128


@dataclass
class VectorCells:
    """Cell centres of unit length, and how many cells a query must read."""

    centres: np.ndarray
    read: int

    @classmethod
    def fit(cls, sample: np.ndarray, n: int, k: int, recall: float, seed: int = 7) -> VectorCells:
        """Lay out cells for ``n`` vectors like those of ``sample``.

        As many cells are read as hold the share ``recall`` of the ``k``
        nearest neighbours that the sample's own vectors have in it.
        """
        rng = np.random.default_rng(seed)
        vectors = unit_rows(sample)
        cells = int(min(max(2 * np.sqrt(n), 1), MOST_CELLS, max(len(vectors) // 4, 1)))
        centres = vectors[rng.choice(len(vectors), cells, replace=False)]
        for _ in range(8):
            own = (vectors @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, vectors)
            used = np.linalg.norm(sums, axis=1) > 0
            centres = np.where(used[:, None], sums, centres)
            centres = unit_rows(centres)
        own = (vectors @ centres.T).argmax(axis=1)
        queries = rng.choice(len(vectors), min(SAMPLE_QUERIES, len(vectors)), replace=False)
        near = vectors[queries] @ vectors.T
        near[np.arange(len(queries)), queries] = -np.inf
        nearest = np.argsort(-near, axis=1, kind="stable")[:, :min(k, len(vectors) - 1)]
        order = np.argsort(-(vectors[queries] @ centres.T), axis=1, kind="stable")
        place = np.argsort(order, axis=1)[np.arange(len(queries))[:, None], own[nearest]]
        return cls(centres, int(np.quantile(place, recall, method="higher")) + 1 if place.size else 1)

    def nearest(self, vec: str, most: int):
        """Column with the ``most`` cells nearest to the vector column ``vec``, nearest first."""
        centres = self.centres

        def cells(vectors: pd.Series) -> pd.Series:
            order = np.argsort(-(unit_rows(vectors) @ centres.T), axis=1, kind="stable")[:, :most]
            return pd.Series(list(order.astype(np.int32)))

        cells.__annotations__ = {"vectors": pd.Series, "return": pd.Series}
        return F.pandas_udf(cells, "array<int>")(vec)


# Ship this module's task functions by value, so executors run them without
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
