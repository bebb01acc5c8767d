"""Blocked cosine similarity: pairs are scored block against block inside tasks.

Both sides are split into hash blocks whose count follows the size of each
partition key (vector width, hash bucket, ...), every query block meets every
base block of the same key once, and a pandas function multiplies the two
blocks with NumPy. Only a bounded result per query leaves a task (its local
top k, or the links of a spanning forest), so no quadratic pair list is ever
materialised and blocks stay small enough for a task's memory.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

DEFAULT_BLOCK_ROWS = 2048
# Blocks that a side of a nearest-neighbour search is cut into, as long as none holds more than BLOCK_VALUES numbers
# (64 MB). Every row travels once for each block of the other side.
MOST_BLOCKS = 12
BLOCK_VALUES = 8_000_000
# Texts in a block: larger blocks send each text to fewer places and hand on fewer candidates.
TEXT_BLOCK_ROWS = 8192
# Pairs scored at once.
TILE_PAIRS = 4_000_000


def unit_rows(vectors) -> np.ndarray:
    m = np.asarray(np.stack([np.asarray(v, dtype=np.float64) for v in vectors]), dtype=np.float64)
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return m / norms


def _replicated_blocks(queries: DataFrame, base: DataFrame, qid: list[str], bid: list[str],
                       pkey: list[str], block_rows: int, vectors: tuple[str, str] | None = None):
    """Attach block numbers and copy rows so each query block meets each base block of its key.

    With ``vectors``, the two sides' vector columns, blocks grow with the data up to ``BLOCK_VALUES`` numbers.
    """
    def blocks(df, name, tag):
        number = F.ceil(F.count(F.lit(1)) / F.lit(block_rows))
        if vectors:
            values = F.sum(F.size(vectors[0] if df is queries else vectors[1]))
            number = F.greatest(F.least(number, F.lit(MOST_BLOCKS)), F.ceil(values / F.lit(BLOCK_VALUES)))
        counted = df.groupBy(*pkey).agg(F.greatest(number, F.lit(1)).cast("int").alias(name))
        return counted.select(*[F.col(c).alias(f"{tag}{i}") for i, c in enumerate(pkey)], name)

    def on(left_names, right_names):
        cond = F.lit(True)
        for a, b in zip(left_names, right_names):
            cond = cond & (F.col(a) == F.col(b))
        return cond

    ks = [f"_k{i}" for i in range(len(pkey))]
    js = [f"_j{i}" for i in range(len(pkey))]
    sizes = blocks(queries, "_nq", "_k").join(blocks(base, "_nb", "_j"), on(ks, js)).drop(*js)
    q = queries.join(sizes, on(pkey, ks)).drop(*ks).withColumns({
        "_qb": F.pmod(F.xxhash64(*qid), F.col("_nq")).cast("int"),
        "_bb": F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)),
    }).drop("_nq", "_nb")
    sizes_b = sizes.select(*[F.col(k).alias(j) for k, j in zip(ks, js)], "_nq", "_nb")
    b = base.join(sizes_b, on(pkey, js)).drop(*js).withColumns({
        "_bb": F.pmod(F.xxhash64(*bid), F.col("_nb")).cast("int"),
        "_qb": F.explode(F.sequence(F.lit(0), F.col("_nq") - 1)),
    }).drop("_nq", "_nb")
    return q, b


def _best_columns(distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` smallest values, of equal ones those furthest left."""
    k = min(k, distance.shape[1])
    kth = np.partition(distance, k - 1, axis=1)[:, k - 1:k]
    nearer, tied = distance < kth, distance == kth
    left = k - nearer.sum(axis=1, keepdims=True)
    return np.nonzero(nearer | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= left)))


def cosine_top_k(queries: DataFrame, base: DataFrame, qid: list[str], bid: list[str],
                 qvec: str, bvec: str, k: int, pkey: list[str] | None = None,
                 exclude: list[tuple[str, str]] | None = None,
                 block_rows: int = DEFAULT_BLOCK_ROWS, ties: list[str] | None = None) -> DataFrame:
    """Candidate neighbours per query: for every block pair, the best ``k`` by cosine.

    Returns (query id columns, base id columns, ``similarity``, ``distance``).
    ``distance`` is 1 - similarity in whole steps of 1e-9; equal distances go
    by the ``ties`` columns of the base side (default: its id columns). A
    caller that ranks the candidates in this order gets the exact best ``k``
    of all. Each block pair returns ``k`` rows for a query at most, however
    many vectors are equal. Rows with the same values in all ``exclude`` pairs
    (query column, base column) are never paired. Vectors must be non-zero
    and, within a ``pkey`` value, of one width.
    """
    pkey = list(pkey or [])
    exclude = list(exclude or [])
    # Fresh aliases keep the two sides distinct when both come from one DataFrame.
    q = queries.select(*[F.col(c).alias(c) for c in pkey + qid], F.col(qvec).alias("_qv"))
    b = base.select(*[F.col(c).alias(c) for c in pkey + bid], F.col(bvec).alias("_bv"))
    q, b = _replicated_blocks(q, b, qid, bid, pkey, block_rows, ("_qv", "_bv"))
    out_fields = (
        [queries.schema[c] for c in qid] + [base.schema[c] for c in bid]
        + [StructField("similarity", DoubleType()), StructField("distance", LongType())]
    )
    schema = StructType(out_fields)

    def score(qdf: pd.DataFrame, bdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or bdf.empty:
            return pd.DataFrame({f.name: [] for f in schema.fields})
        bdf = bdf.sort_values(ties or bid, kind="stable")
        columns = unit_rows(bdf["_bv"]).T
        step = max(1, TILE_PAIRS // len(bdf))
        return pd.concat([best(qdf.iloc[i:i + step], bdf, columns) for i in range(0, len(qdf), step)])

    def best(qdf: pd.DataFrame, bdf: pd.DataFrame, columns: np.ndarray) -> pd.DataFrame:
        s = unit_rows(qdf["_qv"]) @ columns
        distance = np.floor((1 - s) * 1e9 + 0.5)
        if exclude:
            same = np.ones(s.shape, dtype=bool)
            for qc, bc in exclude:
                same &= qdf[qc].to_numpy()[:, None] == bdf[bc].to_numpy()[None, :]
            distance[same] = np.inf
        qi, bi = _best_columns(distance, k)
        paired = np.isfinite(distance[qi, bi])
        qi, bi = qi[paired], bi[paired]
        res = {c: qdf[c].to_numpy()[qi] for c in qid}
        res.update({c: bdf[c].to_numpy()[bi] for c in bid})
        return pd.DataFrame(res | {"similarity": s[qi, bi], "distance": distance[qi, bi].astype(np.int64)})

    keys = [*pkey, "_qb", "_bb"]
    return q.groupBy(*keys).cogroup(b.groupBy(*keys)).applyInPandas(score, schema)


def bm25_top_k(queries: DataFrame, base: DataFrame, k: int, mean_length: float, saturation: float,
               length_weight: float, block_rows: int = TEXT_BLOCK_ROWS) -> DataFrame:
    """The best ``k`` texts per query and block pair by BM25.

    ``queries`` has ``query``, its distinct ``terms`` and their ``rarities``;
    ``base`` has ``id`` and all ``words`` of the text. Returns (``query``,
    ``id``, ``score``, ``points``): ``points`` is the score in whole steps of
    1e-6, and equal points go to the smaller id. Texts that share no term are left out.
    """
    q, b = _replicated_blocks(queries.select("query", "terms", "rarities"), base.select("id", "words"),
                              ["query"], ["id"], [], block_rows)

    def score(qdf: pd.DataFrame, bdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or bdf.empty:
            return pd.DataFrame({"query": [], "id": [], "score": [], "points": []})
        bdf = bdf.sort_values("id")
        lengths = bdf["words"].str.len().to_numpy()
        wanted, terms = pd.factorize(np.concatenate([*qdf["terms"]]))
        rarity = np.zeros(len(terms))
        rarity[wanted] = np.concatenate([*qdf["rarities"]])
        # How often each text has each wanted term, ordered by term.
        found = pd.Index(terms).get_indexer(np.concatenate([*bdf["words"]]))
        places = found * len(bdf) + np.repeat(np.arange(len(bdf)), lengths)
        places, times = np.unique(places[found >= 0], return_counts=True)
        term, column = np.divmod(places, len(bdf))
        length = 1 - length_weight + length_weight * lengths[column] / mean_length
        weights = rarity[term] * (saturation + 1) * times / (times + saturation * length)
        start = np.searchsorted(term, np.arange(len(terms) + 1))
        # Terms that many texts have are added to all texts at once.
        spread = {t: np.bincount(column[start[t]:start[t + 1]], weights[start[t]:start[t + 1]], len(bdf))
                  for t in np.flatnonzero(np.diff(start) > len(bdf) / 8)}
        ends = np.cumsum(qdf["terms"].str.len().to_numpy())
        step = max(1, TILE_PAIRS // len(bdf))
        parts = []
        for first in range(0, len(qdf), step):
            total = np.zeros((min(step, len(qdf) - first), len(bdf)))
            for row, points in enumerate(total, first):
                for t in wanted[ends[row - 1] if row else 0:ends[row]]:
                    if t in spread:
                        points += spread[t]
                    else:
                        points[column[start[t]:start[t + 1]]] += weights[start[t]:start[t + 1]]
            parts.append(best(qdf["query"].to_numpy()[first:first + step], bdf["id"].to_numpy(), total))
        return pd.concat(parts)

    def best(asked: np.ndarray, ids: np.ndarray, total: np.ndarray) -> pd.DataFrame:
        points = np.floor(total * 1e6 + 0.5)
        qi, bi = _best_columns(np.where(total > 0, -points, np.inf), k)
        shared = total[qi, bi] > 0
        qi, bi = qi[shared], bi[shared]
        return pd.DataFrame({"query": asked[qi], "id": ids[bi], "score": total[qi, bi],
                             "points": points[qi, bi].astype(np.int64)})

    return q.groupBy("_qb", "_bb").cogroup(b.groupBy("_qb", "_bb")).applyInPandas(
        score, "query string, id long, score double, points long")


def _link_roots(links: np.ndarray) -> np.ndarray:
    """For each row, then each column, of a boolean link matrix the smallest row or column it is linked to.

    Rows count before columns. The smallest number spreads over all links at
    once until none changes, so the cost follows the size of the matrix, not its number of links.
    """
    rows, columns = links.shape
    of_row, of_column = np.arange(rows), np.full(columns, rows + columns)
    while True:
        before = of_row
        for j in range(0, columns, 256):
            spread = np.where(links[:, j:j + 256], of_row[:, None], rows + columns).min(axis=0, initial=rows + columns)
            of_column[j:j + 256] = np.minimum(of_column[j:j + 256], spread)
        of_row = np.array([min(r, of_column[linked].min(initial=r)) for r, linked in zip(of_row, links)], dtype=np.int64)
        if (of_row == before).all():
            alone = of_column == rows + columns
            of_column[alone] = rows + np.flatnonzero(alone)
            return np.concatenate([of_row, of_column])


def similarity_links(nodes: DataFrame, nid: list[str], vec: str, threshold: float,
                     pkey: list[str] | None = None,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Edges of a spanning forest of the graph linking nodes with cosine >= ``threshold``.

    Each block pair emits at most (rows in both blocks - 1) edges, one per
    linked node to its component root, keeping the connectivity of the links
    it found; the edge list stays linear in the node count even when one
    group of similar vectors is huge.
    Returns (``src_*`` id columns, ``dst_*`` id columns).
    """
    pkey = list(pkey or [])
    src = nodes.select(*[F.col(c).alias(c) for c in pkey], *[F.col(c).alias(f"src_{c}") for c in nid],
                       F.col(vec).alias("_qv"))
    dst = nodes.select(*[F.col(c).alias(c) for c in pkey], *[F.col(c).alias(f"dst_{c}") for c in nid],
                       F.col(vec).alias("_bv"))
    sid = [f"src_{c}" for c in nid]
    did = [f"dst_{c}" for c in nid]
    q, b = _replicated_blocks(src, dst, sid, did, pkey, block_rows)
    schema = StructType([StructField(f"src_{c}", nodes.schema[c].dataType) for c in nid]
                        + [StructField(f"dst_{c}", nodes.schema[c].dataType) for c in nid])

    def links(qdf: pd.DataFrame, bdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or bdf.empty:
            return pd.DataFrame({f.name: [] for f in schema.fields})
        s = unit_rows(qdf["_qv"]) @ unit_rows(bdf["_bv"]).T
        # Each linked node goes with the smallest of its group: stars keep the later label propagation short.
        root = _link_roots(s >= threshold)
        members = np.flatnonzero(root != np.arange(len(root)))
        roots = root[members]
        res = {}
        for c_src, c_dst in zip(sid, did):
            both = np.concatenate([qdf[c_src].to_numpy(), bdf[c_dst].to_numpy()])
            res[c_src], res[c_dst] = both[members], both[roots]
        return pd.DataFrame(res)

    keys = [*pkey, "_qb", "_bb"]
    return q.groupBy(*keys).cogroup(b.groupBy(*keys)).applyInPandas(links, schema)


# Ship this module's task functions by value, so executors run them without
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
