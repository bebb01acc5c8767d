"""Exact clusters and source divergence, against plain versions over small made-up rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from galecast.llm import source_divergence as divergence
from galecast.llm.centroid_clusters import CentroidSearch, cluster_vectors


def plain_clusters(rows, k, rounds, width, scale):
    vectors = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
               if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(vectors, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in vectors:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c
                     for n, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in vectors), centroids


def test_clusters_match_plain_search(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) + 3 * (i % 4)).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)]
    rows += [(500, None), (501, []), (502, [1.0] * 5), (503, [1.0, None, 1.0, 1.0, 1.0, 1.0]),
             (504, [math.nan] * 6), (505, [math.inf] * 6), (506, [0.0] * 6), (506, [0.0] * 6)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    found, centroids = cluster_vectors(table, k=9, rounds=4, width=6, scale=100)
    want, want_centroids = plain_clusters(rows, 9, 4, 6, 100)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids.tolist() == want_centroids


def test_clusters_of_an_empty_table(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.count() == 0 and len(centroids) == 0


def test_search_handles_equal_centroids_and_means():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-3, 4, (40, 5))
    centroids[11] = centroids[3]
    vectors = rng.integers(-3, 4, (2000, 5))
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    label, distance = CentroidSearch(centroids).nearest(vectors)
    assert (label == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain_divergence(rows, top):
    """Each value by its definition, term after term."""
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        seen[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in seen[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p, whole = shares(counts[lang, source]), shares(counts[lang])
        pairs = []
        for other in {s for la, s in groups if la == lang} - {source}:
            q = shares(counts[lang, other])
            pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
        terms = sorted((-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept
                       if counts[lang, source][t] and p[t] > whole[t])
        for part, ranked in (("pair", sorted(pairs)), ("term", terms[:top])):
            out += [(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("columns", [2048, 3])
def test_divergence_matches_its_definition(spark, monkeypatch, columns):
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", columns)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 8)
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    monkeypatch.setattr(divergence, "PRODUCT_ROWS", 60)
    rng = np.random.default_rng(8)
    words = np.array([f"{a}{b}" for a in ["Sturm", "hagel", "été", "Ñu", "wind", "日本"] for b in "ABCdefg"])
    rows = [("en" if i % 3 else "de", f"s{i % 5}", " ".join(words[(rng.pareto(1, 30) * 4).astype(int) % len(words)]))
            for i in range(60)]
    rows += [(None, "s1", "one two"), (None, None, "one two"), ("", "é", "ONE, two-two3"), ("fr", "a", None),
             ("fr", "b", ""), ("en", "empty", None), ("en", "s0", "rain " * 3000), *rows[:3]]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, value int")
    assert sorted(map(tuple, divergence.source_divergence(documents, top_terms=9).collect())) == plain_divergence(rows, 9)


def test_divergence_of_an_empty_table(spark):
    documents = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(documents).collect() == []
