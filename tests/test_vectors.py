"""Vector searches checked against brute-force NumPy over the same rows."""

import hashlib
import re

import numpy as np
import pytest

from galecast.functions.blocks import MOST_BLOCKS, _link_roots, _replicated_blocks, cosine_top_k
from galecast.functions.cells import VectorCells
from galecast.operators import vectors
from galecast.plans import jobs


def _unit(m):
    n = np.linalg.norm(m, axis=1, keepdims=True)
    return m / n


def test_vector_neighbours_brute_force(spark, root):
    got = jobs.vector_neighbours(spark, root).collect()
    rows = [r for r in jobs.Tables(spark, root).vectors().collect()
            if r.embedding is not None and len(r.embedding) > 0 and any(x != 0 for x in r.embedding)]
    ids = np.array([r.vec_id for r in rows])
    m = _unit(np.array([np.asarray(r.embedding, dtype=np.float64) for r in rows]))
    s = m @ m.T
    expect = {}
    for i in range(len(rows)):
        order = sorted((j for j in range(len(rows)) if j != i), key=lambda j: (-round(s[i, j], 9), ids[j]))
        expect[ids[i]] = [int(ids[j]) for j in order[:10]]
    by_q = {}
    for r in got:
        by_q.setdefault(r.vec_id, []).append((r.rank, r.neighbour_id, r.similarity))
    assert set(by_q) == set(expect)
    for q, hits in by_q.items():
        hits.sort()
        assert [h[1] for h in hits] == expect[q]


@pytest.fixture(scope="module")
def complete(spark, root):
    return jobs.complete_embeddings(spark, root).cache()


def _valid(complete):
    rows = [r for r in complete.collect() if r.has_valid_embeddings]
    keys = [(r.county_fips, r.county_name, r.state) for r in rows]
    m = _unit(np.array([np.asarray(r.risk_embedding_vector) for r in rows]))
    return keys, m


def test_all_pairs_brute_force(complete):
    keys, m = _valid(complete)
    s = m @ m.T
    got = vectors.all_pairs_similar_counties(complete).collect()
    by_q = {}
    for r in got:
        by_q.setdefault((r.county_fips, r.county_name, r.state), []).append(
            (r.rank, (r.neighbour_fips, r.neighbour_name, r.neighbour_state)))
    for i, k in enumerate(keys):
        order = sorted((j for j in range(len(keys)) if j != i), key=lambda j: (-round(s[i, j], 9), keys[j]))
        assert [n for _, n in sorted(by_q[k])] == [keys[j] for j in order[:10]]


def test_approx_recall(complete):
    exact = vectors.all_pairs_similar_counties(complete).collect()
    approx = vectors.approx_similar_counties(complete).collect()
    ex, ap = {}, {}
    for r in exact:
        ex.setdefault((r.county_fips, r.county_name, r.state), set()).add(r.neighbour_fips + r.neighbour_name)
    for r in approx:
        ap.setdefault((r.county_fips, r.county_name, r.state), set()).add(r.neighbour_fips + r.neighbour_name)
        assert (r.neighbour_fips, r.neighbour_name, r.neighbour_state) != (r.county_fips, r.county_name, r.state)
    recall = np.mean([len(ex[q] & ap.get(q, set())) / len(ex[q]) for q in ex])
    assert recall >= 0.9


def test_similarity_groups_union_find(complete):
    keys, m = _valid(complete)
    s = m @ m.T
    parent = list(range(len(keys)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(keys)):
        for j in range(i + 1, len(keys)):
            if s[i, j] >= 0.7:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(keys)):
        groups.setdefault(find(i), []).append(i)
    expect = {}
    for members in groups.values():
        rep = min(members, key=lambda i: (keys[i][2], keys[i][1], keys[i][0]))
        for i in members:
            expect[keys[i]] = (keys[rep], len(members))
    got = {(r.county_fips, r.county_name, r.state): ((r.group_fips, r.group_name, r.group_state), r.group_size)
           for r in vectors.similarity_groups(complete).collect()}
    assert got == expect


def test_hashed_embeddings_match_python(spark, root):
    prep = jobs.risk_narrative_prep(spark, root).limit(5).cache()
    got = {(r.county_fips, r.kind): r for r in vectors.hashed_text_embeddings(prep, 64).collect()}
    for p in prep.collect():
        for kind, text in (("risk", p.risk_summary), ("context", p.risk_context)):
            toks = [t for t in re.split(r"[^0-9A-Za-zÀ-￿]+", text.lower()) if t]
            v = np.zeros(64)
            for t in toks:
                h = hashlib.md5(t.encode()).hexdigest()
                v[int(h[:8], 16) % 64] += 1 if int(h[8], 16) % 2 == 0 else -1
            v = v / np.linalg.norm(v)
            r = got[(p.county_fips, kind)]
            assert r.tokens == len(toks)
            assert np.allclose(r.embedding, v)


def test_similar_counties_drops_self_after_ranking(spark, root):
    out = jobs.similar_counties(spark, root).collect()
    by_req = {}
    for r in out:
        by_req.setdefault(r.request_id, []).append(r)
    for hits in by_req.values():
        ranks = sorted(h.rank for h in hits)
        assert ranks[-1] <= 10 and len(ranks) >= 9
        assert all((h.similar_county_name, h.similar_county_state) != (h.query_county_name, h.query_state)
                   or h.similar_county_fips is None for h in hits)


def test_approx_scores_are_exact(complete):
    keys, m = _valid(complete)
    index = {k: i for i, k in enumerate(keys)}
    s = m @ m.T
    out = vectors.approx_similar_counties(complete).collect()
    assert out
    per_q = {}
    for r in out:
        q = index[(r.county_fips, r.county_name, r.state)]
        n = index[(r.neighbour_fips, r.neighbour_name, r.neighbour_state)]
        assert q != n
        assert abs(r.similarity - s[q, n]) <= 1e-9 * max(1.0, abs(s[q, n]))
        per_q.setdefault(q, []).append((r.rank, r.similarity))
    for hits in per_q.values():
        hits.sort()
        assert len(hits) <= 10
        assert all(a[1] >= b[1] - 1e-12 for a, b in zip(hits, hits[1:]))


def test_approx_recall_over_several_blocks(spark):
    # Made-up vectors in a few tight groups, more than one block of them.
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 64))
    m = centres[rng.integers(0, 6, 3000)] + 0.4 * rng.standard_normal((3000, 64))
    rows = [(f"{i:05d}", "A", "B", True, v.tolist()) for i, v in enumerate(m)]
    table = spark.createDataFrame(rows, "county_fips string, county_name string, state string, "
                                        "has_valid_embeddings boolean, risk_embedding_vector array<double>")
    found = {}
    for r in vectors.approx_similar_counties(table).collect():
        found.setdefault(int(r.county_fips), set()).add(int(r.neighbour_fips))
    s = _unit(m) @ _unit(m).T
    np.fill_diagonal(s, -2)
    nearest = np.argsort(-s, axis=1)[:, :10]
    assert all(len(found[i]) == 10 for i in range(len(m)))
    assert np.mean([len(found[i] & set(nearest[i].tolist())) / 10 for i in range(len(m))]) >= 0.99


def test_cells_leave_most_vectors_unread():
    # Made-up vectors in tight groups.
    rng = np.random.default_rng(5)
    m = rng.standard_normal((20, 32))[rng.integers(0, 20, 4000)] + 0.4 * rng.standard_normal((4000, 32))
    cells = VectorCells.fit(m, len(m), 10, 0.95)
    near = _unit(m) @ cells.centres.T
    sizes = np.bincount(near.argmax(axis=1), minlength=len(cells.centres))
    read = sizes[np.argsort(-near, axis=1)[:, :cells.read]].sum(axis=1).mean()
    assert read < len(m) / 3


def test_queries_travel_to_few_cells_of_a_large_table():
    # Made-up vectors in loose groups, standing for a table of 200,000.
    rng = np.random.default_rng(5)
    m = rng.standard_normal((60, 32))[rng.integers(0, 60, 4000)] + 0.7 * rng.standard_normal((4000, 32))
    cells = VectorCells.fit(m, 200_000, 10, 0.995)
    assert cells.read <= 8


def test_blocks_return_k_rows_however_many_are_equal(spark):
    rows = [(i, [1.0, 0.0] if i < 400 else [1.0, i / 1000]) for i in range(500)]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    other = table.withColumnRenamed("id", "other")
    out = cosine_top_k(table, other, ["id"], ["other"], "v", "v", 3, exclude=[("id", "other")]).collect()
    found = {}
    for r in out:
        found.setdefault(r["id"], []).append(r["other"])
    assert sorted(found[399]) == [0, 1, 2] and sorted(found[1]) == [0, 2, 3] and all(len(f) == 3 for f in found.values())


def test_links_within_a_block_find_their_groups():
    rng = np.random.default_rng(9)
    links = rng.random((60, 300)) < 0.004
    root = _link_roots(links)
    for i, j in zip(*np.nonzero(links)):
        assert root[i] == root[60 + j]
    # Every node leads to the smallest of its group, and no group is larger than its links make it.
    groups = list(range(360))
    for i, j in zip(*np.nonzero(links)):
        a, b = groups[i], groups[60 + j]
        groups = [min(a, b) if g in (a, b) else g for g in groups]
    assert root.tolist() == groups


def test_rows_travel_to_few_blocks(spark):
    side = spark.range(600).selectExpr("id", "array(1D, cast(id AS double)) AS v")
    q, b = _replicated_blocks(side.withColumnRenamed("v", "_qv"), side.withColumnRenamed("v", "_bv"), ["id"], ["id"], [],
                              10, ("_qv", "_bv"))
    assert q.count() == b.count() == 600 * MOST_BLOCKS
