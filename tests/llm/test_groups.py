"""Near-duplicate texts and vectors and nearest neighbours against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from galecast.llm.posting_lists import CentreGraph, nearest_vectors
from galecast.llm.shingle_join import (
    Bands, plausible_groups, shingle_sets, signatures, similar_documents, sketch)
from galecast.llm.vector_groups import nearest_cells, vector_groups


def components(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def plain_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def edited_texts(seed=2):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "One", "one two", "x" * 50_000]
    for size in (5, 12, 40, 150, 400):
        base = rnd.choices(words, k=size)
        for edits in (0, 0, 1, 2, 4, 8, 15, 30):
            copy = list(base)
            for _ in range(min(edits, size // 4)):
                copy[rnd.randrange(size)] = rnd.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_groups_equal_brute_force(spark):
    texts = edited_texts()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as node")
    for n, percent in ((3, 90), (5, 80)):
        sets = {i: plain_set(t, n) for i, t in enumerate(texts)}
        linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                  and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        wanted = components(sets, linked)
        got = {r["doc_id"]: r for r in similar_documents(documents, n, percent).collect()}
        assert {i: r["component_id"] for i, r in got.items()} == wanted
        assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_groups_without_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_a_signature():
    rng, bands, tried = np.random.default_rng(5), Bands(80), 0
    for _ in range(3000):
        x = np.unique(rng.integers(0, 1 << 64, int(rng.integers(2, 300)), dtype=np.uint64))
        y = np.unique(np.concatenate([rng.permutation(x)[int(rng.integers(0, len(x) // 4 + 1)):],
                                      rng.integers(0, 1 << 64, int(rng.integers(0, len(x) // 4 + 1)), dtype=np.uint64)]))
        both = len(np.intersect1d(x, y))
        if both < len(x) + len(y) - both and 100 * both >= 80 * (len(x) + len(y) - both):
            tried += 1
            assert np.intersect1d(signatures(x, bands), signatures(y, bands)).size
    assert tried > 500


def test_sketches_part_no_similar_pair():
    rng = np.random.default_rng(7)
    for size in (3, 20, 90, 700, 3000):
        x = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
        y = np.unique(np.concatenate([x[size // 10:], rng.integers(0, 1 << 64, size // 10, dtype=np.uint64)]))
        other = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
        sets = [other, x, y, x, other]
        place = plausible_groups(np.array([1, 1, 1, 2, 2]), np.array(list(map(len, sets))),
                                 pa.array(list(map(sketch, sets))), 80)
        assert place[1] == place[2] and len(set(place.tolist())) == 4


def test_sketches_of_different_resolution_part_no_similar_pair():
    rng = np.random.default_rng(13)
    for border in (512, 1024, 2048, 4096, 8192, 16384):
        for _ in range(40):
            larger = np.unique(rng.integers(0, 1 << 64, border + border // 25, dtype=np.uint64))
            smaller = np.sort(rng.permutation(larger)[:-(-len(larger) * 9 // 10)])
            assert len(sketch(smaller)) < len(sketch(larger))
            place = plausible_groups(np.zeros(2, np.int64), np.array([len(smaller), len(larger)]),
                                     pa.array([sketch(smaller), sketch(larger)]), 90)
            assert place[0] == place[1], border


def test_chains_of_similar_sketches_are_one_group():
    rng = np.random.default_rng(11)
    values = rng.integers(0, 1 << 64, 900, dtype=np.uint64)
    # Each set shares nine tenths with the next one; the ends of a chain share nothing.
    chain = [np.unique(values[i:i + 300]) for i in range(0, 601, 30)]
    alone = [np.unique(rng.integers(0, 1 << 64, 300, dtype=np.uint64)) for _ in range(3)]
    order = rng.permutation(24)
    sets = [(chain + alone)[i] for i in order]
    place = plausible_groups(np.zeros(24, np.int64), np.full(24, 300), pa.array(list(map(sketch, sets))), 80)
    assert len(set(place[order < 21].tolist())) == 1 and len(set(place.tolist())) == 4


def test_shingle_sets_ignore_neighbouring_texts():
    alone = shingle_sets([b"a b c d"], 3)[0]
    assert (shingle_sets([b"q r s", b"A b\nc  d", b""], 3)[1] == alone).all() and len(alone) == 2


def vector_rows():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(900, 16))
    near = base[:60] + rng.normal(scale=0.08, size=(60, 16))
    same = np.repeat(base[:1], 40, axis=0)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, same]))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] + [1.0] * 15]
    return rows, [(2000 + i, v) for i, v in enumerate(odd)]


def test_vector_groups_equal_brute_force(spark):
    rows, odd = vector_rows()
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "0 as row")
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.9
    np.fill_diagonal(links, False)
    wanted = components(range(len(x)), [(int(a), int(b)) for a, b in zip(*np.nonzero(links)) if a < b])
    got = {r["vec_id"]: r for r in vector_groups(table).collect()}
    assert len(got) == len(rows) + len(odd)
    right = sum(got[i]["n_links"] == links[i].sum() and got[i]["component_id"] == wanted[i] for i in range(len(x)))
    assert right >= 0.98 * len(x)
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, _ in odd)
    assert vector_groups(table.limit(0)).count() == 0


def test_cells_are_visited_in_order_of_distance():
    rng = np.random.default_rng(1)
    a, b = rng.random(9), rng.random(9)
    assert nearest_cells(a, b, 81) == np.argsort((a[:, None] + b).ravel()).tolist()


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 24))
    x[3000:3030] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + vector_rows()[1][:4]
    table = spark.createDataFrame([(i + 10_000 * (i == 2000 and v is None), v) for i, v in rows],
                                  "vec_id long, embedding array<double>")
    out = nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()
    found, right = {}, 0
    for r in sorted(out, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for i in range(0, 6000, 100):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        wanted = np.lexsort((np.arange(6000), d))[:10].tolist()
        right += len(set(wanted) & set(found[i]))
    assert found[0] == list(range(3000, 3010))
    assert right >= 0.9 * 600


def test_neighbours_of_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, None)], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest_vectors(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_several_hundred_lists_are_pruned():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(60, 32))[rng.integers(0, 60, 12_000)] + 0.5 * rng.normal(size=(12_000, 32))
    x[:2000] = x[0] + 0.01 * rng.normal(size=(2000, 32))
    graph = CentreGraph.over(x, 256)
    stored = np.zeros((len(x), 256), dtype=bool)
    for i, lists in enumerate(graph.homes(x, 1.05)):
        stored[i, lists] = True
    queries = np.arange(0, len(x), 120)
    found = touched = 0
    for q, lists in zip(queries, graph.within(x[queries], graph.ratio_for(x, 10, 0.97, 1.05))):
        read = stored[:, lists].any(axis=1)
        d = ((x - x[q]) ** 2).sum(axis=1)
        d[q] = np.inf
        found += read[np.argsort(d)[:10]].sum()
        touched += read.sum()
    assert found >= 0.9 * 10 * len(queries)
    assert touched < len(x) * len(queries) / 3


def test_vectors_of_rarer_widths_take_part(spark):
    rows = [(i, [1.0, i / 10]) for i in range(6)] + [(10, [1.0, 2.0, 3.0]), (11, [1.0, 2.0, 3.0]), (12, [9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("row", F.lit("text"))
    groups = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_groups(table).collect()}
    assert groups[10] == groups[11] == (1, 10) and groups[12] == (0, 12)
    near = {r["query_id"]: r["vec_id"] for r in nearest_vectors(table, F.col("vec_id") >= 10, k=1).collect()}
    assert near == {10: 11, 11: 10}
