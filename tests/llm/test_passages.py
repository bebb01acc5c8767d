"""Repeated passages and their suffix sort, against plain searches over small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from galecast.llm import repeated_passages, suffix_sort
from galecast.llm.repeated_passages import remove_repeated_passages


def plain_removal(rows, length=50):
    """(doc_id, kept bytes, number of spans) by looking up every string of every text."""
    order = {doc: float("inf") if doc is None else doc for doc, _ in rows}
    least = {}
    for doc, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            key = data[at:at + length]
            least[key] = min(least.get(key, order[doc]), order[doc])
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if least[data[at:at + length]] < order[doc]:
                gone[at:at + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, bytes(c for c, g in zip(data, gone) if not g), spans))
    return sorted(out, key=repr)


def made_up_texts():
    rng = random.Random(5)
    words = ["storm", "hail", "größe", "river", "a", "county", "naïve", "roof"]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared, other = prose(30), prose(12)
    rows = [(i, prose(rng.randint(0, 60)) + (shared if i % 3 == 0 else "") + prose(20) + (other if i % 4 == 0 else ""))
            for i in range(40)]
    edge = "x" + prose(40).replace("ß", "s")
    rows += [(50, edge[:50]), (51, "-" + edge[:50] + "-"), (52, edge[:49]), (53, "=" * 300), (54, "=" * 120),
             (55, None), (56, ""), (57, rows[3][1]), (58, rows[3][1]), (58, rows[3][1]), (None, rows[6][1] + "end"),
             (49, prose(4000)), (60, prose(5) + rows[9][1][3:])]
    return rows


@pytest.mark.parametrize("most", [20_000, 2])
def test_removal_matches_plain_search(spark, monkeypatch, most):
    # Small blocks and buckets, so that copies meet from several of them.
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 9000)
    rows = made_up_texts()
    documents = spark.createDataFrame([(d, t, "old") for d, t in rows], "doc_id long, text string, kept string")
    found = remove_repeated_passages(documents, most=most).collect()
    got = sorted([(r["doc_id"], bytes(r["kept"]), len(r["removed"])) for r in found], key=repr)
    assert got == plain_removal(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffixes_sort_within_their_groups():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 3000).astype(np.uint8)
    places = rng.permutation(2900)
    first = np.where(np.arange(2900) < 700, 0, 700)
    end = np.where(first == 0, 700, 2900)
    sorter = suffix_sort.SuffixSorter(text, 12)
    ordered = sorter.order(places, first, end)
    for a, b in ((0, 700), (700, 2900)):
        keys = [text[p:p + 12].tobytes() for p in ordered[a:b]]
        assert keys == sorted(text[p:p + 12].tobytes() for p in places[a:b])


def test_collisions_are_noticed():
    text = np.frombuffer(b"abcabd", dtype=np.uint8)
    sorter = suffix_sort.SuffixSorter(text, 3)
    sorter.hashes.prefix[:] = 0
    with pytest.raises(suffix_sort.HashCollision):
        sorter.equal(np.array([0]), np.array([3]))


def test_a_stretch_of_many_blocks_is_sorted_once(monkeypatch):
    rng = random.Random(3)
    passage = " ".join(rng.choice(["hail", "wind", "roof", "river"]) for _ in range(60))
    blocks = [pa.table({"doc_id": [10 - i], "text": [passage], "block": [i]}) for i in range(10)]
    anchors = pa.concat_tables([repeated_passages.block_anchors(b, 50, 1) for b in blocks])
    shared = repeated_passages.shared_anchors(anchors, 20_000)
    stretches = pa.concat_tables([repeated_passages.shared_stretches(
        b, shared.filter(pc.equal(shared["block"], i)), 50, 1) for i, b in enumerate(blocks)])
    sorted_strings, search = [], repeated_passages.smallest_owners
    monkeypatch.setattr(repeated_passages, "smallest_owners", lambda text, places, *rest: (
        sorted_strings.append(len(places)) or search(text, places, *rest)))
    sources = repeated_passages.stretch_sources(stretches, 50)
    assert sum(sorted_strings) == len(passage) - 49
    # Document 1, in the last block, is the first to have the passage.
    assert sorted(sources["block"].to_pylist()) == list(range(9))
    assert {i for s in sources["source"].to_pylist() for i in np.frombuffer(s, dtype=np.int64)} == {1}


def test_stretches_with_one_hash_but_other_bytes_stay_apart():
    text = np.frombuffer(b"hailhailwindhail", dtype=np.uint8)
    begin, size, name = np.arange(0, 16, 4), np.full(4, 4), np.zeros(4, dtype=np.int64)
    assert repeated_passages.first_equals(text, begin, size, name).tolist() == [0, 0, 2, 0]
