"""Removal of passages that a document with a smaller id already has.

Every string of ``length`` bytes has an anchor: the place inside it whose next
bytes have the smallest hash. Equal strings have equal anchors, so texts are
cut into stretches of strings with one anchor, and only stretches whose anchor
occurs more than once travel. Where they meet, suffixes are sorted by prefix
hashes, and each string learns the smallest id among its equals.

Documents are dealt to blocks and anchors to buckets, both of bounded size. A
block sends one copy of a stretch, however often it holds it. Stretches of an
anchor with very many surroundings are cut into single strings and dealt by
those, so no passage gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.llm.suffix_sort import HashCollision, PrefixHashes, SuffixSorter, spread
from galecast.session import ship_library

ANCHOR_BYTES = 20
# Text in a block of documents, and text whose anchors share a bucket.
BLOCK_BYTES = 4_000_000
BUCKET_BYTES = 8_000_000
# Strings hashed or sorted at once, which bounds the work arrays of a task.
SLICE_STRINGS = 250_000
# Stretches of one anchor that may meet in one bucket.
ANCHOR_STRETCHES = 20_000
NO_ID = np.iinfo(np.int64).max


@dataclass
class Stretches:
    """Runs of strings with one anchor; each array has one entry a run."""

    start: np.ndarray    # place of the first string in the block's text
    strings: np.ndarray  # number of strings, each one byte further
    offset: np.ndarray   # bytes from the first string's start to the anchor
    anchor: np.ndarray   # hash of the anchor's bytes
    text: np.ndarray     # hash of the whole stretch


class Block:
    """Documents of one block as a single text."""

    def __init__(self, table: pa.Table, length: int):
        column = table["text"].combine_chunks().cast(pa.large_binary())
        places = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        self.bytes, self.places = whole[places[0]:places[-1]], places - places[0]
        self.ids = table["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy()
        self.length = length

    def owners(self, start: np.ndarray) -> np.ndarray:
        """Ids of the documents that the places lie in."""
        return self.ids[np.searchsorted(self.places, start, side="right") - 1]

    def slices(self) -> Iterator[tuple[int, PrefixHashes, np.ndarray]]:
        """(first place, hashes, whether each string lies in one document) for some strings at a time."""
        last = len(self.bytes) - self.length + 1
        for begin in range(0, last, SLICE_STRINGS):
            n = min(SLICE_STRINGS, last - begin)
            inside = np.ones(n, dtype=bool)
            for end in self.places[np.searchsorted(self.places, begin, side="right"):]:
                if end - self.length + 1 >= begin + n:
                    break
                inside[max(end - self.length + 1 - begin, 0):max(end - begin, 0)] = False
            yield begin, PrefixHashes(self.bytes[begin:begin + n + self.length - 1]), inside

    def stretches(self) -> Stretches:
        parts = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2]
        reach = self.length - ANCHOR_BYTES + 1
        for begin, hashes, inside in self.slices():
            anchors = spread(hashes.all(ANCHOR_BYTES))
            # High half: what the smallest is chosen by. Low half: the place, so the first of equals wins.
            least = (anchors >> np.uint64(32) << np.uint64(32)) | np.arange(len(anchors), dtype=np.uint64)
            width = 1
            while width < reach:
                step = min(width, reach - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            new = np.ones(len(place), dtype=bool)
            new[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
            start = np.flatnonzero(new)
            strings = np.diff(start, append=len(place))
            start, strings = start[inside[start]], strings[inside[start]]
            parts.append((start + begin, strings, place[start] - start, anchors[place[start]],
                          hashes.of(start, strings + self.length - 1)))
        return Stretches(*map(np.concatenate, zip(*parts)))

    def single(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the strings at ``starts``."""
        out = [np.zeros(0, np.uint64)]
        for part in np.array_split(starts, len(starts) // 10_000 + 1):
            places = part[:, None] + np.arange(self.length)
            rows = PrefixHashes(self.bytes[places].reshape(-1))
            out.append(rows.of(np.arange(len(part)) * self.length, self.length))
        return np.concatenate(out)


def _dealt(anchors: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each anchor and the half of its hash that tells it apart there."""
    return ((anchors >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), anchors.astype(np.uint32)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where the combination of sorted columns changes."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _pieces(number: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(number, columns of its rows) for each distinct number."""
    order = np.argsort(number, kind="stable")
    starts = np.flatnonzero(_runs(number[order])) if len(order) else []
    for rows in np.split(order, starts[1:]) if len(starts) else []:
        yield int(number[rows[0]]), *[c[rows] for c in columns]


def _packed(rows: list[dict], names: list[str]) -> pa.Table:
    """Rows whose arrays travel as bytes."""
    return pa.Table.from_pydict({name: [v.tobytes() if isinstance(v, np.ndarray) else v for v in
                                        (row[name] for row in rows)] for name in names}, schema=pa.schema(
        [(name, pa.int64() if name in ("block", "bucket") else pa.binary()) for name in names]))


def _unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _known(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


ANCHOR_COLUMNS = ["bucket", "block", "anchors"]
SHARED_COLUMNS = ["block", "bucket", "shared", "crowded"]
STRETCH_COLUMNS = ["bucket", "block", "anchors", "offset", "strings", "low", "high", "hash", "text"]
SOURCE_COLUMNS = ["block", "strings", "hash", "first", "last", "source"]


def _schema(names: list[str]) -> str:
    return ", ".join(f"{n} {'long' if n in ('block', 'bucket') else 'binary'}" for n in names)


def block_anchors(table: pa.Table, length: int, buckets: int) -> pa.Table:
    """A block's anchors by bucket: one entry for each different stretch, two if the block has it twice."""
    found = Block(table, length).stretches()
    order = np.lexsort((found.text, found.anchor))
    anchor = found.anchor[order]
    first = _runs(anchor, found.text[order])
    second = np.zeros_like(first)
    second[1:] = first[:-1]
    bucket, short = _dealt(anchor[first | second], buckets)
    number = table["block"][0].as_py()
    return _packed([{"bucket": b, "block": number, "anchors": a} for b, a in _pieces(bucket, short)], ANCHOR_COLUMNS)


def shared_anchors(table: pa.Table, most: int) -> pa.Table:
    """For each block, which of its anchors in this bucket recur, and which have over ``most`` stretches."""
    lists = [np.frombuffer(a, dtype=np.uint32) for a in table["anchors"].to_pylist()]
    anchors, times = np.unique(np.concatenate(lists), return_counts=True)
    shared, crowded = anchors[times > 1], anchors[times > most]
    rows = []
    for block, own in zip(table["block"].to_pylist(), lists):
        own = np.unique(own)
        own = own[_known(own, shared)]
        if len(own):
            rows.append({"block": block, "bucket": table["bucket"][0].as_py(), "shared": own,
                         "crowded": own[_known(own, crowded)]})
    return _packed(rows, SHARED_COLUMNS)


def shared_stretches(table: pa.Table, shared: pa.Table, length: int, buckets: int) -> pa.Table:
    """A block's stretches with recurring anchors, each once with the smallest and largest id that has it."""
    if not shared.num_rows or not table.num_rows:
        return _packed([], STRETCH_COLUMNS)
    block = Block(table, length)
    found = block.stretches()
    bucket, short = _dealt(found.anchor, buckets)
    code = (bucket << 32) | short

    def codes(name: str) -> np.ndarray:
        lists = [np.frombuffer(a, dtype=np.uint32).astype(np.int64) | (b << 32)
                 for a, b in zip(shared[name].to_pylist(), shared["bucket"].to_pylist())]
        return np.sort(np.concatenate(lists))

    crowded = _known(code, codes("crowded"))
    # Single strings take their own hash as anchor and are marked by 0 strings.
    n = found.strings[crowded]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    singles = np.repeat(found.start[crowded], n) + within
    single_hash = block.single(singles)
    single_bucket, single_short = _dealt(spread(single_hash), buckets)
    usual = _known(code, codes("shared")) & ~crowded
    nothing = np.zeros(len(singles), dtype=np.int64)
    columns = [np.concatenate(pair) for pair in (
        (bucket[usual], single_bucket), (short[usual], single_short), (found.offset[usual], nothing),
        (found.strings[usual], nothing), (found.text[usual], single_hash), (found.start[usual], singles))]
    if not len(columns[0]):
        return _packed([], STRETCH_COLUMNS)
    order = np.lexsort((columns[4], columns[3], columns[1], columns[0]))
    bucket, short, offset, strings, hashes, start = [c[order] for c in columns]
    first = np.flatnonzero(_runs(bucket, short, strings, hashes))
    owner = block.owners(start)
    low, high = np.minimum.reduceat(owner, first), np.maximum.reduceat(owner, first)
    rows = []
    for b, a, o, s, h, at, least, most in _pieces(*[c[first] for c in (bucket, short, offset, strings, hashes, start)],
                                                  low, high):
        size = np.maximum(s, 1) + length - 1
        places = np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())
        rows.append({"bucket": b, "block": table["block"][0].as_py(), "anchors": a, "offset": o.astype(np.uint8),
                     "strings": s.astype(np.uint8), "low": least, "high": most, "hash": h, "text": block.bytes[places]})
    return _packed(rows, STRETCH_COLUMNS)


def smallest_owners(text: np.ndarray, places: np.ndarray, group: np.ndarray, ids: np.ndarray,
                    length: int) -> np.ndarray:
    """For each string, the smallest of the ``ids`` of equal strings in its group."""
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(_runs(group[order]))
    sizes = np.diff(starts, append=len(order))
    first = np.repeat(starts, sizes)
    # Place in the text to number of the string, to find a string's id after sorting.
    back = np.zeros(len(text), dtype=np.int64)
    back[places] = np.arange(len(places))
    for seed in count(1):
        sorter = SuffixSorter(text, length, seed)
        try:
            ordered = sorter.order(places[order], first, first + np.repeat(sizes, sizes))
            new = np.ones(len(ordered), dtype=bool)
            new[1:] = (first[1:] != first[:-1]) | ~sorter.equal(ordered[1:], ordered[:-1])
            break
        except HashCollision:
            continue
    item, runs = back[ordered], np.flatnonzero(new)
    out = np.empty(len(places), dtype=np.int64)
    out[item] = np.repeat(np.minimum.reduceat(ids[item], runs), np.diff(runs, append=len(item)))
    return out


def _texts(text: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of a text one after another, and where each begins."""
    to = np.cumsum(size) - size
    return text[np.repeat(begin - to, size) + np.arange(size.sum())], to


def first_equals(text: np.ndarray, begin: np.ndarray, size: np.ndarray, *names: np.ndarray) -> np.ndarray:
    """For each stretch, the number of the first one with its ``names`` and bytes, or its own.

    Stretches with the same names stand together and have one size.
    """
    first = np.flatnonzero(_runs(*names))
    same = np.repeat(first, np.diff(first, append=len(begin)))
    later = np.flatnonzero(same != np.arange(len(begin)))
    if len(later):
        own, starts = _texts(text, begin[later], size[later])
        other, _ = _texts(text, begin[same[later]], size[later])
        differs = np.logical_or.reduceat(own != other, starts)
        same[later[differs]] = later[differs]
    return same


def stretch_sources(table: pa.Table, length: int) -> pa.Table:
    """For each block, the strings of its stretches that a smaller id also has, and that id.

    A stretch that many blocks have is sorted once, for the smallest id among them.
    """
    anchors, offset, strings, low, high, hashes, text = [_unpacked(table[name], kind) for name, kind in (
        ("anchors", "u4"), ("offset", "u1"), ("strings", "u1"), ("low", "i8"), ("high", "i8"), ("hash", "u8"),
        ("text", "u1"))]
    block = np.repeat(table["block"].to_numpy(), [len(a) // 4 for a in table["anchors"].to_pylist()])
    n = np.maximum(strings, 1).astype(np.int64)
    begin = np.cumsum(n + length - 1) - (n + length - 1)
    order = np.lexsort((hashes, strings, offset, anchors))
    anchor_starts = np.flatnonzero(_runs(anchors[order]))
    done = np.cumsum(n[order]) - n[order]
    # Cut between anchors, after about SLICE_STRINGS strings each.
    cuts = anchor_starts[np.flatnonzero(_runs(done[anchor_starts] // SLICE_STRINGS))]
    found: list[tuple[np.ndarray, ...]] = []
    for chosen in np.split(order, cuts[1:]):
        same = first_equals(text, begin[chosen], n[chosen] + length - 1,
                            *[c[chosen] for c in (anchors, offset, strings, hashes)])
        least = low[chosen]
        np.minimum.at(least, same, low[chosen])
        kept = np.flatnonzero(same == np.arange(len(same)))
        distinct = chosen[kept]
        m = n[distinct]
        part, to = _texts(text, begin[distinct], m + length - 1)
        owner = np.repeat(np.arange(len(distinct)), m)
        step = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
        # Equal strings lie equally far before their anchor.
        group = anchors[distinct].astype(np.int64)[owner] * 64 + offset[distinct].astype(np.int64)[owner] - step
        source = smallest_owners(part, to[owner] + step, group, least[kept][owner], length)
        new = np.flatnonzero(_runs(owner, source))
        last = step[np.append(new[1:], len(step)) - 1]
        # Each stretch takes over the runs of its first equal.
        begins, ends = [np.searchsorted(kept[owner[new]], same, side=side) for side in ("left", "right")]
        many = ends - begins
        stretch = np.repeat(np.arange(len(same)), many)
        run = np.repeat(begins - np.cumsum(many) + many, many) + np.arange(many.sum())
        copied = source[new[run]] < high[chosen[stretch]]
        stretch, run = stretch[copied], run[copied]
        found.append((chosen[stretch], step[new[run]], last[run], source[new[run]]))
    row, first, last, source = map(np.concatenate, zip(*found))
    return _packed([{"block": b, "strings": s, "hash": h, "first": f.astype(np.uint8), "last": z.astype(np.uint8),
                     "source": i} for b, s, h, f, z, i in _pieces(
                         block[row], strings[row], hashes[row], first, last, source)], SOURCE_COLUMNS)


def without_copies(table: pa.Table, sources: pa.Table, length: int) -> pa.Table:
    """A block's documents with the spans that smaller ids already have, and what is left of the text."""
    block = Block(table, length)
    change = np.zeros(len(block.bytes) + 1, dtype=np.int32)
    if sources.num_rows:
        strings, hashes, first, last, source = [_unpacked(sources[name], kind) for name, kind in (
            ("strings", "u1"), ("hash", "u8"), ("first", "u1"), ("last", "u1"), ("source", "i8"))]
        order = np.argsort(hashes, kind="stable")
        single = strings[order] == 0

        def mark(start: np.ndarray, own: np.ndarray, rows: np.ndarray) -> None:
            """Cover the strings that ``rows`` name for each place whose hash ``own`` they have."""
            begin, end = [np.searchsorted(hashes[rows], own, side=s) for s in ("left", "right")]
            n = end - begin
            row = rows[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())]
            at = np.repeat(start, n)
            copied = source[row] < block.owners(at)
            row, at = row[copied], at[copied]
            np.add.at(change, at + first[row], 1)
            np.add.at(change, at + last[row] + length, -1)

        found = block.stretches()
        mark(found.start, found.text, order[~single])
        if single.any():
            for begin, prefix, inside in block.slices():
                own = prefix.all(length)
                start = np.flatnonzero(inside & _known(own, hashes[order[single]]))
                mark(start + begin, own[start], order[single])
    removed = np.cumsum(change[:-1], dtype=np.int32) > 0
    spans, kept = [], []
    for a, b in zip(block.places, block.places[1:]):
        gone = removed[a:b]
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)) if gone.any() else np.zeros(0, int)
        spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
        kept.append(block.bytes[a:b][~gone].tobytes())
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.table({"doc_id": table["doc_id"], "removed": pa.array(spans, pa.list_(span)),
                     "kept": pa.array(kept, pa.binary())})


def remove_repeated_passages(documents: DataFrame, length: int = 50, most: int = ANCHOR_STRETCHES) -> DataFrame:
    """(doc_id, removed, kept): each text without the passages that a smaller ``doc_id`` already has.

    Texts count as UTF-8 bytes. Every byte covered by a string of ``length``
    bytes that also starts in a document with a smaller id goes; what is left
    is ``kept``, as bytes, because a passage may start inside a character.
    ``removed`` lists the spans (``start``, ``end``) of a text that went, in
    order. A null text counts as empty. Documents with a null id come after all
    others; rows that repeat an id take nothing from each other. Only
    ``doc_id`` and ``text`` are read. ``length`` is 28 to 80.
    """
    ship_library(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)))
    # All three steps over the texts group them alike, so Spark shuffles them once.
    blocks = texts.groupBy("block")
    anchors = blocks.applyInArrow(lambda t: block_anchors(t, length, buckets), _schema(ANCHOR_COLUMNS))
    shared = anchors.groupBy("bucket").applyInArrow(lambda t: shared_anchors(t, most), _schema(SHARED_COLUMNS))
    stretches = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        lambda t, s: shared_stretches(t, s, length, buckets), _schema(STRETCH_COLUMNS))
    sources = stretches.groupBy("bucket").applyInArrow(lambda t: stretch_sources(t, length), _schema(SOURCE_COLUMNS))
    return blocks.cogroup(sources.groupBy("block")).applyInArrow(
        lambda t, s: without_copies(t, s, length),
        "doc_id long, removed array<struct<start: long, end: long>>, kept binary")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder, its size in bytes, what earlier documents already have, and a digest of the rest."""
    found = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_removed", gone).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
