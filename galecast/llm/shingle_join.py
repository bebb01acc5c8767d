"""Exact set-similarity join of documents on word shingles, by partition and enumeration.

Documents are compared by the Jaccard similarity of their sets of word n-grams.
Two sets that are similar enough have close sizes and differ in few elements.
So sizes are cut into bands, and within a band the domain of shingles is
partitioned: with more partitions than the allowed differences can spoil, two
similar sets must agree on at least one. Each partition is cut into three parts
of which any two form a signature, so one difference inside it still leaves
a shared signature. Only documents that share a signature are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.llm.components import connected_components, linked_groups
from galecast.llm.storage import Scratch
from galecast.llm.tokens import utf8_slices
from galecast.session import ship_library

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(8).integers(0, 1 << 64, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SLICE_BYTES = 1_000_000

# Up to this many candidate documents are looked up by a broadcast of their ids (8 MB).
BROADCAST_IDS = 1_000_000
# Texts with one signature whose sketches are compared in memory (a few MB).
MOST_SKETCHES = 20_000
# Texts of one family that are compared in one block.
BLOCK_TEXTS = 500


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x5851F42D4C957F2D, dtype=np.uint64))


_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word n-grams.

    Words are runs of bytes that are not ASCII white space, A-Z in lower case.
    A text of fewer than ``n`` words has its whole sequence as its only
    element; a text without words has none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    if not len(data):
        return [np.empty(0, np.uint64) for _ in texts]
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    powers = _powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers)])
    # Taking the word's place out of its sum would need a division; the last power of each word does as well.
    lengths = ends - starts
    inverse = _inverse_powers(len(data))
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts] + lengths.astype(np.uint64))
    borders = np.cumsum([0, *(len(t) + 1 for t in texts)])
    of_text = np.searchsorted(starts, borders)
    grams = np.zeros(max(len(words) - n + 1, 0), dtype=np.uint64)
    for k in range(n):
        grams = _mixed(grams * np.uint64(3) + words[k:k + len(grams)])
    out = []
    for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            whole = np.array([b - a], dtype=np.uint64)
            for w in words[a:b]:
                whole = _mixed(whole * np.uint64(5) + w)
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _inverse_powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, pow(0x5851F42D4C957F2D, -1, 1 << 64), dtype=np.uint64))


class Bands:
    """Size bands of sets for similarities from ``percent`` / 100 on, and each band's partitions."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lows, self.parts = [1], []

    def _extend(self) -> None:
        low = self.lows[-1]
        high = max(low, low * 10_000 // self.percent ** 2)
        # |a| + |b| - 2 |a & b| for two sets of at most ``high`` elements that are just similar enough.
        differences = 2 * high * (100 - self.percent) // (100 + self.percent)
        # One difference spoils no partition, two do; spare partitions make up for signatures that are left out.
        needed = differences // 2 + 1
        self.parts.append((needed + max(1, needed // 8), max(1, needed // 8)) if differences else (0, 0))
        self.lows.append(high + 1)

    def of(self, size: int) -> list[int]:
        """The band of a size, and the next one if a similar set can lie there."""
        largest = size * 100 // self.percent
        while self.lows[-1] <= largest:
            self._extend()
        band = int(np.searchsorted(self.lows, size, side="right")) - 1
        return [band, band + 1] if self.lows[band + 1] <= largest else [band]


# Signatures of fewer shingles than this are left out where the spare partitions allow it.
SMALL = 2


def signatures(elements: np.ndarray, bands: Bands) -> np.ndarray:
    """Signatures of a sorted set, one of which every similar set with other elements shares.

    A partition is small if any of its three signatures covers fewer than
    ``SMALL`` elements. Similar sets agree on more partitions than there are
    spare ones, so a set with no more small partitions than that can leave their
    small signatures out. They would bring together unrelated sets.
    """
    out = []
    for band in bands.of(len(elements)):
        partitions, spare = bands.parts[band]
        if not partitions:
            continue
        # Sorted hashes fall into ascending cells, so a cell's sum is a difference of running sums.
        borders = (np.arange(1, 3 * partitions, dtype=np.float64) * (2.0 ** 64 / (3 * partitions))).astype(np.uint64)
        places = np.concatenate([[0], np.searchsorted(elements, borders), [len(elements)]])
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(elements))])
        sums = (running[places[1:]] - running[places[:-1]]).reshape(-1, 3)
        counts = np.diff(places).reshape(-1, 3)
        number = np.arange(3 * partitions, dtype=np.uint64).reshape(-1, 3) + np.uint64(band << 32)
        keys = _mixed(_mixed(sums + np.roll(sums, 1, axis=1)) + number)
        small = counts + np.roll(counts, 1, axis=1) < SMALL
        out.append(keys[~small] if small.any(axis=1).sum() <= spare else keys.ravel())
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _sets_of(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    names = iter(batch.column(0).to_pylist())
    for run in utf8_slices(batch.column(1), _SLICE_BYTES):
        for elements in shingle_sets([t or b"" for t in run], n):
            yield next(names), elements


def _fingerprint(elements: np.ndarray) -> int:
    """Signed 64-bit hash of a set; sets with equal fingerprints count as equal."""
    return int((_mixed(elements).sum() + np.uint64(len(elements))).astype(np.int64)) if len(elements) else 0


def sketch(elements: np.ndarray) -> bytes:
    """Counts (15 at most, two to a byte) of a set's elements in 64 to 4096 equal ranges of the hash domain."""
    bits = min(max((len(elements) // 8).bit_length(), 6), 12)
    places = (elements >> np.uint64(64 - bits)).astype(np.int64)
    counts = np.minimum(np.bincount(places, minlength=1 << bits), 15).astype(np.uint8)
    return (counts[::2] << 4 | counts[1::2]).tobytes()


def _counts(sketches: pa.Array, width: int) -> np.ndarray:
    """The counts of sketches, each summed to ``width`` ranges, one row per sketch.

    Sums end at 15 like the counts of a coarse sketch, so a set has the same counts whatever its sketch's resolution.
    """
    out = np.empty((len(sketches), width), dtype=np.int16)
    lengths = pc.binary_length(sketches).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        pairs = np.frombuffer(sketches.take(pa.array(rows)).buffers()[2], np.uint8)[:len(rows) * length]
        halves = np.stack([pairs >> 4, pairs & 15], axis=1).reshape(len(rows), width, -1)
        out[rows] = np.minimum(halves.sum(axis=2, dtype=np.int16), 15)
    return out


def _near(counts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets ``a`` and ``b`` (rows of ``counts``) differ in their counts by no more than similar sets can."""
    step = max(1, 4_000_000 // counts.shape[1])
    apart = [np.abs(counts[a[i:i + step]] - counts[b[i:i + step]]).sum(axis=1, dtype=np.int64)
             for i in range(0, len(a), step)]
    return np.concatenate([np.empty(0, np.int64), *apart]) * (100 + percent) <= (100 - percent) * (sizes[a] + sizes[b])


def plausible_groups(keys: np.ndarray, sizes: np.ndarray, sketches: pa.Array, percent: int) -> np.ndarray:
    """For sets in ascending order of ``keys``: the place of one set that stands for each set's plausible group.

    Sets of one key are in a group if links between sketches that similar sets
    can have connect them. The counts of two sets differ by at most the number
    of elements that only one of them has, so no similar pair is parted. All
    keys are worked on together: in each turn the next set of every key is
    compared with those of its key that are not in its group yet.
    """
    place = np.arange(len(keys))
    if not len(keys):
        return place
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    members = np.diff(np.append(starts, len(keys)))
    # Sketches of different resolution are compared at the coarsest of their key.
    narrowest = np.minimum.reduceat(pc.binary_length(sketches).to_numpy(), starts)
    for length in np.unique(narrowest[members > 1]):
        chosen = (members > 1) & (narrowest == length)
        rows = np.flatnonzero(np.repeat(chosen, members))
        counts, size = _counts(sketches.take(pa.array(rows)), 2 * int(length)), sizes[rows]
        many = members[chosen]
        key = np.repeat(np.arange(len(many)), many)
        ends = np.cumsum(many)
        label = np.arange(len(rows))
        waiting, pivot = np.arange(len(rows)), (ends - many)[key]
        while len(waiting):
            apart = label[waiting] != label[pivot]
            unfinished = np.bincount(key[waiting[apart]], minlength=len(many)) > 0
            going_on = unfinished[key[waiting]]
            waiting, pivot, apart = waiting[going_on], pivot[going_on], apart[going_on]
            later = apart & (waiting > pivot)
            near = _near(counts, size, waiting[later], pivot[later], percent)
            joins = np.zeros(len(rows), dtype=bool)
            joins[label[waiting[later][near]]] = True
            moved = joins[label[waiting]]
            label[waiting[moved]] = label[pivot[moved]]
            pivot = pivot + 1
            left = pivot < ends[key[waiting]]
            waiting, pivot = waiting[left], pivot[left]
        place[rows] = rows[label]
    return place


def _document_rows(documents: DataFrame, n: int) -> DataFrame:
    """(doc_id, n_shingles, node, sketch) of every document; ``node`` is the fingerprint of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(name, len(e), _fingerprint(e), sketch(e)) for name, e in _sets_of(batch, n)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows
                                             else [pa.array([], k) for k in kinds],
                                             names=["doc_id", "n_shingles", "node", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, node long, sketch binary")


def _signature_rows(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """(sig, node) for every signature of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()

        def rows(nodes: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
            node = np.repeat(np.array(nodes, np.int64), [len(k) for k in keys])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(node)],
                                              names=["sig", "node"])

        for batch in batches:
            nodes, keys, held = [], [], 0
            for _, elements in _sets_of(batch, n):
                node = _fingerprint(elements)
                # Copies inside a task need their signatures once.
                if node in seen or not len(elements):
                    continue
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(node)
                nodes.append(node)
                keys.append(signatures(elements, bands))
                held += len(keys[-1])
                if held > 500_000:
                    yield rows(nodes, keys)
                    nodes, keys, held = [], [], 0
            if nodes:
                yield rows(nodes, keys)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "sig long, node long")


def _plausible_links(shared: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that keep together the texts of each signature whose sketches allow them to be similar."""
    sketches = members.groupBy("node").agg(F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"))

    def links(rows: pa.RecordBatch, together: bool = False) -> pa.RecordBatch:
        sig, node, size = (rows.column(i).to_numpy() for i in range(3))
        place = np.zeros(len(sig), np.int64) if together else plausible_groups(sig, size, rows.column(3), percent)
        tied = np.stack([node, node[place]], axis=1)
        tied = np.unique(tied[tied[:, 0] != tied[:, 1]], axis=0)
        return pa.RecordBatch.from_arrays([pa.array(tied[:, 0]), pa.array(tied[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, crowded = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            sig = rows.column(0).to_numpy()
            if crowded is not None:
                more = int(np.searchsorted(sig, crowded, side="right"))
                yield links(rows.slice(0, more), together=True)
                if more == len(sig):
                    rest = rows.slice(0, 1)
                    continue
                rows, sig, crowded = rows.slice(more), sig[more:], None
            # The last signature may go on in the next batch.
            done = int(np.searchsorted(sig, sig[-1]))
            yield links(rows.slice(0, done))
            rest = rows.slice(done)
            if rest.num_rows > MOST_SKETCHES:
                # Too many to compare here: tie them all together, which parts no pair either.
                yield links(rest, together=True)
                rest, crowded = rest.slice(0, 1), sig[-1]
        if rest is not None:
            yield links(rest, together=crowded is not None)

    rows = shared.join(sketches, "node").select("sig", "node", "n_shingles", "sketch")
    return rows.repartition("sig").sortWithinPartitions("sig", "node").mapInArrow(run, "a long, b long").where("a <> b")


def _set_rows(documents: DataFrame, n: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, elements in _sets_of(batch, n):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_fingerprint(elements)], pa.int64()),
                     pa.array([elements.view(np.int64)], pa.list_(pa.int64()))], names=["node", "elements"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "node long, elements array<long>")


def _candidate_sets(documents: DataFrame, members: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """(node, elements) of each text in ``nodes``, from one document that has it."""
    ids = members.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("_id")).select("_id").persist()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    wanted = documents.select(F.col("doc_id").cast("long"), "text").join(
        ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return _set_rows(wanted, n).join(nodes, "node", "left_semi").dropDuplicates(["node"])


def common_elements(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes of sorted sets."""
    sizes = [len(s) for s in sets]
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[sizes[0], both], [both, sizes[1]]], dtype=np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Elements of a single set only count on the diagonal.
    number = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    owner, column = owner[shared], number[column[shared]]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int((count > 1).sum()), 4096):
        here = (column >= start) & (column < start + 4096)
        part = np.zeros((len(sets), min(4096, int(column.max()) + 1 - start)), dtype=np.float32)
        part[owner[here], column[here] - start] = 1
        out += part @ part.T
    np.fill_diagonal(out, sizes)
    return out


def _links_in_families(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar texts of each family, from exact comparison.

    A family larger than ``BLOCK_TEXTS`` is cut into blocks that meet in pairs,
    so no task holds more than two. Each meeting returns one link per text at
    most, never its pairs.
    """
    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("_blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    placed = (sets.join(families.join(sizes, "component"), "node")
              .withColumns({"_mine": mine, "_other": F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))})
              .select("component", F.least("_mine", "_other").alias("low"), F.greatest("_mine", "_other").alias("high"),
                      "node", "elements"))
    keys = ["component", "low", "high"]

    def links(nodes: list[int], held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        both = common_elements(held)
        size = both.diagonal()
        similar = 100 * both >= percent * (size[:, None] + size - both)
        # Linked texts also link to themselves, so that a group's rows and columns are the same texts.
        np.fill_diagonal(similar, False)
        np.fill_diagonal(similar, similar.any(axis=1))
        names = np.array(nodes, dtype=np.int64)
        groups = [names[rows] for rows, _ in linked_groups(similar)]
        a = np.concatenate(groups) if groups else names[:0]
        return a, np.concatenate([np.full(len(g), g.min()) for g in groups]) if groups else names[:0]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, held = None, [], []
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            families_here = zip(*(batch.column(i).to_pylist() for i in range(4)))
            for (*key, node), elements in zip(families_here, batch.column(4)):
                if key != current:
                    if len(nodes) > 1:
                        found.append(links(nodes, held))
                    current, nodes, held = key, [], []
                nodes.append(node)
                held.append(elements.values.to_numpy())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b"])
                found = []
        if len(nodes) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in links(nodes, held)], names=["a", "b"])

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked by similar texts.

    Two documents link when 100 * (size of intersection) >= ``percent`` * (size
    of union) for their sets of word ``n``-grams; ``component_id`` is the smallest
    ``doc_id`` reachable by links. A null text, or one without words, has an
    empty set and no links; one of fewer than ``n`` words has its whole sequence
    as single element. Rows that repeat a ``doc_id`` stay, each with its own
    text's group; a null ``doc_id`` gets the group of its text.
    """
    spark = documents.sparkSession
    ship_library(spark)
    scratch = Scratch(spark, "similar-documents")
    members = scratch.store(_document_rows(documents, n), "documents")
    by_sig = Window.partitionBy("sig")
    # Most signatures belong to a single text and end here. They are read once, so they are not stored.
    shared = (_signature_rows(documents, n, percent)
              .withColumns({"_first": F.min("node").over(by_sig), "_last": F.max("node").over(by_sig)})
              .where("_first < _last").select("sig", "node"))
    # Texts that may be similar, directly or through others, form a family.
    families = scratch.store(
        connected_components(_plausible_links(shared, members, percent), scratch, "candidates"), "families")
    sets = _candidate_sets(documents, members, families.select("node"), n)
    links = scratch.store(_links_in_families(sets, families, percent), "links")
    groups = connected_components(links, scratch, "groups")
    placed = members.drop("sketch").join(groups, "node", "left").withColumn("_group", F.coalesce("component", "node"))
    first = placed.where("n_shingles > 0").groupBy("_group").agg(F.min("doc_id").alias("_first"))
    return placed.join(first, "_group", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("_first")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of a folder that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), n=3, percent=90)
