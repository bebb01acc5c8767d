"""BPE encoding that encodes passages shared by documents once, and exact decoding.

A rolling hash over the last bytes cuts each text into chunks, so a passage
that recurs in other documents is cut alike wherever it stands. Each task keeps
the ids of the chunks it has met. A cut may fall where the tokenizer would not
stop, so the ids next to it are not trusted: the text around each join is
encoded again between the nearest places on both sides where the encodings of
the parts and of the whole must agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.llm.tokens import (
    BYTE_SPLIT, Encoder, default_tokenizer, id_lists, release_memory, token_bytes, tokenizer_text, utf8_slices)
from galecast.session import ship_library

WINDOW_BYTES = 32
MEAN_CHUNK_BYTES = 1024
# Chunk ids kept per task, in bytes, and pieces of words; older ones are forgotten beyond it.
CHUNK_CACHE_BYTES = 8_000_000
TASK_PIECES = 50_000
ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def _byte_values() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


def chunk_cuts(text: bytes, values: np.ndarray, mean: int = MEAN_CHUNK_BYTES) -> list[int]:
    """Ascending cut positions inside ``text``, each decided by the ``WINDOW_BYTES`` bytes before it."""
    if len(text) <= WINDOW_BYTES:
        return []
    sums = np.cumsum(values[np.frombuffer(text, dtype=np.uint8)])
    window = sums[WINDOW_BYTES:] - sums[:-WINDOW_BYTES]
    return (np.flatnonzero(window < np.uint64((1 << 64) // mean)) + WINDOW_BYTES + 1).tolist()


def agreed_span(chunk: bytes) -> tuple[int, int]:
    """First and last place in a chunk where any tokenization must cut; (-1, -1) if there are none.

    These are spaces between two bytes of ASCII letters or digits: no token
    spans them, whatever stands before or after the chunk.
    """
    found = []
    for step in (1, -1):
        at = chunk.find(b" ", 1) if step > 0 else chunk.rfind(b" ", 0, len(chunk) - 1)
        while 0 < at < len(chunk) - 1 and not (chunk[at - 1:at].isalnum() and chunk[at + 1:at + 2].isalnum()):
            at = chunk.find(b" ", at + 1) if step > 0 else chunk.rfind(b" ", 0, at)
        if not 0 < at < len(chunk) - 1:
            return -1, -1
        found.append(at)
    return found[0], found[1]


class ChunkEncoder:
    """Encodes texts from the stored ids of their chunks and repaired joins."""

    def __init__(self, encoder: Encoder, mean: int = MEAN_CHUNK_BYTES):
        self.encoder, self.mean, self.values = encoder, mean, _byte_values()
        self.chunks: dict[bytes, tuple[int, int, bytes]] = {}
        self.held = self.reused = 0

    def _chunk(self, chunk: bytes) -> tuple[int, int, bytes]:
        known = self.chunks.get(chunk)
        if known is None:
            start, end = agreed_span(chunk)
            known = (start, end, self.encoder.encode(chunk[start:end]) if start < end else b"")
            if self.held > CHUNK_CACHE_BYTES:
                self.chunks.clear()
                self.held = 0
            self.chunks[chunk] = known
            self.held += len(chunk) + len(known[2]) + 200
        else:
            self.reused += 1
        return known

    def encode(self, text: bytes) -> bytes:
        cuts = chunk_cuts(text, self.values, self.mean)
        if not cuts or any(s in text for s in self.encoder.special):
            return self.encoder.encode(text)
        out, join_start = [], 0
        for begin, stop in zip([0, *cuts], [*cuts, len(text)]):
            start, end, ids = self._chunk(text[begin:stop])
            if start < end:
                # The join reaches from the last agreed place before the cut to the first one after it.
                out.append(self.encoder.encode(text[join_start:begin + start]))
                out.append(ids)
                join_start = begin + end
        out.append(self.encoder.encode(text[join_start:]))
        return b"".join(out)


def encoded_batch(encoder: ChunkEncoder, pieces: list[bytes], texts: pa.Array) -> pa.StructArray:
    """Ids and decoded text of each text; copies that follow each other are encoded once."""
    parts = []
    for part in utf8_slices(texts):
        ids, decoded = [], []
        for text, copies in groupby(part):
            packed = encoder.encode(text or b"")
            whole = b"".join(map(pieces.__getitem__, memoryview(packed).cast("I"))).decode("utf-8", errors="replace")
            for _ in copies:
                ids.append(packed)
                decoded.append(whole)
        parts.append(pa.StructArray.from_arrays([id_lists(ids), pa.array(decoded, pa.string())], ["ids", "decoded"]))
    return pa.concat_arrays(parts) if parts else pa.array([], ENCODED)


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with ``ids`` (array of int) and ``decoded`` (the text those ids stand for).

    ``tokenizer`` is the path of a byte-level BPE tokenizer file; no special
    ids are added. A null text counts as empty: no ids, empty decoded text.
    Copies of a text that follow each other, as in a mix, are encoded once.
    Columns of these names are replaced, all others kept; repeated rows stay.
    """
    ship_library(documents.sparkSession)
    spec = tokenizer_text(tokenizer)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(Encoder(spec, BYTE_SPLIT, lower=False, limit=TASK_PIECES))
        pieces = token_bytes(encoder.encoder.tokenizer)
        for texts in batches:
            yield encoded_batch(encoder, pieces, texts)
        del encoder, pieces
        release_memory()

    both = F.arrow_udf(run, "struct<ids: array<int>, decoded: string>").asNondeterministic()
    return (documents.drop("_encoded").withColumn("_encoded", both("text"))
            .withColumns({"ids": F.col("_encoded.ids"), "decoded": F.col("_encoded.decoded")}).drop("_encoded"))


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder, the number of its ids and SHA-256 digests of ids and decoded text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_and_decode(documents, default_tokenizer("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
