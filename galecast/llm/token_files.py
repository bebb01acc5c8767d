"""Token files: a corpus as entropy-coded ids in document order.

A token file is a Parquet folder with one row per block of about half a
million ids. Blocks hold whole documents in ascending ``doc_id``, are coded
with one frequency table that all share (``rans.py``), carry checkpoints and a
checksum, and can be decoded in any order on any machine.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.llm.rans import FrequencyTable, decode_block, encode_block
from galecast.llm.storage import Scratch
from galecast.llm.tokens import default_tokenizer, tokenizer_text, utf8_slices, word_encoder
from galecast.session import ship_library

BLOCK_IDS = 1 << 19
END_ID = 1

_DOCUMENTS = "part int, part_offset long, doc_ids array<long>, lengths array<int>"


def _blocks_of_ids(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encoded documents in ascending id order, as blocks of plain 16- or 32-bit ids."""
    spec = tokenizer_text(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec)
        kind = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        end = np.array([end_id], dtype="<u4").tobytes()
        part, offset, held = TaskContext.get().partitionId(), 0, 0
        doc_ids, packed = [], []

        def block():
            ids = np.frombuffer(b"".join(packed), dtype="<u4")
            lengths = [len(p) // 4 for p in packed]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([offset], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int32())),
                 pa.array([ids.astype(kind).tobytes()], pa.binary())],
                names=["part", "part_offset", "doc_ids", "lengths", "ids"]), len(ids)

        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for run in utf8_slices(batch.column(1)):
                for text in run:
                    doc_ids.append(next(names))
                    packed.append(encoder.encode(text or b"") + end)
                    held += len(packed[-1]) // 4
                    if held >= BLOCK_IDS:
                        row, n = block()
                        yield row
                        offset, held = offset + n, 0
                        doc_ids, packed = [], []
        if packed:
            yield block()[0]

    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(encode, f"{_DOCUMENTS}, ids binary")


def _id_counts(blocks: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs; at most ``size`` counts reach the driver."""
    kind = "<u2" if size <= 1 << 16 else "<u4"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_py(), dtype=kind), minlength=size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["id", "n"])

    rows = blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(size, dtype=np.int64)
    for i, n in rows:
        counts[i] = n
    return counts


def write_token_file(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id`` and ``text`` of ``documents`` and write them as a new token file at ``path``.

    Every document ends with ``end_id``; a null text is only that id.
    Documents follow in ascending ``doc_id``, nulls first; rows that repeat an
    id stay, next to each other. Without documents the file has no blocks.
    """
    spark = documents.sparkSession
    ship_library(spark)
    scratch = Scratch(spark, "token-blocks")
    blocks = scratch.store(_blocks_of_ids(documents, tokenizer, end_id), "ids")
    size = word_encoder(tokenizer_text(tokenizer)).tokenizer.get_vocab_size(with_added_tokens=True)
    counts = _id_counts(blocks, size)
    kind = "<u2" if size <= 1 << 16 else "<u4"

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(counts)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = np.frombuffer(row.column("ids")[0].as_py(), dtype=kind).astype("<u4")
                payload, checkpoints = encode_block(ids, table)
                yield pa.RecordBatch.from_arrays(
                    [*row.columns[:4], pa.array([zlib.crc32(ids.tobytes())], pa.int64()),
                     pa.array([payload], pa.binary()), pa.array([checkpoints], pa.binary())],
                    names=[*row.schema.names[:4], "checksum", "payload", "checkpoints"])

    coded = blocks.mapInArrow(code, f"{_DOCUMENTS}, checksum long, payload binary, checkpoints binary")
    coded.write.mode("errorifexists").option("compression", "none").parquet(f"{path}/blocks")
    frequencies = spark.createDataFrame([(counts.tobytes(),)], "counts binary").coalesce(1)
    frequencies.write.mode("errorifexists").parquet(f"{path}/frequencies")
    scratch.drop("ids")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: (doc_id, start, n_tokens, ids).

    ``start`` is the number of ids in all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers. A damaged block raises an error.
    """
    ship_library(spark)
    counts = np.frombuffer(spark.read.parquet(f"{path}/frequencies").first()["counts"], dtype=np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(counts)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = decode_block(row["payload"], row["checkpoints"], sum(row["lengths"]), table)
                data = memoryview(ids.astype("<u4").tobytes())
                if zlib.crc32(data) != row["checksum"]:
                    raise ValueError(f"damaged block at id {row['part_offset']} of part {row['part']}")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(np.full(len(ends), row["part"], dtype=np.int32)),
                     pa.array(starts + row["part_offset"]), pa.array(ends - starts),
                     pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "part", "offset", "n_tokens", "ids"])

    documents = blocks.mapInArrow(decode, "doc_id long, part int, offset long, n_tokens long, ids binary")
    # One row per write task, so the running total and its broadcast stay small whatever the corpus holds.
    totals = blocks.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return documents.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("_before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents of a folder as a token file and report what the file holds for each."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    path = Scratch(spark, "token-file").root
    write_token_file(documents, default_tokenizer("word_bpe_49k.json"), path)
    return read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
