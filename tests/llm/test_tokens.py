"""Encoders, chunked encoding, token files and token counts against the tokenizers library."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from galecast.llm.chunked_encoding import ChunkEncoder, encode_and_decode, encoded_batch
from galecast.llm.rans import FrequencyTable, decode_block, decode_part, encode_block
from galecast.llm.storage import Scratch
from galecast.llm.token_counts import length_histogram, limit_totals
from galecast.llm.token_files import read_token_file, write_token_file
from galecast.llm.tokens import byte_encoder, default_tokenizer, token_bytes, tokenizer_text, word_encoder

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"
PARTS = [" ", "  ", "\n", "'s", "don't", "DON'T", "É", "é", "İ", "ß", "Σ", "\xa0", "\x1c", "\x85", "漢字", "🙂",
         "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "123", "٣", "word,", "...", "=", "̸", "‍", "a", "B", "'"]


def library_ids(name, text):
    return Tokenizer.from_file(default_tokenizer(name)).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("make, name", [(byte_encoder, BYTE), (word_encoder, WORD)])
def test_encoder_equals_library(make, name):
    encoder = make(tokenizer_text(default_tokenizer(name)))
    library = Tokenizer.from_file(default_tokenizer(name))
    rnd = random.Random(4)
    for _ in range(3000):
        text = "".join(rnd.choice(PARTS) for _ in range(rnd.randint(0, 9)))
        ids = np.frombuffer(encoder.encode(text.encode()), dtype="<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text


def test_chunk_joins_agree_with_whole_text():
    encoder = byte_encoder(tokenizer_text(default_tokenizer(BYTE)))
    chunked, rnd = ChunkEncoder(encoder, mean=20), random.Random(9)
    passage = " ".join(rnd.choice(["storm", "hail,", "the", "wind's", "42", "Ñandú"]) for _ in range(300))
    for i in range(20):
        text = f"{i} start {passage[i * 3:]} {rnd.choice(PARTS)} {passage}".encode()
        assert chunked.encode(text) == encoder.encode(text)
    assert chunked.reused > 1000


def test_copies_in_a_row_are_encoded_once(monkeypatch):
    encoder, asked = byte_encoder(tokenizer_text(default_tokenizer(BYTE))), []
    chunked = ChunkEncoder(encoder)
    monkeypatch.setattr(chunked, "encode", lambda text: asked.append(text) or encoder.encode(text))
    texts = ["hail", "hail", None, None, "", "wind", "hail"]
    found = encoded_batch(chunked, token_bytes(encoder.tokenizer), pa.array(texts)).to_pylist()
    assert [r["decoded"] for r in found] == [t or "" for t in texts]
    assert [r["ids"] for r in found] == [library_ids(BYTE, t or "") for t in texts]
    assert asked == [b"hail", b"", b"", b"wind", b"hail"]


def test_coder_round_trip_and_checkpoints():
    ids = (np.random.default_rng(1).zipf(1.3, 600_000) % 5000).astype(np.uint32)
    table = FrequencyTable(np.bincount(ids, minlength=5000))
    for n in (0, 1, 4096, 4097, 600_000):
        payload, marks = encode_block(ids[:n], table)
        assert (decode_block(payload, marks, n, table) == ids[:n]).all()
    assert (decode_part(payload, marks, 600_000, table, 1) == ids[4096 * 128:]).all()


@pytest.fixture
def odd_texts(spark):
    rows = [(3, "Hail and wind"), (1, None), (2, ""), (7, "x " * 30_000), (5, "Hail and wind"), (5, "Hail and wind"),
            (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' as ids", "1 as part")


def test_encode_and_decode_odd_rows(spark, odd_texts):
    out = encode_and_decode(odd_texts, default_tokenizer(BYTE)).collect()
    assert len(out) == 7
    for r in out:
        assert r["ids"] == library_ids(BYTE, r["text"] or "") and r["decoded"] == (r["text"] or "") and r["part"] == 1
    assert encode_and_decode(odd_texts.limit(0), default_tokenizer(BYTE)).count() == 0


def test_token_file_round_trip(spark, odd_texts):
    path = Scratch(spark, "token-file-test").root
    write_token_file(odd_texts, default_tokenizer(WORD), path)
    rows = sorted(read_token_file(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 5, 5, 7]
    texts = {1: "", 2: "", 3: "Hail and wind", 5: "Hail and wind", 7: "x " * 30_000, None: "no id"}
    start = 0
    for r in rows:
        ids = library_ids(WORD, texts[r["doc_id"]]) + [1]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(r["ids"]) == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_token_file_without_documents(spark, odd_texts):
    path = Scratch(spark, "token-file-test").root
    write_token_file(odd_texts.limit(0), default_tokenizer(WORD), path)
    assert read_token_file(spark, path).count() == 0


def test_limit_totals_match_brute_force(spark, odd_texts):
    lengths = [len(library_ids(BYTE, r["text"] or "")) for r in odd_texts.collect()]
    rows = limit_totals(length_histogram(odd_texts, default_tokenizer(BYTE))).collect()
    assert {r["n_tokens"] for r in rows} == set(lengths)
    for r in rows:
        limit = r["n_tokens"]
        assert r["documents"] == lengths.count(limit)
        assert r["longer_documents"] == sum(n > limit for n in lengths)
        assert r["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["total_tokens"] == sum(lengths)
        assert r["share_within"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
