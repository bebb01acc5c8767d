"""Exact tokenizer output at word-cache speed.

The encoders return what the ``tokenizers`` library returns for a text. They
cut the text by the tokenizer's own split pattern, run the library's BPE model
once for each distinct piece and join the stored ids. The pattern is applied to
bytes, which is exact for ASCII and for letters below U+0250; a text with any
other character, or with a special token's opening, goes through the library's
whole pipeline. A Python worker keeps its encoders between tasks.
"""

from __future__ import annotations

import ctypes
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Pieces in each of a cache's two generations; bounds its memory to about 130 MB.
CACHE_PIECES = 300_000

# The two tokenizers' split patterns over UTF-8 bytes, where every byte above 0x7F belongs to a letter.
BYTE_SPLIT = re.compile(rb" ?[A-Za-z\x80-\xff]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\sA-Za-z0-9\x80-\xff]+"
                        rb"|\s+(?!\S)|\s+")
WORD_SPLIT = re.compile(rb"[a-z\x80-\xff]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\sa-z0-9\x80-\xff]+")

_OTHER_CHARACTER = re.compile("[^\x00-\x7f\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]")


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content, read once by the caller and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes each id stands for, as the byte-level decoder joins them."""
    of = {c: bytes([b]) for b, c in enumerate(byte_characters())}
    out = []
    for i in range(tokenizer.get_vocab_size(with_added_tokens=True)):
        token = tokenizer.id_to_token(i) or ""
        known = all(c in of for c in token)
        out.append(b"".join(of[c] for c in token) if known else token.encode())
    return out


class _Pieces(dict):
    """Encoded pieces by text; fills itself, and forgets pieces unused for a whole generation when full."""

    def __init__(self, encode, limit: int):
        super().__init__()
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, piece):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        self[piece] = ids
        return ids


class Encoder:
    """Ids of one tokenizer, packed as little-endian 32-bit integers."""

    def __init__(self, text: str, split: re.Pattern, lower: bool, limit: int = CACHE_PIECES):
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.findall, self.lower = split.findall, lower
        self.characters = dict(enumerate(byte_characters()))
        self.special = [t.content[:2].encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = _Pieces(self._piece, limit)

    def _piece(self, piece: bytes) -> bytes:
        mapped = piece.decode("latin-1").translate(self.characters)
        return array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()

    def _library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Packed ids of a UTF-8 text."""
        if any(s in text for s in self.special):
            return self._library(text.decode())
        if not text.isascii():
            characters = text.decode()
            if _OTHER_CHARACTER.search(characters):
                return self._library(characters)
            if self.lower:
                text = characters.lower().encode()
        elif self.lower:
            text = text.lower()
        return b"".join(map(self.pieces.__getitem__, self.findall(text)))


@lru_cache(maxsize=2)
def byte_encoder(text: str) -> Encoder:
    """This worker's encoder for a byte-level BPE tokenizer without a normalizer."""
    return Encoder(text, BYTE_SPLIT, lower=False)


@lru_cache(maxsize=2)
def word_encoder(text: str) -> Encoder:
    """This worker's encoder for a lower-casing word BPE tokenizer that drops white space."""
    return Encoder(text, WORD_SPLIT, lower=True)


def id_lists(packed: list[bytes]) -> pa.Array:
    """An Arrow list<int32> array from packed ids."""
    offsets = np.zeros(len(packed) + 1, dtype=np.int64)
    np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
    values = pa.array(np.frombuffer(b"".join(packed), dtype="<i4"))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def utf8_slices(texts: pa.Array, limit: int = 4_000_000) -> Iterator[list[bytes | None]]:
    """Texts as bytes, in runs of about ``limit`` bytes, so that work arrays stay small whatever a batch holds."""
    run, size = [], 0
    for text in texts.cast(pa.large_binary()):
        value = text.as_py()
        run.append(value)
        size += len(value or b"")
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def release_memory() -> None:
    """Give freed memory back to the system, which a Python worker would otherwise keep for its next tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
