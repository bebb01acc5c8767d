"""Static range asymmetric numeral system coding of id streams with NumPy.

A stream is dealt over ``LANES`` interleaved coders that share one table of
frequencies, so every step codes one id per lane. Blocks are independent, and
checkpoints inside a block (the coders' states and the place in the payload)
let a reader start in the middle or decode the parts side by side.
"""

from __future__ import annotations

import numpy as np

TABLE_BITS = 18
LANES = 4096
# Steps between checkpoints.
CHECKPOINT_STEPS = 128

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(TABLE_BITS)


class FrequencyTable:
    """Frequencies of all ids scaled to a sum of 2^``TABLE_BITS``; every id keeps at least 1."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, dtype=np.float64)
        room = (1 << TABLE_BITS) - len(counts)
        if room < 0:
            raise ValueError(f"a table holds at most {1 << TABLE_BITS} ids")
        total = counts.sum()
        share = counts / total if total else np.full(len(counts), 1 / len(counts))
        frequency = 1 + np.floor(share * room).astype(np.int64)
        frequency[np.argmax(frequency)] += (1 << TABLE_BITS) - frequency.sum()
        self.frequency = frequency.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(frequency)[:-1]]).astype(np.uint64)
        self.id_of_slot = np.repeat(np.arange(len(counts), dtype=np.uint32), frequency)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """(payload, checkpoints) of one block.

    The checkpoints are rows of little-endian 64-bit integers: the place in the
    payload, in words, followed by the state of every lane.
    """
    steps = -(-len(ids) // LANES)
    frequency, start = table.frequency, table.start
    state = np.full(LANES, _LOW, dtype=np.uint64)
    words: list[np.ndarray] = []
    marks: list[tuple[int, np.ndarray]] = []
    for step in range(steps - 1, -1, -1):
        part = ids[step * LANES:(step + 1) * LANES]
        x, f = state[:len(part)], frequency[part]
        full = x >= f << np.uint64(63 - TABLE_BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        high = x // f
        state[:len(part)] = (high << _BITS) + (x - high * f) + start[part]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((len(words), state.copy()))
    words.reverse()
    places = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.uint64)
    rows = [np.concatenate([[places[steps - done]], lanes]) for done, lanes in reversed(marks)]
    payload = b"".join(w.tobytes() for w in words)
    return payload, b"".join(r.astype("<u8").tobytes() for r in rows)


def decode_part(payload: bytes, checkpoints: bytes, n_ids: int, table: FrequencyTable, part: int) -> np.ndarray:
    """The ids between checkpoint ``part`` and the next one."""
    marks = np.frombuffer(checkpoints, dtype="<u8").reshape(-1, LANES + 1)
    words = np.frombuffer(payload, dtype="<u4")
    at, state = int(marks[part, 0]), marks[part, 1:].copy()
    first = part * CHECKPOINT_STEPS * LANES
    out = np.empty(min(n_ids - first, CHECKPOINT_STEPS * LANES), dtype=np.uint32)
    mask = np.uint64((1 << TABLE_BITS) - 1)
    for begin in range(0, len(out), LANES):
        x = state[:len(out) - begin]
        slot = x & mask
        ids = table.id_of_slot[slot]
        out[begin:begin + LANES] = ids
        x = table.frequency[ids] * (x >> _BITS) + slot - table.start[ids]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[at:at + len(low)]
        at += len(low)
        state[:len(x)] = x
    return out


def decode_block(payload: bytes, checkpoints: bytes, n_ids: int, table: FrequencyTable) -> np.ndarray:
    """All ids of a block, part by part."""
    parts = -(-n_ids // (CHECKPOINT_STEPS * LANES))
    if not parts:
        return np.empty(0, dtype=np.uint32)
    return np.concatenate([decode_part(payload, checkpoints, n_ids, table, p) for p in range(parts)])
